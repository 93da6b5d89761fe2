"""Sketch-based dashboard queries against brute-force answers within their bounds."""

from __future__ import annotations

import math

from tests.conftest import duck
from starhouse.plans import profiling as P

PLAYS = """SELECT DISTINCT ON (sessionId, itemInSession) * FROM log_data WHERE auth = 'Logged In' AND length > 0"""


def test_daily_listeners_within_bound(spark, sf01):
    got = {r.day: (r.listeners, r.plays) for r in P.daily_listeners_approx_job(spark, sf01).collect()}
    exact = duck(sf01).sql(f"""SELECT CAST(make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000) AS DATE) AS d,
        count(DISTINCT userId), count(*) FROM ({PLAYS}) GROUP BY 1""").fetchall()
    assert set(got) == {d for d, _, _ in exact}
    for d, listeners, plays in exact:
        assert got[d][1] == plays
        assert abs(got[d][0] - listeners) <= 0.05 * listeners


def test_quantiles_within_rank_bound(spark, sf01):
    got = {r.level: r for r in P.play_length_quantiles_approx_job(spark, sf01).collect()}
    con = duck(sf01)
    for level in ["free", "paid"]:
        vals = sorted(v for (v,) in con.sql(f"SELECT length FROM ({PLAYS}) WHERE level = '{level}'").fetchall())
        n = len(vals)
        assert got[level].plays == n
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")]:
            lo = vals[max(0, math.ceil((p - 0.005) * n) - 1)]
            hi = vals[min(n - 1, math.ceil((p + 0.005) * n) - 1)]
            assert lo <= getattr(got[level], name) <= hi


def test_top_songs_within_bound(spark, sf01):
    got = P.top_songs_approx_job(spark, sf01).collect()
    con = duck(sf01)
    total = con.sql(f"SELECT count(*) FROM ({PLAYS})").fetchall()[0][0]
    exact = dict(((a, s), c) for a, s, c in con.sql(
        f"SELECT artist, song, count(*) FROM ({PLAYS}) GROUP BY 1, 2").fetchall())
    assert [r.rank for r in got] == list(range(1, len(got) + 1)) and len(got) <= 100
    for r in got:
        assert abs(r.plays - exact[(r.artist, r.song)]) <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    listed = {(r.artist, r.song) for r in got}
    assert all(pair in listed for pair, c in exact.items() if c > kth + 0.002 * total)
