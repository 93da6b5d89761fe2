"""Recommendations, song sequences, listener sketches, the two-way layout, sessions, erasure and film search."""

from __future__ import annotations

import datetime as dt
import glob
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starhouse.plans import charts, erasure, film_search, listener_sketches, play_layout, recommendations, sequences
from starhouse.plans.music import unique_plays
from starhouse.session import Tables
from starhouse.streaming import session_stream
from tests.conftest import assert_same_rows, data_root

LOG = ("auth string, length double, userId string, sessionId long, itemInSession int, ts long, artist string, song string, level string")


def plays(rows):
    """Log rows of plays, made up from (user, session, artist and song letter)."""
    return [("Logged In", 1.0, str(u), s, n, 1_541_000_000_000 + 1000 * n, song, song.lower(), "free") for n, (u, s, song) in enumerate(rows)]


def test_hidden_songs_are_recommended(spark):
    """Each listener's last discovery is hidden; ten songs must hold it far more often than by chance."""
    log = Tables(spark, f"{data_root()}/sf0.1").log_data
    heard = unique_plays(log, ["userId", "artist", "song", "ts"]).where("artist is not null and song is not null").groupBy(
        F.col("userId").alias("user_id"), "artist", "song").agg(F.min("ts").alias("ts"))
    last = heard.groupBy("user_id").agg(F.max_by(F.struct("artist", "song"), F.struct("ts", "artist", "song")).alias("last"), F.count("*").alias("n"))
    hidden = last.where("n > 1").select("user_id", "last.artist", "last.song").cache()
    left = log.join(hidden, (log["userId"] == hidden["user_id"].cast("string")) & (log["artist"] == hidden["artist"])
                    & (log["song"] == hidden["song"]), "left_anti")
    found = recommendations.recommend_songs(left).cache()
    hits = found.join(hidden, ["user_id", "artist", "song"]).count()
    songs = heard.select("artist", "song").distinct().count()
    chance = sum(10 / (songs - r.n + 1) for r in last.where("n > 1").collect())
    assert hits >= 10 * chance
    per_listener = found.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("artist", "song").alias("songs"), F.max("rank").alias("last"))
    assert per_listener.where("n <> 10 or songs <> 10 or last <> 10").count() == 0 and per_listener.count() == last.count()
    again = left.where("length > 0").join(found, (left["userId"] == found["user_id"].cast("string")) & (left["artist"] == found["artist"])
                                          & (left["song"] == found["song"]), "left_semi")
    assert again.count() == 0


def test_recommendations_when_few_songs_are_left(spark):
    log = spark.createDataFrame(plays([(1, 1, "A"), (1, 1, "B"), (2, 2, "A"), (2, 2, "C"), (3, 3, "A"), (3, 3, "B"), (3, 3, "C"), (3, 3, "D")]), LOG)
    found = recommendations.recommend_songs(log.union(log), k=2).collect()
    assert {(r.user_id, r.artist) for r in found} == {(1, "C"), (1, "D"), (2, "B"), (2, "D")}
    assert recommendations.recommend_songs(log.limit(0)).count() == 0


def brute_force_sequences(sessions, least):
    counts = Counter()
    for songs in sessions:
        counts.update({c for size in range(2, len(songs) + 1) for c in combinations(songs, size)})
    return {s: n for s, n in counts.items() if n >= least}


def test_sequences_equal_brute_force(spark):
    sessions = ["ABCAB", "ABAB", "BCA", "AABC", "CAB", "D", "ABD", "BA", "ACBB"]
    log = spark.createDataFrame(plays([(n, n, song) for n, songs in enumerate(sessions) for song in songs]), LOG)
    found = sequences.song_sequences(log.union(log), 3).collect()
    assert {tuple(r.artists): r.sessions for r in found} == brute_force_sequences(sessions, 3) and len(found) == len({tuple(r.artists) for r in found})
    assert all([a.lower() for a in r.artists] == r.songs for r in found)
    assert sequences.song_sequences(log.limit(0)).count() == 0


def test_listeners_of_ranges(spark):
    source = f"{data_root()}/sf0.1"
    day = F.to_date(F.timestamp_millis("ts"))
    exact = unique_plays(Tables(spark, source).log_data, ["ts", "userId"]).select(day.alias("day"), "userId").cache()
    for r in listener_sketches.listeners_in_ranges_job(spark, source).collect():
        here = exact.where(F.col("day").between(F.lit(r.from_day), F.lit(r.to_day)))
        listeners = here.select("userId").distinct().count()
        assert r.plays == here.count() and abs(r.listeners - listeners) <= 0.05 * listeners
    one = (dt.date(2018, 11, 3), dt.date(2018, 11, 3))
    assert listener_sketches.listeners_in_ranges(listener_sketches.daily_listeners(Tables(spark, source).log_data), [one, one]).count() == 1


def test_two_way_layout_reads_few_files(spark, tmp_path):
    log, path = Tables(spark, f"{data_root()}/sf0.1").log_data, str(tmp_path / "plays")
    play_layout.store_two_way(log, path)
    stored = spark.read.parquet(path)
    sizes = [r["count"] for r in stored.groupBy("file").count().collect()]
    assert len(sizes) == len(glob.glob(f"{path}/*/*.parquet")) == 64 and max(sizes) <= 2 * sum(sizes) / 64
    assert sum(sizes) == unique_plays(log).count() == stored.select("sessionId", "itemInSession").distinct().count()
    for r in play_layout.files_read(stored, ["day", "user_id"]).collect():
        assert r.avg_files <= 20
    bounds = stored.groupBy("file").agg(F.min("user_id").alias("low"), F.max("user_id").alias("high")).collect()
    users = [r.user_id for r in stored.select("user_id").distinct().collect()]
    reads = [sum(b.low <= u <= b.high for b in bounds) for u in users]
    row = play_layout.files_read(stored, ["user_id"]).first()
    assert (row.avg_files, row.max_files) == (pytest.approx(sum(reads) / len(reads)), max(reads))


def test_sessions_join_when_late_events_arrive(spark, tmp_path):
    minute, folder = 60_000, str(tmp_path / "sessions")
    midnight = 1_541_030_400_000 - 1_541_030_400_000 % 86_400_000

    def batch(*events):
        return spark.createDataFrame([("Logged In", 1.0 if n % 2 else None, user, 5, n, midnight + at * minute) for user, n, at in events],
                                     "auth string, length double, userId string, sessionId long, itemInSession int, ts long")

    gap = 30 * minute
    session_stream.merge_events(batch(("7", 1, -40), ("7", 2, 20), ("7", 3, 90), ("", 4, 20)), folder, gap)
    apart = session_stream.read_sessions(spark, folder, gap)
    assert apart.count() == 3
    for _ in range(2):  # a replayed batch changes nothing
        session_stream.merge_events(batch(("7", 5, -10), ("7", 6, 50), ("7", 3, 90)), folder, gap)
    rows = session_stream.read_sessions(spark, folder, gap).orderBy("started").collect()
    assert [(r.user_id, r.events, r.plays) for r in rows] == [(7, 4, 2), (7, 1, 1)]
    assert rows[0].ended - rows[0].started == dt.timedelta(minutes=90)


def test_erased_listeners_are_in_no_file(spark, sf001):
    assert_same_rows(erasure.erase_listeners_job(spark, sf001), sf001, erasure.ERASE_LISTENERS_SQL)
    namespace = next(d.name for d in spark.catalog.listDatabases() if d.name.startswith("music_")
                     and spark.catalog.tableExists(f"{d.name}.songplays") and spark.table(f"{d.name}.songplays").where("user_id = 7").isEmpty()
                     and not spark.table(f"{d.name}.songplays").isEmpty())
    for name, column in erasure.LISTENER_COLUMNS.items():
        assert spark.read.parquet(*spark.table(f"{namespace}.{name}").inputFiles()).where(F.col(column).isin(7, 100)).count() == 0
    again = erasure.erase_listeners(spark, namespace, [7, 7, 100]).collect()
    assert all(r.rows_erased == 0 and r.rows_before == r.rows_after > 0 for r in again)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_weekly_chart_matches_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same_rows(charts.weekly_song_chart_job(spark, source), source, charts.WEEKLY_SONG_CHART_SQL)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_film_search_matches_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same_rows(film_search.search_films_job(spark, source), source, film_search.SEARCH_FILMS_SQL)


def test_song_pairs_are_counted_once_for_both_songs(spark):
    # Made-up plays: song 1 twice next to song 2, once next to song 3.
    plays = spark.createDataFrame([(1, 0, 0, 1), (1, 1, 1, 2), (1, 2, 2, 1), (1, 3, 3, 3)],
                                  "sessionId long, itemInSession int, ts long, place long")
    near = recommendations.song_neighbours(plays, 1, 5)
    assert "Union" not in near._jdf.queryExecution().toString()
    assert sorted(map(tuple, near.collect())) == [(1, 2, 1.0), (1, 3, 0.5), (2, 1, 2.0), (3, 1, 1.0)]
