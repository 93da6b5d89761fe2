"""Music star tables against reference SQL, plus edge fixtures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from starhouse.plans import music
from tests.conftest import assert_same_rows

CASES = [
    (music.plays_job, music.PLAYS_SQL),
    (music.time_job, music.TIME_SQL),
    (music.users_job, music.USERS_SQL),
    (music.artists_job, music.ARTISTS_SQL),
    (music.songs_job, music.SONGS_SQL),
    (music.songs_all_versions_job, music.SONGS_ALL_VERSIONS_SQL),
    (music.songplays_job, music.SONGPLAYS_SQL),
    (music.songplays_named_job, music.SONGPLAYS_NAMED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_music_tables_match_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_music_tables_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def _log_row(**kw):
    base = dict(artist=None, auth="Logged In", firstName="Ann", gender="F", itemInSession=0,
                lastName="Lee", length=None, level="free", location="Town, XX", method="PUT",
                page="NextSong", registration=1.0, sessionId=1, song=None, status=200,
                ts=1541000000000, userAgent='Agent "x", y', userId="5")
    base.update(kw)
    return Row(**base)


def test_edge_rules(spark):
    # Made-up rows for the test: a redelivered play, a logged-out play, a zero length,
    # case differences in the artist and two catalogue versions of one song.
    log = spark.createDataFrame([
        _log_row(artist="Band", song="Hit", length=200.0, itemInSession=0, ts=1541000000999),
        _log_row(artist="Band", song="Hit", length=200.0, itemInSession=0, ts=1541000000999),
        _log_row(artist="band", song="Hit ", length=100.0, itemInSession=1, ts=1541000001000,
                 level="paid"),
        _log_row(artist="Band", song="Hit", length=0.0, itemInSession=2),
        _log_row(artist="Band", song="Hit", length=5.0, itemInSession=3, auth="Logged Out", userId=""),
        _log_row(itemInSession=4, page="Home"),
    ])
    cat = spark.createDataFrame([
        Row(artist_id="A1", artist_latitude=None, artist_location="", artist_longitude=1.0,
            artist_name="Band", duration=180.0, num_songs=1, song_id="S1", title="Hit", year=0),
        Row(artist_id="A1", artist_latitude=2.0, artist_location="Town", artist_longitude=None,
            artist_name="Band", duration=180.0, num_songs=1, song_id="S2", title="Hit", year=1999),
        Row(artist_id="A1", artist_latitude=3.0, artist_location="Town", artist_longitude=None,
            artist_name="Band", duration=120.0, num_songs=1, song_id="S3", title="Hit", year=2005),
    ])
    star = music.build_star(log, cat)
    fact = sorted(star["songplays"].collect(), key=lambda r: r.songplay_id)
    assert [r.songplay_id for r in fact] == [0, 1]
    assert fact[0].start_time == dt.datetime(2018, 10, 31, 15, 33, 20)
    artists = {r.name: r for r in star["artists"].collect()}
    assert artists["band"].artist_id == 1 and artists["Band"].artist_id == 2
    assert artists["Band"].location == "Town" and artists["Band"].latitude == 3.0
    assert artists["band"].location is None
    songs = {(r.title, r.artist_id): r for r in star["songs"].collect()}
    assert songs[("Hit", 2)].year == 1999 and songs[("Hit", 2)].duration == 180.0
    assert songs[("Hit ", 1)].year is None
    users = star["users"].collect()
    assert len(users) == 1 and users[0].level == "paid"
    allv = music.songs_table(music.song_lookup(music.plays(log), cat, star["artists"], versions="all"))
    assert allv.count() == 4


def test_bad_user_id_fails(spark):
    log = spark.createDataFrame([_log_row(artist="Band", song="Hit", length=1.0, userId="x7")])
    with pytest.raises(Exception):
        music.plays(log).collect()


def test_songplays_with_a_pair_holding_a_third_of_plays(spark):
    # Made-up plays for the test: one (song, artist) pair holds a third of them.
    rows = []
    for i in range(300):
        song, artist = ("Hit", "Band") if i % 3 == 0 else (f"S{i % 23}", f"A{i % 5}")
        rows.append(_log_row(artist=artist, song=song, length=100.0, itemInSession=i, sessionId=1 + i // 100,
                             ts=1541000000000 + i * 1000, userId=str(1 + i % 7)))
    rows.append(_log_row(artist="Solo", song=None, length=50.0, itemInSession=999, sessionId=9))
    log = spark.createDataFrame(rows)
    cat = spark.createDataFrame([], "artist_id string, artist_latitude double, artist_location string, "
                                    "artist_longitude double, artist_name string, duration double, num_songs int, "
                                    "song_id string, title string, year int")
    p = music.plays(log)
    artists = music.artists_table(p, cat)
    lookup = music.song_lookup(p, cat, artists)
    keys = music.play_keys(lookup, artists)
    fact = music.songplays_table(music.unique_plays(log, music.FACT_COLUMNS), keys)
    plain = music.unique_plays(log, music.FACT_COLUMNS).join(
        keys, F.col("song").eqNullSafe(F.col("_song")) & (F.col("artist") == F.col("_artist")), "left")
    got = sorted((r.session_id, r.songplay_id, r.artist_id, r.song_id) for r in fact.collect())
    want = sorted((r.sessionId, r.itemInSession, r.artist_id, r.song_id) for r in plain.collect())
    assert got == want and len(got) == 301
    assert all(a is not None for _, _, a, _ in got)
