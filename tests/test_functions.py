"""Column functions and option rules on rows the tests build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from starhouse.functions import timeparts as TP
from starhouse.functions.text import capitalize, concat_strict, group_concat_distinct
from starhouse.plans import music


def test_time_parts_of_two_known_instants(spark):
    df = spark.createDataFrame([(1542462343796,), (1542462343001,), (1483228800000,)], "ts long")
    rows = df.select(TP.epoch_ms_to_second("ts").alias("t")).distinct() \
             .select("t", TP.iso_week("t").alias("w"), TP.weekday("t").alias("d"), TP.iso_week_year("t").alias("y"),
                     TP.week("t", "monday").alias("wm"), TP.weekday("t", "monday0").alias("dm"),
                     TP.weekday("t", "iso").alias("di")).orderBy("t").collect()
    assert len(rows) == 2
    sunday, nov = rows
    assert sunday.t == dt.datetime(2017, 1, 1) and (sunday.w, sunday.d, sunday.y) == (52, 0, 2016)
    assert (sunday.wm, sunday.dm, sunday.di) == (0, 6, 7)
    assert nov.t == dt.datetime(2018, 11, 17, 13, 45, 43) and (nov.w, nov.d) == (46, 6)


def test_date_key_and_weekend(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 2, 14, 10, 0),), (dt.datetime(2017, 2, 18, 0, 0),)], "ts timestamp_ntz")
    got = [(r.k, r.w) for r in df.select(TP.date_key("ts").alias("k"), TP.is_weekend("ts").alias("w")).collect()]
    assert got == [(20170214, False), (20170218, True)]


def test_text_helpers(spark):
    df = spark.createDataFrame([("aNNA", "SMITH"), (None, "X")], "f string, l string")
    got = df.select(capitalize("f").alias("c"), concat_strict("f", F.lit(" "), "l").alias("n")).collect()
    assert (got[0].c, got[0].n) == ("Anna", "aNNA SMITH") and (got[1].c, got[1].n) == (None, None)
    g = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (2, None)], "k int, v string") \
             .groupBy("k").agg(group_concat_distinct("v").alias("j"))
    assert {r.k: r.j for r in g.collect()} == {1: "a, b", 2: None}


def _play(item, ts, level="free", song="Hit", artist="Band", length=100.0):
    return Row(artist=artist, auth="Logged In", firstName="Ann", gender="F", itemInSession=item, lastName="Lee",
               length=length, level=level, location="Town, XX", method="PUT", page="NextSong",
               registration=1.0, sessionId=1, song=song, status=200, ts=ts, userAgent="ua", userId="5")


def test_users_tie_rules(spark):
    # Made-up plays for the test: two plays in the listener's last second.
    log = spark.createDataFrame([_play(0, 1541000000000), _play(1, 1541000005100, "free"),
                                 _play(2, 1541000005900, "paid")])
    assert [r.level for r in music.users_table(music.plays(log)).collect()] == ["paid"]
    assert sorted(r.level for r in music.users_table(music.plays(log), ties="all").collect()) == ["free", "paid"]


def test_ntz_literal_ignores_time_zones(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = spark.range(1).select(TP.ntz_literal(dt.datetime(2017, 7, 1, 0, 0)).alias("a"),
                                    TP.ntz_literal(dt.date(1997, 12, 1)).alias("b")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got.a == dt.datetime(2017, 7, 1, 0, 0) and got.b == dt.datetime(1997, 12, 1, 0, 0)
