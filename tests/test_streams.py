"""Appending micro-batches to stored tables."""

import datetime as dt

import pytest
from starhouse.streaming.session_stream import HOUR_MS, day_sessions


def plays(spark, *rows):
    return spark.createDataFrame([(s, i, dt.datetime(2018, 11, d)) for s, i, d in rows],
                                 "session_id long, songplay_id int, start_time timestamp_ntz")


def test_sessions_of_a_day_are_joined_with_two_shuffles(spark):
    gap = HOUR_MS // 2
    moments = [(1, 0, 1), (1, 0, 0), (1, gap, 1), (1, 2 * gap + 1, 0), (1, 3 * gap, 1), (2, 5, 0)]
    events = spark.createDataFrame([(u, ts, play, dt.date(1970, 1, 1)) for u, ts, play in moments],
                                   "user_id long, ts long, play int, play_day date")
    sessions = day_sessions(events, gap)
    assert sessions._jdf.queryExecution().sparkPlan().toString().count("Window") == 4
    assert sessions._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert sorted((r.user_id, r.started, r.ended, r.events, r.plays) for r in sessions.collect()) == [
        (1, 0, gap, 3, 2), (1, 2 * gap + 1, 3 * gap, 2, 1), (2, 5, 5, 1, 0)]
