"""Songs that many listening sessions play in the same order."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.keys import dense_keys
from starhouse.plans.music import unique_plays
from starhouse.session import Tables, pin


def song_sequences(log: DataFrame, min_sessions: int | None = None) -> DataFrame:
    """Sequences of two songs or more that at least ``min_sessions`` sessions play in this order,
    other songs in between or not. Without a limit: 1% of the sessions, ten at least.

    Songs in too few sessions can be in no such sequence and leave first. Sequences then grow song
    by song, and only sessions that hold a sequence are searched for longer ones.
    """
    plays = pin(unique_plays(log, ["ts", "artist", "song"]).where(F.col("artist").isNotNull() & F.col("song").isNotNull()))
    least = min_sessions or max(10, -(-plays.select("sessionId").distinct().count() // 100))
    in_sessions = plays.select("sessionId", "artist", "song").distinct().groupBy("artist", "song").agg(F.count("*").alias("n"))
    songs = dense_keys(in_sessions.where(F.col("n") >= least), "key", ["artist", "song"]).drop("n")
    in_order = F.sort_array(F.collect_list(F.struct("ts", "itemInSession", "key")))
    sessions = pin(plays.join(songs, ["artist", "song"]).groupBy("sessionId").agg(in_order.alias("plays"))
                   .select(F.transform("plays", lambda p: F.array(p["key"])).alias("sequence")))
    count = sessions.count()
    empty = "sequence array<array<bigint>>, freq bigint"
    # The half keeps rounding from asking for one session more.
    found = PrefixSpan(minSupport=(least - 0.5) / count, maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(
        sessions) if count >= least else log.sparkSession.createDataFrame([], empty)
    listed = found.where(F.size("sequence") > 1).select(F.flatten("sequence").alias("keys"), F.col("freq").alias("sessions"))
    named = listed.select("keys", "sessions", F.posexplode("keys").alias("at", "key")).join(songs, "key")
    return named.groupBy("keys", "sessions").agg(F.sort_array(F.collect_list(F.struct("at", "artist", "song"))).alias("songs")).select(
        F.col("songs.artist").alias("artists"), F.col("songs.song").alias("songs"), "sessions")


def song_sequences_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequences in at least 1% of all sessions."""
    return song_sequences(Tables(spark, source_dir).log_data)
