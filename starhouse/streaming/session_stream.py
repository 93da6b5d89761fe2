"""Listening sessions kept current from the arriving log.

A session ends when a listener does nothing for longer than a gap; restarts of the app don't
matter. Each micro-batch adds the events that are new to a store by day, and counts the sessions of
the days it touches anew. No event is too late for that, a repeated one changes nothing, and no
state is held between batches. Sessions are stored cut at midnight; reading joins their parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.timeparts import epoch_ms_to_timestamp
from starhouse.plans.music import play_condition, user_id_int
from starhouse.sources.stored import replace_partitions
from starhouse.streaming.music_stream import append_new_rows, run_per_batch

EVENT_KEY = ["session_id", "item", "start_time"]
HOUR_MS = 3_600_000


def event_rows(log: DataFrame) -> DataFrame:
    """The events of known listeners among log rows, and which of them are plays."""
    return log.where(F.col("userId") != "").select(
        user_id_int().cast("bigint").alias("user_id"), "ts", F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item"),
        F.coalesce(play_condition(), F.lit(False)).cast("int").alias("play"), epoch_ms_to_timestamp("ts").alias("start_time"))


def joined_parts(parts: DataFrame, gap_ms: int, within: list[str]) -> DataFrame:
    """Join parts of sessions (``started``, ``ended``, ``events``, ``plays``) that are at most a gap apart."""
    in_order = Window.partitionBy(*within).orderBy("started", "ended")
    apart = F.col("started") - F.lag("ended").over(in_order) > gap_ms
    return (parts.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("session", F.sum("apart").over(in_order))
            .groupBy(*within, "session").agg(F.min("started").alias("started"), F.max("ended").alias("ended"),
                                             F.sum("events").alias("events"), F.sum("plays").alias("plays")).drop("session"))


def day_sessions(events: DataFrame, gap_ms: int) -> DataFrame:
    """Sessions within each day of ``play_day``, joined hour by hour first, so that a listener with
    very many events is spread over tasks."""
    moments = events.select("user_id", "play_day", F.floor(F.col("ts") / HOUR_MS).alias("hour"), F.col("ts").alias("started"),
                            F.col("ts").alias("ended"), F.lit(1).alias("events"), F.col("play").alias("plays"))
    hours = joined_parts(moments, gap_ms, ["user_id", "play_day", "hour"]).drop("hour")
    return joined_parts(hours, gap_ms, ["user_id", "play_day"])


def merge_events(batch: DataFrame, folder: str, gap_ms: int) -> None:
    """Bring the stored sessions up to date with a batch of log rows."""
    days = append_new_rows(event_rows(batch), EVENT_KEY, f"{folder}/events")
    if days:
        events = batch.sparkSession.read.parquet(f"{folder}/events").where(F.col("play_day").isin(days))
        replace_partitions(day_sessions(events, gap_ms), f"{folder}/sessions", "play_day")


def run_sessions(stream: DataFrame, folder: str, checkpoint: str, gap_ms: int) -> None:
    """Keep the sessions under ``folder`` current until the stream's input is consumed."""
    run_per_batch(stream, lambda batch: merge_events(batch, folder, gap_ms), checkpoint)


def read_sessions(spark: SparkSession, folder: str, gap_ms: int) -> DataFrame:
    """All stored sessions, whole."""
    sessions = joined_parts(spark.read.parquet(f"{folder}/sessions"), gap_ms, ["user_id"])
    return sessions.select("user_id", epoch_ms_to_timestamp("started").alias("started"), epoch_ms_to_timestamp("ended").alias("ended"),
                           "events", "plays")
