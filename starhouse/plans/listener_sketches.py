"""Distinct listeners over any range of days, from one small summary per day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.timeparts import epoch_ms_to_second
from starhouse.plans.music import unique_plays
from starhouse.session import Tables, scratch_dir

#: Log2 of a sketch's registers: at most 16 KB a day for a standard error under 1%.
SKETCH_BITS = 14
#: A month, a week, a day, a range past the end of the log and one outside it.
DEFAULT_RANGES = tuple((dt.date.fromisoformat(a), dt.date.fromisoformat(b)) for a, b in [
    ("2018-11-01", "2018-11-30"), ("2018-11-05", "2018-11-11"), ("2018-11-10", "2018-11-10"),
    ("2018-11-28", "2018-12-04"), ("2018-12-02", "2018-12-03")])


def daily_listeners(log: DataFrame) -> DataFrame:
    """One row per UTC day with a play: its exact number of plays and a sketch of its listeners.

    A sketch's size doesn't grow with the listeners, and sketches of several days merge into that
    of their union, so someone who plays on many days counts once.
    """
    return unique_plays(log, ["ts", "userId"]).groupBy(F.to_date(epoch_ms_to_second("ts")).alias("day")).agg(
        F.count("*").alias("plays"), F.hll_sketch_agg("userId", F.lit(SKETCH_BITS)).alias("listeners"))


def listeners_in_ranges(daily: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Plays and estimated distinct listeners of each range of days, both ends included."""
    wanted = daily.sparkSession.createDataFrame(sorted(set(ranges)), "from_day date, to_day date")
    days = wanted.withColumn("day", F.explode(F.sequence("from_day", "to_day")))
    merged = days.join(daily, "day", "left").groupBy("from_day", "to_day").agg(
        F.hll_union_agg("listeners").alias("listeners"), F.coalesce(F.sum("plays"), F.lit(0)).alias("plays"))
    estimate = F.when(F.col("plays") > 0, F.hll_sketch_estimate("listeners")).otherwise(0)
    return merged.select("from_day", "to_day", estimate.cast("bigint").alias("listeners"), "plays")


def listeners_in_ranges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the daily summaries of the log and answer the usual ranges from them."""
    path = scratch_dir(spark, "daily-listeners")
    daily_listeners(Tables(spark, source_dir).log_data).write.parquet(path)
    return listeners_in_ranges(spark.read.parquet(path), DEFAULT_RANGES)
