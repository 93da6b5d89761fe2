"""Plays stored so that filters on the day and filters on the listener both read few files."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.timeparts import epoch_ms_to_second
from starhouse.operators.keys import dense_keys
from starhouse.plans.music import PLAY_KEY, unique_plays
from starhouse.session import Tables, scratch_dir


def _first_file(strip: Column, files: int, strips: int) -> Column:
    return F.floor(strip * files / strips).cast("int")


def store_two_way(log: DataFrame, path: str, files: int = 64) -> None:
    """Store the plays in ``files`` files of equal size, each a range of days and of listeners.

    The plays are cut by time into strips, about the square root of ``files``, and each strip by
    listener. A day then lies in the files of one or two strips and a listener in one or two files
    of every strip. A day or listener with very many plays is spread over neighbouring files.
    """
    strips = max(1, math.isqrt(files))
    plays = unique_plays(log, ["ts", "userId", "artist", "song", "level"]).withColumn("day", F.to_date(epoch_ms_to_second("ts")))
    plays = plays.withColumnRenamed("userId", "user_id")
    by_day = Window.orderBy("day")  # one row per day
    days = plays.groupBy("day").agg(F.count("*").alias("n")).select(
        "day", "n", (F.sum("n").over(by_day) - F.col("n")).alias("earlier"), F.sum("n").over(Window.partitionBy()).alias("total"))
    # Where a play stands among all, from 0 to 1: the days before its own and a random part of that day.
    part = F.pmod(F.xxhash64(*PLAY_KEY), F.lit(1 << 20)) / float(1 << 20)
    strip = F.floor((F.col("earlier") + part * F.col("n")) / F.col("total") * strips).cast("int")
    placed = plays.join(days, "day").withColumn("strip", strip).drop("n", "earlier", "total")
    numbered = dense_keys(placed, "nth", ["strip", "user_id", *PLAY_KEY])
    ends = numbered.groupBy("strip").agg(F.min("nth").alias("first"), F.count("*").alias("n"))
    start = _first_file(F.col("strip"), files, strips)
    own = F.floor((F.col("nth") - F.col("first")) * (_first_file(F.col("strip") + 1, files, strips) - start) / F.col("n"))
    (numbered.join(ends, "strip").withColumn("file", (start + own).cast("int")).drop("strip", "first", "n", "nth")
     .repartition(files, "file").write.partitionBy("file").parquet(path))


def files_read(stored: DataFrame, columns: list[str]) -> DataFrame:
    """For each column: how many files a filter for one of its values must read, on average and at most.

    A file must be read if its least and greatest value enclose the wanted one. The driver holds
    one row per file.
    """
    bounds = [F.struct(F.min(c).alias("low"), F.max(c).alias("high")).alias(c) for c in columns]
    files = stored.groupBy(F.input_file_name().alias("name")).agg(F.count("*").alias("n"), *bounds).collect()
    parts = []
    for c in columns:
        kind = stored.schema[c].dataType
        ranges = [(F.lit(f[c].low).cast(kind), F.lit(f[c].high).cast(kind)) for f in files]
        hits = sum((F.col(c).between(low, high).cast("int") for low, high in ranges), F.lit(0))
        parts.append(stored.select(c).distinct().select(hits.alias("hits")).agg(
            F.lit(c).alias("column_name"), F.lit(len(files)).alias("files"), F.lit(sum(f.n for f in files)).cast("bigint").alias("rows"),
            F.avg("hits").alias("avg_files"), F.max("hits").alias("max_files")))
    result = parts[0]
    for other in parts[1:]:
        result = result.unionByName(other)
    return result


def two_way_layout_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the plays in 64 files and count those that filters must read."""
    path = scratch_dir(spark, "plays-two-way")
    store_two_way(Tables(spark, source_dir).log_data, path)
    return files_read(spark.read.parquet(path), ["day", "user_id"])
