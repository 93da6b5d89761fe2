"""Parallel reads of a table in an outside relational database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: Mapping[str, str] | None = None) -> tuple[int | None, int | None]:
    """Least and greatest ``key`` of ``table``, computed by the database (one row)."""
    bounds = (spark.read.format("jdbc").options(url=url, **(properties or {}))
              .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}").load().first())
    return (None, None) if bounds is None else (bounds[0], bounds[1])


def read_in_slices(spark: SparkSession, url: str, table: str, key: str, slices: int,
                   properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` as ``slices`` parallel range queries on an integer ``key``.

    Spark's stride partitioning gives the first slice every key below the first
    bound (and NULL keys) and the last slice every key from the last bound up,
    so no row is lost or read twice at slice borders, whatever the bounds.
    """
    lo, hi = key_bounds(spark, url, table, key, properties)
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **(properties or {}))
    if lo is None or hi is None or slices <= 1 or lo == hi:
        return reader.load()
    return (reader.option("partitionColumn", key).option("lowerBound", int(lo))
            .option("upperBound", int(hi) + 1).option("numPartitions", slices).load())
