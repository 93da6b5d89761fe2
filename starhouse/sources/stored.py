"""Parquet tables that jobs keep appending to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stored_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows stored at ``path`` so far; a table that isn't there yet is made, empty."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def replace_partitions(rows: DataFrame, path: str, partition: str) -> None:
    """Write ``rows`` in place of what the table holds of their partitions; other partitions stay."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)
