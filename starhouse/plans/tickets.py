"""Ticket sales loaded from split and single gzip files, compared by control totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.sources.delimited import load_delimited

TICKET_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("sporting_event_id", T.LongType()),
    T.StructField("sport_location_id", T.LongType()), T.StructField("seat_level", T.IntegerType()),
    T.StructField("seat_section", T.StringType()), T.StructField("seat_row", T.StringType()),
    T.StructField("seat", T.StringType()), T.StructField("ticketholder_id", T.LongType()),
    T.StructField("ticket_price", T.DecimalType(8, 2)),
])


def ticket_totals(tickets: DataFrame, layout: str) -> DataFrame:
    """rows, id_sum and price_sum of one load."""
    return tickets.agg(F.lit(layout).alias("layout"), F.count(F.lit(1)).cast("bigint").alias("rows"),
                       F.sum(F.col("id").cast("double")).alias("id_sum"),
                       F.sum("ticket_price").cast("decimal(18,2)").alias("price_sum"))


def compare_loads(spark: SparkSession, paths: dict[str, str], sep: str = ";") -> DataFrame:
    """Load the same tickets from each layout's files and report control totals.

    A single gzip file is read by one task; the split parts load in parallel.
    """
    parts = [ticket_totals(load_delimited(spark, path, TICKET_SCHEMA, sep), layout)
             for layout, path in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
