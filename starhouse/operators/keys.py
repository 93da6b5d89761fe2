"""Dense surrogate keys without a single-task global sort.

A window ``row_number() OVER (ORDER BY ...)`` without a partition runs in one
task.  Instead the rows are range-partitioned on the order, sorted inside each
partition and tagged with ``monotonically_increasing_id`` (partition index in
the high bits, position in the low 33 bits).  The tagged frame is pinned in the
shared checkpoint folder, because range bounds are sampled and could differ
between two evaluations.  Rows per partition are then counted (one small row
per partition), turned into running offsets, and broadcast back; the broadcast
holds one row per partition, a size fixed by the partition count and not by the
data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.session import pin

_LOW_BITS = (1 << 33) - 1


def dense_keys(df: DataFrame, key: str, order: Sequence[Column | str], start: int = 1,
               partitions: int | None = None) -> DataFrame:
    """Add ``key`` numbering the rows from ``start`` without gaps in ``order``.

    ``order`` should make rows unique (add a tie-break column); with ties the
    numbering among tied rows is arbitrary but still dense and unique.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Without a fixed count, adaptive execution sizes the range partitions from
    # the data (coalescing adjacent ranges keeps them in order).
    ranged = df.repartitionByRange(partitions, *order_cols) if partitions else df.repartitionByRange(*order_cols)
    tagged = (ranged
                .sortWithinPartitions(*order_cols)
                .withColumn("_sh_mid", F.monotonically_increasing_id()))
    tagged = pin(tagged)
    part = F.shiftright(F.col("_sh_mid"), 33)
    counts = tagged.groupBy(part.alias("_sh_pid")).agg(F.count(F.lit(1)).alias("_sh_n"))
    # One row per partition: a window over it is tiny by construction.
    offsets = counts.select(
        "_sh_pid",
        F.coalesce(F.sum("_sh_n").over(
            Window.orderBy("_sh_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_sh_off"))
    keyed = (tagged.withColumn("_sh_pid", part)
             .join(F.broadcast(offsets), "_sh_pid", "inner")
             .withColumn(key, (F.col("_sh_off") + F.col("_sh_mid").bitwiseAND(F.lit(_LOW_BITS))
                               + F.lit(start)).cast("bigint")))
    return keyed.drop("_sh_mid", "_sh_pid", "_sh_off")
