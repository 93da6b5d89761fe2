"""Near-duplicates by SimHash, with an exact tiled comparison of all fingerprints."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.text import documents, map_batches
from starhouse.operators.components import connected_components
from starhouse.session import pin

HASH_SEED = 42
#: Fingerprints in one tile. A pair of tiles is one unit of work.
TILE_ROWS = 32_768
_ROWS_AT_ONCE = 4
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included."""
    words = _WORD.findall((text or "").encode().lower())
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[size - 1:].tolist())), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_batches(texts, run, "doc_id long, bits long")


def tile_links(left: np.ndarray, right: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever lies within ``distance`` bits of each other in two tiles.

    All pairs are compared; of a dense group only one link per member is returned,
    which joins it to the group's first member. ``left is right`` for one tile alone.
    """
    values = left if left is right else np.concatenate([left, right])
    shift, group = (0 if left is right else len(left)), np.arange(len(values))
    for at in range(0, len(left), _ROWS_AT_ONCE):
        rows = left[at:at + _ROWS_AT_ONCE, None]
        first = at if left is right else 0
        near = np.bitwise_count(rows ^ right[None, first:]) <= distance
        if np.count_nonzero(near) <= (len(rows) if left is right else 0):
            continue  # none but each row with itself
        for row in range(len(rows)):
            hits = np.flatnonzero(near[row])
            known = np.unique(np.append(group[hits + (first + shift)], group[at + row]))
            if len(known) > 1:
                group[np.isin(group, known)] = known[0]
    linked = np.flatnonzero(group != np.arange(len(group)))
    return values[linked], values[group[linked]]


def near_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints in column ``bits``.

    Fingerprints are cut into tiles by their number of ones. Two that differ in d bits
    differ by at most d in that number, so only tiles that close are paired.
    """
    spark = distinct.sparkSession
    counts = {r.ones: r.n for r in distinct.groupBy(F.bit_count("bits").alias("ones")).agg(F.count("*").alias("n")).collect()}
    tiles = [-(-counts.get(ones, 0) // TILE_ROWS) for ones in range(65)]
    table = F.array(*[F.lit(n) for n in tiles])
    placed = distinct.select("bits", F.bit_count("bits").alias("ones")).withColumn(
        "tile", F.pmod(F.xxhash64("bits"), F.greatest(F.element_at(table, F.col("ones") + 1), F.lit(1))).cast("int"))
    near = F.sequence(F.greatest(F.col("ones") - distance, F.lit(0)), F.least(F.col("ones") + distance, F.lit(64)))
    others = F.flatten(F.transform(near, lambda ones: F.when(F.element_at(table, ones + 1) > 0, F.transform(
        F.sequence(F.lit(0), F.element_at(table, ones + 1) - 1),
        lambda tile: F.struct(ones.alias("ones"), tile.cast("int").alias("tile")))).otherwise(
        F.expr("cast(array() as array<struct<ones:int,tile:int>>)"))))
    own = F.struct("ones", "tile")
    dealt = (placed.withColumn("own", own).withColumn("other", F.explode(others))
             .select("bits", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
                     (F.col("own") <= F.col("other")).alias("in_first")))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bits = rows["bits"].to_numpy(np.int64).view(np.uint64)
        side = rows["in_first"].to_numpy(bool)
        left = bits[side]
        right = left if side.all() else bits[~side]
        a, b = tile_links(left, right, distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    pairs = sum(a * sum(tiles[i:i + distance + 1]) for i, a in enumerate(tiles))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), pairs // 4)
    # A fixed number of partitions: the work lies in comparing, not in the few bytes shuffled.
    return dealt.repartition(parts, "first", "second").groupBy("first", "second").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by few differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id that links lead to. Texts are lower-cased in A-Z;
    shorter texts than a shingle are one shingle; null and blank texts have fingerprint
    zero and link like others. A component of null doc_ids only has a null id.
    """
    prints = pin(fingerprints(docs, shingle_words))
    distinct = pin(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(near_fingerprints(distinct, distance))
    of_bits = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits"))
    smallest = of_bits.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = of_bits.join(smallest, "component").select("bits", "component_id")
    return prints.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_duplicates(documents(spark, tables_dir))
