"""How filters of a corpus interact: what each removes, in every order they can run in."""

from __future__ import annotations

import hashlib
import math
import string
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.text import documents, map_batches
from starhouse.session import pin, read_table

#: Row ids in one range of the posting lists, as a power of two.
RANGE_BITS = 15
_CAPITALS = string.ascii_uppercase.encode()
_SYMBOLS = b"#$%&*|"
_CONTINUATION = bytes(range(0x80, 0xC0))


def is_in(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ids`` are among the sorted ``others``.

    The shorter list gallops through the longer one: each search starts where the last one ended.
    """
    if not len(ids) or not len(others):
        return np.zeros(len(ids), bool)
    if len(others) < len(ids):
        found = np.zeros(len(ids), bool)
        at = np.searchsorted(ids, others)
        at, wanted = at[at < len(ids)], others[at < len(ids)]
        found[at[ids[at] == wanted]] = True
        return found
    at = np.minimum(np.searchsorted(others, ids), len(others) - 1)
    return others[at] == ids


def merged(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The sorted union of two sorted lists: runs of the longer one are kept, the shorter one's ids put between them."""
    longer, shorter = (ids, others) if len(ids) >= len(others) else (others, ids)
    new = shorter[~is_in(shorter, longer)]
    return np.insert(longer, np.searchsorted(longer, new), new)


def removals(total: int, fails: Sequence[np.ndarray], marked: Sequence[np.ndarray]) -> Iterator[tuple]:
    """For each filter and each set of filters that ran before it (as bits): ``(filter, before, kept,
    removed, redundant, *marked documents removed)``, from the sorted ids that each filter fails."""
    unions = [np.empty(0, np.int64)]
    for before in range(1, 1 << len(fails)):
        last = before.bit_length() - 1
        unions.append(merged(unions[before - (1 << last)], fails[last]))
    for number, failing in enumerate(fails):
        for before, gone in enumerate(unions):
            if not before >> number & 1:
                lost = failing[~is_in(failing, gone)]
                yield (number, before, total - len(gone) - len(lost), len(lost), len(failing) - len(lost),
                       *(int(is_in(lost, ids).sum()) for ids in marked))


def posting_lists(rows: DataFrame, filters: Sequence[str], marks: Sequence[str]) -> DataFrame:
    """Per part and range of row ids: the number of rows, and the sorted ids that fail each filter or carry each mark."""
    numbered = pin(rows).withColumn("row", F.monotonically_increasing_id())
    lists = [F.sort_array(F.collect_list(F.when(F.col(c), F.col("row")))).alias(c) for c in (*filters, *marks)]
    return numbered.groupBy("part", F.shiftright("row", RANGE_BITS).alias("range")).agg(F.count("*").alias("total"), *lists)


def audit_filters(rows: DataFrame, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """What every filter removes at every step of every order of the filters.

    ``rows`` has one row per document: its ``part`` and a boolean column per filter (true: it fails)
    and per mark. Returns, for each part, order and step: ``filter_order`` (the names joined),
    ``step``, ``kept`` after it, ``removed`` by it, ``redundant`` (failing, but removed before),
    ``unique_fails`` (failing this filter alone), ``<mark>_lost`` (marked documents removed by it) and
    ``shapley`` (removed by its filter, summed over all orders). The result has n x n! rows a part.

    Null flags count as false. Each range of row ids is merged by itself, so a part of any size is
    spread over tasks; only sums leave a range.
    """
    n, schema = len(filters), [("number", "int"), ("before", "int"), ("kept", "long"), ("removed", "long"), ("redundant", "long"),
                              *((f"{m}_lost", "long") for m in marks)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, total, *lists = (batch.column(i)[row] for i in range(batch.num_columns))
                ids = [x.values.to_numpy(zero_copy_only=False).astype(np.int64) for x in lists]
                found = list(removals(total.as_py(), ids[:n], ids[n:]))
                counts = [pa.array(c, pa.int32() if i < 2 else pa.int64()) for i, c in enumerate(zip(*found))]
                yield pa.RecordBatch.from_arrays([pa.array([part.as_py()] * len(found), pa.string()), *counts],
                                                 names=["part", *(name for name, _ in schema)])

    postings = posting_lists(rows, filters, marks).select("part", "total", *filters, *marks)
    sums = map_batches(postings, run, ", ".join(["part string", *(f"{a} {b}" for a, b in schema)])).groupBy(
        "part", "number", "before").agg(*[F.sum(name).alias(name) for name, _ in schema[2:]])
    sums = pin(sums)
    # In so many orders exactly the filters in ``before`` come first.
    orders = F.element_at(F.array(*[F.lit(math.factorial(k) * math.factorial(n - 1 - k)) for k in range(n)]), F.bit_count("before") + 1)
    per_filter = sums.groupBy("part", "number").agg(
        F.sum(orders * F.col("removed")).cast("long").alias("shapley"),
        F.max(F.when(F.bit_count("before") == n - 1, F.col("removed"))).alias("unique_fails"))
    steps = rows.sparkSession.createDataFrame(
        [("".join(filters[i] for i in order), step + 1, order[step], sum(1 << i for i in order[:step]))
         for order in permutations(range(n)) for step in range(n)], "filter_order string, step int, number int, before int")
    return sums.join(steps, ["number", "before"]).join(per_filter, ["part", "number"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *[f"{m}_lost" for m in marks], "shapley")


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(2).to_pylist():
            text = text or b""
            words = text.split()  # bytes split at the six ASCII blanks only
            capitals = len(text) - len(text.translate(None, _CAPITALS))
            characters = len(text.translate(None, _CONTINUATION))
            rows.append((len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * characters,
                         len(text.translate(None, _SYMBOLS)) < len(text), hashlib.sha256(text).digest()))
        flags = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.bool_()] * 4 + [pa.binary()])]
        if rows:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *flags],
                                             names=["doc_id", "part", "A", "B", "C", "D", "digest"])


def common_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language, '' if unknown) and which of five common filters a text fails.

    A: under 100 words. B: under 80% of its words are different. C: over 10% capitals A-Z.
    D: holds one of ``#$%&*|``. E: the same text has a smaller doc_id. Null texts are empty. A row
    without a doc_id counts as later than all others; of rows that repeat one, none is later.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                        F.col("text").cast("string").cast("binary").alias("text"))
    found = pin(map_batches(texts, _measured, "doc_id long, part string, A boolean, B boolean, C boolean, D boolean, digest binary"))
    repeated = found.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = F.coalesce(F.col("doc_id") > F.col("first_id"), F.col("doc_id").isNull() & F.col("first_id").isNotNull())
    return found.join(repeated, "digest", "left").select("doc_id", "part", "A", "B", "C", "D", later.alias("E"))


def audit_filters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five common filters in all orders, per language, with the good and the toxic documents lost."""
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flags = common_filters(documents(spark, tables_dir)).join(labels, "doc_id", "left")
    return audit_filters(flags, "ABCDE", ["good", "toxic"])
