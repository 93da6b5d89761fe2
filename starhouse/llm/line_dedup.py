"""Removal of repeated passages of two lines or more."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.text import documents, let
from starhouse.session import pin


def _pairs(lines: Column) -> Column:
    """Every line with a word up to the next such line: first and last position, and digest."""
    at = F.filter(F.transform(lines, lambda x, i: F.when(x.rlike(r"[^\x20\x09-\x0D]"), i)), lambda i: i.isNotNull())
    ends = let(at, lambda a: F.zip_with(a, F.slice(a, 2, F.size(a)), lambda i, j: F.struct(i.alias("at"), j.alias("end"))))
    return F.transform(F.filter(ends, lambda e: e["end"].isNotNull()), lambda e: F.struct(
        e["at"].alias("at"), e["end"].alias("end"),
        F.unhex(F.sha2(F.array_join(F.slice(lines, e["at"] + 1, e["end"] - e["at"] + 1), "\n"), 256)).alias("digest")))


def line_pairs(docs: DataFrame) -> DataFrame:
    """One row per two lines with words that follow each other, blank lines between included.

    Whatever its length and surroundings, a passage stands elsewhere only if its pairs do.
    A SHA-256 digest stands for the text of a pair, so that no text is moved to compare it.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    pairs = docs.where(text.contains("\n")).select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"),
                                                   F.explode(let(F.split(text, "\n"), _pairs)).alias("p"))
    return pairs.select("doc_id", "text_key", "p.*")


def repeated_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs found in more than one place: ``digest`` and the ``first`` place, in order of
    doc_id, rows without one last."""
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "at", "end")
    return pairs.groupBy("digest").agg(F.count("*").alias("places"), F.min(place).alias("first")).where("places > 1").select("digest", "first")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove passages of two lines or more that stand earlier in the corpus.

    Returns one row per input row: ``doc_id``, ``n_lines``, ``n_removed`` (lines) and
    ``text`` without the removed lines (null stays null). A line goes if it and the next or
    the last line stand together in an earlier place: in a document with a smaller doc_id, or
    further up in the same one without sharing a line. Blank lines do not count as lines here;
    they go with the lines on both sides. Single lines stay. Rows that repeat both doc_id
    and text are judged as one document.
    """
    pairs = line_pairs(docs)
    first = F.col("first")
    same = F.col("doc_id").eqNullSafe(first["doc_id"]) & (F.col("text_key") == first["text_key"])
    places = pairs.join(pin(repeated_pairs(pairs)), "digest").where(~same | (F.col("at") > first["end"]))
    removed = places.groupBy(F.col("doc_id").alias("r_id"), F.col("text_key").alias("r_key")).agg(
        F.array_distinct(F.flatten(F.collect_list(F.sequence("at", "end")))).alias("gone"))
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    joined = whole.withColumn("key", key).join(removed, F.col("doc_id").eqNullSafe(F.col("r_id")) & (F.col("key") == F.col("r_key")), "left")
    lines = F.split("text", "\n")
    # Marking by position keeps this linear: set the removed positions apart, then take the rest in order.
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone")), lambda i: i)
    kept = F.when(F.col("gone").isNull(), F.col("text")).otherwise(
        let(lines, lambda x: F.array_join(F.transform(left, lambda i: x[i]), "\n")))
    return joined.select("doc_id", F.when(F.coalesce("text", F.lit("")) == "", F.lit(0)).otherwise(F.size(lines)).cast("long").alias("n_lines"),
                         F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"), kept.alias("text"))


def remove_repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document: line counts and a digest of the kept text."""
    kept = remove_repeated_lines(documents(spark, tables_dir))
    return kept.select("doc_id", "n_lines", "n_removed", F.length("text").cast("long").alias("n_chars_kept"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
