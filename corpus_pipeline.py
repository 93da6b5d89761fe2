"""From raw documents to a training mix of token ids, in stages.

Each stage reads what the one before it kept, takes ``(spark, docs, sf_dir)`` and
returns a DataFrame. All but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.llm import exact_dedup, language, mixing, sentencepieces, simhash
from starhouse.llm.text import documents
from starhouse.session import pin


def _key(name: str):
    return F.col(f"`{name}`")


def _with_rows(docs: DataFrame) -> DataFrame:
    """The documents with a stored number per row, by which decisions on rows find back to them
    whatever their doc_id."""
    return pin(docs.withColumn("__row", F.monotonically_increasing_id()), compression="zstd")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter. Texts in several languages stay.

    The model learns from the labelled documents of this input. A missing ``lang`` is filled
    with the one found. Without any labelled text no language can be told, and all rows with a
    letter are kept.
    """
    model = language.train_language_model(docs)
    if not model.langs:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    columns = docs.columns
    # The operator's columns get names of their own, whatever else the documents carry.
    plain = docs.toDF(*[c if c == "text" else f"c{i}" for i, c in enumerate(columns)])
    kept = language.identify_languages(plain, model).where(F.col("lang_pred") != language.UNDETERMINED)
    own = {c: _key("text" if c == "text" else f"c{i}") for i, c in enumerate(columns)}
    own["lang"] = F.coalesce(own["lang"], F.col("lang_pred"))
    return kept.select(*[own[c].alias(c) for c in columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, compared in lower case.

    Of rows that repeat both doc_id and text one stays as well. The texts are shuffled once for
    this, since the join and the choice among such rows share a key.
    """
    def key(digest, doc_id):
        return F.concat_ws(":", digest, doc_id.cast("long"))

    kept = exact_dedup.exact_duplicates(docs).where("kept").select(key(F.col("text_sha256"), F.col("doc_id")).alias("__key"))
    # The same lower-casing of A-Z alone as the operator's.
    lower = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    first = Window.partitionBy("__key").orderBy("__key")
    return (docs.withColumn("__key", key(F.sha2(lower, 256), F.col("doc_id"))).join(kept, "__key")
            .withColumn("__nth", F.row_number().over(first)).where("__nth = 1").select(*map(_key, docs.columns)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, in stored order."""
    rows = _with_rows(docs)
    groups = simhash.near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"), shingle_words=4, distance=4)
    later = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("__row"))
    return rows.join(later, "__row", "left_anti").select(*map(_key, docs.columns))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their target weights.

    A document taken twice is there twice.
    """
    rows = _with_rows(docs)
    copies = mixing.mix_sources(rows.select(F.col("__row").alias("doc_id"), "source", "text")).where("copies > 0")
    return (rows.join(copies.select(F.col("doc_id").alias("__row"), F.col("copies").alias("__copies")), "__row")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*map(_key, docs.columns)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentencepieces.encode_pieces(docs.select("doc_id", "lang", "source", "text"), model)
    same = F.col("decoded") == F.coalesce(F.replace("text", F.lit(sentencepieces.SPACE), F.lit(" ")), F.lit(""))
    return encoded.select("doc_id", "lang", "source", "n_tokens", "ids", same.alias("round_trip"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact de-duplication", drop_exact_copies),
    ("near de-duplication", drop_near_copies),
    ("source mixing", mix_by_source),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored and read again."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = pin(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
