"""Word expressions and table access shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import starhouse
from starhouse.session import read_table

#: Words are runs of anything but the space, tab, line feed, vertical tab, form feed and return.
BLANKS = r"[\x20\x09-\x0D]+"
_BLANK_CHARS = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def map_batches(df: DataFrame, function, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` whose workers can import this package from where the caller did,
    also when that folder is only on the caller's ``sys.path``."""
    root = str(Path(starhouse.__file__).resolve().parent.parent)
    df.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", root)
    return df.mapInArrow(function, schema)


def annotate(docs: DataFrame, start, fields: str) -> DataFrame:
    """All columns of ``docs`` and those computed from each whole text.

    ``start()`` runs once per task and returns a function from a list of texts to
    ``(first, arrays)`` pairs: results for the rows from ``first`` on. ``fields`` are the
    new columns in DDL; their names must not be among those of ``docs``.
    """
    at = docs.columns.index("text")
    columns = [F.col(f"`{c}`").cast("string").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    texts = docs.select(*columns)
    schema = StructType([*texts.schema.fields, *StructType.fromDDL(fields).fields])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for first, arrays in compute(batch.column(at).to_pylist()):
                rows = batch.slice(first, len(arrays[0]))
                yield pa.RecordBatch.from_arrays([*rows.columns, *arrays], names=names)

    return map_batches(texts, run, schema)


def words(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words, without building them: separators between trimmed words, plus one."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(_BLANK_CHARS))
    return F.when(inner == "", F.lit(0)).otherwise(F.size(F.split(inner, BLANKS))).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]
