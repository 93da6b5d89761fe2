"""Fill-in-the-middle training texts: a text's middle part moves to its end, behind markers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.text import documents, map_batches

#: Marks of the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                     ("middle_chars", pa.int64()), ("output", pa.binary())])
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


class CharacterIndex:
    """Where a UTF-8 text has characters of several bytes, to turn byte positions into code points and back.

    Only these characters are recorded: the byte where each starts and the bytes in excess of
    one up to it. Everything between them is plain arithmetic, so English text costs next to nothing.
    """

    def __init__(self, data: np.ndarray):
        self.starts = np.flatnonzero(data >= 0xC0)
        lead = data[self.starts]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate(([0], np.cumsum(excess)))

    def characters(self, at: int) -> int:
        """Code points before byte ``at``, which must start a character or end the text."""
        return at - int(self.excess[np.searchsorted(self.starts, at)])

    def bytes(self, at: int) -> int:
        """Bytes before code point ``at``."""
        return at + int(self.excess[np.searchsorted(self.starts - self.excess[:-1], at)])


def word_ends(data: np.ndarray) -> np.ndarray:
    """Byte positions where words end; blanks belong to the word after them, blanks at the end are one more."""
    blank = _BLANK[data]
    ends = np.flatnonzero(~blank & np.append(blank[1:], True)) + 1
    return np.append(ends, len(data)) if len(data) and blank[-1] else ends


def rearrange(doc_id: int | None, text: bytes, unit: str, moved_percent: int, suffix_first_percent: int, seed: int) -> tuple:
    """One row of ``fill_in_middle`` without its id."""
    data = np.frombuffer(text, np.uint8)
    index = CharacterIndex(data)
    ends = word_ends(data) if unit == "words" else None
    n = len(ends) if unit == "words" else index.characters(len(data))
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    first, second, form, order = (int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12))
    if not text or form % 100 >= moved_percent or any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    cuts = sorted((first % (n + 1), second % (n + 1)))
    a, b = (index.bytes(c) if unit == "characters" else int(ends[c - 1]) if c else 0 for c in cuts)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    start, middle_start = index.characters(a), index.characters(b)
    marks = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    if order % 100 < suffix_first_percent:
        return n, "spm", start, middle_start - start, b"".join((marks[1], suffix, marks[0], prefix, marks[2], middle))
    return n, "psm", start, middle_start - start, b"".join((marks[0], prefix, marks[1], suffix, marks[2], middle))


def fill_in_middle(docs: DataFrame, unit: str = "words", moved_percent: int = 50, suffix_first_percent: int = 80,
                   seed: int = 42) -> DataFrame:
    """Cut each text at two random places and move its middle behind its prefix and suffix.

    Returns one row per input row: ``doc_id``, ``n`` (its words or characters, between which cuts
    fall), ``form`` (``psm``: prefix, suffix, middle; ``spm``: suffix, prefix, middle; ``plain``: left
    as it is), the code points in prefix and middle (null if plain) and the new text ``output``.

    Cuts and form depend on ``seed`` and doc_id alone, so reruns agree, rows that repeat a doc_id
    get the same draws, and all rows without one share theirs. Null texts count as empty. Empty
    texts stay plain, as do those that hold one of the markers, since they could not be restored.
    """
    if unit not in ("words", "characters"):
        raise ValueError(f"unknown unit {unit!r}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, *rearrange(doc_id, text or b"", unit, moved_percent, suffix_first_percent, seed))
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            columns = list(zip(*rows)) or [()] * len(_SCHEMA)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _SCHEMA.types)], schema=_SCHEMA)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    moved = map_batches(texts, run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary")
    return moved.withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form."""

    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        body = F.substr(output, F.lit(len(first) + 1))
        one = F.substring_index(body, second, 1)
        rest = F.substr(body, F.length(one) + F.lit(len(second) + 1))
        two = F.substring_index(rest, MIDDLE, 1)
        return one, two, F.substr(rest, F.length(two) + F.lit(len(MIDDLE) + 1))

    prefix, suffix, middle = parts(PREFIX, SUFFIX)
    late_suffix, late_prefix, late_middle = parts(SUFFIX, PREFIX)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(late_prefix, late_middle, late_suffix)).otherwise(output))


def fill_in_middle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents rearranged, with digests of the new text and of the one restored from it."""
    moved = fill_in_middle(documents(spark, tables_dir))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
