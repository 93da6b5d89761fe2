"""Language identification with spans for mixed-language texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.text import annotate, documents, map_batches

#: Letter sequences are counted in this many buckets per language.
BUCKETS = 1 << 15
#: Characters of text that are scored together.
CHUNK_CHARS = 3_000_000
UNDETERMINED = "und"

#: First and last code point of the main scripts' letters.
SCRIPT_RANGES = [
    ("latin", 0x0041, 0x024F), ("greek", 0x0370, 0x03FF), ("cyrillic", 0x0400, 0x052F), ("armenian", 0x0530, 0x058F),
    ("hebrew", 0x0590, 0x05FF), ("arabic", 0x0600, 0x077F), ("devanagari", 0x0900, 0x097F), ("bengali", 0x0980, 0x09FF),
    ("gurmukhi", 0x0A00, 0x0A7F), ("gujarati", 0x0A80, 0x0AFF), ("tamil", 0x0B80, 0x0BFF), ("telugu", 0x0C00, 0x0C7F),
    ("kannada", 0x0C80, 0x0CFF), ("malayalam", 0x0D00, 0x0D7F), ("thai", 0x0E00, 0x0E7F), ("georgian", 0x10A0, 0x10FF),
    ("latin", 0x1E00, 0x1EFF), ("greek", 0x1F00, 0x1FFF), ("kana", 0x3040, 0x30FF), ("han", 0x3400, 0x9FFF),
    ("hangul", 0xAC00, 0xD7AF),
]
SCRIPTS = ["other", *dict.fromkeys(name for name, _, _ in SCRIPT_RANGES)]


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its lower case, or 0 if it is no letter, and its script."""
    lower, script = np.zeros(0x110000, np.uint32), np.zeros(0x110000, np.uint8)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            small = c.lower()
            lower[i] = ord(small) if len(small) == 1 else i
    for name, first, last in SCRIPT_RANGES:
        script[first:last + 1] = SCRIPTS.index(name)
    return lower, script


class _Chunk:
    """Words and letter buckets of several texts at once."""

    def __init__(self, texts: list[str]):
        lower, script = _letters()
        points = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        small = np.zeros(len(points) + 2, np.uint32)
        small[1:-1] = lower[points]
        self.at = np.flatnonzero(small[1:-1])
        before, own, after = small[self.at], small[self.at + 1], small[self.at + 2]
        mixed = before * np.uint32(0x9E3779B1) ^ own * np.uint32(0x85EBCA77) ^ after * np.uint32(0xC2B2AE3D)
        self.bucket = (mixed >> np.uint32(17)).astype(np.int64)
        self.first = np.flatnonzero(before == 0)  # of each word, among the letters
        self.length = np.diff(np.append(self.first, len(self.at)))
        self.start = self.at[self.first]
        self.script = script[points[self.start]] if len(self.start) else np.zeros(0, np.uint8)
        self.text_start = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
        self.word_range = np.searchsorted(self.start, self.text_start)


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    held, size, first = [], 0, 0
    for n, text in enumerate(texts):
        held.append(text or "")
        size += len(held[-1])
        if size >= CHUNK_CHARS:
            yield first, held
            held, size, first = [], 0, n + 1
    if held:
        yield first, held


def _counts(rows: DataFrame) -> DataFrame:
    """How often each language has each letter bucket; scripts follow the buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang in set(langs):
                total = totals.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                for _, own in _chunks([t for t, x in zip(texts, langs) if x == lang]):
                    chunk = _Chunk(own)
                    total[:BUCKETS] += np.bincount(chunk.bucket, minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(chunk.script, minlength=len(SCRIPTS))
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
                                             names=["lang", "bucket", "n"])

    return map_batches(rows, run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log-likelihoods of letter buckets per language, and the scripts each language is written in."""

    def __init__(self, counts: list[tuple[str, int, int]], least_share: float = 0.01):
        self.langs = sorted({lang for lang, _, _ in counts})
        table = np.zeros((BUCKETS + len(SCRIPTS), len(self.langs)))
        for lang, bucket, n in counts:
            table[bucket, self.langs.index(lang)] = n
        grams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
        self.scores = np.log(grams / grams.sum(axis=0)).astype(np.float32)
        self.allowed = scripts >= least_share * scripts.sum(axis=0)
        self.allowed[~self.allowed.any(axis=1)] = True  # a script that no language uses narrows nothing


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows with a language and a text. What reaches the driver is bounded
    by the number of languages times ``BUCKETS``."""
    rows = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    return LanguageModel([tuple(r) for r in _counts(rows).collect()])


def _best_paths(scores: np.ndarray, ranges: np.ndarray, penalty: float) -> np.ndarray:
    """The most likely language of every word, for all texts side by side.

    Texts are ordered by length, so step t works on the ones that have a word t.
    """
    sizes = np.diff(ranges)
    order = np.argsort(-sizes, kind="stable")
    sizes, starts = sizes[order], ranges[:-1][order]
    used = int(np.count_nonzero(sizes))
    sizes, starts = sizes[:used], starts[:used]
    labels, source = np.zeros(len(scores), np.int32), np.zeros(len(scores), np.int32)
    switched = np.zeros(scores.shape, bool)
    if not used:
        return labels
    active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
    value = scores[starts].copy()
    for t in range(1, sizes[0]):
        n = active[t]
        at, own = starts[:n] + t, value[:n]
        moved = own.max(axis=1, keepdims=True) - penalty
        source[at] = own.argmax(axis=1)
        switched[at] = own < moved
        np.maximum(own, moved, out=own)
        own += scores[at]
    current = value.argmax(axis=1).astype(np.int32)
    for t in range(sizes[0] - 1, -1, -1):
        n = active[t]
        at, own = starts[:n] + t, current[:n]
        labels[at] = own
        current[:n] = np.where(switched[at, own], source[at], own)
    return labels


#: Columns that identification adds.
FOUND = "lang_pred string, score double, spans array<struct<lang:string,start:long,end:long>>"
_SPAN = pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def _label(texts: list[str], model: LanguageModel, penalty: float) -> list[pa.Array]:
    """Main language, its share and the spans of each text."""
    chunk, n, k = _Chunk(texts), len(texts), len(model.langs)
    names = np.array([*model.langs, UNDETERMINED], object)
    if k and len(chunk.first):
        scores = np.add.reduceat(model.scores[chunk.bucket], chunk.first, axis=0)
        scores[~model.allowed[chunk.script]] = -1e6
        labels = _best_paths(scores, chunk.word_range, penalty)
    else:
        labels = np.full(len(chunk.first), k, np.int32)
    text_of = np.repeat(np.arange(n), np.diff(chunk.word_range))
    letters = np.bincount(text_of * (k + 1) + labels, weights=chunk.length, minlength=n * (k + 1)).reshape(n, k + 1)
    total = letters.sum(axis=1)
    best = np.where(total > 0, letters.argmax(axis=1), k)
    score = np.where((total > 0) & (best < k), letters.max(axis=1) / np.maximum(total, 1), 0.0)
    # A span starts with a text's first word and wherever the label changes.
    opens = np.ones(len(labels), bool)
    opens[1:] = (labels[1:] != labels[:-1]) | (text_of[1:] != text_of[:-1])
    begin = np.flatnonzero(opens)
    last = np.append(begin[1:], len(labels))[:len(begin)] - 1
    base = chunk.text_start[text_of[begin]]
    spans = pa.StructArray.from_arrays(
        [pa.array(names[labels[begin]], pa.string()), pa.array(chunk.start[begin] - base),
         pa.array(chunk.start[last] + chunk.length[last] - base)], fields=list(_SPAN))
    offsets = np.searchsorted(text_of[begin], np.arange(n + 1)).astype(np.int32)
    return [pa.array(names[best], pa.string()), pa.array(score), pa.ListArray.from_arrays(pa.array(offsets), spans)]


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """Label the stretches of each text by language, and the text by its main one.

    Returns all columns of ``docs`` and ``lang_pred`` (the language with most letters, or
    ``und`` for null texts and texts without a letter), ``score`` (its share of the letters)
    and ``spans`` (language, start and end in code points).

    A word's script leaves the languages written in it; letter sequences score these;
    and the path through a text's words pays ``penalty`` for every change of language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        known = shared.value
        return lambda texts: ((first, _label(part, known, penalty)) for first, part in _chunks(texts))

    return annotate(docs, start, FOUND)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by id, that models must not learn from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learned from the four fifths that are not held out."""
    docs = documents(spark, tables_dir)
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")
