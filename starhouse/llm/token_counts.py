"""Token counts from the lengths of words, without encoding every text."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starhouse.llm.text import documents, map_batches

#: Words in the broadcast table, and words that one task may propose for it.
FREQUENT_WORDS = 50_000
#: Words whose lengths a worker keeps beside the broadcast ones; beyond it the cache starts anew.
#: Longer words, which in some scripts are whole sentences, are not kept.
CACHED_WORDS, CACHED_CHARACTERS = 800_000, 32

_TWO_BLANKS = re.compile(r"\s\s")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def word_units(text: str) -> list[str]:
    """A text cut at single spaces between words; every part but the first has lost its space.

    Byte-level BPE splits there in any case and a word takes the space before it along,
    so the parts' tokens are those of the text. Other white space stays inside a part,
    since how it splits depends on what surrounds it.
    """
    if text[0].isspace() or text[-1].isspace() or _TWO_BLANKS.search(text):
        return _BETWEEN_WORDS.split(text)
    return text.split(" ")


class _Lengths(dict):
    """Tokens of each word behind a space: the broadcast words, then those met here."""

    def __init__(self, tokenizer: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.tokenizer = Tokenizer.from_str(tokenizer)

    def __missing__(self, word: str) -> int:
        length = self.of(" " + word)
        if len(word) <= CACHED_CHARACTERS:
            self[word] = length
        return length

    def of(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def trim(self) -> None:
        if len(self) > CACHED_WORDS:
            self.clear()
            self.update(self.frequent)


def _plain_tokenizer(path: str) -> str:
    """The tokenizer file without padding and truncation."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer.to_str()


def frequent_words(docs: DataFrame, sample_rows: int) -> list[str]:
    """The commonest words of a bounded, evenly spread sample; they only warm the caches."""
    rows = docs.count()
    step = max(1, rows // sample_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(word_units(text)[1:])
        top = counts.most_common(FREQUENT_WORDS)
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())],
                                         names=["word", "n"])

    sample = docs.where((F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0) & (F.length("text") > 0)).select("text")
    top = (map_batches(sample, run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
           .where(F.col("n") > 1).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS))
    return [r.word for r in top.collect()]


_loaded: dict[bytes, _Lengths] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512, sample_rows: int = 4000) -> DataFrame:
    """Number of tokens of each whole text, as the tokenizer counts them without added tokens.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit``. Null texts count as empty. For byte-level BPE tokenizers that split at
    white space and add no space in front.

    Lengths are looked up in two tiers where the texts lie: a broadcast table of frequent
    words (at most ``FREQUENT_WORDS``, found in about ``sample_rows`` texts), then the
    worker's own cache, which encodes what it lacks. Neither changes a count, and no word
    is shuffled but the candidates for the broadcast table.
    """
    tokenizer = _plain_tokenizer(tokenizer_path)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encode = Tokenizer.from_str(tokenizer).encode_batch_fast
    common = frequent_words(texts, sample_rows)
    lengths = {w: len(e.ids) for w, e in zip(common, encode([" " + w for w in common], add_special_tokens=False))}
    special = [t.content for t in Tokenizer.from_str(tokenizer).get_added_tokens_decoder().values()]
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, lengths, special))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settings, frequent, added = shared.value
        key = hashlib.sha256(settings.encode()).digest()
        if key not in _loaded:
            _loaded[key] = _Lengths(settings, frequent)
        known = _loaded[key]

        def count(text: str | None) -> int:
            if not text:
                return 0
            if any(a in text for a in added):  # such strings are one token and split the text anywhere
                return known.of(text)
            first, *rest = word_units(text)
            return known.of(first) + sum(map(known.__getitem__, rest))

        for batch in batches:
            counts = []
            for text in batch.column(1).to_pylist():
                counts.append(count(text))
                known.trim()
            sizes = [len(t.encode()) if t else 0 for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array([n > limit for n in counts])],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return map_batches(texts, run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def count_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document with the 50k byte-level BPE tokenizer."""
    return count_tokens(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
