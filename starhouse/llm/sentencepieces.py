"""Encoding to and decoding from the pieces of a merge-type (BPE) SentencePiece model."""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.text import annotate, documents

SPACE = "▁"
#: Words whose pieces a worker keeps; beyond it the cache starts anew. Longer words, which in some
#: scripts are whole sentences, are not kept, so the cache is bounded in bytes too.
CACHED_WORDS, CACHED_CHARACTERS = 150_000, 32
#: Pairs of pieces that a worker remembers as compatible or not.
CACHED_PAIRS = 2_000_000
#: Marks a piece that starts with no other piece.
_NO_SHORTER = -2
#: Results that go back to Spark together.
TEXTS_AT_ONCE = 500
_UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceCodec:
    """Exact encoder and decoder for BPE models with byte fallback and plain normalisation
    (a dummy space in front, white space kept)."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocabulary.vocab_size()
        self.pieces = [vocabulary.id_to_piece(i) for i in range(size)]
        self.controls = {i for i in range(size) if vocabulary.is_control(i)}
        self.unknown = vocabulary.unk_id()
        self.byte_of = {i: int(self.pieces[i][1:-1], 16) for i in range(size) if vocabulary.is_byte(i)}
        self.id_of_byte = {b: i for i, b in self.byte_of.items()}
        self.ids = {p: i for i, p in enumerate(self.pieces)
                    if i not in self.byte_of and i not in self.controls and i != self.unknown}
        self.scores = {p: vocabulary.get_score(i) for p, i in self.ids.items()}
        self.matcher = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.matcher.add_word(piece, i)
        self.matcher.make_automaton()
        self.lengths = [len(p) for p in self.pieces]
        self.longest = max(map(len, self.ids))
        #: For each piece the longest piece that it starts with.
        self.shorter = [next((self.ids[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), _NO_SHORTER)
                        for p in self.pieces]
        self.texts = [p.replace(SPACE, " ") for p in self.pieces]
        self.special = {self.unknown, *self.controls, *self.byte_of}
        self.compatible: dict[tuple[int, int], bool] = {}

    def merge(self, unit: str) -> list[str]:
        """Pieces by the merges themselves: the best-scored neighbours first, the leftmost of equals."""
        parts: list[str | None] = list(unit)
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        heap: list[tuple[float, int, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                joined = parts[left] + parts[after[left]]
                if joined in self.scores:
                    heapq.heappush(heap, (-self.scores[joined], left, after[left], joined))

        for at in range(len(parts) - 1):
            offer(at)
        while heap:
            _, left, right, joined = heapq.heappop(heap)
            if parts[left] is None or parts[right] is None or parts[left] + parts[right] != joined:
                continue  # one side has been merged since
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [p for p in parts if p is not None]

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the text of two pieces gives these two again; -1 on the left is no piece."""
        if len(self.compatible) >= CACHED_PAIRS:
            self.compatible.clear()
        parts = [self.pieces[i] for i in (left, right) if i >= 0]
        known = self.compatible[left, right] = self.merge("".join(parts)) == parts
        return known

    def encode_unit(self, unit: str) -> list[int]:
        """Ids of a stretch that no merge crosses, by backtracking.

        At each position the longest piece that is compatible with the piece before
        it is tried first. A prefix has only one valid encoding, so a position from
        which the rest can't be reached is marked as failed and never tried again.
        """
        if unit.startswith(SPACE * 2):  # runs of blanks merge at equal scores, which pairs can't tell apart
            return [i for part in self.merge(unit) for i in self._ids(part)]
        size, failed = len(unit), bytearray(len(unit) // 8 + 1)
        starts: list[int] = []
        found: list[int] = []  # ids; -1 for a character in no piece
        compatible, lengths, at, piece = self.compatible, self.lengths, 0, None
        while at < size:
            if piece is None:
                piece = self._longest(unit, at)
            last = found[-1] if found else -1
            while piece >= 0:
                end = at + lengths[piece]
                if not failed[end >> 3] >> (end & 7) & 1:
                    fits = compatible.get((last, piece))
                    if fits or fits is None and self._fits(last, piece):
                        break
                piece = self.shorter[piece]
            else:
                if piece == _NO_SHORTER:
                    failed[at >> 3] |= 1 << (at & 7)
                    at, piece = starts.pop(), self.shorter[found.pop()]
                    continue
                end = at + 1
            starts.append(at)
            found.append(piece)
            at, piece = end, None
        if -1 in found:
            return [x for at, i in zip(starts, found) for x in ((i,) if i >= 0 else self._ids(unit[at]))]
        return found

    def _longest(self, unit: str, at: int) -> int:
        """The longest piece that starts at a position, or -1.

        The matcher reads all that it is given, so it gets no more than the longest piece needs.
        """
        for end, i in self.matcher.iter_long(unit[at:at + self.longest]):
            return i if end + 1 == self.lengths[i] else -1
        return -1

    def _ids(self, part: str) -> list[int]:
        """The id of a piece, or those of the bytes of a character that is in no piece."""
        if part in self.ids:
            return [self.ids[part]]
        return [self.id_of_byte[b] for b in part.encode()]

    def encode(self, text: str) -> list[int]:
        return [i for unit in units(text) for i in self.encode_unit(unit)]

    def decode(self, ids: list[int]) -> str:
        """The text of any ids: control pieces are silent, one leading space is dropped, and
        bytes that form no character become replacement characters."""
        if self.special.isdisjoint(ids):
            text = "".join(map(self.texts.__getitem__, ids))
            return text[1:] if text.startswith(" ") else text
        out: list[str] = []
        held = bytearray()
        leading = True

        def flush() -> None:
            at = 0
            while at < len(held):
                for size in (1, 2, 3, 4):
                    try:
                        out.append(held[at:at + size].decode())
                        break
                    except UnicodeDecodeError:
                        continue
                else:
                    size = 1
                    out.append("�")
                at += size
            held.clear()

        for i in ids:
            if i in self.byte_of:
                held.append(self.byte_of[i])
                leading = False
                continue
            flush()
            if i in self.controls:
                continue
            piece = " ⁇ " if i == self.unknown else self.pieces[i]
            if leading and piece.startswith(SPACE):
                piece = piece[1:]
            leading = False
            out.append(piece.replace(SPACE, " "))
        flush()
        return "".join(out)


def units(text: str) -> list[str]:
    """The stretches of a text that no merge crosses: blanks with the word they lead."""
    return _UNITS.findall(SPACE + text.replace(" ", SPACE)) if text else []


class _Words(dict):
    """Words after one space, with their ids as text and what these ids decode to."""

    def __init__(self, codec: PieceCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, word: str) -> tuple[str, str]:
        return self.of_unit(word, SPACE + word)

    def of_unit(self, key: str, unit: str) -> tuple[str, str]:
        ids = self.codec.encode_unit(unit)
        # Behind another piece the leading space stays, as it does inside a text.
        entry = ",".join(map(str, ids)), self.codec.decode([self.codec.ids[SPACE], *ids])
        if len(key) <= CACHED_CHARACTERS:
            self[key] = entry
        return entry


_loaded: dict[bytes, _Words] = {}


def _words_of(model: bytes) -> _Words:
    """This worker's codec and cache, kept between tasks."""
    key = hashlib.sha256(model).digest()
    if key not in _loaded:
        _loaded[key] = _Words(PieceCodec(model))
    return _loaded[key]


def _encoded(text: str, words: _Words) -> tuple[str, str]:
    """Ids as text and the decoded text."""
    if not text:
        return "", ""
    if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
        found = [words.get(SPACE + u) or words.of_unit(SPACE + u, u) for u in units(text)]
    else:
        found = [words[w] for w in text.split(" ")]
    ids, texts = zip(*found)
    return ",".join(ids), "".join(texts)[1:]


def encode_pieces(docs: DataFrame, model_path: str, digests: bool = False) -> DataFrame:
    """Encode whole texts to piece ids and decode them again.

    Returns all columns of ``docs`` and ``n_tokens``, ``ids`` (decimal, joined by commas) and
    ``decoded``, or with ``digests`` the SHA-256 of the last two in their place, named
    ``ids_sha256`` and ``decoded_sha256``. Null and empty texts have no ids. No begin or end
    ids are added.

    Words repeat, so each worker keeps the pieces of the words it has met, up to a
    bound; texts stay where they were read and nothing is shuffled.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        words = _words_of(model.value)

        def run(texts: list[str | None]) -> Iterator[tuple[int, list[pa.Array]]]:
            for first in range(0, len(texts), TEXTS_AT_ONCE):
                counts, ids, decoded = [], [], []
                for text in texts[first:first + TEXTS_AT_ONCE]:
                    pair = _encoded(text or "", words)
                    counts.append(pair[0].count(",") + 1 if pair[0] else 0)
                    if digests:
                        pair = tuple(hashlib.sha256(x.encode()).hexdigest() for x in pair)
                    ids.append(pair[0])
                    decoded.append(pair[1])
                    if len(words) > CACHED_WORDS:
                        words.clear()
                yield first, [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())]

        return run

    names = ("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded")
    return annotate(docs, start, f"n_tokens long, {names[0]} string, {names[1]} string")


def encode_pieces_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids and the decoded text of every document, with the 32k piece model."""
    docs = documents(spark, tables_dir).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, model, digests=True).drop("text")
