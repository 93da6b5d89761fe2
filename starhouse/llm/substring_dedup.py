"""Removal of long byte strings that stand in an earlier document, by prefix doubling.

A rank stands for the bytes that start at a position: equal ranks, equal bytes. Ranks of
short prefixes are paired at growing offsets (1, 2, 4, ... bytes) into ranks of longer ones,
up to the threshold length. Here a rank is a 64-bit hash of the pair, so every task can
compute it alone, and Spark brings equal ranks together to see which are shared.

Positions whose rank no other document has are out, which is nearly all of them. To see that
without shuffling every position, the first comparison takes the lowest-ranked short prefix
of each threshold-long string: two equal strings choose the same one. Only around shared
ones are the ranks of full length compared, and those are 96 bits wide: even if a tenth of
100 TB of text is compared, a false match is less likely than one in a thousand.

Each chunk of text is compared with itself first. A string that a third of all documents share
is then shuffled once for a chunk, not once for a document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.text import documents, map_batches
from starhouse.session import pin

#: Bytes of a removed string at least, and of the prefix that stands for it at first.
LENGTH = 50
ANCHOR = 24
REACH = LENGTH - ANCHOR
#: Bytes of text whose positions are compared before any are shuffled, and of text ranked at once:
#: ranks take many times the room of their text until the positions are chosen.
CHUNK_BYTES = 4_000_000
PIECE_BYTES = 500_000
#: Bytes of text whose positions are compared together, on average.
BUCKET_BYTES = 32_000_000
#: Takes the place of a null doc_id: later than all others.
LAST_ID = (1 << 63) - 1

_BYTE_RANKS, _OTHER_BYTE_RANKS = np.random.default_rng(50).integers(1, 1 << 63, (2, 256), np.uint64)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The rank of two neighbouring stretches."""
    rank = first * np.uint64(0x9E3779B97F4A7C15)
    rank += second
    rank ^= rank >> np.uint64(31)
    rank *= np.uint64(0xD6E8FEB86659FD93)
    return rank


def _double(ranks: np.ndarray, offset: int) -> np.ndarray:
    return _pair(ranks[:len(ranks) - offset], ranks[offset:])


def prefix_ranks(data: np.ndarray, byte_ranks: np.ndarray = _BYTE_RANKS) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the ``ANCHOR`` and of the ``LENGTH`` bytes from each position."""
    eight = _double(_double(_double(byte_ranks[data], 1), 2), 4)
    sixteen = _double(eight, 8)
    anchor = _pair(sixteen[:len(sixteen) - 8], eight[16:])
    return anchor, _double(_double(sixteen, 16), LENGTH - 32)


def _slide(values: np.ndarray, width: int, best: Callable) -> np.ndarray:
    """The lowest or highest value of each stretch of ``width``."""
    size = 1
    while 2 * size <= width:
        values = best(values[:len(values) - size], values[size:])
        size *= 2
    rest = width - size
    return best(values[:len(values) - rest], values[rest:]) if rest else values


class _Ranked:
    """Several documents' bytes behind each other, ranked at once."""

    def __init__(self, texts: list[bytes]):
        sizes = np.array([len(t) for t in texts])
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.anchor, self.full = prefix_ranks(np.frombuffer(b"".join(texts), np.uint8))

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each chosen prefix its document, position, rank and the rank of its surroundings:
        all full-length strings that it can stand for, taken together."""
        lowest = _slide(self.anchor, REACH + 1, np.minimum)
        for end in self.ends:
            lowest[max(0, end - LENGTH + 1):end] = 0  # strings that run into the next document
        none = np.zeros(REACH, np.uint64)
        chosen = _slide(np.concatenate([none, lowest, none]), REACH + 1, np.maximum) == self.anchor
        at = np.flatnonzero(chosen & (self.anchor > 0))
        doc = np.searchsorted(self.ends, at, side="right")
        first, last = np.maximum(at - REACH, self.starts[doc]), np.minimum(at, self.ends[doc] - LENGTH)
        around = _pair(_pair(self.full[first], self.full[last]), ((last - first) * LENGTH + at - first).astype(np.uint64))
        return doc, at - self.starts[doc], self.anchor[at], around


def _chunks(texts: list[bytes], most: int) -> Iterator[tuple[int, list[bytes]]]:
    first = 0
    while first < len(texts):
        end, size = first, 0
        while end < len(texts) and (end == first or size + len(texts[end]) <= most):
            size += len(texts[end])
            end += 1
        yield first, texts[first:end]
        first = end


def _positions(texts: list[bytes], ranks: Callable) -> Iterator[list[np.ndarray]]:
    """What ``ranks`` finds in each chunk: row of ``texts``, place in it, rank and a second value.

    ``ranks`` gets the first row of a piece and its texts, and counts rows from there.
    """
    for first, chunk in _chunks(texts, CHUNK_BYTES):
        found = []
        for n, piece in _chunks(chunk, PIECE_BYTES):
            row, *columns = ranks(first + n, piece)
            found.append((row + first + n, *columns))
        yield [np.concatenate(column) for column in zip(*found)]


def _strings(texts: list[bytes], doc: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document, position and the two ranks of each full-length string that chose one of the
    prefixes at ``near`` in the documents ``doc``; others are found by the prefix they chose."""
    size = np.array([len(t) for t in texts])
    begin = np.cumsum(size) - size
    start = near[:, None] - np.arange(REACH + 1)
    which, back = np.nonzero((start >= 0) & (start <= (size[doc] - LENGTH)[:, None]))
    at = begin[doc[which]] + near[which] - back
    # Ranks are taken only of the bytes that these strings cover, moved together.
    edges = np.zeros(int(size.sum()) + 1, np.int32)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + LENGTH, -1)
    used = np.cumsum(edges[:-1]) > 0
    data, moved = np.frombuffer(b"".join(texts), np.uint8)[used], np.cumsum(used) - 1
    if not len(at):
        return at, at, at.astype(np.uint64), at.astype(np.uint32)
    anchor, rank = prefix_ranks(data)
    at = np.unique(at[_slide(anchor, REACH + 1, np.minimum)[moved[at]] == anchor[moved[at + back]]])
    other = prefix_ranks(data, _OTHER_BYTE_RANKS)[1][moved[at]]
    doc = np.searchsorted(begin + size, at, side="right")
    return doc, at - begin[doc], rank[moved[at]], (other >> np.uint64(32)).astype(np.uint32)


def _shared_ranks(rank: np.ndarray, around: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Positions whose rank several documents have, ordered by rank, surroundings and document.

    With them, whether each opens a new rank, whether it opens new surroundings, whether an
    earlier document has the same surroundings, and whether those of the rank differ.
    """
    # Most ranks belong to one document; only the others are looked at closely.
    order = np.argsort(rank)
    opens = np.append(True, np.diff(rank[order]) != 0)
    first, sorted_doc = np.flatnonzero(opens), doc[order]
    several = np.maximum.reduceat(sorted_doc, first) > np.minimum.reduceat(sorted_doc, first)
    order = order[several[np.cumsum(opens) - 1]]
    if not len(order):
        return order, *[np.zeros(0, bool)] * 4
    order = order[np.lexsort((doc[order], around[order], rank[order]))]
    rank, around, doc = rank[order], around[order], doc[order]
    new_rank = np.append(True, rank[1:] != rank[:-1])
    new_around = new_rank | np.append(True, around[1:] != around[:-1])
    repeated = doc > doc[np.flatnonzero(new_around)][np.cumsum(new_around) - 1]
    varied = np.add.reduceat(new_around.astype(np.int64), np.flatnonzero(new_rank)) > 1
    return order, new_rank, new_around, repeated, varied[np.cumsum(new_rank) - 1]


# Positions travel in bundles, one per chunk and bucket, as plain arrays: a row for each would
# cost several times their bytes. Equal ranks go to one bucket. Positions that their own chunk
# has settled have no rank any more, and their document chooses the bucket. The second half of
# full ranks needs only the room of ``other``; surroundings take that of ``around``. The first
# bytes of all values come first, then the second ones, and so on: most of the upper bytes are
# alike, and shuffles compress them to nearly nothing.
_TYPES = {"doc_id": np.int64, "text_key": np.int64, "at": np.int32, "rank": np.uint64, "around": np.uint64, "other": np.uint32, "repeated": np.bool_}
_BUNDLE = ", ".join(["bucket int", *(f"{name} binary" for name in _TYPES)])

#: Ranks of short prefixes keep so many bits besides those that choose the bucket. Should two different
#: prefixes of a bucket agree in them, their surroundings still differ, and full ranks settle it.
_ANCHOR_BITS = np.uint64((1 << 40) - 1)


def _packed(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind)[:, 0]


def _bundle(buckets: int, by: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    bucket = (by.astype(np.uint64) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    used, first = np.unique(bucket[order], return_index=True)
    cut = [*first.tolist(), len(order)]
    arrays = [pa.array(used, pa.int32())]
    for name, kind in _TYPES.items():
        if name in columns:
            values = columns[name].astype(kind, copy=False)[order]
            arrays.append(pa.array([_packed(values[a:b]) for a, b in zip(cut, cut[1:])], pa.binary()))
        else:
            arrays.append(pa.nulls(len(used), pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, names=["bucket", *_TYPES])


def _bundles(buckets: int, second: str, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What a chunk shows by itself, and the positions left to compare with other chunks.

    ``second`` is the column compared beside the rank. Of the settled positions one of each rank,
    or of each full rank, is still compared: it shows other chunks what stands here.
    """
    if not len(columns["rank"]):
        return
    order, new_rank, new_around, repeated, varied = _shared_ranks(columns["rank"], columns[second], columns["doc_id"])
    known = repeated | varied
    if known.any():
        settled = {name: columns[name][order[known]] for name in ("doc_id", "text_key", "at")}
        yield _bundle(buckets, settled["doc_id"] ^ settled["text_key"], settled | {"repeated": repeated[known]})
    left = np.ones(len(columns["rank"]), bool)
    left[order[known & ~(new_around if second == "other" else new_rank)]] = False
    by, rank = columns["rank"][left], columns["rank"][left] // np.uint64(buckets)
    ranked = {name: values[left] for name, values in columns.items()} | {"rank": rank if second == "other" else rank & _ANCHOR_BITS}
    yield _bundle(buckets, by, ranked)


def _compare(bucket: pa.Table) -> pa.Table:
    """What the ranks of a bucket show: positions whose surroundings stand in an earlier
    document as they are, and open ones, which share the rank but not all around it."""
    settled = pc.is_null(bucket["rank"])

    def joined(rows: pa.Table, name: str) -> np.ndarray:
        return np.concatenate([np.zeros(0, _TYPES[name]), *(_unpacked(x, _TYPES[name]) for x in rows[name].to_pylist())])

    found = [[joined(bucket.filter(settled), name) for name in ("doc_id", "text_key", "at", "repeated")]]
    ranked = bucket.filter(pc.invert(settled))
    if len(ranked):
        doc, second = joined(ranked, "doc_id"), "other" if ranked["around"].null_count else "around"
        order, _, _, repeated, varied = _shared_ranks(joined(ranked, "rank"), joined(ranked, second), doc)
        known = repeated | varied
        taken = order[known]
        found.append([doc[taken], joined(ranked, "text_key")[taken], joined(ranked, "at")[taken], repeated[known]])
    return pa.table([np.concatenate(parts) for parts in zip(*found)], names=["doc_id", "text_key", "at", "repeated"])


_FOUND = "doc_id long, text_key long, at int, repeated boolean"


def _shared(texts: DataFrame, rank_texts) -> DataFrame:
    """Positions whose ranks several documents have. A task holds one bucket at a time."""
    return map_batches(texts, rank_texts, _BUNDLE).groupBy("bucket").applyInArrow(_compare, _FOUND)


def _bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()


def _removed(size: int, around: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """First and last bytes (exclusive) of the removed runs of one text, in turn."""
    edges = np.zeros(size + 1, np.int32)
    np.add.at(edges, np.maximum(around - REACH, 0), 1)
    np.add.at(edges, np.minimum(around, size - LENGTH) + LENGTH, -1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + LENGTH, -1)
    return np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(edges) > 0, [0]))))


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Remove each byte that a string of ``LENGTH`` bytes covers which also starts in a document
    with a smaller doc_id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept`` (the remaining bytes, joined). Strings are those of the input,
    not of what is left, and never cross documents. Null texts count as empty. A null doc_id
    counts as larger than all others; rows with equal doc_ids don't remove from each other.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    size, repeats = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0)), F.count("*") - F.count_distinct(doc_id)).first()
    # Several buckets for each task keep the tasks even on small tables.
    buckets = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    # Where ids repeat, the text tells rows apart. Elsewhere its hash would only take room in every position.
    texts = docs.select(doc_id.alias("doc_id"), (F.xxhash64(text) if repeats else F.lit(0).cast("long")).alias("text_key"), text.alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            long = batch.filter(pc.greater_equal(pc.binary_length(batch.column(2)), LENGTH))
            ids, keys = (long.column(i).to_numpy() for i in (0, 1))
            for row, at, rank, around in _positions(_bytes(long.column(2)), lambda _, piece: _Ranked(piece).anchors()):
                yield from _bundles(buckets, "around", rank=rank, around=around, doc_id=ids[row], text_key=keys[row], at=at)

    near = pin(_shared(texts.where(F.length("text") > 0), anchors))

    def full_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(i).to_numpy() for i in (0, 1))

            def strings(first: int, piece: list[bytes], opened: pa.Array = batch.column(3)) -> tuple[np.ndarray, ...]:
                near_at = opened.slice(first, len(piece))
                doc = np.repeat(np.arange(len(piece)), near_at.value_lengths().to_numpy())
                return _strings(piece, doc, near_at.flatten().to_numpy().astype(np.int64))

            for row, at, rank, other in _positions(_bytes(batch.column(2)), strings):
                yield from _bundles(buckets, "other", rank=rank, other=other, doc_id=ids[row], text_key=keys[row], at=at)

    key = ["doc_id", "text_key"]
    unsettled = near.where("not repeated").groupBy(key).agg(F.collect_set("at").alias("open"))
    # Not stored: as parts of one plan, this join and the last one share a single shuffle of the texts.
    strings = _shared(texts.join(unsettled, key).select(*key, "text", "open"), full_ranks)
    found = (near.where("repeated").select(*key, F.col("at").alias("around"), F.lit(None).cast("int").alias("start"))
             .unionByName(strings.where("repeated").select(*key, F.lit(None).cast("int").alias("around"), F.col("at").alias("start")))
             .groupBy(key).agg(F.collect_set("around").alias("around"), F.collect_set("start").alias("starts")))
    whole = texts.join(found, key, "left").select(F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"), "text", "around", "starts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, around, starts in zip(_bytes(batch.column(1)), batch.column(2), batch.column(3)):
                edges = []
                if around.is_valid:
                    edges = _removed(len(data), *(x.values.to_numpy().astype(np.int64) for x in (around, starts))).tolist()
                bounds = [0, *edges, len(data)]
                kept = b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
                rows.append((len(data), len(data) - len(kept), len(edges) // 2, kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return map_batches(whole, cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_strings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated strings in every document: what goes, and a digest of what stays."""
    return remove_repeated_strings(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
