"""Exact de-duplication by Grace hashing with full comparison of contents."""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.text import documents, map_batches
from starhouse.session import pin

#: Bytes of content that one in-memory table may hold before its records go to spill files.
BUCKET_BYTES = 48 * 1024 * 1024
_FAN_OUT_BITS = 4
_HASH_BITS = 64

LOCAL_SCHEMA = "doc_id long, local_id long, hash long, local_size long, content binary"
MERGED_SCHEMA = "local_id long, keep_local_id long, keep_id long, group_size long, text_sha256 string"

Record = tuple[int, bytes, tuple]


class ContentTable:
    """An open-addressing hash table from complete contents to the rows that carry them."""

    def __init__(self) -> None:
        self.slots = array("q", [-1]) * 1024
        self.hashes: list[int] = []
        self.contents: list[bytes] = []
        self.rows: list[list[tuple]] = []

    def _slot(self, key: int, content: bytes | None) -> int:
        """The slot that holds ``content``, or the free slot where it belongs."""
        mask = len(self.slots) - 1
        at = key & mask
        while (entry := self.slots[at]) >= 0:
            if content is not None and self.hashes[entry] == key and self.contents[entry] == content:
                break
            at = (at + 1) & mask
        return at

    def add(self, key: int, content: bytes, row: tuple) -> int:
        """Add a row; returns the bytes of content that the table grew by."""
        at = self._slot(key, content)
        if self.slots[at] >= 0:
            self.rows[self.slots[at]].append(row)
            return 0
        self.slots[at] = len(self.contents)
        self.hashes.append(key)
        self.contents.append(content)
        self.rows.append([row])
        if 2 * len(self.contents) > len(self.slots):
            self.slots = array("q", [-1]) * (2 * len(self.slots))
            for entry, held in enumerate(self.hashes):
                self.slots[self._slot(held, None)] = entry
        return len(content)

    def records(self) -> Iterator[Record]:
        for key, content, rows in zip(self.hashes, self.contents, self.rows):
            yield from ((key, content, row) for row in rows)


def _spilled(file) -> Iterator[Record]:
    file.seek(0)
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def content_groups(records: Iterable[Record], limit: int = BUCKET_BYTES,
                   depth: int = 0) -> Iterator[tuple[int, bytes, list[tuple]]]:
    """Group ``(hash, content, row)`` records by equal content.

    Records are read into a table until its distinct contents pass ``limit``
    bytes. Then everything is dealt to spill files by the next bits of the hash,
    and each file is grouped the same way. Once all bits are used, a bucket holds
    contents of one hash value only and is grouped in memory whatever its size.
    """
    table, held, records = ContentTable(), 0, iter(records)
    splittable = depth * _FAN_OUT_BITS < _HASH_BITS
    for key, content, row in records:
        held += table.add(key, content, row)
        if held > limit and splittable and len(table.contents) > 1:
            break
    else:
        yield from zip(table.hashes, table.contents, table.rows)
        return
    files = [tempfile.TemporaryFile() for _ in range(1 << _FAN_OUT_BITS)]
    try:
        # Bits from the top: the table's slots use those at the bottom.
        shift = _HASH_BITS - (depth + 1) * _FAN_OUT_BITS
        for record in chain(table.records(), records):
            pickle.dump(record, files[(record[0] >> shift) % len(files)], protocol=5)
        del table
        for file in files:
            yield from content_groups(_spilled(file), limit, depth + 1)
            file.close()
    finally:
        for file in files:
            file.close()


def _batches(rows: Iterable[tuple], schema: pa.Schema, most_rows: int = 5000,
             most_bytes: int = 8 * 1024 * 1024) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, bytes))
        if len(held) >= most_rows or size >= most_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


_LOCAL = pa.schema([("doc_id", pa.int64()), ("local_id", pa.int64()), ("hash", pa.int64()),
                    ("local_size", pa.int64()), ("content", pa.binary())])
_MERGED = pa.schema([("local_id", pa.int64()), ("keep_local_id", pa.int64()), ("keep_id", pa.int64()),
                     ("group_size", pa.int64()), ("text_sha256", pa.string())])


def _order(doc_id: int | None) -> tuple:
    return doc_id is not None, doc_id


def _group_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document; the one with the largest id in each group carries the content."""
    first = TaskContext.get().partitionId() << 33

    def records() -> Iterator[Record]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                content = (text or "").encode().lower()
                yield int.from_bytes(hashlib.blake2b(content, digest_size=8).digest(), "big"), content, (doc_id,)

    def rows() -> Iterator[tuple]:
        for n, (key, content, members) in enumerate(content_groups(records())):
            members.sort(key=lambda m: _order(m[0]))
            signed = key - (1 << 63)
            for (doc_id,) in members[:-1]:
                yield doc_id, first + n, signed, None, None
            yield members[-1][0], first + n, signed, len(members), content

    return _batches(rows(), _LOCAL)


def _merge_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the tasks' groups of equal content: one row for each of them."""

    def records() -> Iterator[Record]:
        for batch in batches:
            for doc_id, local_id, key, size, content in zip(*(c.to_pylist() for c in batch.columns)):
                yield key + (1 << 63), content, (doc_id, local_id, size)

    def rows() -> Iterator[tuple]:
        for _, content, members in content_groups(records()):
            keep_id, keep_local, _ = max(members, key=lambda m: (*_order(m[0]), m[1]))
            size, digest = sum(m[2] for m in members), hashlib.sha256(content).hexdigest()
            for _, local_id, _ in members:
                yield local_id, keep_local, keep_id, size, digest

    return _batches(rows(), _MERGED)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (largest doc_id of the
    group), ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased text.
    Null texts count as empty. Exactly one row of a group is kept, also when
    rows repeat a doc_id; a null doc_id is kept only if its group has no other.

    Each task first groups its own rows, so a text with any number of copies
    sends one record per task to the shuffle, where the groups are merged by hash.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    local = pin(map_batches(texts, _group_locally, LOCAL_SCHEMA))
    groups = local.where(F.col("content").isNotNull())
    merged = map_batches(groups.select("doc_id", "local_id", "hash", "local_size", "content").repartition("hash"),
                         _merge_groups, MERGED_SCHEMA)
    # Only the row that carried the winning task's content is kept.
    members = local.select("doc_id", "local_id", F.col("local_size").isNotNull().alias("leads"))
    return members.join(merged, "local_id").select(
        "doc_id", "keep_id", "group_size",
        (F.col("leads") & (F.col("local_id") == F.col("keep_local_id"))).alias("kept"), "text_sha256")


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies among all documents, by whole text."""
    return exact_duplicates(documents(spark, tables_dir))
