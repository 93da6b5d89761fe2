"""Near-duplicate embeddings: sign hashing finds candidates, exact cosines decide."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from starhouse.llm.text import map_batches
from starhouse.operators.components import connected_components
from starhouse.session import pin, read_table

#: Average vectors in a bucket; the number of hash bits follows from it and the table's size.
BUCKET_ROWS = 512
#: Vectors in one tile of a bucket that is larger than that. A pair of tiles is one unit of work.
TILE_ROWS = 2_048
#: Chance to find a pair that lies right at the threshold; closer pairs are found more often.
RECALL = 0.99
_SEED = 42

_LINKED = "node long, root long, links long"


def table_sizes(rows: int, threshold: float, recall: float = RECALL) -> tuple[int, int]:
    """Bits per hash table and number of tables for so many vectors.

    Two vectors at angle a agree in the sign of one random projection with probability
    1 - a/pi, hence in all bits of a table with that to the power of the bits.
    """
    bits = min(62, max(1, math.ceil(math.log2(max(rows, 1) / BUCKET_ROWS)))) if rows > BUCKET_ROWS else 1
    agree = (1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi) ** bits
    return bits, 1 if agree >= recall else math.ceil(math.log(1 - recall) / math.log(1 - agree))


def sign_codes(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """One code per vector and table: the signs of its projections on random directions."""
    planes = np.random.default_rng(_SEED).standard_normal((vectors.shape[1], tables * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return signs.astype(np.int64) @ (np.int64(1) << np.arange(bits, dtype=np.int64))


def unit_vectors(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision; what has no direction becomes not finite."""
    values = values.astype(np.float64)
    with np.errstate(all="ignore"):
        # Scaled first, so that squares of very large or small numbers stay within range.
        scaled = values / np.abs(values).max(axis=1, keepdims=True)
        return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _hashed(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """Every row with its vector, that vector's digest and its codes; all null where it can't be compared.

    Vectors keep the precision they came in, since they are copied for every table.
    """
    single = vectors.schema["embedding"].dataType.elementType == FloatType()
    number = pa.float32() if single else pa.float64()
    schema = pa.schema([("vec_id", pa.int64()), ("digest", pa.binary()), ("codes", pa.list_(pa.int64())), ("vector", pa.list_(number))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            found: list[tuple] = [(None, None, None)] * len(column)
            lengths: dict[int, list[int]] = {}
            for row, length in enumerate(column.value_lengths().to_pylist()):
                if length:
                    lengths.setdefault(length, []).append(row)
            for length, rows in lengths.items():
                values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
                units = unit_vectors(values)
                good = np.flatnonzero(np.isfinite(units).all(axis=1) & np.isfinite(values).all(axis=1))
                codes = sign_codes(units[good], bits, tables)
                for at, code in zip(good.tolist(), codes):
                    found[rows[at]] = hashlib.sha256(values[at].tobytes()).digest(), code, values[at]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(list(c), t) for c, t in zip(zip(*found), schema.types[1:]))], schema=schema)

    return map_batches(vectors, run, f"vec_id long, digest binary, codes array<long>, vector array<{'float' if single else 'double'}>")


def connected_rows(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links lead to."""
    root = np.arange(len(near))
    seen = ~near.any(axis=1)
    for start in np.flatnonzero(~seen):
        if seen[start]:
            continue
        seen[start], edge = True, np.array([start])
        while len(edge):
            edge = np.flatnonzero(near[edge].any(axis=0) & ~seen)
            seen[edge], root[edge] = True, start
    return root


def _compare(threshold: float):
    """Links within one unit of work: a tile by itself, or two tiles of a bucket."""

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        def matrix(name: str, kept: np.ndarray) -> np.ndarray:
            return rows[name].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)[kept]

        table, in_first = key[0].as_py(), rows["in_first"].to_numpy(zero_copy_only=False)
        alone = key[3].as_py() == key[4].as_py()
        left = np.flatnonzero(in_first)
        right = left if alone else np.flatnonzero(~in_first)
        near = unit_vectors(matrix("vector", left)) @ unit_vectors(matrix("vector", right)).T >= threshold
        if alone:
            np.fill_diagonal(near, False)
        if near.any():
            # A pair that shares a bucket in an earlier table was counted there.
            first, second = matrix("codes", left), matrix("codes", right)
            for earlier in range(table):
                near &= first[:, earlier, None] != second[None, :, earlier]
        copies, nodes = rows["copies"].to_numpy(), rows["node"].to_numpy()
        if alone:
            links, order, both = near @ copies[left], left, near
        else:
            links, order = np.concatenate([near @ copies[right], near.T @ copies[left]]), np.concatenate([left, right])
            both = np.zeros((len(order), len(order)), bool)
            both[:len(left), len(left):] = near
            both |= both.T
        linked = np.flatnonzero(links)
        root = connected_rows(both)[linked] if len(linked) else linked
        return pa.table({"node": nodes[order[linked]], "root": nodes[order[root]], "links": links[linked]})

    return compare


def _tiles_of_large_buckets(classes: DataFrame) -> DataFrame:
    """``node`` and ``tiles``, a map from table to number of tiles, for vectors in buckets of more than one tile.

    Buckets are counted without the vectors, and only the large ones are joined back.
    """
    places = classes.select("node", F.size("vector").alias("dims"), F.posexplode("codes").alias("table", "code"))
    large = (places.groupBy("dims", "table", "code").agg(F.count("*").alias("n")).where(F.col("n") > TILE_ROWS)
             .select("dims", "table", "code", F.ceil(F.col("n") / TILE_ROWS).cast("int").alias("tiles")))
    return places.join(large, ["dims", "table", "code"]).groupBy("node").agg(
        F.map_from_entries(F.collect_list(F.struct("table", "tiles"))).alias("tiles"))


def near_vectors(classes: DataFrame, threshold: float) -> DataFrame:
    """Links found between different vectors: per unit of work and linked ``node``, how many vectors it
    links to (``links``, copies counted) and one node it is connected with (``root``).

    ``classes`` has ``node``, ``copies``, ``codes`` and ``vector``. Vectors are compared with
    those of their bucket in each table; a large bucket is cut into tiles, and each pair of tiles is
    one task's work, so that no bucket lands whole in one task and no list of pairs is ever made.
    """
    own = F.pmod(F.xxhash64("node"), F.col("n_tiles")).cast("int")
    dealt = (classes.join(_tiles_of_large_buckets(classes), "node", "left")
             .select("*", F.size("vector").alias("dims"), F.posexplode("codes").alias("table", "code"))
             .withColumn("n_tiles", F.coalesce(F.element_at("tiles", F.col("table")), F.lit(1)))
             .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
             .select("table", "code", "dims", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
                     (F.col("own") <= F.col("other")).alias("in_first"), "node", "copies", "codes", "vector"))
    return dealt.groupBy("table", "code", "dims", "first", "second").applyInArrow(_compare(threshold), _LINKED)


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = RECALL) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``threshold``.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns one row per input row: ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (smallest vec_id that links lead to, its own
    included) and ``kept`` (whether that is its own).

    Equal vectors are compared once and counted as often as they occur. Every link is confirmed by
    the exact cosine; a pair right at the threshold is found with probability ``recall``. Vectors that are null, empty,
    zero or hold null or non-finite components link with nothing, nor do vectors of different
    lengths. Rows that repeat a vec_id count as vectors of their own; a row without a vec_id takes part,
    and its component_id is null only if no linked vector has an id.

    Counting every link takes time that grows with the square of the size of a dense group.
    """
    bits, tables = table_sizes(vectors.count(), threshold, recall)
    single = vectors.schema["embedding"].dataType.elementType == FloatType()
    plain = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<float>" if single else "array<double>").alias("embedding"))
    hashed = pin(_hashed(plain, bits, tables))
    classes = pin(hashed.where(F.col("digest").isNotNull()).groupBy("digest")
                  .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("codes").alias("codes"),
                       F.any_value("vector").alias("vector")).withColumn("node", F.monotonically_increasing_id()))
    links = pin(near_vectors(classes.select("node", "copies", "codes", "vector"), threshold))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = (classes.select("digest", "node", "first_id", "copies").join(counts, "node", "left").join(groups, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    result = known.join(smallest, "component").select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    found = hashed.select("vec_id", "digest").join(result, "digest", "left")
    component = F.when(F.col("digest").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                        F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_duplicate_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups among all embeddings, whatever their labels."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
