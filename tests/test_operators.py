"""Generic operators against brute-force answers on rows the tests build."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starhouse.operators.keys import dense_keys
from starhouse.operators.rows import current_rows, duplicate_rows, latest_per_key
from starhouse.operators import quality as Q


def _rows(n: int, seed: int = 1):
    rnd = random.Random(seed)
    names = ["Åsa", "bob", "Bob", "", "zoë", None, "bob "]
    return [(i, rnd.choice(names), rnd.randint(0, 5) if i % 7 else None) for i in range(n)]


def test_dense_keys_match_a_global_row_number(spark):
    df = spark.createDataFrame(_rows(500), "id long, name string, v int")
    order = [F.col("name").desc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.k for r in dense_keys(df, "k", order, partitions=7).collect()}
    want = {r.id: r.k for r in df.withColumn("k", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, 501))


def test_dense_keys_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(_rows(300, seed=4), "id long, name string, v int")
    a = {r.id: r.k for r in dense_keys(df.repartition(1), "k", ["id"], start=10, partitions=1).collect()}
    b = {r.id: r.k for r in dense_keys(df.repartition(7), "k", ["id"], start=10, partitions=5).collect()}
    assert a == b and min(a.values()) == 10


def test_dense_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "id long")
    assert dense_keys(df, "k", ["id"]).count() == 0


def test_latest_per_key_matches_brute_force(spark):
    rows = [(k, ts, f"v{k}-{ts}") for k in range(20) for ts in random.Random(k).sample(range(100), 5)]
    rows += [(None, 3, "null-key")]
    df = spark.createDataFrame(rows, "k long, ts int, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["ts"]).collect()}
    want = {}
    for k, ts, v in rows:
        if k not in want or ts > want[k][0]:
            want[k] = (ts, v)
    assert got == {k: v for k, (ts, v) in want.items()}


def test_current_rows_break_ties_on_other_columns(spark):
    # Made-up customer versions: two share a timestamp and differ in email only.
    rows = [(1, "2017-01-01 00:00:00", "a@x"), (1, "2017-01-01 00:00:00", "b@x"), (1, "2016-01-01 00:00:00", "z@x"),
            (2, "2017-01-01 00:00:00", None), (2, "2017-01-01 00:00:00", "c@x")]
    df = spark.createDataFrame(rows, "customer_id long, last_update string, email string") \
              .withColumn("last_update", F.to_timestamp_ntz("last_update"))
    got = {r.customer_id: r.email for r in current_rows(df, "customer_id", "last_update").collect()}
    assert got == {1: "b@x", 2: "c@x"}


def test_duplicate_rows_keep_copies(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "d")], "k long, v string")
    got = sorted((r.k, r.v, r.copies) for r in duplicate_rows(df, ["k"]).collect())
    assert got == [(1, "a", 2), (1, "a", 2)]


def test_orphans_and_uniqueness(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (9,), (9,)], "p long")
    parent = spark.createDataFrame([(1,), (2,), (2,)], "p long")
    r = Q.orphans(child, "p", parent, "p").collect()[0]
    assert (r.orphans, r.null_keys) == (2, 1)
    u = Q.key_uniqueness({"parent": (parent, ["p"]), "child": (child, ["p"])}).collect()
    assert {x.table_name: (x.rows, x.distinct_keys, x.unique) for x in u} == {
        "parent": (3, 2, False), "child": (5, 4, False)}


def test_null_patterns_and_dependency(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, None, "y"), (2, 3, None)], "a long, b long, c string")
    got = {r.null_columns: r.rows for r in Q.null_patterns(df).collect()}
    assert got == {"b": 2, "c": 1}
    assert Q.functional_dependency(df, ["a"], ["c"]).collect()[0].violating_keys == 1


def test_orphans_count_rows_not_keys(spark):
    child = spark.createDataFrame([(1,), (1,), (7,), (7,), (8,), (None,), (None,)], "k long")
    parent = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    assert tuple(Q.orphans(child, "k", parent, "id").first()) == (3, 2)
    assert tuple(Q.orphans(child.limit(0), "k", parent, "id").first()) == (0, 0)


def test_side_by_side_keeps_nulls_and_types(spark):
    a = spark.createDataFrame([(3, None)], "x long, y string")
    b = spark.createDataFrame([(2.5,)], "z double")
    row = Q.side_by_side(a, b).collect()
    assert len(row) == 1 and (row[0].x, row[0].y, row[0].z) == (3, None, 2.5)
    plan = Q.side_by_side(a, b)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_same_multiset_reads_each_side_once(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (None, "y"), (2, None)], "n int, t string")
    b = spark.createDataFrame([(1, "x"), (None, "y"), (3, None), (3, None)], "n int, t string")
    found = Q.same_multiset(a, b)
    assert tuple(found.first()) == (2, 2)
    assert tuple(Q.same_multiset(a, a).first()) == (0, 0)
    assert tuple(Q.same_multiset(a.limit(0), b.limit(0)).first()) == (0, 0)
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
