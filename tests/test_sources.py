"""Delimited loads, CSV copies, manifests and stored tables on files the tests write."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T
from starhouse.sources.stored import replace_partitions, stored_table

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("price", T.DecimalType(8, 2))])


def test_stored_table_and_its_partitions(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "a int, part int"
    assert stored_table(spark, path, schema).count() == 0
    for rows in ([(1, 1), (2, 2)], [(3, 2), (4, 2)], [(3, 2), (4, 2)]):
        replace_partitions(spark.createDataFrame(rows, schema), path, "part")
    assert sorted(map(tuple, stored_table(spark, path, schema).collect())) == [(1, 1), (3, 2), (4, 2)]
