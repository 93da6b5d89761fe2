"""Rental star load and the customer merge."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starhouse.plans import rental_load
from starhouse.session import Tables
from tests.conftest import assert_same_rows


def test_star_build(spark, sf01):
    assert_same_rows(rental_load.rental_star_build_job(spark, sf01), sf01, rental_load.RENTAL_STAR_BUILD_SQL)


def test_star_build_rerun_is_idempotent(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    a = rental_load.build_and_store(spark, t, "rental_rerun", str(tmp_path / "ns")).collect()
    b = rental_load.build_and_store(spark, t, "rental_rerun", str(tmp_path / "ns")).collect()
    assert a == b


def test_star_build_rejects_orphans(spark, sf001, tmp_path):
    class Broken(Tables):
        @property
        def film(self):
            return Tables(self.spark, self.source_dir).film.where(F.col("film_id") > 5)
    with pytest.raises(rental_load.StarRejected):
        rental_load.build_and_store(spark, Broken(spark, sf001), "rental_broken", str(tmp_path / "ns"))
    assert not spark.catalog.tableExists("rental_broken.dimdate")


def test_star_build_rejects_sales_without_a_copy(spark, sf001, tmp_path):
    class Broken(Tables):
        @property
        def inventory(self):
            return Tables(self.spark, self.source_dir).inventory.where(F.col("inventory_id") % 5 != 0)
    with pytest.raises(rental_load.StarRejected, match="store_key:not_null"):
        rental_load.build_and_store(spark, Broken(spark, sf001), "rental_no_copy", str(tmp_path / "ns"))
    assert not spark.catalog.tableExists("rental_no_copy.factsales")


def test_merge_versions(spark, sf01, tmp_path):
    assert_same_rows(rental_load.merge_into_table(spark, str(tmp_path / "c"), Tables(spark, sf01).renter),
                     sf01, rental_load.RENTER_MERGE_VERSIONS_SQL)
    again = rental_load.merge_into_table(spark, str(tmp_path / "c"), Tables(spark, sf01).renter)
    assert_same_rows(again, sf01, rental_load.RENTER_MERGE_VERSIONS_SQL)


def test_merge_versions_odd(spark, odd, tmp_path):
    assert_same_rows(rental_load.merge_into_table(spark, str(tmp_path / "c"), Tables(spark, odd).renter),
                     odd, rental_load.RENTER_MERGE_VERSIONS_SQL)
