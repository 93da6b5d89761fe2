"""Monthly loads of the rental star, customer history, stock snapshots and appended films."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starhouse.plans import rental_history, rental_increments as R, stock
from starhouse.session import Tables
from tests.conftest import assert_same_rows

CASES = [
    (R.monthly_sales_load_job, R.MONTHLY_SALES_LOAD_SQL),
    (R.monthly_cube_update_job, R.MONTHLY_CUBE_UPDATE_SQL),
    (rental_history.payment_customer_history_job, rental_history.PAYMENT_CUSTOMER_HISTORY_SQL),
    (stock.month_end_loans_job, stock.MONTH_END_LOANS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


class Changed(Tables):
    """The tables of a folder, some of them replaced."""

    def __init__(self, spark, source_dir, **tables):
        super().__init__(spark, source_dir)
        self.__dict__.update(tables)


def test_a_month_loaded_again_changes_nothing(spark, sf001, tmp_path):
    t, folder = Tables(spark, sf001), str(tmp_path / "star")
    gone = t.inventory.select(F.min("film_id")).first()[0]
    part = Changed(spark, sf001, film=t.film.where(F.col("film_id") != gone))
    first, second, *_ = R.months_of(t.payment)
    R.load_sales_month(part, first, folder)
    R.load_revenue_month(part, first, folder)
    before = sorted(map(tuple, R.stored_sales(spark, folder).collect()))
    for month in (first, second, first, second):
        R.load_sales_month(part, month, folder)
        R.load_revenue_month(part, month, folder)
    rows = sorted(map(tuple, R.stored_sales(spark, folder).collect()))
    assert rows[:len(before)] == before and [r[0] for r in rows] == list(range(1, len(rows) + 1))
    rejected = spark.read.parquet(f"{folder}/rejected")
    loaded = t.payment.where(R.month_number().isin(first, second)).distinct()
    assert rejected.count() > 0 and rejected.count() + len(rows) == loaded.count() and gone not in {r[4] for r in rows}
    dates = [r.date_key for r in spark.read.parquet(f"{folder}/dimdate").collect()]
    assert len(dates) == len(set(dates)) and {r[1] for r in rows} <= set(dates)
    total = spark.read.parquet(f"{folder}/cube").where("grouping_level = 3").first().revenue
    assert total == loaded.select("payment_id", "amount").agg(F.sum("amount")).first()[0]


def test_only_the_months_partition_is_read(spark, sf001, tmp_path):
    folder = str(tmp_path / "star")
    R.load_sales_month(Tables(spark, sf001), R.months_of(Tables(spark, sf001).payment)[0], folder)
    known = spark.read.parquet(f"{folder}/factsales").where("month = 201701").select("payment_id")
    plan = known._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "ReadSchema: struct<payment_id:bigint>" in plan


def test_versions_in_any_order(spark):
    def at(day):
        return dt.datetime(2017, 1, day)

    renter = spark.createDataFrame([(1, "new", 9, at(5)), (1, "old", 8, at(2)), (1, "older", 8, at(2)), (2, None, None, at(3))],
                                   "customer_id long, email string, address_id long, last_update timestamp_ntz").withColumn("store_id", F.lit(1))
    address = spark.createDataFrame([(9, "d", "c", "x")], "address_id long, district string, city string, country string")
    payment = spark.createDataFrame([(n, c, at(d)) for n, (c, d) in enumerate([(1, 1), (1, 2), (1, 4), (1, 5), (1, 9), (2, 1), (3, 1)])],
                                    "payment_id long, customer_id long, payment_date timestamp_ntz").withColumn("amount", F.lit(1))
    rows = rental_history.payments_with_history(payment.union(payment), rental_history.customer_versions(renter, address)).collect()
    assert {r.payment_id: (r.version, r.email, r.city) for r in rows} == {
        0: (1, "older", None), 1: (1, "older", None), 2: (1, "older", None), 3: (2, "new", "c"), 4: (2, "new", "c"), 5: (1, None, None),
        6: (None, None, None)}
    assert len(rows) == 7


def test_no_rentals_no_months(spark, sf001):
    t = Tables(spark, sf001)
    assert stock.month_end_loans(t.rental.limit(0), t.inventory, t.film, t.store).count() == 0
