"""Physical plan checks: pruning, pushdown, no Python in the hot path, few shuffles."""

from __future__ import annotations

import re

import pytest

from starhouse.plans import music, rental, shop


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_time_dimension_reads_three_log_columns(spark, sf001):
    text = _formatted(music.time_job(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas and all(s == "struct<auth:string,length:double,ts:bigint>" for s in schemas)
    assert "PushedFilters: [IsNotNull(auth), IsNotNull(length), EqualTo(auth,Logged In), GreaterThan(length,0.0)]" in text


def test_payments_shuffle_once_before_the_rental_join(spark, sf001):
    text = _formatted(rental.factsales(*(spark.read.parquet(f"{sf001}/{t}.parquet")
                                         for t in ["payment", "rental", "inventory"]), keyed=False))
    shuffles = re.findall(r"Arguments: hashpartitioning\((\w+)#\d+L?, \d+\), (\w+)", text)
    # One shuffle of the payments (de-duplication, clustered on the join key) and
    # one of the rentals; the copies are small enough to be broadcast.
    assert shuffles.count(("rental_id", "REPARTITION_BY_COL")) == 1
    assert len(shuffles) <= 2


@pytest.mark.parametrize("job", [shop.customer_balance_job, shop.rewards_report_job, rental.top_cities_3nf_job, rental.film_city_month_3nf_job])
def test_no_customer_is_gathered_before_repeats_are_removed(spark, sf001, job):
    """The first shuffle above the payments spreads them by payment, not by customer."""
    text = _formatted(job(spark, sf001))
    assert "REPARTITION_BY_COL" not in text
    assert re.search(r"hashpartitioning\([^)]*payment_id", text)


def test_songplays_read_the_log_once(spark, sf001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        text = _formatted(music.songplays_job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert len(re.findall(r"Location: [^\n]*log_data", text)) == 1
