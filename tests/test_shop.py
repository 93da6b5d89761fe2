"""Shop views, routines and checks against reference SQL, plus edge fixtures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from starhouse.plans import shop as S
from starhouse.session import Tables
from tests.conftest import assert_same_rows

CASES = [
    (S.inventory_in_stock_job, S.INVENTORY_IN_STOCK_SQL),
    (S.film_in_stock_job, S.FILM_IN_STOCK_SQL),
    (S.film_not_in_stock_job, S.FILM_NOT_IN_STOCK_SQL),
    (S.inventory_held_by_customer_job, S.INVENTORY_HELD_BY_CUSTOMER_SQL),
    (S.customer_balance_job, S.CUSTOMER_BALANCE_SQL),
    (S.rewards_report_job, S.REWARDS_REPORT_SQL),
    (S.film_search_terms_job, S.FILM_SEARCH_TERMS_SQL),
    (S.customer_list_job, S.CUSTOMER_LIST_SQL),
    (S.staff_list_job, S.STAFF_LIST_SQL),
    (S.sales_by_film_category_job, S.SALES_BY_FILM_CATEGORY_SQL),
    (S.sales_by_store_job, S.SALES_BY_STORE_SQL),
    (S.category_film_titles_job, S.CATEGORY_FILM_TITLES_SQL),
    (S.film_column_rules_job, S.FILM_COLUMN_RULES_SQL),
    (S.rental_key_checks_job, S.RENTAL_KEY_CHECKS_SQL),
    (S.rental_foreign_keys_job, S.RENTAL_FOREIGN_KEYS_SQL),
    (S.rental_control_totals_job, S.RENTAL_CONTROL_TOTALS_SQL),
    (S.payment_duplicate_rows_job, S.PAYMENT_DUPLICATE_ROWS_SQL),
    (S.payment_time_coverage_job, S.PAYMENT_TIME_COVERAGE_SQL),
    (S.top_districts_job, S.TOP_DISTRICTS_SQL),
    (S.film_list_job, S.FILM_LIST_SQL),
    (S.nicer_film_list_job, S.NICER_FILM_LIST_SQL),
    (S.actor_info_job, S.ACTOR_INFO_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_shop_matches_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_shop_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_stock_partitions_every_copy(spark, sf01):
    from starhouse.session import Tables
    t = Tables(spark, sf01)
    ins = S.film_in_stock(t.inventory, t.rental)
    outs = S.film_not_in_stock(t.inventory, t.rental)
    assert ins.count() + outs.count() == t.inventory.count()
    assert ins.join(outs, "inventory_id").count() == 0


def test_reward_month_and_zero_thresholds(spark, sf01):
    assert S.reward_month(dt.date(2018, 1, 15)) == (dt.date(2017, 10, 1), dt.date(2017, 10, 31))
    assert S.reward_month(dt.date(2018, 3, 1)) == (dt.date(2017, 12, 1), dt.date(2017, 12, 31))
    from starhouse.session import Tables
    t = Tables(spark, sf01)
    with pytest.raises(ValueError):
        S.rewards_report(t.payment, t.renter, 0, 20.0, dt.date(2018, 1, 15))


def test_merge_versions_is_order_independent(spark, sf01):
    from starhouse.session import Tables
    renter = Tables(spark, sf01).renter
    a, b = renter.randomSplit([0.5, 0.5], seed=3)
    one = S.merge_versions(None, renter)
    two = S.merge_versions(S.merge_versions(None, b), a)
    again = S.merge_versions(one, renter)
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
    assert again.exceptAll(one).count() == 0 and one.count() == renter.select("customer_id").distinct().count()


def test_film_list_and_actor_info(spark):
    # Made-up films and actors.
    film = spark.createDataFrame([Row(film_id=1, title="ALPHA", description="d", rental_rate=0.99, length=90,
                                      rating="PG"),
                                  Row(film_id=2, title="BETA", description=None, rental_rate=2.99, length=None,
                                      rating="R")])
    fc = spark.createDataFrame([Row(film_id=1, category_id=10), Row(film_id=2, category_id=11)])
    cat = spark.createDataFrame([Row(category_id=10, name="Drama"), Row(category_id=11, name="Comedy")])
    fa = spark.createDataFrame([Row(actor_id=5, film_id=1), Row(actor_id=6, film_id=1)])
    actor = spark.createDataFrame([Row(actor_id=5, first_name="ANNA", last_name="SMITH"),
                                   Row(actor_id=6, first_name="BO", last_name="LEE"),
                                   Row(actor_id=7, first_name="CY", last_name="NONE")])
    rows = S.film_list(film, fc, cat, fa, actor).collect()
    assert [(r.fid, r.category, r.actors) for r in rows] == [(1, "Drama", "ANNA SMITH, BO LEE")]
    nicer = S.film_list(film, fc, cat, fa, actor, nicer=True).collect()
    assert nicer[0].actors == "AnnaSmith, BoLee"
    info = {r.actor_id: r.film_info for r in S.actor_info(actor, fa, fc, cat, film).collect()}
    assert info == {5: "Drama: ALPHA", 6: "Drama: ALPHA", 7: None}


def test_sales_between_cities(spark, sf01):
    t = Tables(spark, sf01)
    rows = S.sales_customer_store_city_job(spark, sf01).collect()
    pay = t.payment.distinct().toPandas()
    assert sum(r.revenue for r in rows) == pay.amount.sum() and sum(r.payments for r in rows) == len(pay)
    # One pair of cities worked out by hand from the tables.
    copies = t.rental.toPandas().merge(t.inventory.toPandas()[["inventory_id", "store_id"]], on="inventory_id")
    renter = S.current_customers(t.renter).toPandas().merge(t.address.toPandas(), on="address_id")[["customer_id", "city_id"]]
    store = t.store.toPandas().merge(t.address.toPandas(), on="address_id")[["store_id", "city_id"]]
    every = pay.merge(copies[["rental_id", "store_id"]], on="rental_id").merge(renter, on="customer_id").merge(
        store, on="store_id", suffixes=("_renter", "_store"))
    first = max(rows, key=lambda r: (r.payments, r.customer_city_id or 0))
    own = every[(every.city_id_renter == first.customer_city_id) & (every.city_id_store == first.store_city_id)]
    assert (first.payments, first.customers, first.revenue) == (len(own), own.customer_id.nunique(), own.amount.sum())


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_film_repair(spark, request, folder):
    source = request.getfixturevalue(folder)
    repaired = S.repair_films_job(spark, source)
    assert_same_rows(repaired, source, S.REPAIR_FILMS_SQL)
    again = S.repair_films(repaired, dt.datetime(2030, 1, 1))
    assert again.exceptAll(repaired).isEmpty() and again.schema == repaired.schema
