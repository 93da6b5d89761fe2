"""Rental star, OLAP and normalised-table reports against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from starhouse.plans import rental as R
from starhouse.session import Tables
from tests.conftest import assert_same_rows

CASES = [
    (R.dimdate_job, R.DIMDATE_SQL),
    (R.dimcustomer_job, R.DIMCUSTOMER_SQL),
    (R.dimstore_job, R.DIMSTORE_SQL),
    (R.dimmovie_job, R.DIMMOVIE_SQL),
    (R.factsales_job, R.FACTSALES_SQL),
    (R.top_films_job, R.TOP_FILMS_SQL),
    (R.top_cities_job, R.TOP_CITIES_SQL),
    (R.film_city_month_job, R.FILM_CITY_MONTH_SQL),
    (R.rollup_day_rating_country_job, R.ROLLUP_DAY_RATING_COUNTRY_SQL),
    (R.drilldown_day_rating_district_job, R.DRILLDOWN_DAY_RATING_DISTRICT_SQL),
    (R.slice_pg13_job, R.SLICE_PG13_SQL),
    (R.dice_rating_city_day_job, R.DICE_RATING_CITY_DAY_SQL),
    (R.subtotals_rating_city_job, R.SUBTOTALS_RATING_CITY_SQL),
    (R.month_country_cube_job, R.MONTH_COUNTRY_CUBE_SQL),
    (R.star_matches_3nf_job, R.STAR_MATCHES_3NF_SQL),
    (R.top_films_3nf_job, R.TOP_FILMS_3NF_SQL),
    (R.top_cities_3nf_job, R.TOP_CITIES_3NF_SQL),
    (R.film_city_month_3nf_job, R.FILM_CITY_MONTH_3NF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_rental_matches_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_rental_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_special_features_text(spark):
    df = spark.createDataFrame([Row(x=["Trailers", "Deleted Scenes"]), Row(x=[]), Row(x=None),
                                Row(x=['a"b', "c,d", ""])], "x array<string>")
    from starhouse.functions.text import array_literal_text
    got = [r[0] for r in df.select(array_literal_text("x")).collect()]
    assert got == ['{Trailers,"Deleted Scenes"}', "{}", None, '{"a\\"b","c,d",""}']


def test_3nf_and_star_revenue_agree(spark, sf01):
    row = R.star_matches_3nf_job(spark, sf01).collect()[0]
    assert row.payments == row.fact_rows and row.payments_total == row.fact_total


ORDERED = [(R.top_films_job, R.TOP_FILMS_SQL), (R.top_cities_job, R.TOP_CITIES_SQL),
           (R.film_city_month_job, R.FILM_CITY_MONTH_SQL), (R.top_films_3nf_job, R.TOP_FILMS_3NF_SQL),
           (R.top_cities_3nf_job, R.TOP_CITIES_3NF_SQL), (R.rollup_day_rating_country_job, R.ROLLUP_DAY_RATING_COUNTRY_SQL)]


@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_reports_come_in_order(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql, ordered=True)


def test_payments_of_missing_films_are_one_group(spark, sf001):
    t = Tables(spark, sf001)
    films = [r.film_id for r in t.film.select("film_id").orderBy("film_id").limit(30).collect()]
    t.__dict__["film"] = t.film.where(~F.col("film_id").isin(films))
    rows = R.top_films_3nf(t, 10_000).collect()
    assert sum(r.id is None for r in rows) == 1 and all(r.title is None for r in rows if r.id is None)
    assert not {r.id for r in rows} & set(films)
