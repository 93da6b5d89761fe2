"""The demand forecast and the artists behind ids and names."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starhouse.plans import artist_identity, demand
from starhouse.session import Tables
from tests.conftest import assert_same_rows, data_root

DECEMBER = dt.date(2017, 12, 1)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_artists_equal_the_sql(spark, size):
    folder = f"{data_root()}/{size}"
    assert_same_rows(artist_identity.artist_identities_job(spark, folder), folder, artist_identity.ARTIST_IDENTITIES_SQL)


def test_chains_and_gaps_of_artists(spark):
    rows = [("d", "One"), ("d", "Two"), ("c", " two"), ("c", "Three\t Four"), ("b", "three four "), ("z", " "), ("y", ""), ("x", None),
            (None, "FIVE"), ("w", "five"), (None, "six"), (None, None), (None, "")]
    frame = spark.createDataFrame(rows + rows[:4], "artist_id string, artist_name string").repartition(5)
    found = {(r.artist_id, r.artist_name): (r.identity, r.ids, r.names) for r in artist_identity.artist_identities(frame).collect()}
    assert found == {
        **{row: ("b", 3, 5) for row in rows[:5]}, ("z", " "): ("z", 1, 1), ("y", ""): ("y", 1, 1), ("x", None): ("x", 1, 0),
        (None, "FIVE"): ("w", 1, 2), ("w", "five"): ("w", 1, 2), (None, "six"): (None, 0, 1), (None, None): (None, 0, 0), (None, ""): (None, 0, 1)}
    assert artist_identity.artist_identities(frame.limit(0)).count() == 0


def test_forecast_beats_the_month_before(spark):
    t = Tables(spark, f"{data_root()}/sf0.1")
    months = t.rental.join(t.inventory, "inventory_id").groupBy("film_id").agg(
        F.count_if(F.col("rental_date") >= "2017-12-01").alias("true"), F.count_if(F.month("rental_date") == 11).alias("before"))
    forecast = demand.forecast_demand_job(spark, f"{data_root()}/sf0.1")
    errors = forecast.join(months, "film_id", "left").na.fill(0).agg(
        F.sum(F.pow(F.col("expected_rentals") - F.col("true"), 2)), F.sum(F.pow(F.col("before") - F.col("true"), 2)), F.min("expected_rentals"),
        F.count("*")).first()
    assert errors[0] <= 0.6 * errors[1] and errors[2] >= 0 and errors[3] == t.film.count()


def test_forecast_follows_what_the_past_shows(spark):
    """Made-up shop: film 1 rents steadily, film 2 grows, film 3 has copies but no rentals, film 4 has neither."""
    counts = {1: [30] * 11, 2: [5] * 6 + [60] * 5}
    rentals = [(film * 10_000 + month * 100 + n, film, dt.datetime(2017, month + 1, 1 + n % 28))
               for film, months in counts.items() for month, count in enumerate(months) for n in range(count)]
    rental = spark.createDataFrame([*rentals, *rentals[:50], (1, 99, dt.datetime(2017, 3, 1)), (2, None, None)], "rental_id long, inventory_id long, rental_date timestamp")
    inventory = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (3, 3)], "inventory_id long, film_id long")
    film = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,), (None,)], "film_id long")
    found = {r.film_id: r for r in demand.forecast_demand(rental, inventory, film, DECEMBER).collect()}
    assert sorted(found) == [1, 2, 3, 4] and {r.month for r in found.values()} == {DECEMBER}
    assert 27 < found[1].expected_rentals < 33 and found[2].expected_rentals > 50
    assert found[3].expected_rentals < 15 and found[4].expected_rentals == 0
    later = spark.createDataFrame([(9, 3, dt.datetime(2017, 12, 1))] * 3, rental.schema)
    assert {r.film_id: r for r in demand.forecast_demand(rental.union(later), inventory, film, DECEMBER).collect()} == found
    none = demand.forecast_demand(rental.limit(0), inventory, film, DECEMBER).collect()
    assert sorted((r.film_id, r.expected_rentals) for r in none) == [(n, 0.0) for n in (1, 2, 3, 4)]
