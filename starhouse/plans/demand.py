"""How often each film will be rented next month, to plan the number of copies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.session import Tables, pin

#: What a month keeps of its weight one month later, and the months of average demand mixed in.
FADING = (1.0, 0.9, 0.75, 0.5)
AVERAGE_MONTHS = (0.25, 1.0, 4.0)


def monthly_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame, month: dt.date) -> DataFrame:
    """For each film its number of copies and its rentals in every month before ``month``, in order.

    The months run from the first one with a rental to the last one before ``month``. Repeated rows
    count once.
    """
    copies = inventory.select("inventory_id", "film_id").distinct()
    started = rental.where(F.col("rental_date") < F.lit(month)).select("rental_id", "inventory_id", "rental_date").distinct()
    ago = F.months_between(F.lit(month), F.trunc("rental_date", "month")).cast("int")
    counted = (started.join(copies, "inventory_id").groupBy("film_id", ago.alias("ago")).agg(F.count("*").alias("n"))
               .groupBy("film_id").agg(F.map_from_entries(F.collect_list(F.struct("ago", "n"))).alias("counts"), F.max("ago").alias("first")))
    films = film.select("film_id").where("film_id is not null").distinct()
    known = pin(films.join(copies.groupBy("film_id").agg(F.count("*").alias("copies")), "film_id", "left").join(counted, "film_id", "left"))
    first = known.agg(F.max("first")).first()[0] or 0
    past = F.array(*[F.lit(n) for n in range(first, 0, -1)]).cast("array<int>")
    return known.select("film_id", F.coalesce("copies", F.lit(0)).alias("copies"), F.transform(past, lambda ago: F.struct(
        F.coalesce(F.try_element_at("counts", ago), F.lit(0)).alias("n"),
        F.day(F.last_day(F.add_months(F.lit(month), -ago))).alias("days"))).alias("past"))


def _smoothed(past: Column, usual: Column, fading: float, average: float) -> Column:
    """Expected rentals a day after the last month (``rate``), and the squared error (``error``) that
    the same forecast would have made in each earlier month from what was known before it."""
    def rate(s: Column) -> Column:
        return (s["rentals"] + average * usual) / (s["weight"] + average)

    def add(s: Column, m: Column) -> Column:
        missed = m["n"] - rate(s) * m["days"]
        return F.struct((s["rentals"] * fading + m["n"] / m["days"]).alias("rentals"), (s["weight"] * fading + 1).alias("weight"),
                        (s["error"] + missed * missed).alias("error"))

    start = F.struct(*[F.lit(0.0).alias(c) for c in ("rentals", "weight", "error")])
    return F.aggregate(past, start, add, lambda s: F.struct(rate(s).alias("rate"), s["error"].alias("error")))


def forecast_demand(rental: DataFrame, inventory: DataFrame, film: DataFrame, month: dt.date) -> DataFrame:
    """Expected rentals of each film in the month that starts on ``month``, from those before it.

    A film's rentals a day are averaged over its months, later ones counting more, and drawn towards
    what films with as many copies usually have. How fast months fade and how strong the draw is
    follow from the past: the pair that would have forecast the earlier months best, over all films.
    Films that were never rented get the usual demand for their copies.
    """
    films = pin(monthly_rentals(rental, inventory, film, month))
    rentals = F.aggregate("past", F.lit(0).cast("bigint"), lambda s, m: s + m["n"])
    days = F.aggregate("past", F.lit(0), lambda s, m: s + m["days"])
    per_copy = films.agg(F.try_divide(F.sum(rentals), F.sum(F.col("copies") * days))).first()[0] or 0.0
    usual = F.col("copies") * F.lit(per_copy)
    choices = [(fading, average) for fading in FADING for average in AVERAGE_MONTHS]
    errors = films.agg(*[F.sum(_smoothed(F.col("past"), usual, *c)["error"]) for c in choices]).first()
    best = min(range(len(choices)), key=lambda n: errors[n] or 0.0)
    days_ahead = F.day(F.last_day(F.lit(month)))
    return films.select("film_id", F.lit(month).alias("month"),
                        (_smoothed(F.col("past"), usual, *choices[best])["rate"] * days_ahead).alias("expected_rentals"))


def forecast_demand_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The demand for every film in December 2017."""
    t = Tables(spark, source_dir)
    return forecast_demand(t.rental, t.inventory, t.film, dt.date(2017, 12, 1))
