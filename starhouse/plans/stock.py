"""The shop's stock: films added to the stored film table, and what is out on loan at each month's end."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.keys import dense_keys
from starhouse.session import Tables
from starhouse.sources.catalog import insert_by_name

#: Declared defaults of the film table; ``last_update`` is the time of the load.
FILM_DEFAULTS = {"rental_duration": 3, "rental_rate": "4.99", "replacement_cost": "19.99", "rating": "G"}
FILM_REQUIRED = ("title", "language_id")


class DeliveryRejected(ValueError):
    """A delivery lacks required values; none of it was stored."""


def append_new_films(delivery: DataFrame, table: str, order: Sequence[str], as_of: dt.datetime) -> None:
    """Append films that name only some columns; the others get their declared defaults.

    New ids go on from the greatest stored one, in ``order``; columns of the delivery that the
    table doesn't have serve for that alone. A null in a named column stays null, but a delivery
    with a film without title or language is refused as a whole.
    """
    missing = delivery.where(" or ".join(f"{c} is null" for c in FILM_REQUIRED)).count()
    if missing:
        raise DeliveryRejected(f"{missing} films without {' or '.join(FILM_REQUIRED)}")
    last = delivery.sparkSession.table(table).agg(F.max("film_id")).first()[0] or 0
    insert_by_name(dense_keys(delivery, "film_id", order, start=last + 1), table, {**FILM_DEFAULTS, "last_update": as_of.isoformat(sep=" ")})


def month_end_loans(rental: DataFrame, inventory: DataFrame, film: DataFrame, store: DataFrame) -> DataFrame:
    """Rentals out at each store at the end of each month: how many, to how many customers, and how many overdue.

    A rental counts at every month's end it is open at, up to the last month with a rental. Stores and
    months without loans have a row of zeros. Copies of missing films are never overdue.
    """
    first, last = rental.agg(F.min("rental_date").cast("date"), F.max("rental_date").cast("date")).first()
    if first is None:
        first, last = dt.date(1970, 2, 1), dt.date(1970, 1, 1)  # no months
    months = F.filter(F.sequence(F.lit(first.replace(day=1)), F.greatest(F.lit(last), F.lit(first)), F.expr("interval 1 month")),
                      lambda m: m <= F.lit(last))
    grid = store.select("store_id").distinct().select("store_id", F.explode(months).alias("month")).select(
        F.last_day("month").alias("month_end"), "store_id")
    copies = inventory.select("inventory_id", "store_id", "film_id").join(film.select("film_id", "rental_duration"), "film_id", "left")
    out = (rental.join(copies, "inventory_id")
           .withColumn("month", F.explode(F.filter(months, lambda m: F.last_day(m) >= F.to_date("rental_date"))))
           .withColumn("month_end", F.last_day("month"))
           .withColumn("midnight", F.date_add("month_end", 1).cast("timestamp_ntz"))
           .where(F.col("return_date").isNull() | (F.col("return_date") >= F.col("midnight"))))
    late = F.timestamp_diff("MICROSECOND", F.col("rental_date"), F.col("midnight")) > F.col("rental_duration").cast("bigint") * 86_400_000_000
    counts = out.groupBy("month_end", "store_id").agg(F.count("*").alias("loans"), F.count_distinct("customer_id").alias("customers"),
                                                      F.count_if(late).alias("overdue"))
    zero = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("loans", "customers", "overdue")]
    return grid.join(counts, ["month_end", "store_id"], "left").select("month_end", "store_id", *zero)


def month_end_loans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open and overdue loans per store and month."""
    t = Tables(spark, source_dir)
    return month_end_loans(t.rental, t.inventory, t.film, t.store)


MONTH_END_LOANS_SQL = """
WITH m AS (SELECT last_day(CAST(d AS DATE)) AS month_end, CAST(last_day(CAST(d AS DATE)) + 1 AS TIMESTAMP) AS midnight
           FROM (SELECT min(date_trunc('month', rental_date)) AS a, max(rental_date) AS b FROM rental), unnest(generate_series(CAST(a AS TIMESTAMP), b, INTERVAL 1 MONTH)) u(d)),
o AS (SELECT month_end, i.store_id, r.customer_id, midnight - rental_date > to_days(CAST(f.rental_duration AS INTEGER)) AS late
      FROM rental r JOIN inventory i USING (inventory_id) LEFT JOIN film f ON f.film_id = i.film_id
      JOIN m ON rental_date < midnight AND (return_date IS NULL OR return_date >= midnight))
SELECT m.month_end, s.store_id, count(o.month_end) AS loans, count(DISTINCT o.customer_id) AS customers, count_if(coalesce(late, false)) AS overdue
FROM store s CROSS JOIN m LEFT JOIN o ON o.month_end = m.month_end AND o.store_id = s.store_id GROUP BY m.month_end, s.store_id
"""
