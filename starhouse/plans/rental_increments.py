"""The rental star kept current month by month: new sales are appended, nothing is rebuilt.

Stored under one folder: ``factsales`` and ``rejected`` payments by load month, ``dimdate``,
``month_revenue`` (sums per load month) and ``cube``. Each step looks only at the stored rows of
the month at hand and leaves out what is there already, so a month can be loaded again, whole or
after a stop half way, and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.timeparts import date_key
from starhouse.operators.keys import dense_keys
from starhouse.plans.rental import dimdate, rental_copies
from starhouse.session import Tables, pin, scratch_dir
from starhouse.sources.stored import replace_partitions, stored_table

FACT = ("sales_key bigint, payment_id bigint, date_key int, customer_key bigint, store_key bigint, movie_key bigint, "
        "sales_amount decimal(18,2), month int")
REJECTED = ("payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, amount decimal(5,2), "
            "payment_date timestamp_ntz, month int")
DATES = ("date_key int, date date, year smallint, quarter smallint, month smallint, day smallint, week smallint, is_weekend boolean")
MONTH_REVENUE = "store_month smallint, country string, revenue decimal(28,2), month int"


def month_number(date: str = "payment_date") -> Column:
    """A date's month as the number yyyymm."""
    return (F.year(date) * 100 + F.month(date)).cast("int")


def months_of(payment: DataFrame) -> list[int]:
    """The months with a payment, earliest first."""
    found = payment.where(F.col("payment_date").isNotNull()).select(month_number().alias("month")).distinct().collect()
    return sorted(r.month for r in found)


def load_sales_month(t: Tables, month: int, folder: str) -> None:
    """Append one month's payments to the stored star.

    A payment is accepted if its customer, its rental, and the rented copy with its film and store
    exist; the others are stored apart. Keys go on from the greatest stored one, in payment_id order.
    """
    spark, path = t.spark, f"{folder}/factsales"
    payments = t.payment.where(month_number() == month)
    fact = stored_table(spark, path, FACT)
    known = fact.where(F.col("month") == month).select("payment_id").unionByName(
        stored_table(spark, f"{folder}/rejected", REJECTED).where(F.col("month") == month).select("payment_id"))
    copies = (rental_copies(t.rental, t.inventory).join(t.film.select("film_id"), "film_id", "left_semi")
              .join(t.store.select("store_id"), "store_id", "left_semi"))
    customers = t.renter.select("customer_id").distinct().withColumn("is_customer", F.lit(True))
    fresh = pin(payments.distinct().join(known, "payment_id", "left_anti").join(copies, "rental_id", "left")
                .join(customers, "customer_id", "left")
                .withColumn("accepted", F.col("store_id").isNotNull() & F.col("is_customer").isNotNull())
                .withColumn("month", F.lit(month)))

    days = stored_table(spark, f"{folder}/dimdate", DATES)
    dimdate(payments).join(days.select("date_key"), "date_key", "left_anti").write.mode("append").parquet(f"{folder}/dimdate")
    rejected = fresh.where(~F.col("accepted")).select("payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date", "month")
    rejected.write.mode("append").partitionBy("month").parquet(f"{folder}/rejected")
    last = fact.agg(F.max("sales_key")).first()[0] or 0
    sales = fresh.where("accepted").select(
        "payment_id", date_key("payment_date").alias("date_key"), F.col("customer_id").alias("customer_key"),
        F.col("store_id").alias("store_key"), F.col("film_id").alias("movie_key"),
        F.col("amount").cast("decimal(18,2)").alias("sales_amount"), "month")
    dense_keys(sales, "sales_key", ["payment_id"], start=last + 1).write.mode("append").partitionBy("month").parquet(path)


def stored_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The stored sales fact."""
    return stored_table(spark, f"{folder}/factsales", FACT).select(
        "sales_key", "date_key", "customer_key", "store_key", "movie_key", "sales_amount")


def load_revenue_month(t: Tables, month: int, folder: str) -> None:
    """Merge one month's revenue into the stored cube by month of the year and country of the store.

    Each load month keeps its own sums, a few rows that a repeated load replaces. The cube is
    summed from them, never from the payments of other months.
    """
    payments = t.payment.where(month_number() == month).select("payment_id", "rental_id", "amount", "payment_date").distinct()
    countries = t.store.select("store_id", "address_id").join(t.address.select("address_id", "country"), "address_id", "left")
    sums = (payments.join(rental_copies(t.rental, t.inventory), "rental_id").join(countries, "store_id")
            .groupBy(F.month("payment_date").cast("smallint").alias("store_month"), "country")
            .agg(F.sum("amount").cast("decimal(28,2)").alias("revenue")).withColumn("month", F.lit(month)))
    path = f"{folder}/month_revenue"
    stored_table(t.spark, path, MONTH_REVENUE)
    replace_partitions(sums, path, "month")
    parts = stored_table(t.spark, path, MONTH_REVENUE).select(F.col("store_month").alias("month"), "country", "revenue")
    cube = parts.cube("month", "country").agg(F.grouping_id().cast("int").alias("grouping_level"),
                                              F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    cube.select("month", "country", "grouping_level", "revenue").coalesce(1).write.mode("overwrite").parquet(f"{folder}/cube")


def monthly_sales_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All payments loaded month by month into a fresh star; the stored fact."""
    t, folder = Tables(spark, source_dir), scratch_dir(spark, "monthly-sales")
    for month in months_of(t.payment):
        load_sales_month(t, month, folder)
    return stored_sales(spark, folder)


def monthly_cube_update_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All payments merged month by month into a fresh revenue cube; the stored cube."""
    t, folder = Tables(spark, source_dir), scratch_dir(spark, "monthly-cube")
    for month in months_of(t.payment):
        load_revenue_month(t, month, folder)
    return spark.read.parquet(f"{folder}/cube")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

MONTHLY_SALES_LOAD_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment WHERE customer_id IN (SELECT customer_id FROM renter))
SELECT row_number() OVER (ORDER BY year(payment_date), month(payment_date), payment_id) AS sales_key,
       CAST(year(payment_date) * 10000 + month(payment_date) * 100 + day(payment_date) AS INTEGER) AS date_key,
       p.customer_id AS customer_key, i.store_id AS store_key, i.film_id AS movie_key, CAST(amount AS DECIMAL(18,2)) AS sales_amount
FROM p JOIN rental r USING (rental_id) JOIN inventory i USING (inventory_id) JOIN film f ON f.film_id = i.film_id
JOIN store s ON s.store_id = i.store_id
"""

MONTHLY_CUBE_UPDATE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment)
SELECT CAST(month(payment_date) AS SMALLINT) AS month, a.country,
       CAST(grouping(month(payment_date)) * 2 + grouping(a.country) AS INTEGER) AS grouping_level, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM p JOIN rental r USING (rental_id) JOIN inventory i USING (inventory_id) JOIN store s ON s.store_id = i.store_id
LEFT JOIN address a ON a.address_id = s.address_id GROUP BY CUBE (month(payment_date), a.country)
"""
