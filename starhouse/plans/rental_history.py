"""Customers as they were: a dimension with validity periods, and payments linked to the record of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.operators.rows import latest_per_key
from starhouse.session import Tables, scratch_dir


def customer_versions(renter: DataFrame, address: DataFrame) -> DataFrame:
    """One row per version of a customer, numbered from 1, with its place and validity period.

    A version holds from ``valid_from`` up to, but without, ``valid_to``. The first version has no
    start and the last no end. Of rows with the same customer and time, the greatest by the other
    columns counts, so the order of arrival doesn't matter.
    """
    others = [c for c in renter.columns if c not in ("customer_id", "last_update")]
    versions = latest_per_key(renter, ["customer_id", "last_update"], others)
    in_order = Window.partitionBy("customer_id").orderBy("last_update")
    number = F.row_number().over(in_order)
    places = address.select("address_id", "district", "city", "country")
    return (versions.withColumn("version", number)
            .withColumn("valid_from", F.when(number > 1, F.col("last_update")))
            .withColumn("valid_to", F.lead("last_update").over(in_order))
            .join(places, "address_id", "left"))


def payments_with_history(payment: DataFrame, versions: DataFrame) -> DataFrame:
    """Each payment with the customer's record that was valid when it was made.

    The join is on the customer, of whom there are a few versions, and the period picks one of them.
    Payments of unknown customers stay, with nulls.
    """
    v = versions.select(F.col("customer_id").alias("_customer"), "valid_from", "valid_to", "version", "store_id", "email",
                        "district", "city", "country")
    valid = ((F.col("customer_id") == F.col("_customer"))
             & (F.col("valid_from").isNull() | (F.col("payment_date") >= F.col("valid_from")))
             & (F.col("valid_to").isNull() | (F.col("payment_date") < F.col("valid_to"))))
    paid = payment.select("payment_id", "customer_id", "payment_date", "amount").distinct()
    return paid.join(v, valid, "left").select("payment_id", "customer_id", "payment_date", "amount", "version", "store_id",
                                              "email", "district", "city", "country")


def payment_customer_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the customer dimension with history and link every payment to it."""
    t, path = Tables(spark, source_dir), scratch_dir(spark, "customer-history")
    customer_versions(t.renter, t.address).write.parquet(path)
    return payments_with_history(t.payment, spark.read.parquet(path))


PAYMENT_CUSTOMER_HISTORY_SQL = """
WITH d AS (SELECT *, row_number() OVER (PARTITION BY customer_id, last_update ORDER BY store_id DESC NULLS LAST, first_name DESC NULLS LAST,
             last_name DESC NULLS LAST, email DESC NULLS LAST, address_id DESC NULLS LAST, activebool DESC NULLS LAST,
             create_date DESC NULLS LAST, active DESC NULLS LAST) AS nth FROM renter),
v AS (SELECT *, row_number() OVER w AS version, lead(last_update) OVER w AS valid_to
      FROM d WHERE nth = 1 WINDOW w AS (PARTITION BY customer_id ORDER BY last_update))
SELECT payment_id, p.customer_id, payment_date, amount, CAST(version AS INTEGER) AS version, v.store_id, email, district, city, country
FROM (SELECT DISTINCT payment_id, customer_id, payment_date, amount FROM payment) p
LEFT JOIN v ON v.customer_id = p.customer_id AND (version = 1 OR payment_date >= v.last_update) AND (valid_to IS NULL OR payment_date < valid_to)
LEFT JOIN address a ON a.address_id = v.address_id
"""
