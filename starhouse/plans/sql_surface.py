"""The shop's views and helper functions for SQL users.

``register_views`` exposes the views over a folder of shop tables as session
temporary views, so ``spark.sql("SELECT * FROM sales_by_store")`` works as it
did against the shop database.  ``register_functions`` adds SQL scalar
functions written in SQL itself (no Python), so they stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from starhouse.plans import shop
from starhouse.session import Tables

# View name -> the job building it from a folder of tables.
VIEWS = {
    "customer_list": lambda t: shop.customer_list(t.renter, t.address),
    "staff_list": lambda t: shop.staff_list(t.staff, t.address),
    "film_list": lambda t: shop.film_list(t.film, t.film_category, t.category, t.film_actor, t.actor),
    "nicer_but_slower_film_list": lambda t: shop.film_list(t.film, t.film_category, t.category, t.film_actor, t.actor, nicer=True),
    "sales_by_film_category": shop.sales_by_film_category,
    "sales_by_store": shop.sales_by_store,
    "category_film_titles": lambda t: shop.category_film_titles(t.category, t.film_category, t.film),
}

# SQL scalar functions: name -> definition (parameters, return type, body).
FUNCTIONS = {
    "date_key": "(ts TIMESTAMP_NTZ) RETURNS INT RETURN CAST(year(ts) * 10000 + month(ts) * 100 + day(ts) AS INT)",
    "month_last_day": "(ts TIMESTAMP_NTZ) RETURNS DATE RETURN last_day(ts)",
    "capitalize_word": "(s STRING) RETURNS STRING RETURN concat(upper(substring(s, 1, 1)), lower(substring(s, 2)))",
    "epoch_ms_to_second": ("(ms BIGINT) RETURNS TIMESTAMP_NTZ "
                           "RETURN timestampadd(SECOND, floor(ms / 1000), TIMESTAMP_NTZ'1970-01-01 00:00:00')"),
}


def register_views(spark: SparkSession, source_dir: str) -> list[str]:
    """Create or replace the shop views as temporary views; returns their names."""
    t = Tables(spark, source_dir)
    for name, build in VIEWS.items():
        build(t).createOrReplaceTempView(name)
    return list(VIEWS)


def register_functions(spark: SparkSession) -> list[str]:
    """Create or replace the SQL scalar functions as temporary functions."""
    for name, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(FUNCTIONS)
