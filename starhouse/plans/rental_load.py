"""Rental star load: build, validate and store the four dimensions and the fact.

Every star table is pinned in the shared checkpoint folder before validation,
so the checks and the writes see the same rows and surrogate keys.  Nothing is
written unless every NOT NULL rule holds and every fact key finds its
dimension row; dimensions are written before the fact, all in overwrite mode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators import quality as Q
from starhouse.plans import rental
from starhouse.session import Tables, pin, scratch_dir, unique_name
from starhouse.sources.catalog import ensure_namespace

STAR_ORDER = ["dimdate", "dimcustomer", "dimstore", "dimmovie", "factsales"]

# Columns of the rental star declared NOT NULL.
NOT_NULL = {
    "dimdate": ["date_key", "date", "year", "quarter", "month", "day", "week", "is_weekend"],
    "dimcustomer": ["customer_key", "customer_id", "first_name", "last_name", "address", "district", "city",
                    "country", "phone", "create_date", "start_date", "end_date"],
    "dimstore": ["store_key", "store_id", "address", "district", "city", "country", "manager_first_name",
                 "manager_last_name", "start_date", "end_date"],
    "dimmovie": ["movie_key", "film_id", "title", "description", "language_id", "rental_duration", "rating",
                 "special_features"],
    "factsales": ["sales_key", "date_key", "customer_key", "store_key", "movie_key", "sales_amount"],
}

# Fact keys and the dimension key each must find.
FACT_LINKS = [("date_key", "dimdate"), ("customer_key", "dimcustomer"), ("store_key", "dimstore"),
              ("movie_key", "dimmovie")]


class StarRejected(RuntimeError):
    """The rental star broke a rule; nothing was written."""


def violations(star: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule_name, violations) for NOT NULL rules and fact-to-dimension keys."""
    parts = [Q.rule_counts(star[n], {f"{c}:not_null": F.col(c).isNull() for c in cols})
             .select(F.lit(n).alias("table_name"), "*") for n, cols in NOT_NULL.items()]
    for key, dim in FACT_LINKS:
        parts.append(Q.orphans(star["factsales"], key, star[dim], key).select(
            F.lit("factsales").alias("table_name"), F.lit(f"{key}:in_{dim}").alias("rule_name"),
            F.col("orphans").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_and_store(spark: SparkSession, t: Tables, namespace: str, location: str,
                    as_of: dt.date = rental.DEFAULT_AS_OF) -> DataFrame:
    """Build, validate and store the rental star; returns (table_name, row_count)."""
    star = {n: pin(df) for n, df in rental.build_star(t, as_of).items()}
    broken = [(r.table_name, r.rule_name, r.violations)
              for r in violations(star).where(F.col("violations") > 0).collect()]
    if broken:
        raise StarRejected(f"rental star rules broken: {broken}")
    ensure_namespace(spark, namespace, location)
    for name in STAR_ORDER:
        star[name].write.mode("overwrite").format("parquet").saveAsTable(f"{namespace}.{name}")
    rows = [(n, spark.table(f"{namespace}.{n}").count()) for n in STAR_ORDER]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def merge_into_table(spark: SparkSession, path: str, versions: DataFrame) -> DataFrame:
    """Add customer versions to the table at ``path``; returns each customer's current row.

    Versions are appended and the latest is picked on reading, so neither their order of arrival
    nor a repeated delivery matters.
    """
    versions.write.mode("append").parquet(path)
    return rental.current_customers(spark.read.parquet(path))


def cascade_store_keys(spark: SparkSession, t: Tables, key_map: DataFrame, location: str) -> DataFrame:
    """Re-key stores and carry the new keys into staff, renter and inventory.

    ``key_map`` has (old_key, new_key).  Each rewritten table is stored under
    ``location``; the rewritten inventory is returned.
    """
    from starhouse.plans.shop import cascade_keys
    rewritten = {
        "store": cascade_keys(t.store, "store_id", key_map),
        "staff": cascade_keys(t.staff, "store_id", key_map),
        "renter": cascade_keys(t.renter, "store_id", key_map),
        "inventory": cascade_keys(t.inventory, "store_id", key_map),
    }
    for name, df in rewritten.items():
        df.write.parquet(f"{location}/{name}")
    return spark.read.parquet(f"{location}/inventory").select("inventory_id", "film_id", "store_id",
                                                              "last_update")


def rental_star_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the rental star of the given tables in a fresh namespace."""
    return build_and_store(spark, Tables(spark, source_dir), unique_name("rental"),
                           scratch_dir(spark, "rental-star"))


def renter_merge_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every customer version into a fresh stored customer table."""
    return merge_into_table(spark, scratch_dir(spark, "customers"), Tables(spark, source_dir).renter)


RENTAL_STAR_BUILD_SQL = f"""WITH {rental.STAR_CTE}
SELECT 'dimdate' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dimdate
UNION ALL SELECT 'dimcustomer', count(*) FROM dimcustomer
UNION ALL SELECT 'dimstore', count(*) FROM dimstore
UNION ALL SELECT 'dimmovie', count(*) FROM dimmovie
UNION ALL SELECT 'factsales', count(*) FROM fact"""

RENTER_MERGE_VERSIONS_SQL = f"WITH {rental.CURRENT_CUSTOMERS_CTE} SELECT * FROM cur"
