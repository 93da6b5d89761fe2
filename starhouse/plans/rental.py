"""Rental star: normalised shop tables -> dimdate, dimcustomer, dimstore, dimmovie, factsales,
and the revenue reports over either form.

Shop tables carry repeated deliveries: payments can arrive twice (identical rows)
and customers arrive as successive versions.  Payments are de-duplicated once by
``payment_id`` and customers reduced to their current version with a partial
``max_by``; every report reads those two frames.

Dimensions are small next to the fact and are joined without hints: adaptive
execution measures them at run time and broadcasts the ones under
``spark.sql.autoBroadcastJoinThreshold``, falling back to a shuffle join (with
skew splitting) beyond it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.text import array_literal_text
from starhouse.functions.timeparts import date_key, is_weekend
from starhouse.operators.keys import dense_keys
from starhouse.operators.quality import side_by_side
from starhouse.operators.rows import current_rows
from starhouse.session import Tables

DEFAULT_AS_OF = dt.date(2018, 1, 1)


# ---------------------------------------------------------------- cleaned sources

def unique_payments(payment: DataFrame, cluster_by: str | None = "rental_id",
                    columns: list[str] | None = None) -> DataFrame:
    """Payments with identical repeated rows counted once.

    Repeated deliveries are whole-row copies sharing a payment_id, so only
    ``payment_id`` and the ``columns`` a caller reads (all by default) take part,
    and the scan reads just those.  The de-duplication shuffle is
    hash-partitioned on ``cluster_by``, so a following join or aggregation on
    that column reuses it instead of shuffling the payments a second time.  Pass None
    where that column may hold very many payments of one value, such as a customer's:
    they are then spread evenly, and sums per value start in each task.
    Filters on the kept columns are pushed below the de-duplication.
    """
    if columns is not None:
        keep = dict.fromkeys(["payment_id", *([cluster_by] if cluster_by else []), *columns])
        payment = payment.select(*keep)
    return (payment.repartition(cluster_by) if cluster_by else payment).distinct()


def current_customers(renter: DataFrame) -> DataFrame:
    """Each customer's current row: greatest last_update, ties broken by the other
    columns in table order (NULLs lowest, false below true, text by code point)."""
    return current_rows(renter, "customer_id", "last_update")


# ---------------------------------------------------------------- star

def dimdate(payment: DataFrame) -> DataFrame:
    """One row per calendar day with a payment, keyed yyyymmdd."""
    days = payment.select(F.to_date("payment_date").alias("date")).where(F.col("date").isNotNull()).distinct()
    d = F.col("date")
    return days.select(
        date_key(d).alias("date_key"), d,
        F.year(d).cast("smallint").alias("year"), F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"), F.dayofmonth(d).cast("smallint").alias("day"),
        F.weekofyear(d).cast("smallint").alias("week"), is_weekend(d).alias("is_weekend"))


def dimcustomer(renter: DataFrame, address: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Current customers with their address flattened in, stamped with the load date."""
    cur = current_customers(renter)
    addr = address.select("address_id", "address", "address2", "district", "city", "country",
                          "postal_code", "phone")
    j = cur.join(addr, "address_id", "left")
    return j.select(
        F.col("customer_id").alias("customer_key"), "customer_id", "first_name", "last_name", "email",
        "address", "address2", "district", "city", "country", "postal_code", "phone",
        F.col("active").cast("smallint").alias("active"), "create_date",
        F.lit(as_of).cast("date").alias("start_date"), F.lit(as_of).cast("date").alias("end_date"))


def dimstore(store: DataFrame, address: DataFrame, staff: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stores with their address and manager's name, stamped with the load date."""
    addr = address.select("address_id", "address", "address2", "district", "city", "country", "postal_code")
    mgr = staff.select(F.col("staff_id").alias("manager_staff_id"),
                       F.col("first_name").alias("manager_first_name"),
                       F.col("last_name").alias("manager_last_name"))
    j = store.join(addr, "address_id", "left").join(mgr, "manager_staff_id", "left")
    return j.select(
        F.col("store_id").alias("store_key"), "store_id", "address", "address2", "district", "city",
        "country", "postal_code", "manager_first_name", "manager_last_name",
        F.lit(as_of).cast("date").alias("start_date"), F.lit(as_of).cast("date").alias("end_date"))


def dimmovie(film: DataFrame) -> DataFrame:
    """Films with special features rendered as brace text."""
    return film.select(
        F.col("film_id").alias("movie_key"), "film_id", "title", "description", "release_year",
        "language_id", "original_language_id", F.col("rental_duration").cast("int").alias("rental_duration"),
        F.col("length").cast("int").alias("length"), "rating",
        array_literal_text("special_features").alias("special_features"))


def rental_copies(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """rental_id -> (store_id, film_id) of the rented copy."""
    return rental.select("rental_id", "inventory_id").join(
        inventory.select("inventory_id", "store_id", "film_id"), "inventory_id", "inner"
    ).select("rental_id", "store_id", "film_id")


def factsales(payment: DataFrame, rental: DataFrame, inventory: DataFrame, keyed: bool = True) -> DataFrame:
    """One row per distinct payment with a dense sales_key in payment_id order.

    Reports that never read ``sales_key`` pass ``keyed=False`` and skip the
    numbering pass.
    """
    pay = unique_payments(payment, columns=["customer_id", "amount", "payment_date"])
    j = pay.join(rental_copies(rental, inventory), "rental_id", "left")
    rows = j.select("payment_id", date_key("payment_date").alias("date_key"),
                    F.col("customer_id").alias("customer_key"), F.col("store_id").alias("store_key"),
                    F.col("film_id").alias("movie_key"),
                    F.col("amount").cast("decimal(18,2)").alias("sales_amount"))
    if not keyed:
        return rows.drop("payment_id")
    keyed_rows = dense_keys(rows, "sales_key", [F.col("payment_id").asc()])
    return keyed_rows.select("sales_key", "date_key", "customer_key", "store_key", "movie_key", "sales_amount")


def build_star(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The four dimensions and the fact from a folder of shop tables."""
    return {
        "dimdate": dimdate(t.payment),
        "dimcustomer": dimcustomer(t.renter, t.address, as_of),
        "dimstore": dimstore(t.store, t.address, t.staff, as_of),
        "dimmovie": dimmovie(t.film),
        "factsales": factsales(t.payment, t.rental, t.inventory),
    }


# ---------------------------------------------------------------- star reports

def _fact_with(t: Tables, movie=False, date=False, customer=False, store=False,
               how: str = "left") -> DataFrame:
    """The fact joined to only the dimensions a report needs."""
    f = factsales(t.payment, t.rental, t.inventory, keyed=False)
    if movie:
        f = f.join(dimmovie(t.film).select("movie_key", "title", "rating"), "movie_key", how)
    if date:
        # The date dimension is a function of its key: every fact's date_key has its
        # row (both come from payment_date), so month and day are read off the key
        # instead of joining a dimension that needs another pass over payments.
        if how == "inner":
            f = f.where(F.col("date_key").isNotNull())
        f = f.withColumn("d_month", ((F.col("date_key") / 100).cast("int") % 100).cast("smallint")) \
             .withColumn("d_day", (F.col("date_key") % 100).cast("smallint"))
    if customer:
        f = f.join(dimcustomer(t.renter, t.address).select("customer_key", "city", "district",
                                                             F.col("country").alias("c_country")),
                   "customer_key", how)
    if store:
        f = f.join(dimstore(t.store, t.address, t.staff).select("store_key", F.col("country").alias("s_country")),
                   "store_key", how)
    return f


def _top(df: DataFrame, keys: list[str], measure: str, k: int, tie_keys: list[str] | None = None) -> DataFrame:
    order: list[Column] = [F.col(measure).desc()] + [F.col(c).asc_nulls_last() for c in (tie_keys or keys)]
    return df.orderBy(*order).limit(k)


def top_films(t: Tables, k: int = 10) -> DataFrame:
    """Top grossing movie titles from the star."""
    g = _fact_with(t, movie=True).groupBy("title").agg(F.sum("sales_amount").alias("total_sales"))
    return _top(g, ["title"], "total_sales", k)


def top_cities(t: Tables, k: int = 10) -> DataFrame:
    """Top grossing customer cities from the star (namesakes merged)."""
    g = _fact_with(t, customer=True).groupBy("city").agg(F.sum("sales_amount").alias("total_sales"))
    return _top(g, ["city"], "total_sales", k)


def film_city_month(t: Tables) -> DataFrame:
    """Revenue by movie title, month and customer city, highest first."""
    f = _fact_with(t, movie=True, date=True, customer=True)
    g = f.groupBy("title", F.col("d_month").alias("month"), "city").agg(F.sum("sales_amount").alias("total_sales"))
    return g.orderBy(F.col("total_sales").desc(), F.col("title").asc_nulls_last(),
                     F.col("month").asc_nulls_last(), F.col("city").asc_nulls_last())


def _day_rating(t: Tables, geo: str, measure: str = "revenue") -> DataFrame:
    f = _fact_with(t, movie=True, date=True, customer=True)
    geo_col = F.col("c_country") if geo == "country" else F.col(geo)
    return f.select(F.col("d_day").alias("day"), "rating", geo_col.alias(geo), "sales_amount")


def rollup_day_rating_country(t: Tables, k: int = 20) -> DataFrame:
    """Revenue by day of month, rating and customer country, top k."""
    g = _day_rating(t, "country").groupBy("day", "rating", "country").agg(F.sum("sales_amount").alias("revenue"))
    return _top(g, ["day", "rating", "country"], "revenue", k)


def drilldown_day_rating_district(t: Tables, k: int = 20) -> DataFrame:
    """Revenue by day of month, rating and customer district, top k."""
    g = _day_rating(t, "district").groupBy("day", "rating", "district").agg(F.sum("sales_amount").alias("revenue"))
    return _top(g, ["day", "rating", "district"], "revenue", k)


def slice_rating(t: Tables, rating: str = "PG-13", k: int = 20) -> DataFrame:
    """Revenue by day and customer city for one rating, top k."""
    f = _day_rating(t, "city").where(F.col("rating") == rating)
    g = f.groupBy("day", "rating", "city").agg(F.sum("sales_amount").alias("revenue"))
    return _top(g, ["day", "rating", "city"], "revenue", k, tie_keys=["day", "city"])


def dice(t: Tables, ratings=("PG-13", "PG"), cities=("Bellevue", "Lancaster"), days=(1, 15, 30),
         k: int = 20) -> DataFrame:
    """Revenue for chosen ratings, customer cities and days of month, top k."""
    f = _day_rating(t, "city").where(F.col("rating").isin(*ratings) & F.col("city").isin(*cities)
                                     & F.col("day").isin(*days))
    g = f.groupBy("day", "rating", "city").agg(F.sum("sales_amount").alias("revenue"))
    return _top(g, ["day", "rating", "city"], "revenue", k)


def subtotals(t: Tables, ratings=("PG", "PG-13"), cities=("Bellevue", "Lancaster")) -> DataFrame:
    """Revenue for all eight grouping sets of (day, rating, city), then kept for the
    chosen ratings and cities; a rolled-up column is NULL.

    Rows of other ratings and cities can't reach the result, so they go before
    grouping, which copies every row eight times."""
    f = _day_rating(t, "city").where(F.col("rating").isin(*ratings) & F.col("city").isin(*cities))
    sets = [[a for a, keep in zip(["day", "rating", "city"], bits) if keep]
            for bits in [(1, 1, 1), (1, 1, 0), (1, 0, 1), (0, 1, 1), (1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0)]]
    g = f.groupingSets(sets, "day", "rating", "city").agg(F.sum("sales_amount").alias("revenue"))
    return g.where(F.col("rating").isin(*ratings) & F.col("city").isin(*cities)) \
            .select("day", "rating", "city", "revenue")


def month_country_cube(t: Tables) -> DataFrame:
    """Cube of revenue over payment month and the store's country.

    grouping_level: 0 pairs, 1 month only, 2 country only, 3 grand total.
    """
    f = _fact_with(t, date=True, store=True, how="inner")
    g = f.cube(F.col("d_month").alias("month"), F.col("s_country").alias("country")).agg(
        F.grouping_id().cast("int").alias("grouping_level"), F.sum("sales_amount").alias("revenue"))
    return g.select("month", "country", "grouping_level", "revenue")


def star_matches_3nf(t: Tables) -> DataFrame:
    """Reconcile distinct payments, the fact and the cube's grand total."""
    pay = unique_payments(t.payment, columns=["amount"]).agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.sum("amount").cast("decimal(38,2)").alias("payments_total"))
    fact = factsales(t.payment, t.rental, t.inventory, keyed=False).agg(
        F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
        F.sum("sales_amount").cast("decimal(38,2)").alias("fact_total"))
    cube = month_country_cube(t).where(F.col("grouping_level") == 3).agg(
        F.sum("revenue").cast("decimal(38,2)").alias("cube_total"))
    out = side_by_side(pay, fact, cube)
    agrees = ((F.col("payments") == F.col("fact_rows"))
              & F.col("payments_total").eqNullSafe(F.col("fact_total"))
              & F.col("fact_total").eqNullSafe(F.col("cube_total")))
    return out.withColumn("agrees", F.coalesce(agrees, F.lit(False)))


# ---------------------------------------------------------------- normalised-table reports

def top_films_3nf(t: Tables, k: int = 10) -> DataFrame:
    """Top grossing films straight from payments through rental and copy; payments that reach no
    film are one group without id and title."""
    pay = unique_payments(t.payment, columns=["amount"]).select("rental_id", "amount")
    j = (pay.join(t.rental.select("rental_id", "inventory_id"), "rental_id", "left")
         .join(t.inventory.select("inventory_id", "film_id"), "inventory_id", "left")
         .join(t.film.select(F.col("film_id").alias("id"), "title"), F.col("film_id") == F.col("id"), "left"))
    g = j.groupBy("id", "title").agg(F.sum("amount").alias("gross_revenue"))
    return g.orderBy(F.col("gross_revenue").desc(), F.col("id").asc_nulls_last()).limit(k)


def _paid_by_city(t: Tables) -> DataFrame:
    pay = unique_payments(t.payment, None, ["customer_id", "rental_id", "amount", "payment_date"])
    cur = current_customers(t.renter).select("customer_id", "address_id")
    return pay.join(cur, "customer_id", "inner").join(t.address.select("address_id", "city"), "address_id", "inner")


def top_cities_3nf(t: Tables, k: int = 10) -> DataFrame:
    """Top grossing customer cities from the shop tables."""
    g = _paid_by_city(t).groupBy("city").agg(F.sum("amount").alias("gross_revenue"))
    return g.orderBy(F.col("gross_revenue").desc(), F.col("city").asc_nulls_last()).limit(k)


def film_city_month_3nf(t: Tables) -> DataFrame:
    """Revenue by film title, customer city and month (any year) from the shop tables."""
    j = (_paid_by_city(t).join(t.rental.select("rental_id", "inventory_id"), "rental_id", "inner")
         .join(t.inventory.select("inventory_id", "film_id"), "inventory_id", "inner")
         .join(t.film.select("film_id", "title"), "film_id", "inner"))
    g = j.groupBy("title", "city", F.month("payment_date").alias("month")).agg(
        F.sum("amount").alias("gross_revenue"))
    return g.orderBy(F.col("month").asc(), F.col("gross_revenue").desc(), F.col("title").asc(), F.col("city").asc())


# ---------------------------------------------------------------- jobs over a folder of tables

def dimdate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension."""
    return dimdate(Tables(spark, source_dir).payment)


def dimcustomer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension, stamped with the default load date."""
    t = Tables(spark, source_dir)
    return dimcustomer(t.renter, t.address)


def dimstore_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The store dimension, stamped with the default load date."""
    t = Tables(spark, source_dir)
    return dimstore(t.store, t.address, t.staff)


def dimmovie_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The movie dimension."""
    return dimmovie(Tables(spark, source_dir).film)


def factsales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact."""
    t = Tables(spark, source_dir)
    return factsales(t.payment, t.rental, t.inventory)


def _job(fn):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(Tables(spark, source_dir))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = fn.__doc__
    return run


top_films_job = _job(top_films)
top_cities_job = _job(top_cities)
film_city_month_job = _job(film_city_month)
rollup_day_rating_country_job = _job(rollup_day_rating_country)
drilldown_day_rating_district_job = _job(drilldown_day_rating_district)
slice_pg13_job = _job(slice_rating)
dice_rating_city_day_job = _job(dice)
subtotals_rating_city_job = _job(subtotals)
month_country_cube_job = _job(month_country_cube)
star_matches_3nf_job = _job(star_matches_3nf)
top_films_3nf_job = _job(top_films_3nf)
top_cities_3nf_job = _job(top_cities_3nf)
film_city_month_3nf_job = _job(film_city_month_3nf)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

CURRENT_CUSTOMERS_CTE = """
cur AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC NULLS LAST,
    store_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
    address_id DESC NULLS LAST, activebool DESC NULLS LAST, create_date DESC NULLS LAST,
    active DESC NULLS LAST) AS rn FROM renter) WHERE rn = 1)
"""

_DATE_KEY = "CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"

STAR_CTE = f"""
{CURRENT_CUSTOMERS_CTE},
pay AS (SELECT DISTINCT * FROM payment),
fact AS (
  SELECT row_number() OVER (ORDER BY p.payment_id) AS sales_key, {_DATE_KEY.format(d='p.payment_date')} AS date_key,
         p.customer_id AS customer_key, i.store_id AS store_key, i.film_id AS movie_key,
         CAST(p.amount AS DECIMAL(18,2)) AS sales_amount
  FROM pay p LEFT JOIN rental r ON r.rental_id = p.rental_id
  LEFT JOIN inventory i ON i.inventory_id = r.inventory_id),
dimdate AS (
  SELECT DISTINCT {_DATE_KEY.format(d='CAST(payment_date AS DATE)')} AS date_key,
         CAST(payment_date AS DATE) AS date,
         CAST(year(payment_date) AS SMALLINT) AS year, CAST(quarter(payment_date) AS SMALLINT) AS quarter,
         CAST(month(payment_date) AS SMALLINT) AS month, CAST(day(payment_date) AS SMALLINT) AS day,
         CAST(weekofyear(payment_date) AS SMALLINT) AS week, dayofweek(payment_date) IN (0, 6) AS is_weekend
  FROM payment WHERE payment_date IS NOT NULL),
dimcustomer AS (
  SELECT c.customer_id AS customer_key, c.customer_id, c.first_name, c.last_name, c.email, a.address, a.address2,
         a.district, a.city, a.country, a.postal_code, a.phone, CAST(c.active AS SMALLINT) AS active,
         c.create_date, DATE '2018-01-01' AS start_date, DATE '2018-01-01' AS end_date
  FROM cur c LEFT JOIN address a ON a.address_id = c.address_id),
dimstore AS (
  SELECT s.store_id AS store_key, s.store_id, a.address, a.address2, a.district, a.city, a.country, a.postal_code,
         m.first_name AS manager_first_name, m.last_name AS manager_last_name,
         DATE '2018-01-01' AS start_date, DATE '2018-01-01' AS end_date
  FROM store s LEFT JOIN address a ON a.address_id = s.address_id
  LEFT JOIN staff m ON m.staff_id = s.manager_staff_id),
dimmovie AS (
  SELECT film_id AS movie_key, film_id, title, description, release_year, language_id, original_language_id,
         CAST(rental_duration AS INTEGER) AS rental_duration, CAST(length AS INTEGER) AS length, rating,
         CASE WHEN special_features IS NULL THEN NULL ELSE '{{' || array_to_string(list_transform(special_features, lambda x:
           CASE WHEN regexp_matches(x, '[\\s,"{{}}\\\\]') OR x = '' THEN '"' || replace(replace(x, '\\', '\\\\'),
           '"', '\\"') || '"' ELSE x END), ',') || '}}' END AS special_features
  FROM film)
"""

DIMDATE_SQL = f"WITH {STAR_CTE} SELECT * FROM dimdate"
DIMCUSTOMER_SQL = f"WITH {STAR_CTE} SELECT * FROM dimcustomer"
DIMSTORE_SQL = f"WITH {STAR_CTE} SELECT * FROM dimstore"
DIMMOVIE_SQL = f"WITH {STAR_CTE} SELECT * FROM dimmovie"
FACTSALES_SQL = f"WITH {STAR_CTE} SELECT * FROM fact"

_FULL = f"""WITH {STAR_CTE}, j AS (
  SELECT f.sales_amount, m.title, m.rating, d.month AS d_month, d.day AS d_day, c.city, c.district, c.country
  FROM fact f LEFT JOIN dimmovie m ON m.movie_key = f.movie_key LEFT JOIN dimdate d ON d.date_key = f.date_key
  LEFT JOIN dimcustomer c ON c.customer_key = f.customer_key)"""

TOP_FILMS_SQL = f"""{_FULL} SELECT title, CAST(sum(sales_amount) AS DECIMAL(28,2)) AS total_sales FROM j
GROUP BY title ORDER BY total_sales DESC, title ASC NULLS LAST LIMIT 10"""
TOP_CITIES_SQL = f"""{_FULL} SELECT city, CAST(sum(sales_amount) AS DECIMAL(28,2)) AS total_sales FROM j
GROUP BY city ORDER BY total_sales DESC, city ASC NULLS LAST LIMIT 10"""
FILM_CITY_MONTH_SQL = f"""{_FULL} SELECT title, d_month AS month, city,
CAST(sum(sales_amount) AS DECIMAL(28,2)) AS total_sales FROM j GROUP BY title, d_month, city
ORDER BY total_sales DESC, title NULLS LAST, month NULLS LAST, city NULLS LAST"""
ROLLUP_DAY_RATING_COUNTRY_SQL = f"""{_FULL} SELECT d_day AS day, rating, country,
CAST(sum(sales_amount) AS DECIMAL(28,2)) AS revenue FROM j GROUP BY 1, 2, 3
ORDER BY revenue DESC, day NULLS LAST, rating NULLS LAST, country NULLS LAST LIMIT 20"""
DRILLDOWN_DAY_RATING_DISTRICT_SQL = f"""{_FULL} SELECT d_day AS day, rating, district,
CAST(sum(sales_amount) AS DECIMAL(28,2)) AS revenue FROM j GROUP BY 1, 2, 3
ORDER BY revenue DESC, day NULLS LAST, rating NULLS LAST, district NULLS LAST LIMIT 20"""
SLICE_PG13_SQL = f"""{_FULL} SELECT d_day AS day, rating, city,
CAST(sum(sales_amount) AS DECIMAL(28,2)) AS revenue FROM j WHERE rating = 'PG-13' GROUP BY 1, 2, 3
ORDER BY revenue DESC, day NULLS LAST, city NULLS LAST LIMIT 20"""
DICE_RATING_CITY_DAY_SQL = f"""{_FULL} SELECT d_day AS day, rating, city,
CAST(sum(sales_amount) AS DECIMAL(28,2)) AS revenue FROM j
WHERE rating IN ('PG-13', 'PG') AND city IN ('Bellevue', 'Lancaster') AND d_day IN (1, 15, 30) GROUP BY 1, 2, 3
ORDER BY revenue DESC, day NULLS LAST, rating NULLS LAST, city NULLS LAST LIMIT 20"""
SUBTOTALS_RATING_CITY_SQL = f"""{_FULL} SELECT * FROM (SELECT d_day AS day, rating, city,
CAST(sum(sales_amount) AS DECIMAL(28,2)) AS revenue FROM j GROUP BY CUBE (d_day, rating, city))
WHERE rating IN ('PG', 'PG-13') AND city IN ('Bellevue', 'Lancaster')"""
MONTH_COUNTRY_CUBE_SQL = f"""WITH {STAR_CTE} SELECT d.month, s.country,
CAST(grouping(d.month, s.country) AS INTEGER) AS grouping_level,
CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS revenue
FROM fact f JOIN dimdate d ON d.date_key = f.date_key JOIN dimstore s ON s.store_key = f.store_key
GROUP BY CUBE (d.month, s.country)"""
STAR_MATCHES_3NF_SQL = f"""WITH {STAR_CTE},
cube_ AS (SELECT sum(f.sales_amount) AS t FROM fact f JOIN dimdate d ON d.date_key = f.date_key
          JOIN dimstore s ON s.store_key = f.store_key),
x AS (SELECT (SELECT CAST(count(*) AS BIGINT) FROM pay) AS payments,
             (SELECT CAST(sum(amount) AS DECIMAL(38,2)) FROM pay) AS payments_total,
             (SELECT CAST(count(*) AS BIGINT) FROM fact) AS fact_rows,
             (SELECT CAST(sum(sales_amount) AS DECIMAL(38,2)) FROM fact) AS fact_total,
             (SELECT CAST(t AS DECIMAL(38,2)) FROM cube_) AS cube_total)
SELECT *, coalesce(payments = fact_rows AND payments_total IS NOT DISTINCT FROM fact_total
                   AND fact_total IS NOT DISTINCT FROM cube_total, false) AS agrees FROM x"""

TOP_FILMS_3NF_SQL = """WITH pay AS (SELECT DISTINCT * FROM payment)
SELECT f.film_id AS id, f.title, CAST(sum(p.amount) AS DECIMAL(15,2)) AS gross_revenue
FROM pay p LEFT JOIN rental r ON r.rental_id = p.rental_id LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN film f ON f.film_id = i.film_id GROUP BY f.film_id, f.title
ORDER BY gross_revenue DESC, id ASC NULLS LAST LIMIT 10"""
TOP_CITIES_3NF_SQL = f"""WITH {CURRENT_CUSTOMERS_CTE}, pay AS (SELECT DISTINCT * FROM payment)
SELECT a.city, CAST(sum(p.amount) AS DECIMAL(15,2)) AS gross_revenue
FROM pay p JOIN cur c ON c.customer_id = p.customer_id JOIN address a ON a.address_id = c.address_id
GROUP BY a.city ORDER BY gross_revenue DESC, a.city ASC NULLS LAST LIMIT 10"""
FILM_CITY_MONTH_3NF_SQL = f"""WITH {CURRENT_CUSTOMERS_CTE}, pay AS (SELECT DISTINCT * FROM payment)
SELECT f.title, a.city, CAST(month(p.payment_date) AS INTEGER) AS month,
       CAST(sum(p.amount) AS DECIMAL(15,2)) AS gross_revenue
FROM pay p JOIN rental r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id JOIN cur c ON c.customer_id = p.customer_id
JOIN address a ON a.address_id = c.address_id
GROUP BY 1, 2, 3 ORDER BY month, gross_revenue DESC, title, city"""
