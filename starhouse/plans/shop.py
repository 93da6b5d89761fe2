"""Rental-shop views, routines and checks, answered for all ids at once.

The shop's database answers many questions one id per call (is this copy in
stock? what does this customer owe?).  Here each is a set-based job over every
id, with the id as an optional filter, so one plan serves the whole table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.text import capitalize, concat_strict, group_concat_distinct, sorted_join
from starhouse.functions.timeparts import ntz_literal
from starhouse.operators import quality as Q
from starhouse.operators.rows import duplicate_rows
from starhouse.plans.rental import CURRENT_CUSTOMERS_CTE, current_customers, unique_payments
from starhouse.session import Tables, pin

# Ratings a film may carry.
RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]
# Inclusive range of the release-year domain.
YEAR_RANGE = (1901, 2155)
# Stop words removed from search terms by default.
DEFAULT_STOP_WORDS = ["a", "an", "and", "in", "of", "the", "who", "must", "to", "story"]

# Declared key of each shop table.
SHOP_KEYS = {
    "renter": ["customer_id"], "address": ["address_id"], "store": ["store_id"], "staff": ["staff_id"],
    "film": ["film_id"], "category": ["category_id"], "film_category": ["film_id", "category_id"],
    "inventory": ["inventory_id"], "rental": ["rental_id"], "payment": ["payment_id"],
}

# Declared links: (child table, child column, parent table, parent column).
SHOP_LINKS = [
    ("renter", "store_id", "store", "store_id"),
    ("staff", "store_id", "store", "store_id"),
    ("inventory", "store_id", "store", "store_id"),
    ("renter", "address_id", "address", "address_id"),
    ("store", "address_id", "address", "address_id"),
    ("staff", "address_id", "address", "address_id"),
    ("store", "manager_staff_id", "staff", "staff_id"),
    ("rental", "staff_id", "staff", "staff_id"),
    ("payment", "staff_id", "staff", "staff_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("film_category", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("payment", "customer_id", "renter", "customer_id"),
    ("payment", "rental_id", "rental", "rental_id"),
]


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- stock and holders

def open_rentals(rental: DataFrame) -> DataFrame:
    """Rentals whose copy is still out (no return stamped)."""
    return rental.where(F.col("return_date").isNull())


def inventory_in_stock(inventory: DataFrame, rental: DataFrame,
                       inventory_ids: Sequence[int] | None = None) -> DataFrame:
    """in_stock per copy: false when some rental of it is open, else true."""
    inv = inventory.select("inventory_id")
    if inventory_ids is not None:
        inv = inv.where(F.col("inventory_id").isin(list(inventory_ids)))
    out_ids = open_rentals(rental).select(F.col("inventory_id").alias("_out")).distinct()
    j = inv.join(out_ids, inv["inventory_id"] == out_ids["_out"], "left")
    return j.select("inventory_id", F.col("_out").isNull().alias("in_stock"))


def _copies(inventory: DataFrame, film_id: int | None, store_id: int | None) -> DataFrame:
    inv = inventory.select("film_id", "store_id", "inventory_id")
    if film_id is not None:
        inv = inv.where(F.col("film_id") == film_id)
    if store_id is not None:
        inv = inv.where(F.col("store_id") == store_id)
    return inv


def film_in_stock(inventory: DataFrame, rental: DataFrame, film_id: int | None = None,
                  store_id: int | None = None) -> DataFrame:
    """Copies with no open rental, for all films and stores or the given ones."""
    return _copies(inventory, film_id, store_id).join(
        open_rentals(rental).select("inventory_id"), "inventory_id", "left_anti") \
        .select("film_id", "store_id", "inventory_id")


def film_not_in_stock(inventory: DataFrame, rental: DataFrame, film_id: int | None = None,
                      store_id: int | None = None) -> DataFrame:
    """Copies with at least one open rental (each copy once)."""
    return _copies(inventory, film_id, store_id).join(
        open_rentals(rental).select("inventory_id"), "inventory_id", "left_semi") \
        .select("film_id", "store_id", "inventory_id")


def inventory_held_by_customer(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """The customer on each copy's open rental (latest rental_date, then rental_id), else NULL."""
    holder = open_rentals(rental).groupBy("inventory_id").agg(
        F.max_by("customer_id", F.struct("rental_date", "rental_id")).alias("customer_id"))
    return inventory.select("inventory_id").join(holder, "inventory_id", "left")


# ---------------------------------------------------------------- balances and rewards

def customer_balance(renter: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame,
                     payment: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rental fees plus late fees minus payments, per customer, up to ``as_of``.

    Late fees are 1.00 per whole day beyond the film's rental duration, for
    returned rentals only.  Fees and payments are aggregated per customer
    separately (partial aggregation) and joined once.
    """
    cutoff = ntz_literal(as_of)
    r = rental.where(F.col("rental_date") <= cutoff).select("customer_id", "inventory_id", "rental_date",
                                                             "return_date")
    films = inventory.select("inventory_id", "film_id").join(
        film.select("film_id", "rental_rate", "rental_duration"), "film_id", "inner")
    rf = r.join(films, "inventory_id", "left")
    days = F.floor(F.timestamp_diff("SECOND", F.col("rental_date"), F.col("return_date")) / F.lit(86400))
    late = F.when(F.col("return_date").isNotNull(),
                  F.greatest(F.lit(0), days - F.col("rental_duration"))).otherwise(F.lit(0))
    fees = rf.groupBy("customer_id").agg(
        F.coalesce(F.sum("rental_rate"), F.lit(0)).cast("decimal(38,2)").alias("fees"),
        F.sum(late).cast("decimal(38,2)").alias("late_fees"))
    pay = unique_payments(payment, None, ["customer_id", "amount", "payment_date"])
    paid = pay.where(F.col("payment_date") <= cutoff).groupBy("customer_id").agg(
        F.sum("amount").cast("decimal(38,2)").alias("paid"))
    customers = renter.select("customer_id").distinct()
    j = customers.join(fees, "customer_id", "left").join(paid, "customer_id", "left")
    zero = F.lit(0).cast("decimal(38,2)")
    balance = (F.coalesce("fees", zero) + F.coalesce("late_fees", zero) - F.coalesce("paid", zero))
    return j.select("customer_id", balance.cast("decimal(38,2)").alias("balance"))


def reward_month(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month three months before ``as_of``'s month."""
    y, m = as_of.year, as_of.month - 3
    while m < 1:
        y, m = y - 1, m + 12
    first = dt.date(y, m, 1)
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def rewards_report(payment: DataFrame, renter: DataFrame, min_purchases: int, min_amount: float,
                   as_of: dt.date) -> DataFrame:
    """Current rows of customers with more than ``min_purchases`` payments and more
    than ``min_amount`` spent in the reward month (both strict)."""
    if min_purchases == 0 or min_amount == 0:
        raise ValueError("minimum purchases and minimum amount must both be non-zero")
    first, last = reward_month(as_of)
    day = F.to_date("payment_date")
    pay = unique_payments(payment, None, ["customer_id", "amount", "payment_date"]) \
        .where((day >= F.lit(first)) & (day <= F.lit(last)))
    qual = pay.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")) \
              .where((F.col("n") > min_purchases) & (F.col("total") > F.lit(min_amount).cast("decimal(20,2)")))
    return current_customers(renter).join(qual.select("customer_id"), "customer_id", "left_semi")


# ---------------------------------------------------------------- search terms, cascades, deletes

def film_search_terms(film: DataFrame, stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Sorted, distinct lower-case words (runs of letters or digits) of title and
    description, stop words removed, no stemming."""
    text = F.lower(F.concat(F.col("title"), F.lit(" "), F.coalesce(F.col("description"), F.lit(""))))
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    terms = F.array_sort(F.array_except(F.array_distinct(words), stops))
    return film.select("film_id", terms.alias("terms"))


def cascade_keys(child: DataFrame, column: str, key_map: DataFrame) -> DataFrame:
    """Replace ``column`` by its new key from ``key_map`` (old_key, new_key); keys
    absent from the map stay, NULLs stay NULL.  Column order is kept."""
    m = key_map.select(F.col("old_key").alias("_old"), F.col("new_key").alias("_new"))
    j = child.join(m, child[column] == m["_old"], "left")
    return j.select(*[F.coalesce(F.col("_new"), F.col(c)).alias(c) if c == column else F.col(c)
                      for c in child.columns])


def blocked_deletes(film: DataFrame, requested: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """For requested film ids present in ``film``, the child tables still referring
    to them and how many of their rows do."""
    req = requested.select("film_id").distinct().join(film.select("film_id"), "film_id", "left_semi")
    parts = []
    for name, child in children.items():
        counts = child.groupBy("film_id").agg(F.count(F.lit(1)).cast("bigint").alias("child_rows"))
        parts.append(req.join(counts, "film_id", "inner").select(
            "film_id", F.lit(name).alias("child_table"), "child_rows"))
    return _union(parts).where(F.col("child_rows") > 0)


def apply_updates(df: DataFrame, changes: DataFrame, key: str, as_of: dt.datetime,
                  stamp: str = "last_update") -> DataFrame:
    """Apply a batch of changes (one row per ``key``, holding the new values of the
    columns it names) and stamp changed rows with ``as_of``; other rows and
    columns are unchanged.  The batch form of a last-updated trigger."""
    changed = [c for c in changes.columns if c != key and c in df.columns and c != stamp]
    ch = changes.select(F.col(key).alias("_ck"), F.lit(True).alias("_hit"),
                        *[F.col(c).alias(f"_new_{c}") for c in changed])
    j = df.join(ch, df[key] == ch["_ck"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cols = []
    for c in df.columns:
        if c in changed:
            cols.append(F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c))
        elif c == stamp:
            stamp_value = ntz_literal(as_of).cast(df.schema[c].dataType)
            cols.append(F.when(hit, stamp_value).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def merge_versions(current: DataFrame | None, versions: DataFrame) -> DataFrame:
    """Upsert customer versions into a current table: the latest version per
    customer wins (order- and batch-independent, idempotent)."""
    both = versions if current is None else current.unionByName(versions)
    return current_customers(both)


# ---------------------------------------------------------------- views

def customer_list(renter: DataFrame, address: DataFrame) -> DataFrame:
    """Customer directory with address, an active note and store."""
    cur = current_customers(renter)
    j = cur.join(address, "address_id", "inner")
    return j.select(F.col("customer_id").alias("id"),
                    concat_strict("first_name", F.lit(" "), "last_name").alias("name"),
                    "address", F.col("postal_code").alias("zip_code"), "phone", "city", "country",
                    F.when(F.col("activebool"), F.lit("active")).otherwise(F.lit("")).alias("notes"),
                    F.col("store_id").alias("sid"))


def staff_list(staff: DataFrame, address: DataFrame) -> DataFrame:
    """Staff directory with address and store."""
    j = staff.join(address, "address_id", "inner")
    return j.select(F.col("staff_id").alias("id"),
                    concat_strict("first_name", F.lit(" "), "last_name").alias("name"),
                    "address", F.col("postal_code").alias("zip_code"), "phone", "city", "country",
                    F.col("store_id").alias("sid"))


def _paid_copies(t: Tables) -> DataFrame:
    pay = unique_payments(t.payment, columns=["amount"]).select("rental_id", "amount")
    return (pay.join(t.rental.select("rental_id", "inventory_id"), "rental_id", "inner")
            .join(t.inventory.select("inventory_id", "film_id", "store_id"), "inventory_id", "inner"))


def sales_by_film_category(t: Tables) -> DataFrame:
    """Revenue per category name, highest first; two-category films count in both."""
    j = (_paid_copies(t).join(t.film_category.select("film_id", "category_id"), "film_id", "inner")
         .join(t.category.select("category_id", F.col("name").alias("category")), "category_id", "inner"))
    g = j.groupBy("category").agg(F.sum("amount").alias("total_sales"))
    return g.orderBy(F.col("total_sales").desc(), F.col("category").asc())


def sales_by_store(t: Tables) -> DataFrame:
    """Revenue per store labelled 'city,country', with its manager, by country and city.

    Payments are summed per store before the store's address and manager are
    joined, so the joins see one row per store.
    """
    per_store = _paid_copies(t).groupBy("store_id").agg(F.sum("amount").alias("total_sales"))
    store = (t.store.join(t.address.select("address_id", "city", "country"), "address_id", "inner")
             .join(t.staff.select(F.col("staff_id").alias("manager_staff_id"), "first_name", "last_name"),
                   "manager_staff_id", "inner"))
    j = per_store.join(store, "store_id", "inner")
    return j.orderBy("country", "city").select(
        concat_strict("city", F.lit(","), "country").alias("store"),
        concat_strict("first_name", F.lit(" "), "last_name").alias("manager"), "total_sales")


def category_film_titles(category: DataFrame, film_category: DataFrame, film: DataFrame) -> DataFrame:
    """Per category, its films' distinct titles joined in sorted order (NULL when none)."""
    linked = film_category.select("category_id", "film_id").join(film.select("film_id", "title"), "film_id",
                                                                  "inner")
    titles = linked.groupBy("category_id").agg(group_concat_distinct("title").alias("titles"))
    return category.select("category_id", "name").join(titles, "category_id", "left")


def film_list(film: DataFrame, film_category: DataFrame, category: DataFrame, film_actor: DataFrame,
              actor: DataFrame, nicer: bool = False) -> DataFrame:
    """One row per film and category with price, length, rating and its cast as text.

    Films without a category or a cast drop out.  ``actors`` joins the names of the cast in
    code-point order, namesakes included; ``nicer=True`` capitalises names and writes them
    without a space between first and last.
    """
    if nicer:
        name = F.concat(capitalize("first_name"), capitalize("last_name"))
    else:
        name = concat_strict("first_name", F.lit(" "), "last_name")
    cast = (film_actor.select("film_id", "actor_id").distinct().join(actor, "actor_id", "inner").groupBy("film_id")
            .agg(sorted_join(F.collect_list(name)).alias("actors")))
    kinds = film_category.select("film_id", "category_id").distinct().join(
        category.select("category_id", F.col("name").alias("category")), "category_id", "inner")
    return film.join(kinds, "film_id", "inner").join(cast, "film_id", "inner").select(
        F.col("film_id").alias("fid"), "title", "description", "category",
        F.col("rental_rate").alias("price"), "length", "rating", "actors")


def actor_info(actor: DataFrame, film_actor: DataFrame, film_category: DataFrame, category: DataFrame,
               film: DataFrame) -> DataFrame:
    """Per actor, 'Category: title, title' groups joined by ', '; NULL without films.

    Titles are joined per (actor, category) first, then categories per actor:
    two partial aggregations instead of one group holding every title.
    """
    per_cat = (film_actor.select("actor_id", "film_id").join(film_category.select("film_id", "category_id"), "film_id", "inner")
               .join(category.select("category_id", "name"), "category_id", "inner")
               .join(film.select("film_id", "title"), "film_id", "inner")
               .groupBy("actor_id", F.col("name").alias("category"))
               .agg(group_concat_distinct("title").alias("titles")))
    per_actor = per_cat.groupBy("actor_id").agg(
        group_concat_distinct(F.concat(F.col("category"), F.lit(": "), F.col("titles"))).alias("film_info"))
    return actor.select("actor_id", "first_name", "last_name").join(per_actor, "actor_id", "left")


def sales_customer_store_city(t: Tables) -> DataFrame:
    """Revenue by the customer's city and the city of the store that holds the rented copy.

    The address table serves both roles. A failed lookup leaves that side's city null.
    """
    def city(frame: DataFrame, key: str, role: str) -> DataFrame:
        place = t.address.select("address_id", F.col("city_id").alias(f"{role}_city_id"), F.col("city").alias(f"{role}_city"))
        return frame.select(key, "address_id").join(place, "address_id", "left").drop("address_id")

    pay = unique_payments(t.payment, columns=["customer_id", "amount"])
    copies = (t.rental.select("rental_id", "inventory_id")
              .join(t.inventory.select("inventory_id", "store_id"), "inventory_id", "left").drop("inventory_id"))
    placed = (pay.join(copies, "rental_id", "left").join(city(current_customers(t.renter), "customer_id", "customer"), "customer_id", "left")
              .join(city(t.store, "store_id", "store"), "store_id", "left"))
    return placed.groupBy("customer_city_id", "customer_city", "store_city_id", "store_city").agg(
        F.count("*").alias("payments"), F.countDistinct("customer_id").alias("customers"),
        F.sum("amount").cast("decimal(15,2)").alias("revenue"))


# ---------------------------------------------------------------- checks

def film_column_rules(film: DataFrame) -> DataFrame:
    """Allowed ratings, the release-year domain, positive durations and required columns."""
    lo, hi = YEAR_RANGE
    rules: dict[str, Column] = {
        "rating:allowed": F.col("rating").isNotNull() & ~F.col("rating").isin(*RATINGS),
        "release_year:range": F.col("release_year").isNotNull() & ~F.col("release_year").between(lo, hi),
        "rental_duration:positive": ~F.coalesce(F.col("rental_duration") > 0, F.lit(False)),
    }
    for c in ["film_id", "title", "language_id", "rental_duration", "rental_rate", "replacement_cost",
              "last_update"]:
        rules[f"{c}:not_null"] = F.col(c).isNull()
    return Q.rule_counts(film, rules)


def shop_key_checks(t: Tables) -> DataFrame:
    """Rows against distinct declared keys per shop table."""
    return Q.key_uniqueness({name: (getattr(t, name), keys) for name, keys in SHOP_KEYS.items()})


def shop_foreign_keys(t: Tables) -> DataFrame:
    """Orphan child keys for every declared link."""
    return _union(
        Q.orphans(getattr(t, child), col, getattr(t, parent), pcol).select(
            F.lit(f"{child}.{col}").alias("child"), "orphans", "null_keys")
        for child, col, parent, pcol in SHOP_LINKS)


def shop_control_totals(t: Tables) -> DataFrame:
    """Row count and sum of the first id column per shop table."""
    return Q.control_totals({name: (getattr(t, name), keys[0]) for name, keys in SHOP_KEYS.items()})


def payment_time_coverage(payment: DataFrame) -> DataFrame:
    """Distinct payments, first and last payment time, and distinct payment days."""
    pay = unique_payments(payment, columns=["payment_date"])
    return pay.agg(F.count(F.lit(1)).cast("bigint").alias("payments"),
                   F.min("payment_date").alias("first_payment"), F.max("payment_date").alias("last_payment"),
                   F.count_distinct(F.to_date("payment_date")).cast("bigint").alias("days"))


def top_districts(address: DataFrame, k: int = 10) -> DataFrame:
    """The k districts with the most addresses."""
    g = address.where(F.col("district").isNotNull()).groupBy("district").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))
    return g.orderBy(F.col("n").desc(), F.col("district").asc()).limit(k)


# ---------------------------------------------------------------- jobs over a folder of tables

CUSTOMER_BALANCE_AS_OF = dt.datetime(2017, 7, 1)
REWARDS_AS_OF = dt.date(2018, 1, 15)


def inventory_in_stock_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock state of every copy."""
    t = Tables(spark, source_dir)
    return inventory_in_stock(t.inventory, t.rental)


def film_in_stock_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copies in stock for all films and stores."""
    t = Tables(spark, source_dir)
    return film_in_stock(t.inventory, t.rental)


def film_not_in_stock_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copies on loan for all films and stores."""
    t = Tables(spark, source_dir)
    return film_not_in_stock(t.inventory, t.rental)


def inventory_held_by_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current holder of every copy."""
    t = Tables(spark, source_dir)
    return inventory_held_by_customer(t.inventory, t.rental)


def customer_balance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer's balance as of 2017-07-01."""
    t = Tables(spark, source_dir)
    return customer_balance(t.renter, t.rental, t.inventory, t.film, t.payment, CUSTOMER_BALANCE_AS_OF)


def rewards_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with more than 3 payments and over 20.00 in October 2017."""
    t = Tables(spark, source_dir)
    return rewards_report(t.payment, t.renter, 3, 20.00, REWARDS_AS_OF)


def film_search_terms_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search terms of every film."""
    return film_search_terms(Tables(spark, source_dir).film)


def customer_list_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer directory."""
    t = Tables(spark, source_dir)
    return customer_list(t.renter, t.address)


def staff_list_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staff directory."""
    t = Tables(spark, source_dir)
    return staff_list(t.staff, t.address)


def sales_by_film_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per film category."""
    return sales_by_film_category(Tables(spark, source_dir))


def sales_by_store_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per store."""
    return sales_by_store(Tables(spark, source_dir))


def category_film_titles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted distinct titles per category."""
    t = Tables(spark, source_dir)
    return category_film_titles(t.category, t.film_category, t.film)


def repair_films(film: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Clear release years and ratings that break the declared rules, and stamp the rows
    that this changes with ``as_of``.  One pass without a join; a second repair finds
    nothing to clear, so it changes nothing."""
    bad_year = F.coalesce(~F.col("release_year").between(*YEAR_RANGE), F.lit(False))
    bad_rating = F.coalesce(~F.col("rating").isin(*RATINGS), F.lit(False))
    stamp = ntz_literal(as_of).cast(film.schema["last_update"].dataType)
    new = {"release_year": F.when(~bad_year, F.col("release_year")), "rating": F.when(~bad_rating, F.col("rating")),
           "last_update": F.when(bad_year | bad_rating, stamp).otherwise(F.col("last_update"))}
    return film.select(*[new[c].alias(c) if c in new else F.col(c) for c in film.columns])


def repair_films_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored film table after its repair as of 2018."""
    return pin(repair_films(Tables(spark, source_dir).film, dt.datetime(2018, 1, 1)))


def film_column_rules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the film column rules."""
    return film_column_rules(Tables(spark, source_dir).film)


def rental_key_checks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key uniqueness of the shop tables."""
    return shop_key_checks(Tables(spark, source_dir))


def rental_foreign_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan keys of the shop tables."""
    return shop_foreign_keys(Tables(spark, source_dir))


def rental_control_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Control totals of the shop tables."""
    return shop_control_totals(Tables(spark, source_dir))


def payment_duplicate_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment rows whose payment_id repeats."""
    return duplicate_rows(Tables(spark, source_dir).payment, ["payment_id"])


def payment_time_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time span of the shop's payments."""
    return payment_time_coverage(Tables(spark, source_dir).payment)


def film_list_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The film list of the shop tables."""
    t = Tables(spark, source_dir)
    return film_list(t.film, t.film_category, t.category, t.film_actor, t.actor)


def nicer_film_list_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The film list of the shop tables with capitalised names."""
    t = Tables(spark, source_dir)
    return film_list(t.film, t.film_category, t.category, t.film_actor, t.actor, nicer=True)


def actor_info_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films of every actor by category."""
    t = Tables(spark, source_dir)
    return actor_info(t.actor, t.film_actor, t.film_category, t.category, t.film)


def sales_customer_store_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue between the cities of customers and stores."""
    return sales_customer_store_city(Tables(spark, source_dir))


def top_districts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 districts with the most addresses."""
    return top_districts(Tables(spark, source_dir).address)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

INVENTORY_IN_STOCK_SQL = """
SELECT i.inventory_id, NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id
                                   AND r.return_date IS NULL) AS in_stock FROM inventory i
"""
FILM_IN_STOCK_SQL = """
SELECT film_id, store_id, inventory_id FROM inventory i WHERE NOT EXISTS (
  SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)
"""
FILM_NOT_IN_STOCK_SQL = """
SELECT film_id, store_id, inventory_id FROM inventory i WHERE EXISTS (
  SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)
"""
INVENTORY_HELD_BY_CUSTOMER_SQL = """
SELECT i.inventory_id, h.customer_id FROM inventory i LEFT JOIN (
  SELECT inventory_id, customer_id FROM (SELECT inventory_id, customer_id, row_number() OVER (
    PARTITION BY inventory_id ORDER BY rental_date DESC, rental_id DESC) AS rn FROM rental
    WHERE return_date IS NULL) WHERE rn = 1) h ON h.inventory_id = i.inventory_id
"""
CUSTOMER_BALANCE_SQL = """
WITH pay AS (SELECT DISTINCT * FROM payment),
fees AS (SELECT r.customer_id, sum(f.rental_rate) AS fees,
                sum(CASE WHEN r.return_date IS NULL THEN 0 ELSE greatest(0,
                    floor(date_diff('second', r.rental_date, r.return_date) / 86400) - f.rental_duration) END)
                  AS late
         FROM rental r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
         LEFT JOIN film f ON f.film_id = i.film_id
         WHERE r.rental_date <= TIMESTAMP '2017-07-01 00:00:00' GROUP BY r.customer_id),
paid AS (SELECT customer_id, sum(amount) AS paid FROM pay
         WHERE payment_date <= TIMESTAMP '2017-07-01 00:00:00' GROUP BY customer_id)
SELECT c.customer_id, CAST(coalesce(fees, 0) + coalesce(late, 0) - coalesce(paid, 0) AS DECIMAL(38,2)) AS balance
FROM (SELECT DISTINCT customer_id FROM renter) c LEFT JOIN fees USING (customer_id) LEFT JOIN paid USING (customer_id)
"""
REWARDS_REPORT_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE}, pay AS (SELECT DISTINCT * FROM payment),
q AS (SELECT customer_id FROM pay WHERE CAST(payment_date AS DATE) BETWEEN DATE '2017-10-01' AND DATE '2017-10-31'
      GROUP BY customer_id HAVING count(*) > 3 AND sum(amount) > 20.00)
SELECT * FROM cur WHERE customer_id IN (SELECT customer_id FROM q)
"""
FILM_SEARCH_TERMS_SQL = """
SELECT film_id, list_sort(list_distinct(list_filter(
  regexp_extract_all(lower(title || ' ' || coalesce(description, '')), '[\\pL\\p{Nd}]+'),
  lambda w: w NOT IN ('a', 'an', 'and', 'in', 'of', 'the', 'who', 'must', 'to', 'story')))) AS terms
FROM film
"""
CUSTOMER_LIST_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE}
SELECT c.customer_id AS id, c.first_name || ' ' || c.last_name AS name, a.address, a.postal_code AS zip_code,
       a.phone, a.city, a.country, CASE WHEN c.activebool THEN 'active' ELSE '' END AS notes, c.store_id AS sid
FROM cur c JOIN address a ON a.address_id = c.address_id
"""
STAFF_LIST_SQL = """
SELECT s.staff_id AS id, s.first_name || ' ' || s.last_name AS name, a.address, a.postal_code AS zip_code,
       a.phone, a.city, a.country, s.store_id AS sid
FROM staff s JOIN address a ON a.address_id = s.address_id
"""
SALES_BY_FILM_CATEGORY_SQL = """
WITH pay AS (SELECT DISTINCT * FROM payment)
SELECT c.name AS category, CAST(sum(p.amount) AS DECIMAL(15,2)) AS total_sales
FROM pay p JOIN rental r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film_category fc ON fc.film_id = i.film_id JOIN category c ON c.category_id = fc.category_id
GROUP BY c.name ORDER BY total_sales DESC, category
"""
SALES_BY_STORE_SQL = """
WITH pay AS (SELECT DISTINCT * FROM payment)
SELECT a.city || ',' || a.country AS store, m.first_name || ' ' || m.last_name AS manager,
       CAST(sum(p.amount) AS DECIMAL(15,2)) AS total_sales
FROM pay p JOIN rental r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN store s ON s.store_id = i.store_id JOIN address a ON a.address_id = s.address_id
JOIN staff m ON m.staff_id = s.manager_staff_id
GROUP BY s.store_id, a.city, a.country, m.first_name, m.last_name ORDER BY a.country, a.city
"""
CATEGORY_FILM_TITLES_SQL = """
SELECT c.category_id, c.name, (SELECT string_agg(DISTINCT f.title, ', ' ORDER BY f.title)
  FROM film_category fc JOIN film f ON f.film_id = fc.film_id
  WHERE fc.category_id = c.category_id AND f.title IS NOT NULL) AS titles
FROM category c
"""
FILM_COLUMN_RULES_SQL = "\nUNION ALL\n".join(
    ["SELECT 'rating:allowed' AS rule_name, CAST(count_if(rating IS NOT NULL AND rating NOT IN "
     "('G', 'PG', 'PG-13', 'R', 'NC-17')) AS BIGINT) AS violations FROM film",
     "SELECT 'release_year:range', CAST(count_if(release_year IS NOT NULL AND release_year NOT BETWEEN 1901 AND 2155)"
     " AS BIGINT) FROM film",
     "SELECT 'rental_duration:positive', CAST(count_if(NOT coalesce(rental_duration > 0, false)) AS BIGINT) FROM film"]
    + [f"SELECT '{c}:not_null', CAST(count_if({c} IS NULL) AS BIGINT) FROM film"
       for c in ["film_id", "title", "language_id", "rental_duration", "rental_rate", "replacement_cost",
                 "last_update"]])
RENTAL_KEY_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {n})) AS BIGINT) AS distinct_keys, "
    f"count(*) = (SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {n})) AS \"unique\" FROM {n}"
    for n, k in SHOP_KEYS.items())
RENTAL_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc}' AS child, CAST(count_if(x.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y "
    f"WHERE y.{pc} = x.{cc})) AS BIGINT) AS orphans, CAST(count_if(x.{cc} IS NULL) AS BIGINT) AS null_keys "
    f"FROM {c} x" for c, cc, p, pc in SHOP_LINKS)
RENTAL_CONTROL_TOTALS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(sum({k[0]}) AS DECIMAL(38,0)) AS id_sum FROM {n}" for n, k in SHOP_KEYS.items())
PAYMENT_DUPLICATE_ROWS_SQL = """
SELECT p.*, c.copies FROM payment p JOIN (SELECT payment_id, CAST(count(*) AS BIGINT) AS copies FROM payment
  WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1) c ON c.payment_id = p.payment_id
"""
PAYMENT_TIME_COVERAGE_SQL = """
WITH pay AS (SELECT DISTINCT * FROM payment)
SELECT CAST(count(*) AS BIGINT) AS payments, min(payment_date) AS first_payment, max(payment_date) AS last_payment,
       CAST(count(DISTINCT CAST(payment_date AS DATE)) AS BIGINT) AS days FROM pay
"""
_FILM_LIST_SQL = """
SELECT f.film_id AS fid, f.title, f.description, c.name AS category, f.rental_rate AS price, f.length, f.rating, p.actors
FROM film f JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = f.film_id
JOIN category c ON c.category_id = fc.category_id
JOIN (SELECT film_id, string_agg(name, ', ' ORDER BY name) AS actors FROM (
  SELECT DISTINCT fa.film_id, fa.actor_id, {name} AS name FROM film_actor fa JOIN actor a ON a.actor_id = fa.actor_id)
  GROUP BY film_id) p ON p.film_id = f.film_id
"""
FILM_LIST_SQL = _FILM_LIST_SQL.format(name="a.first_name || ' ' || a.last_name")
NICER_FILM_LIST_SQL = _FILM_LIST_SQL.format(
    name="upper(a.first_name[1]) || lower(a.first_name[2:]) || upper(a.last_name[1]) || lower(a.last_name[2:])")
ACTOR_INFO_SQL = """
SELECT a.actor_id, a.first_name, a.last_name, i.film_info FROM actor a LEFT JOIN (
  SELECT actor_id, string_agg(name || ': ' || titles, ', ' ORDER BY name || ': ' || titles) AS film_info FROM (
    SELECT actor_id, name, string_agg(title, ', ' ORDER BY title) AS titles FROM (
      SELECT DISTINCT fa.actor_id, c.name, f.title FROM film_actor fa JOIN film_category fc ON fc.film_id = fa.film_id
      JOIN category c ON c.category_id = fc.category_id JOIN film f ON f.film_id = fa.film_id)
    GROUP BY actor_id, name) GROUP BY actor_id) i ON i.actor_id = a.actor_id
"""
TOP_DISTRICTS_SQL = """
SELECT district, CAST(count(*) AS BIGINT) AS n FROM address WHERE district IS NOT NULL
GROUP BY district ORDER BY n DESC, district LIMIT 10
"""

REPAIR_FILMS_SQL = """
WITH f AS (SELECT *, coalesce(release_year NOT BETWEEN 1901 AND 2155, false) AS bad_year,
                  coalesce(rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17'), false) AS bad_rating FROM film)
SELECT * EXCLUDE (bad_year, bad_rating) REPLACE (
  CASE WHEN NOT bad_year THEN release_year END AS release_year, CASE WHEN NOT bad_rating THEN rating END AS rating,
  CASE WHEN bad_year OR bad_rating THEN TIMESTAMP '2018-01-01' ELSE last_update END AS last_update) FROM f
"""
