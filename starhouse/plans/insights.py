"""Business questions over the stars: conversions, retention and store trends.

Each is written so that no listener or store is gathered whole into one task:
per-key reductions are partial aggregates, and the windows and self-joins run
over already aggregated rows (one per listener-week or store-month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.timeparts import epoch_ms_to_second
from starhouse.plans import music, rental
from starhouse.session import Tables


def paid_conversions(log: DataFrame) -> DataFrame:
    """Listeners who played on the free level and later on the paid level.

    first_free_at is the second of their first free play; converted_at the second
    of their first paid play strictly later than it.  Two partial aggregations
    joined on the listener, instead of a window over each listener's plays.
    """
    p = music.unique_plays(log, ["userId", "level", "ts"]).select(
        F.col("userId").cast("bigint").alias("user_id"), "level", "ts")
    first_free = p.where(F.col("level") == "free").groupBy("user_id").agg(F.min("ts").alias("free_ts"))
    paid = p.where(F.col("level") == "paid").join(first_free, "user_id", "inner") \
            .where(F.col("ts") > F.col("free_ts"))
    first_paid = paid.groupBy("user_id", "free_ts").agg(F.min("ts").alias("paid_ts"))
    return first_paid.select("user_id", epoch_ms_to_second("free_ts").alias("first_free_at"),
                             epoch_ms_to_second("paid_ts").alias("converted_at"))


def weekly_retention(log: DataFrame) -> DataFrame:
    """Per week (starting Monday) with a play: listeners, how many of them play
    again the next week, and that share."""
    p = music.unique_plays(log, ["userId", "ts"]).where(F.col("userId").isNotNull())
    weeks = p.select(F.col("userId").cast("bigint").alias("user_id"),
                     F.to_date(F.date_trunc("week", epoch_ms_to_second("ts"))).alias("week_start")).distinct()
    nxt = weeks.select("user_id", F.date_sub("week_start", 7).alias("week_start"), F.lit(1).alias("_back"))
    j = weeks.join(nxt, ["user_id", "week_start"], "left")
    return j.groupBy("week_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("listeners"),
        F.count("_back").cast("bigint").alias("retained_next_week")
    ).withColumn("retention", F.col("retained_next_week") / F.col("listeners"))


def store_monthly_revenue(t: Tables) -> DataFrame:
    """Revenue per store and calendar month with the change from the previous
    calendar month (NULL when that month had no sales)."""
    f = rental.factsales(t.payment, t.rental, t.inventory, keyed=False)
    year = (F.col("date_key") / 10000).cast("int")
    month = ((F.col("date_key") / 100).cast("int") % 100)
    m = f.groupBy(F.col("store_key"), year.alias("year"), month.alias("month")).agg(
        F.sum("sales_amount").alias("revenue"))
    m = m.withColumn("_idx", F.col("year") * 12 + F.col("month") - 1)
    prev = m.select("store_key", (F.col("_idx") + 1).alias("_idx"), F.col("revenue").alias("previous_revenue"))
    j = m.join(prev, ["store_key", "_idx"], "left")
    return j.select("store_key", "year", "month", "revenue", "previous_revenue",
                    (F.col("revenue") - F.col("previous_revenue")).alias("change"))


def session_summary(log: DataFrame) -> DataFrame:
    """One row per listening session (sessionId and listener) of the plays: plays,
    listening seconds, and the first and last play second.  Partial aggregates,
    so a listener with many long sessions is reduced inside each task."""
    p = music.unique_plays(log, ["userId", "ts", "length"])
    g = p.groupBy(F.col("sessionId").alias("session_id"), F.col("userId").cast("bigint").alias("user_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("plays"), F.sum("length").alias("listening_seconds"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    return g.select("session_id", "user_id", "plays", "listening_seconds",
                    epoch_ms_to_second("_first").alias("first_play"), epoch_ms_to_second("_last").alias("last_play"))


LEVELS = ["free", "paid"]


def daily_plays_by_level(log: DataFrame) -> DataFrame:
    """Plays per UTC day, one column per subscription level (a pivot over the
    two known levels, so no extra pass is needed to find them)."""
    p = music.unique_plays(log, ["ts", "level"])
    g = p.groupBy(F.to_date(epoch_ms_to_second("ts")).alias("day")).pivot("level", LEVELS).agg(
        F.count(F.lit(1)))
    return g.select("day", *[F.coalesce(F.col(lv), F.lit(0)).cast("bigint").alias(f"{lv}_plays") for lv in LEVELS])


def hourly_activity(log: DataFrame) -> DataFrame:
    """Plays and distinct listeners per weekday (Sunday 0) and hour of day, for
    planning the app's capacity.  The distinct count is planned as a two-phase
    aggregate over (weekday, hour, listener), so no cell gathers its listeners
    in one task."""
    from starhouse.functions.timeparts import weekday_sunday0
    p = music.unique_plays(log, ["ts", "userId"]).withColumn("_t", epoch_ms_to_second("ts"))
    return p.groupBy(weekday_sunday0("_t").alias("weekday"), F.hour("_t").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("plays"), F.count_distinct("userId").cast("bigint").alias("listeners"))


def hourly_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and listeners by weekday and hour."""
    return hourly_activity(Tables(spark, source_dir).log_data)


def session_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and listening time per session."""
    return session_summary(Tables(spark, source_dir).log_data)


def daily_plays_by_level_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily plays of free and paid listeners."""
    return daily_plays_by_level(Tables(spark, source_dir).log_data)


def paid_conversions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Free-to-paid conversions of the log's listeners."""
    return paid_conversions(Tables(spark, source_dir).log_data)


def weekly_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Week-over-week listener retention."""
    return weekly_retention(Tables(spark, source_dir).log_data)


def store_monthly_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per store with its change."""
    return store_monthly_revenue(Tables(spark, source_dir))


_PLAYS = """(SELECT DISTINCT ON (sessionId, itemInSession) * FROM log_data WHERE auth = 'Logged In' AND length > 0)"""

PAID_CONVERSIONS_SQL = f"""
WITH p AS (SELECT CAST(userId AS BIGINT) AS user_id, level, ts FROM {_PLAYS}),
ff AS (SELECT user_id, min(ts) AS free_ts FROM p WHERE level = 'free' GROUP BY user_id),
fp AS (SELECT p.user_id, ff.free_ts, min(p.ts) AS paid_ts FROM p JOIN ff ON ff.user_id = p.user_id
       WHERE p.level = 'paid' AND p.ts > ff.free_ts GROUP BY p.user_id, ff.free_ts)
SELECT user_id, make_timestamp(CAST(floor(free_ts / 1000) AS BIGINT) * 1000000) AS first_free_at,
       make_timestamp(CAST(floor(paid_ts / 1000) AS BIGINT) * 1000000) AS converted_at FROM fp
"""

WEEKLY_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT CAST(userId AS BIGINT) AS user_id,
                  CAST(date_trunc('week', make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000)) AS DATE)
                    AS week_start
           FROM {_PLAYS} WHERE userId IS NOT NULL)
SELECT a.week_start, CAST(count(*) AS BIGINT) AS listeners, CAST(count(b.user_id) AS BIGINT) AS retained_next_week,
       count(b.user_id) / count(*) AS retention
FROM w a LEFT JOIN w b ON b.user_id = a.user_id AND b.week_start = a.week_start + INTERVAL 7 DAY
GROUP BY a.week_start
"""

STORE_MONTHLY_REVENUE_SQL = f"""
WITH {rental.STAR_CTE},
m AS (SELECT store_key, CAST(date_key // 10000 AS INTEGER) AS year, CAST((date_key // 100) % 100 AS INTEGER) AS month,
             CAST(sum(sales_amount) AS DECIMAL(28,2)) AS revenue FROM fact GROUP BY 1, 2, 3)
SELECT a.store_key, a.year, a.month, a.revenue, b.revenue AS previous_revenue,
       CAST(a.revenue - b.revenue AS DECIMAL(29,2)) AS change
FROM m a LEFT JOIN m b ON b.store_key = a.store_key AND b.year * 12 + b.month = a.year * 12 + a.month - 1
"""

SESSION_SUMMARY_SQL = f"""
SELECT sessionId AS session_id, CAST(userId AS BIGINT) AS user_id, CAST(count(*) AS BIGINT) AS plays,
       sum(length) AS listening_seconds,
       make_timestamp(CAST(floor(min(ts) / 1000) AS BIGINT) * 1000000) AS first_play,
       make_timestamp(CAST(floor(max(ts) / 1000) AS BIGINT) * 1000000) AS last_play
FROM {_PLAYS} GROUP BY 1, 2
"""

DAILY_PLAYS_BY_LEVEL_SQL = f"""
SELECT CAST(make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000) AS DATE) AS day,
       CAST(count_if(level = 'free') AS BIGINT) AS free_plays, CAST(count_if(level = 'paid') AS BIGINT) AS paid_plays
FROM {_PLAYS} GROUP BY 1
"""

HOURLY_ACTIVITY_SQL = f"""
WITH p AS (SELECT make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000) AS t, userId FROM {_PLAYS})
SELECT CAST(dayofweek(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT userId) AS BIGINT) AS listeners
FROM p GROUP BY 1, 2
"""
