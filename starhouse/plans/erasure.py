"""Erasing listeners from the stored log and the music star."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.plans.music_load import ALL_TABLES, load_star, staged_log_from_table
from starhouse.session import Tables, pin, scratch_dir, unique_name

#: The tables with personal data, and their column with the listener.
LISTENER_COLUMNS = {"log_data": "userId", "users": "user_id", "songplays": "user_id"}


def erase_listeners(spark: SparkSession, namespace: str, user_ids: Iterable[int]) -> DataFrame:
    """Remove all rows of the given listeners from the tables of a music namespace.

    Returns one row per table with its rows before and after. A table that holds such rows is
    written anew, so they are in none of its files afterwards; the others aren't touched. The rows
    that stay are first stored aside, from where a load that was cut off can be repeated.
    """
    ids = sorted(set(user_ids))
    counts = []
    for name in ALL_TABLES:
        table = spark.table(f"{namespace}.{name}")
        before = after = table.count()
        if name in LISTENER_COLUMNS and ids:
            listener = F.col(LISTENER_COLUMNS[name]).cast("bigint")
            staying = table.where(listener.isNull() | ~listener.isin(ids))
            after = staying.count()
            if after < before:
                pin(staying).write.insertInto(f"{namespace}.{name}", overwrite=True)
        counts.append((name, before, before - after, after))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint")


def erase_listeners_job(spark: SparkSession, source_dir: str, user_ids: Iterable[int] = (7, 100, -1)) -> DataFrame:
    """Load the music star into a fresh namespace and erase three listeners from it."""
    t, namespace = Tables(spark, source_dir), unique_name("music")
    load_star(spark, staged_log_from_table(t.log_data), t.song_data, namespace, scratch_dir(spark, "erasure"))
    return erase_listeners(spark, namespace, user_ids)


ERASE_LISTENERS_SQL = """
WITH l AS (SELECT CAST(nullif(userId, '') AS BIGINT) AS u, * FROM log_data),
p AS (SELECT DISTINCT ON (sessionId, itemInSession) * FROM l WHERE auth = 'Logged In' AND length > 0),
gone AS (SELECT 'log_data' AS table_name, count(*) AS n, count_if(u IN (7, 100, -1)) AS erased FROM l
  UNION ALL SELECT 'songplays', count(*), count_if(u IN (7, 100, -1)) FROM p
  UNION ALL SELECT 'users', count(DISTINCT u), count(DISTINCT u) FILTER (u IN (7, 100, -1)) FROM p
  UNION ALL SELECT 'song_data', count(*), 0 FROM song_data
  UNION ALL SELECT 'time', count(DISTINCT ts // 1000), 0 FROM p
  UNION ALL SELECT 'artists', count(DISTINCT artist), 0 FROM p
  UNION ALL SELECT 'songs', count(DISTINCT (artist, song)), 0 FROM p WHERE artist IS NOT NULL AND song IS NOT NULL)
SELECT table_name, CAST(n AS BIGINT) AS rows_before, CAST(erased AS BIGINT) AS rows_erased, CAST(n - erased AS BIGINT) AS rows_after FROM gone
"""
