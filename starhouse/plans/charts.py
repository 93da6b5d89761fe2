"""The weekly chart of the most played songs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.timeparts import epoch_ms_to_second
from starhouse.plans.music import unique_plays
from starhouse.session import Tables


def weekly_song_chart(log: DataFrame, length: int = 100) -> DataFrame:
    """The ``length`` most played songs of each week from Monday, with their course through the charts.

    Ties go to more listeners, then to the lower artist and song. ``last_place`` is the place in the
    chart of the week before, ``best_place`` and ``weeks_in_chart`` count up to this week. Each task
    keeps its best songs of a week before the ranking, and only the charts themselves are compared.
    """
    week = F.date_trunc("week", epoch_ms_to_second("ts")).cast("date")
    played = (unique_plays(log, ["ts", "userId", "artist", "song"]).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
              .groupBy(week.alias("week"), "artist", "song", "userId").agg(F.count("*").alias("plays"))
              .groupBy("week", "artist", "song").agg(F.sum("plays").alias("plays"), F.count("*").alias("listeners")))
    best_first = Window.partitionBy("week").orderBy(F.desc("plays"), F.desc("listeners"), "artist", "song")
    chart = played.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= length)
    by_week = Window.partitionBy("artist", "song").orderBy("week")
    so_far = by_week.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week_before = F.lag("week").over(by_week) == F.date_sub("week", 7)
    return chart.select("week", "place", "artist", "song", "plays", "listeners",
                        F.when(week_before, F.lag("place").over(by_week)).alias("last_place"),
                        F.min("place").over(so_far).alias("best_place"), F.row_number().over(by_week).alias("weeks_in_chart"))


def weekly_song_chart_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top 100 of every week of the log."""
    return weekly_song_chart(Tables(spark, source_dir).log_data)


WEEKLY_SONG_CHART_SQL = """
WITH p AS (SELECT DISTINCT ON (sessionId, itemInSession) * FROM log_data
           WHERE auth = 'Logged In' AND length > 0 AND artist IS NOT NULL AND song IS NOT NULL),
s AS (SELECT CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week, artist, song, count(*) AS plays, count(DISTINCT userId) AS listeners
      FROM p GROUP BY ALL),
c AS (SELECT *, CAST(row_number() OVER (PARTITION BY week ORDER BY plays DESC, listeners DESC, artist, song) AS INTEGER) AS place FROM s QUALIFY place <= 100)
SELECT c.week, c.place, c.artist, c.song, c.plays, c.listeners, b.place AS last_place,
       (SELECT min(place) FROM c d WHERE d.artist = c.artist AND d.song = c.song AND d.week <= c.week) AS best_place,
       (SELECT CAST(count(*) AS INTEGER) FROM c d WHERE d.artist = c.artist AND d.song = c.song AND d.week <= c.week) AS weeks_in_chart
FROM c LEFT JOIN c b ON b.week = c.week - 7 AND b.artist = c.artist AND b.song = c.song
"""
