"""Incremental music load: merge each new day of the log into a stored star.

Instead of a reset and full reload, every day file adds only what is new:

* new artist names and (song, artist) pairs get fresh keys after the largest
  key already stored (in the same orders as a full load), and existing keys are
  never changed or reused;
* the latest play of each listener is appended to the users table of the streaming load;
* plays and seconds not yet stored are appended once, by day.

Every table is an append-only folder. Artists, songs, plays and seconds are compared with what is
stored, so loading a file again, or finishing a run that stopped half way, adds nothing twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.operators.keys import dense_keys
from starhouse.plans import music
from starhouse.plans.music_specs import ARTISTS_SCHEMA, SONGS_SCHEMA
from starhouse.session import pin
from starhouse.sources.stored import stored_table
from starhouse.streaming.music_stream import (SECOND_KEY, SONGPLAY_KEY, append_new_rows, append_users, read_stored, second_rows,
                                              songplay_rows)

SONGPLAY_COLUMNS = ["session_id", "songplay_id", "start_time", "user_id", "artist_id", "song_id", "level", "location", "user_agent"]


def _next_keys(artists: DataFrame, songs: DataFrame) -> tuple[int, int]:
    """One more than the largest stored artist and song keys, in one job."""
    from starhouse.operators.quality import side_by_side
    row = side_by_side(artists.agg(F.max("artist_id").alias("a")), songs.agg(F.max("song_id").alias("s"))).first()
    return (1 if row["a"] is None else int(row["a"]) + 1), (1 if row["s"] is None else int(row["s"]) + 1)


#: New rows that one task numbers; more are numbered by several.
ROWS_IN_ONE_TASK = 50_000


def _append_keyed(rows: DataFrame, key: str, order: list[Column], start: int, columns: list[str], path: str) -> int:
    """Append new rows to a table, numbered from ``start`` in ``order``; returns how many there were."""
    rows = rows.persist()
    try:
        count = rows.count()
        if count > ROWS_IN_ONE_TASK:
            dense_keys(rows, key, order, start=start).select(*columns).write.mode("append").parquet(path)
        elif count:
            number = F.row_number().over(Window.orderBy(*order)) + F.lit(start - 1).cast("bigint")
            rows.withColumn(key, number).select(*columns).write.mode("append").parquet(path)
        return count
    finally:
        rows.unpersist()


def catalogue_lookups(catalogue: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-name geography and per-pair best version of the catalogue, pinned once
    so that every day's merge reads them instead of re-aggregating the catalogue."""
    return pin(music.artist_geography(catalogue)), pin(music.best_versions(catalogue))


def merge_day(spark: SparkSession, store: str, day_log: DataFrame, catalogue: DataFrame,
              lookups: tuple[DataFrame, DataFrame] | None = None) -> None:
    """Merge one day file of log rows into the star stored under ``store``.

    ``lookups`` (from ``catalogue_lookups``) saves re-aggregating the catalogue
    when many days are merged in a row. Of the stored plays and seconds, only the days that the
    file touches are read.
    """
    geo, vers = lookups or (music.artist_geography(catalogue), music.best_versions(catalogue))
    # The day is read by every step below.
    day_log = day_log.persist()
    try:
        with ThreadPoolExecutor(2) as pool:  # these tables need none of the keys
            others = [pool.submit(append_users, day_log, f"{store}/users"),
                      pool.submit(append_new_rows, second_rows(day_log), SECOND_KEY, f"{store}/time")]
            _merge_keyed(spark, store, day_log, geo, vers)
            for other in others:
                other.result()
    finally:
        day_log.unpersist()


def _merge_keyed(spark: SparkSession, store: str, day_log: DataFrame, geo: DataFrame, vers: DataFrame) -> None:
    """Append a day's new artists and songs with keys of their own, then its new plays."""
    plays = music.plays(day_log)
    artists_path, songs_path = f"{store}/artists", f"{store}/songs"
    artists, songs = stored_table(spark, artists_path, ARTISTS_SCHEMA), stored_table(spark, songs_path, SONGS_SCHEMA)
    next_artist, next_song = _next_keys(artists, songs)
    names = plays.where(F.col("artist").isNotNull()).select(F.col("artist").alias("name")).distinct()
    new_names = names.join(artists.select("name"), "name", "left_anti")
    new_artists = new_names.join(geo, new_names["name"] == geo["artist_name"], "left").drop("artist_name")
    if _append_keyed(new_artists, "artist_id", [F.col("name").desc()], next_artist, ARTISTS_SCHEMA.names, artists_path):
        artists = stored_table(spark, artists_path, ARTISTS_SCHEMA)

    pairs = music.played_pairs(plays, artists)
    new_pairs = pairs.join(songs.select("title", "artist_id"), ["title", "artist_id"], "left_anti")
    new_songs = new_pairs.join(
        vers, (new_pairs["title"] == vers["title"]) & (new_pairs["artist"] == vers["artist_name"]), "left"
    ).select(new_pairs["title"], "artist_id", F.nullif(vers["year"], F.lit(0)).alias("year"), vers["duration"])
    if _append_keyed(new_songs, "song_id", [F.col("title").asc(), F.col("artist_id").asc()], next_song, SONGS_SCHEMA.names, songs_path):
        songs = stored_table(spark, songs_path, SONGS_SCHEMA)

    a = artists.select(F.col("name").alias("artist"), "artist_id")
    s = songs.select(F.col("title").alias("song"), "artist_id", "song_id")
    rows = songplay_rows(day_log).join(a, "artist", "left").join(s, ["song", "artist_id"], "left").select(*SONGPLAY_COLUMNS)
    append_new_rows(rows, SONGPLAY_KEY, f"{store}/songplays")


def resolved_plays(spark: SparkSession, store: str) -> DataFrame:
    """Stored plays with artist name and title resolved through the stored keys."""
    plays = read_stored(spark, f"{store}/songplays")
    a = stored_table(spark, f"{store}/artists", ARTISTS_SCHEMA).select("artist_id", F.col("name").alias("artist_name"))
    s = stored_table(spark, f"{store}/songs", SONGS_SCHEMA).select("song_id", "title")
    return (plays.join(a, "artist_id", "left").join(s, "song_id", "left")
            .select("session_id", "songplay_id", "start_time", "user_id", "artist_name", "title"))
