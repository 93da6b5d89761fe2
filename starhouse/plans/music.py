"""Music star: activity log + song catalogue -> time, users, artists, songs, songplays.

The log is the master and the catalogue only enriches it: artists and songs are
the names and (title, artist) pairs that were played, matched to the catalogue
by exact text.  Keys are dense integers in a documented order, so two loads of
the same input give the same keys however the data is partitioned.

Plan shape (per load):

* ``plays``       one filter over the log; every table reads it.
* ``time``        distinct seconds, then calendar parts (one shuffle).
* ``users``       ``max_by`` per user: partial aggregation absorbs the
                  listener who owns a tenth of the log.
* ``artists``     distinct names with dense keys; the catalogue's geography,
                  pre-aggregated per name, joins only where it is asked for.
* ``songs``       distinct pairs, best catalogue version per pair chosen by a
                  partial ``max_by`` before the join, dense keys.
* ``songplays``   one shuffle to drop redelivered events and one join to a
                  (song, artist) -> (artist_id, song_id) lookup built with the
                  songs, instead of two joins of the fact.  Adaptive execution
                  splits the partition of a pair that is played very often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.timeparts import calendar_parts, epoch_ms_to_second
from starhouse.operators.keys import dense_keys
from starhouse.operators.rows import latest_per_key
from starhouse.session import Tables

PLAY_KEY = ["sessionId", "itemInSession"]


def play_condition() -> Column:
    """A play: auth exactly 'Logged In' and a positive (non-NULL) length."""
    return (F.col("auth") == F.lit("Logged In")) & (F.col("length") > 0)


def user_id_int(col: str = "userId") -> Column:
    """userId as an integer: '' is NULL, a decimal string its value; a bad value fails."""
    c = F.col(col)
    text = F.nullif(F.trim(c.cast("string")), F.lit(""))
    as_int = text.try_cast("int")
    return F.when(text.isNotNull() & as_int.isNull(),
                  F.raise_error(F.concat(F.lit("userId is not an integer: "), text))
                  ).otherwise(as_int).cast("int")


def plays(log: DataFrame) -> DataFrame:
    """Song plays of the log, repeated deliveries kept; userId as an integer."""
    return log.where(play_condition()).withColumn("userId", user_id_int())


# Log columns the songplays fact reads.
FACT_COLUMNS = ["sessionId", "itemInSession", "ts", "userId", "level", "location", "userAgent", "song", "artist"]


def unique_plays(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Plays with redelivered events dropped: one row per (sessionId, itemInSession).

    Redeliveries are identical rows, so this is a DISTINCT over the columns the
    caller needs (the play key is always kept): a hash aggregate on those keys,
    with partial de-duplication in each task before the shuffle.
    """
    p = plays(log)
    if columns is not None:
        p = p.select(*PLAY_KEY, *[c for c in columns if c not in PLAY_KEY])
    return p.distinct()


def time_table(play_rows: DataFrame) -> DataFrame:
    """One row per distinct second with a play, with its calendar parts."""
    seconds = play_rows.select(epoch_ms_to_second("ts").alias("start_time")).distinct()
    return seconds.select("start_time", *calendar_parts("start_time"))


def users_table(play_rows: DataFrame, ties: str = "one") -> DataFrame:
    """Each listener as of their latest play, by (ts, sessionId, itemInSession).

    ``ties="all"`` instead keeps every play in the listener's latest second, so a
    listener can appear more than once (the latest second is a per-listener
    partial aggregate, joined back to the plays).
    """
    if ties == "all":
        second = F.floor(F.col("ts") / F.lit(1000))
        latest_second = play_rows.groupBy("userId").agg(F.max(second).alias("_sec"))
        tied = play_rows.join(latest_second, "userId", "inner").where(second == F.col("_sec"))
        return tied.select(F.col("userId").cast("bigint").alias("user_id"), F.col("firstName").alias("first_name"),
                           F.col("lastName").alias("last_name"), "gender", "level")
    if ties != "one":
        raise ValueError(f"unknown ties rule {ties!r}")
    latest = latest_per_key(
        play_rows.select("userId", "firstName", "lastName", "gender", "level", "ts", "sessionId",
                         "itemInSession"),
        ["userId"], ["ts", "sessionId", "itemInSession"],
        ["userId", "firstName", "lastName", "gender", "level"])
    return latest.select(F.col("userId").cast("bigint").alias("user_id"),
                         F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"), "gender", "level")


def artist_geography(catalogue: DataFrame, geo: str = "max") -> DataFrame:
    """Place of each catalogue artist name.

    ``geo="max"`` takes the greatest non-NULL location, latitude and longitude
    separately ('' is the least location); ``geo="first"`` keeps one whole
    catalogue row per name, the greatest by (location, latitude, longitude).
    """
    if geo == "max":
        return catalogue.groupBy("artist_name").agg(
            F.max("artist_location").alias("location"),
            F.max("artist_latitude").alias("latitude"),
            F.max("artist_longitude").alias("longitude"))
    if geo == "first":
        best = latest_per_key(catalogue, ["artist_name"],
                              ["artist_location", "artist_latitude", "artist_longitude"],
                              ["artist_name", "artist_location", "artist_latitude", "artist_longitude"])
        return best.select("artist_name", F.col("artist_location").alias("location"),
                           F.col("artist_latitude").alias("latitude"),
                           F.col("artist_longitude").alias("longitude"))
    raise ValueError(f"unknown geo rule {geo!r}")


def artist_keys(play_rows: DataFrame) -> DataFrame:
    """Every played artist name, keyed from 1 in descending code-point order of name."""
    names = play_rows.where(F.col("artist").isNotNull()).select(F.col("artist").alias("name")).distinct()
    return dense_keys(names, "artist_id", [F.col("name").desc()]).select("artist_id", "name")


def with_places(artists: DataFrame, catalogue: DataFrame, geo: str = "max") -> DataFrame:
    """The artists dimension: keyed names with their place in the catalogue."""
    places = artist_geography(catalogue, geo)
    return artists.join(places, artists["name"] == places["artist_name"], "left").select(
        "artist_id", "name", "location", "latitude", "longitude")


def artists_table(play_rows: DataFrame, catalogue: DataFrame, geo: str = "max") -> DataFrame:
    """Every played artist with key and place."""
    return with_places(artist_keys(play_rows), catalogue, geo)


def best_versions(catalogue: DataFrame) -> DataFrame:
    """One catalogue version per (title, artist_name): greatest duration, then the
    greatest known year (year 0 is unknown and ranks last)."""
    rank = F.struct(F.col("duration"), F.col("year") != 0, F.col("year"))
    return catalogue.groupBy("title", "artist_name").agg(
        F.max_by(F.struct("year", "duration"), rank).alias("_v")
    ).select("title", "artist_name", F.col("_v.year").alias("year"), F.col("_v.duration").alias("duration"))


def played_pairs(play_rows: DataFrame, artists: DataFrame) -> DataFrame:
    """Distinct (song, artist) pairs of the plays with the artist's key."""
    pairs = (play_rows.where(F.col("song").isNotNull() & F.col("artist").isNotNull())
             .select(F.col("song").alias("title"), "artist").distinct())
    return pairs.join(artists.select(F.col("name").alias("artist"), "artist_id"), "artist", "inner")


def song_lookup(play_rows: DataFrame, catalogue: DataFrame, artists: DataFrame,
                versions: str = "longest") -> DataFrame:
    """Songs with the artist name kept: song_id, title, artist, artist_id, year, duration.

    ``versions="longest"`` keeps one catalogue version per pair;
    ``versions="longest_dated"`` keeps the longest among versions with a known
    year (pairs without one get NULL year and duration);
    ``versions="all"`` keeps every distinct (year, duration), so versions fan out.
    """
    pairs = played_pairs(play_rows, artists)
    if versions in ("longest", "longest_dated"):
        src = catalogue if versions == "longest" else catalogue.where(F.col("year") > 0)
        vers = best_versions(src)
        order = [F.col("title").asc(), F.col("artist_id").asc()]
    elif versions == "all":
        vers = catalogue.select("title", "artist_name", "year", "duration").distinct()
        order = [F.col("title").asc(), F.col("artist_id").asc(),
                 F.col("duration").asc_nulls_last(), F.col("year").asc_nulls_last()]
    else:
        raise ValueError(f"unknown versions rule {versions!r}")
    vers = vers.withColumnsRenamed({"title": "_title", "artist_name": "_artist"})
    joined = pairs.join(vers, (F.col("title") == F.col("_title")) & (F.col("artist") == F.col("_artist")), "left").select(
        "title", "artist", "artist_id", F.nullif("year", F.lit(0)).alias("year"), "duration")
    keyed = dense_keys(joined, "song_id", order)
    return keyed.select("song_id", "title", "artist", "artist_id", "year", "duration")


def songs_table(lookup: DataFrame) -> DataFrame:
    """The songs dimension from a song lookup."""
    return lookup.select("song_id", "title", "artist_id", "year", "duration")


def play_keys(lookup: DataFrame, artists: DataFrame) -> DataFrame:
    """(song, artist) -> (artist_id, song_id) for every played pair, plus a
    (NULL, artist) row per artist for plays that name an artist but no song."""
    pairs = lookup.select(F.col("title").alias("_song"), F.col("artist").alias("_artist"),
                          "artist_id", "song_id")
    solo = artists.select(F.lit(None).cast("string").alias("_song"), F.col("name").alias("_artist"),
                          "artist_id", F.lit(None).cast("bigint").alias("song_id"))
    return pairs.unionByName(solo)


def songplays_table(unique_play_rows: DataFrame, keys: DataFrame, named: bool = False) -> DataFrame:
    """One row per play with the star's keys.

    ``keys`` (from ``play_keys``) resolves the artist and song keys in one
    join of the fact instead of two.  With ``named=True`` the join is inner and
    plays without an artist or song row drop out; the artist name, song title
    and raw ``ts`` are kept.
    """
    if named:
        keys = keys.where(F.col("song_id").isNotNull())
    cond = F.col("song").eqNullSafe(F.col("_song")) & (F.col("artist") == F.col("_artist"))
    joined = unique_play_rows.join(keys, cond, "inner" if named else "left")
    common = [F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("songplay_id"),
              epoch_ms_to_second("ts").alias("start_time")]
    tail = [F.col("userId").cast("bigint").alias("user_id"), "level", "location",
            F.col("userAgent").alias("user_agent")]
    if named:
        return joined.select(*common, "ts", "artist_id", F.col("artist").alias("artist_name"),
                             "song_id", F.col("song").alias("title"), *tail)
    return joined.select(*common, "artist_id", "song_id", *tail)


def build_star(log: DataFrame, catalogue: DataFrame, versions: str = "longest",
               geo: str = "max") -> dict[str, DataFrame]:
    """All five star tables from a log and a catalogue (lazy, keys pinned)."""
    all_plays = plays(log)
    artists = artist_keys(all_plays)
    lookup = song_lookup(all_plays, catalogue, artists, versions)
    return {
        "time": time_table(all_plays),
        "users": users_table(all_plays),
        "artists": with_places(artists, catalogue, geo),
        "songs": songs_table(lookup),
        "songplays": songplays_table(unique_plays(log, FACT_COLUMNS), play_keys(lookup, artists)),
    }


# ---------------------------------------------------------------- jobs over a folder of tables

def _sources(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, source_dir)
    return t.log_data, t.song_data


def plays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log's song plays, repeated deliveries kept."""
    return plays(_sources(spark, source_dir)[0])


def time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The time dimension."""
    return time_table(plays(_sources(spark, source_dir)[0]))


def users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The users dimension."""
    return users_table(plays(_sources(spark, source_dir)[0]))


def artists_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The artists dimension."""
    log, cat = _sources(spark, source_dir)
    return artists_table(plays(log), cat)


def songs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The songs dimension, one catalogue version per played pair."""
    log, cat = _sources(spark, source_dir)
    p = plays(log)
    return songs_table(song_lookup(p, cat, artist_keys(p)))


def songs_all_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The songs dimension with every catalogue version of a played pair."""
    log, cat = _sources(spark, source_dir)
    p = plays(log)
    return songs_table(song_lookup(p, cat, artist_keys(p), versions="all"))


def songplays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The songplays fact."""
    log, cat = _sources(spark, source_dir)
    return build_star(log, cat)["songplays"]


def songplays_named_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays inner-joined to their artist and song, with names and raw ts."""
    log, cat = _sources(spark, source_dir)
    p = plays(log)
    artists = artist_keys(p)
    lookup = song_lookup(p, cat, artists)
    return songplays_table(unique_plays(log, FACT_COLUMNS), play_keys(lookup, artists), named=True)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_PLAY_FILTER = "auth = 'Logged In' AND length > 0"
_SECOND = "make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000)"

PLAYS_SQL = f"""
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method,
       page, registration, sessionId, song, status, ts, userAgent, CAST(userId AS INTEGER) AS userId
FROM log_data WHERE {_PLAY_FILTER}
"""

TIME_SQL = f"""
WITH s AS (SELECT DISTINCT {_SECOND} AS start_time FROM log_data WHERE {_PLAY_FILTER})
SELECT start_time, CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
       CAST(day(start_time) AS INTEGER) AS day, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM s
"""

USERS_SQL = f"""
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn
  FROM log_data WHERE {_PLAY_FILTER}) WHERE rn = 1
"""

_ARTISTS_CTE = f"""
names AS (SELECT DISTINCT artist AS name FROM log_data WHERE {_PLAY_FILTER} AND artist IS NOT NULL),
geo AS (SELECT artist_name, max(artist_location) AS location, max(artist_latitude) AS latitude,
               max(artist_longitude) AS longitude FROM song_data GROUP BY artist_name),
artists AS (SELECT CAST(row_number() OVER (ORDER BY name DESC) AS BIGINT) AS artist_id, name, location,
                   latitude, longitude
            FROM names LEFT JOIN geo ON geo.artist_name = names.name)
"""

ARTISTS_SQL = f"WITH {_ARTISTS_CTE} SELECT * FROM artists"

_SONGS_CTE = f"""
{_ARTISTS_CTE},
pairs AS (SELECT DISTINCT song AS title, artist FROM log_data
          WHERE {_PLAY_FILTER} AND song IS NOT NULL AND artist IS NOT NULL),
best AS (SELECT title, artist_name, year, duration,
                row_number() OVER (PARTITION BY title, artist_name
                                   ORDER BY duration DESC NULLS LAST, (year <> 0) DESC, year DESC) AS rn
         FROM song_data),
songs AS (SELECT CAST(row_number() OVER (ORDER BY p.title, a.artist_id) AS BIGINT) AS song_id, p.title,
                 p.artist, a.artist_id, CAST(nullif(b.year, 0) AS INTEGER) AS year, b.duration
          FROM pairs p JOIN artists a ON a.name = p.artist
          LEFT JOIN best b ON b.title = p.title AND b.artist_name = p.artist AND b.rn = 1)
"""

SONGS_SQL = f"WITH {_SONGS_CTE} SELECT song_id, title, artist_id, year, duration FROM songs"

SONGS_ALL_VERSIONS_SQL = f"""
WITH {_ARTISTS_CTE},
pairs AS (SELECT DISTINCT song AS title, artist FROM log_data
          WHERE {_PLAY_FILTER} AND song IS NOT NULL AND artist IS NOT NULL),
vers AS (SELECT DISTINCT title, artist_name, year, duration FROM song_data),
rows_ AS (SELECT p.title, a.artist_id, CAST(nullif(v.year, 0) AS INTEGER) AS year, v.duration
          FROM pairs p JOIN artists a ON a.name = p.artist
          LEFT JOIN vers v ON v.title = p.title AND v.artist_name = p.artist)
SELECT CAST(row_number() OVER (ORDER BY title, artist_id, duration NULLS LAST, year NULLS LAST) AS BIGINT)
       AS song_id, title, artist_id, year, duration FROM rows_
"""

_UNIQUE_PLAYS_CTE = f"""
uplays AS (SELECT DISTINCT ON (sessionId, itemInSession) * FROM log_data WHERE {_PLAY_FILTER})
"""

SONGPLAYS_SQL = f"""
WITH {_SONGS_CTE}, {_UNIQUE_PLAYS_CTE}
SELECT p.sessionId AS session_id, p.itemInSession AS songplay_id, {_SECOND.replace('ts', 'p.ts')} AS start_time,
       a.artist_id, s.song_id, CAST(p.userId AS BIGINT) AS user_id, p.level, p.location,
       p.userAgent AS user_agent
FROM uplays p LEFT JOIN artists a ON a.name = p.artist
LEFT JOIN songs s ON s.title = p.song AND s.artist_id = a.artist_id
"""

SONGPLAYS_NAMED_SQL = f"""
WITH {_SONGS_CTE}, {_UNIQUE_PLAYS_CTE}
SELECT p.sessionId AS session_id, p.itemInSession AS songplay_id, {_SECOND.replace('ts', 'p.ts')} AS start_time,
       p.ts, a.artist_id, a.name AS artist_name, s.song_id, s.title, CAST(p.userId AS BIGINT) AS user_id,
       p.level, p.location, p.userAgent AS user_agent
FROM uplays p JOIN artists a ON a.name = p.artist
JOIN songs s ON s.title = p.song AND s.artist_id = a.artist_id
"""
