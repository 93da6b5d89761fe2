"""Profiles and data-quality checks of the music sources and the loaded music star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.timeparts import epoch_seconds
from starhouse.operators import quality as Q
from starhouse.operators.rows import duplicate_rows
from starhouse.plans import music
from starhouse.plans.music_specs import LOG_ALLOWED_VALUES, LOG_MAX_LENGTHS, STAR_KEYS
from starhouse.session import Tables, pin

LOG_TEXT = ["artist", "auth", "firstName", "gender", "lastName", "level", "location", "method", "page",
            "song", "userAgent", "userId"]
LOG_NUMERIC = ["itemInSession", "length", "registration", "sessionId", "status", "ts"]
LOG_INTEGRAL = ["itemInSession", "sessionId", "status", "ts"]
SONG_TEXT = ["artist_id", "artist_location", "artist_name", "song_id", "title"]
SONG_NUMERIC = ["artist_latitude", "artist_longitude", "duration", "num_songs", "year"]
SONG_INTEGRAL = ["num_songs", "year"]

# Functional dependencies expected of the catalogue: (left columns, right columns).
CATALOGUE_DEPENDENCIES = [
    (["artist_id"], ["artist_name"]),
    (["artist_id"], ["artist_location", "artist_latitude", "artist_longitude"]),
    (["song_id"], ["title", "artist_id", "duration", "year"]),
    (["artist_name"], ["artist_id"]),
]


# ---------------------------------------------------------------- pure functions

def log_column_rules(log: DataFrame) -> DataFrame:
    """Violations of the log's length and allowed-value rules (NULL passes)."""
    rules = {f"{c}:max_length": F.length(c) > n for c, n in LOG_MAX_LENGTHS.items()}
    rules.update({f"{c}:allowed": ~F.col(c).isin(*vals) for c, vals in LOG_ALLOWED_VALUES.items()})
    return Q.rule_counts(log, rules)


def log_row_rules(log: DataFrame) -> DataFrame:
    """A user implies logged in; a song implies a user and a non-zero length."""
    has_user = F.col("userId").isNotNull() & (F.col("userId").cast("string") != "")
    has_song = F.col("song").isNotNull()
    rules = {
        "user_implies_logged_in": Q.implication_violations(has_user, F.col("auth") == "Logged In"),
        "song_implies_user": Q.implication_violations(has_song, has_user),
        "song_implies_length": Q.implication_violations(
            has_song, F.col("length").isNotNull() & (F.col("length") != 0)),
    }
    return Q.rule_counts(log, rules, name_col="rule")


def log_time_coverage(log: DataFrame) -> DataFrame:
    """Span of the log's event times (epoch milliseconds)."""
    cov = Q.time_coverage(log, "ts")
    return cov.select("events", F.col("first").alias("first_ts"), F.col("last").alias("last_ts"),
                      F.col("mean").alias("mean_ts"), F.col("p25").alias("p25_ts"),
                      F.col("p50").alias("p50_ts"), F.col("p75").alias("p75_ts"))


def catalogue_dependencies(catalogue: DataFrame) -> DataFrame:
    """Whether each left side determines its right side in the catalogue."""
    parts = []
    for left, right in CATALOGUE_DEPENDENCIES:
        name = f"{','.join(left)}->{','.join(right)}"
        parts.append(Q.functional_dependency(catalogue, left, right).select(F.lit(name).alias("check_name"),
                                                                            "violating_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("holds", F.col("violating_keys") == 0)


def played_pairs_in_catalogue(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Distinct (artist, song) pairs of the log, of the catalogue, and matched."""
    lp = log.where(F.col("artist").isNotNull() & F.col("song").isNotNull()) \
            .select(F.col("artist").alias("a"), F.col("song").alias("s")).distinct()
    cp = catalogue.select(F.col("artist_name").alias("a"), F.col("title").alias("s")).distinct()
    matched = lp.join(cp, ["a", "s"], "left_semi")
    return Q.side_by_side(lp.agg(F.count(F.lit(1)).cast("bigint").alias("log_pairs")),
                          cp.agg(F.count(F.lit(1)).cast("bigint").alias("catalogue_pairs")),
                          matched.agg(F.count(F.lit(1)).cast("bigint").alias("matched_pairs")))


def star_checks(star: dict[str, DataFrame]) -> DataFrame:
    """Uniqueness of each star table's key."""
    tables = {n: (star[n], STAR_KEYS[n]) for n in ["users", "time", "artists", "songs", "songplays"]}
    return Q.key_uniqueness(tables, name_col="check_name")


def star_control_totals(star: dict[str, DataFrame]) -> DataFrame:
    """Row count and key sum per star table."""
    return Q.control_totals({
        "time": (star["time"], epoch_seconds("start_time")),
        "users": (star["users"], "user_id"),
        "artists": (star["artists"], "artist_id"),
        "songs": (star["songs"], "song_id"),
        "songplays": (star["songplays"], "session_id"),
    }, sum_col="key_sum")


def star_foreign_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Orphan fact and snowflake keys of the star."""
    links = [
        ("artist_id", star["songplays"], "artist_id", star["artists"], "artist_id"),
        ("song_id", star["songplays"], "song_id", star["songs"], "song_id"),
        ("user_id", star["songplays"], "user_id", star["users"], "user_id"),
        ("start_time", star["songplays"], "start_time", star["time"], "start_time"),
        ("songs.artist_id", star["songs"], "artist_id", star["artists"], "artist_id"),
    ]
    parts = [Q.orphans(c, ck, p, pk).select(F.lit(n).alias("link"), "orphans",
                                            F.col("null_keys").alias("null_values"))
             for n, c, ck, p, pk in links]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs over a folder of tables

def log_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every log column."""
    return Q.profile(Tables(spark, source_dir).log_data, LOG_TEXT, LOG_NUMERIC, LOG_INTEGRAL)


def catalogue_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every catalogue column."""
    return Q.profile(Tables(spark, source_dir).song_data, SONG_TEXT, SONG_NUMERIC, SONG_INTEGRAL)


def log_string_lengths_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shortest and longest value of each text column of the log."""
    return Q.string_lengths(Tables(spark, source_dir).log_data, LOG_TEXT)


def log_top_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 25 commonest locations and user agents."""
    return Q.top_values(Tables(spark, source_dir).log_data, ["location", "userAgent"], 25)


def log_time_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time span of the log."""
    return log_time_coverage(Tables(spark, source_dir).log_data)


def log_null_patterns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per pattern of NULL log columns."""
    return Q.null_patterns(Tables(spark, source_dir).log_data)


def log_column_rules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the log's column rules."""
    return log_column_rules(Tables(spark, source_dir).log_data)


def log_row_rules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the log's row rules."""
    return log_row_rules(Tables(spark, source_dir).log_data)


def catalogue_duplicate_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue rows sharing (title, artist_name) with another row."""
    return duplicate_rows(Tables(spark, source_dir).song_data, ["title", "artist_name"])


def catalogue_dependencies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Functional dependencies of the catalogue."""
    return catalogue_dependencies(Tables(spark, source_dir).song_data)


def played_pairs_in_catalogue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlap of played and catalogued (artist, song) pairs."""
    t = Tables(spark, source_dir)
    return played_pairs_in_catalogue(t.log_data, t.song_data)


def _star(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, source_dir)
    return music.build_star(t.log_data, t.song_data)


def star_checks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key checks of the music star."""
    return star_checks(_star(spark, source_dir))


def star_control_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Control totals of the music star."""
    return star_control_totals(_star(spark, source_dir))


def star_foreign_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan keys of the music star, whose fact is built once for all links."""
    star = _star(spark, source_dir)
    return star_foreign_keys(star | {"songplays": pin(star["songplays"])})


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

def _text_profile_sql(table: str, col: str) -> str:
    return f"""SELECT '{col}' AS column_name, CAST(count("{col}") AS BIGINT) AS "count",
  CAST(nullif(count(DISTINCT "{col}"), 0) AS BIGINT) AS "unique",
  (SELECT CAST("{col}" AS VARCHAR) FROM {table} WHERE "{col}" IS NOT NULL GROUP BY "{col}"
   ORDER BY count(*) DESC, "{col}" LIMIT 1) AS top,
  (SELECT CAST(count(*) AS BIGINT) FROM {table} WHERE "{col}" IS NOT NULL GROUP BY "{col}"
   ORDER BY count(*) DESC, "{col}" LIMIT 1) AS freq,
  CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS "min",
  CAST(NULL AS DOUBLE) AS p25, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75,
  CAST(NULL AS DOUBLE) AS "max" FROM {table}"""


def _numeric_profile_sql(table: str, col: str) -> str:
    x = f'CAST("{col}" AS DOUBLE)'
    return f"""SELECT '{col}' AS column_name, CAST(count("{col}") AS BIGINT) AS "count",
  CAST(NULL AS BIGINT) AS "unique", CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq,
  CAST(avg("{col}") AS DOUBLE) AS mean, stddev_samp({x}) AS std, min({x}) AS "min",
  quantile_cont({x}, 0.25) AS p25, quantile_cont({x}, 0.5) AS p50, quantile_cont({x}, 0.75) AS p75,
  max({x}) AS "max" FROM {table}"""


def _profile_sql(table: str, text: list[str], numeric: list[str]) -> str:
    parts = [_text_profile_sql(table, c) for c in text] + [_numeric_profile_sql(table, c) for c in numeric]
    return "\nUNION ALL\n".join(parts)


LOG_PROFILE_SQL = _profile_sql("log_data", LOG_TEXT, LOG_NUMERIC)
CATALOGUE_PROFILE_SQL = _profile_sql("song_data", SONG_TEXT, SONG_NUMERIC)

LOG_STRING_LENGTHS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(min(length("{c}")) AS INTEGER) AS min_length,
  CAST(max(length("{c}")) AS INTEGER) AS max_length FROM log_data""" for c in LOG_TEXT)

LOG_TOP_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT '{c}' AS column_name,
  CAST(row_number() OVER (ORDER BY count(*) DESC, "{c}") AS INTEGER) AS rank, "{c}" AS value,
  CAST(count(*) AS BIGINT) AS rows FROM log_data WHERE "{c}" IS NOT NULL GROUP BY "{c}") WHERE rank <= 25"""
    for c in ["location", "userAgent"])

LOG_TIME_COVERAGE_SQL = """
SELECT CAST(count(ts) AS BIGINT) AS events, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(avg(ts) AS DOUBLE) AS mean_ts, quantile_cont(ts, 0.25) AS p25_ts,
       quantile_cont(ts, 0.5) AS p50_ts, quantile_cont(ts, 0.75) AS p75_ts
FROM log_data
"""

LOG_NULL_PATTERNS_SQL = """
SELECT concat_ws(',', {cols}) AS null_columns, CAST(count(*) AS BIGINT) AS rows
FROM log_data GROUP BY 1
""".format(cols=", ".join(f"CASE WHEN \"{c}\" IS NULL THEN '{c}' END" for c in
                          ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
                           "level", "location", "method", "page", "registration", "sessionId", "song",
                           "status", "ts", "userAgent", "userId"]))

LOG_COLUMN_RULES_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}:max_length' AS rule_name, CAST(count_if(length(\"{c}\") > {n}) AS BIGINT) AS violations "
     f"FROM log_data" for c, n in LOG_MAX_LENGTHS.items()]
    + [f"SELECT '{c}:allowed' AS rule_name, CAST(count_if(\"{c}\" NOT IN "
       f"({', '.join(repr(v) for v in vals)})) AS BIGINT) AS violations FROM log_data"
       for c, vals in LOG_ALLOWED_VALUES.items()])

LOG_ROW_RULES_SQL = """
WITH r AS (SELECT (userId IS NOT NULL AND userId <> '') AS has_user, song IS NOT NULL AS has_song, *
           FROM log_data)
SELECT 'user_implies_logged_in' AS rule,
       CAST(count_if(has_user AND NOT coalesce(auth = 'Logged In', false)) AS BIGINT) AS violations FROM r
UNION ALL SELECT 'song_implies_user', CAST(count_if(has_song AND NOT has_user) AS BIGINT) FROM r
UNION ALL SELECT 'song_implies_length',
       CAST(count_if(has_song AND NOT coalesce(length IS NOT NULL AND length <> 0, false)) AS BIGINT) FROM r
"""

CATALOGUE_DUPLICATE_ROWS_SQL = """
SELECT s.*, c.copies FROM song_data s JOIN (
  SELECT title, artist_name, CAST(count(*) AS BIGINT) AS copies FROM song_data
  WHERE title IS NOT NULL AND artist_name IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) c
ON s.title = c.title AND s.artist_name = c.artist_name
"""

CATALOGUE_DEPENDENCIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{','.join(left)}->{','.join(right)}' AS check_name, CAST(count(*) AS BIGINT) AS violating_keys,
  count(*) = 0 AS holds FROM (SELECT {', '.join(left)} FROM (SELECT DISTINCT {', '.join(left + right)}
  FROM song_data) GROUP BY {', '.join(left)} HAVING count(*) > 1)"""
    for left, right in CATALOGUE_DEPENDENCIES)

PLAYED_PAIRS_IN_CATALOGUE_SQL = """
WITH lp AS (SELECT DISTINCT artist AS a, song AS s FROM log_data WHERE artist IS NOT NULL AND song IS NOT NULL),
     cp AS (SELECT DISTINCT artist_name AS a, title AS s FROM song_data)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM lp) AS log_pairs,
       (SELECT CAST(count(*) AS BIGINT) FROM cp) AS catalogue_pairs,
       (SELECT CAST(count(*) AS BIGINT) FROM lp WHERE EXISTS (SELECT 1 FROM cp WHERE cp.a = lp.a AND cp.s = lp.s))
         AS matched_pairs
"""

_STAR_CTE = f"""{music._SONGS_CTE}, {music._UNIQUE_PLAYS_CTE},
songplays AS (
  SELECT p.sessionId AS session_id, p.itemInSession AS songplay_id, {music._SECOND.replace('ts', 'p.ts')}
         AS start_time, a.artist_id, s.song_id, CAST(p.userId AS BIGINT) AS user_id
  FROM uplays p LEFT JOIN artists a ON a.name = p.artist
  LEFT JOIN songs s ON s.title = p.song AND s.artist_id = a.artist_id),
users AS ({music.USERS_SQL}),
time_ AS ({music.TIME_SQL})
"""

STAR_CHECKS_SQL = f"""
WITH {_STAR_CTE}
SELECT 'users' AS check_name, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT user_id FROM users)) AS BIGINT) AS distinct_keys FROM users
UNION ALL SELECT 'time', count(*), (SELECT count(*) FROM (SELECT DISTINCT start_time FROM time_)) FROM time_
UNION ALL SELECT 'artists', count(*), (SELECT count(*) FROM (SELECT DISTINCT name FROM artists)) FROM artists
UNION ALL SELECT 'songs', count(*), (SELECT count(*) FROM (SELECT DISTINCT title, artist_id FROM songs)) FROM songs
UNION ALL SELECT 'songplays', count(*),
  (SELECT count(*) FROM (SELECT DISTINCT session_id, songplay_id FROM songplays)) FROM songplays
"""
STAR_CHECKS_SQL = f"SELECT *, rows = distinct_keys AS \"unique\" FROM ({STAR_CHECKS_SQL})"

STAR_CONTROL_TOTALS_SQL = f"""
WITH {_STAR_CTE}
SELECT 'time' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(sum(epoch(start_time)) AS DECIMAL(38,0)) AS key_sum FROM time_
UNION ALL SELECT 'users', count(*), CAST(sum(user_id) AS DECIMAL(38,0)) FROM users
UNION ALL SELECT 'artists', count(*), CAST(sum(artist_id) AS DECIMAL(38,0)) FROM artists
UNION ALL SELECT 'songs', count(*), CAST(sum(song_id) AS DECIMAL(38,0)) FROM songs
UNION ALL SELECT 'songplays', count(*), CAST(sum(session_id) AS DECIMAL(38,0)) FROM songplays
"""


def _orphans_sql(name: str, child: str, ck: str, parent: str, pk: str) -> str:
    return (f"SELECT '{name}' AS link, CAST(count_if(c.{ck} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p "
            f"WHERE p.{pk} = c.{ck})) AS BIGINT) AS orphans, CAST(count_if(c.{ck} IS NULL) AS BIGINT) "
            f"AS null_values FROM {child} c")


STAR_FOREIGN_KEYS_SQL = f"WITH {_STAR_CTE} " + "\nUNION ALL\n".join([
    _orphans_sql("artist_id", "songplays", "artist_id", "artists", "artist_id"),
    _orphans_sql("song_id", "songplays", "song_id", "songs", "song_id"),
    _orphans_sql("user_id", "songplays", "user_id", "users", "user_id"),
    _orphans_sql("start_time", "songplays", "start_time", "time_", "start_time"),
    _orphans_sql("songs.artist_id", "songs", "artist_id", "artists", "artist_id"),
])


# ---------------------------------------------------------------- sketches for dashboards

def daily_listeners_approx(log: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per UTC day with a play: approximate distinct listeners (HyperLogLog++) and
    the exact number of plays.

    HLL registers merge map-side, so each task ships a fixed-size sketch per day
    instead of its listener ids.  ``relative_sd`` 0.01 keeps a 5% error five
    standard deviations away.
    """
    from starhouse.functions.timeparts import epoch_ms_to_second
    p = music.unique_plays(log, ["ts", "userId"])
    day = F.to_date(epoch_ms_to_second("ts")).alias("day")
    return p.groupBy(day).agg(F.approx_count_distinct("userId", relative_sd).cast("bigint").alias("listeners"),
                              F.count(F.lit(1)).cast("bigint").alias("plays"))


def play_length_quantiles_approx(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per level: exact plays and approximate quartiles and 99th percentile of length.

    ``percentile_approx`` keeps a bounded quantile summary per task; with
    ``accuracy`` 10000 the rank error is at most 1/10000, inside the 0.005 bound.
    """
    p = music.unique_plays(log, ["level", "length"])
    q = F.percentile_approx("length", [0.25, 0.5, 0.75, 0.99], accuracy)
    g = p.groupBy("level").agg(F.count(F.lit(1)).cast("bigint").alias("plays"), q.alias("_q"))
    return g.select("level", "plays", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q99"])])


def top_songs_approx(log: DataFrame, k: int = 100, tracked: int = 10_000) -> DataFrame:
    """The k most played (artist, song) pairs with their estimated play counts.

    Each task keeps a frequent-items sketch of at most ``tracked`` pairs, however many
    there are, and the sketches merge into one.  With 10,000 pairs an estimate is off by
    well under a thousandth of all plays.  Ties are ranked by artist and song.
    """
    p = music.unique_plays(log, ["artist", "song"])
    # The sketch takes text but no structs; JSON keeps missing names apart from empty ones.
    found = p.select(F.to_json(F.struct("artist", "song")).alias("pair")).agg(
        F.expr(f"approx_top_k(pair, {k}, {tracked})").alias("top")).select(F.inline("top"))
    top = found.select(F.from_json("item", "artist string, song string").alias("pair"),
                       F.col("count").cast("bigint").alias("plays")).select("pair.artist", "pair.song", "plays")
    # At most k rows remain, so this unpartitioned window is small by construction.
    w = Window.orderBy(F.col("plays").desc(), F.col("artist").asc_nulls_last(), F.col("song").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "artist", "song", "plays")


def daily_listeners_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate listeners and exact plays per day."""
    return daily_listeners_approx(Tables(spark, source_dir).log_data)


def play_length_quantiles_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate play-length quantiles per level."""
    return play_length_quantiles_approx(Tables(spark, source_dir).log_data)


def top_songs_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 most played (artist, song) pairs."""
    return top_songs_approx(Tables(spark, source_dir).log_data)
