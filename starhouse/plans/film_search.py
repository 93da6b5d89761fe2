"""Full-text search over the films: an inverted index, and matches ranked by word frequency and rarity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.session import Tables, scratch_dir

DEFAULT_SEARCHES = ("River STONE", "night train, night", "a lonely satellite", "qqq")


def search_words(text: Column) -> Column:
    """The runs of letters or digits of a text, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), lambda w: F.lower(w))


def build_index(film: DataFrame, path: str) -> None:
    """Store the films with their number of words, and for each word the films that hold it and how often.

    The index is sorted by word, so that a search reads only the stretches with its words.
    """
    words = search_words(F.concat_ws(" ", "title", F.coalesce("description", F.lit(""))))
    films = film.select("film_id", "title", words.alias("words"))
    films.select("film_id", "title", F.size("words").alias("len")).write.parquet(f"{path}/films")
    (films.select("film_id", F.size("words").alias("len"), F.explode("words").alias("word"))
     .groupBy("word", "film_id", "len").agg(F.count("*").alias("tf"))
     .repartitionByRange("word").sortWithinPartitions("word", "film_id").write.parquet(f"{path}/words"))


def search_films(spark: SparkSession, path: str, searches: Sequence[str], k: int = 20) -> DataFrame:
    """The ``k`` best films for each search text, from a stored index.

    A film scores for each word it shares with the search: more the more often it holds the word
    for its length, and the fewer films hold it (BM25 with k1 1.2 and b 0.75). Repeated words of a
    search count once; ties go to the lower film_id.
    """
    films = spark.read.parquet(f"{path}/films")
    n, average = films.agg(F.count("*"), F.avg("len")).first()
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string").select(
        "search", F.explode(F.array_distinct(search_words(F.col("search")))).alias("word"))
    words = [r.word for r in asked.select("word").distinct().collect()]
    found = spark.read.parquet(f"{path}/words").where(F.col("word").isin(words))
    films_with = found.groupBy("word").agg(F.count("*").alias("df"))
    rarity = F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = rarity * 2.2 * F.col("tf") / (F.col("tf") + 0.3 + 0.9 * F.col("len") / (average or 1.0))
    scored = (found.join(films_with, "word").join(asked, "word").groupBy("search", "film_id")
              .agg(F.round(F.sum(weight), 6).alias("score")))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "film_id")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(films, "film_id").select("search", "rank", "film_id", "title", "score"))


def search_films_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index all films and answer four searches."""
    path = scratch_dir(spark, "film-index")
    build_index(Tables(spark, source_dir).film, path)
    return search_films(spark, path, DEFAULT_SEARCHES)


SEARCH_FILMS_SQL = r"""
WITH s AS (SELECT DISTINCT search, lower(w) AS word FROM (VALUES ('River STONE'), ('night train, night'), ('a lonely satellite'), ('qqq')) v(search),
             unnest(regexp_extract_all(search, '[\p{L}\p{Nd}]+')) u(w)),
f AS (SELECT film_id, title, list_transform(regexp_extract_all(title || ' ' || coalesce(description, ''), '[\p{L}\p{Nd}]+'), lambda x: lower(x)) AS words FROM film),
w AS (SELECT film_id, word, count(*) AS tf, any_value(len) AS len FROM (SELECT film_id, len(words) AS len, unnest(words) AS word FROM f) GROUP BY film_id, word),
d AS (SELECT word, count(*) AS df FROM w GROUP BY word),
a AS (SELECT count(*) AS n, avg(len(words)) AS average FROM f),
r AS (SELECT search, film_id, round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 0.3 + 0.9 * len / average)), 6) AS score
      FROM s JOIN w USING (word) JOIN d USING (word), a GROUP BY search, film_id),
k AS (SELECT *, row_number() OVER (PARTITION BY search ORDER BY score DESC, film_id) AS rank FROM r)
SELECT search, CAST(rank AS INTEGER) AS rank, film_id, title, score FROM k JOIN f USING (film_id) WHERE rank <= 20
"""
