"""Songs for each listener to try next, learned from what listeners play close together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.operators.keys import dense_keys
from starhouse.plans.music import unique_plays
from starhouse.session import Tables, pin


def song_neighbours(plays: DataFrame, reach: int, most: int) -> DataFrame:
    """For each song (``place``) up to ``most`` others heard within ``reach`` plays of it in a session.

    ``share`` is how often they follow or lead, per play of the song. A play meets a fixed number
    of others, so the work grows with the plays, however long a session is or a song's fame.
    """
    following = Window.partitionBy("sessionId").orderBy("ts", "itemInSession").rowsBetween(1, reach)
    pairs = (plays.withColumn("others", F.collect_list("place").over(following))
             .select("place", F.explode("others").alias("other")).where("place <> other"))
    # Which of the two came first doesn't matter, so a pair is counted once and then read from both sides.
    counted = (pairs.groupBy(F.least("place", "other").alias("low"), F.greatest("place", "other").alias("high")).agg(F.count("*").alias("n"))
               .select("n", F.explode(F.array(F.struct(F.col("low").alias("place"), F.col("high").alias("other")),
                                              F.struct(F.col("high").alias("place"), F.col("low").alias("other")))).alias("side"))
               .select("side.*", "n"))
    nearest = Window.partitionBy("place").orderBy(F.desc("n"), "other")
    total = plays.groupBy("place").agg(F.count("*").alias("plays"))
    return (counted.withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= most)
            .join(total, "place").select("place", "other", (F.col("n") / F.col("plays")).alias("share")))


def most_played_unheard(heard: DataFrame, songs: int, k: int) -> DataFrame:
    """The first ``k`` songs in order of plays that each listener lacks: ``user_id`` and ``place``.

    Places are numbered without gaps, so what is missing lies between the places a listener has:
    before the i-th of these, at place p, p - i places are missing. No listener meets all songs.
    """
    own = heard.unionByName(heard.select("user_id", F.lit(0).cast("bigint").alias("place")).distinct())
    in_order = Window.partitionBy("user_id").orderBy("place")
    last = F.least(F.lead("place", 1, songs + 1).over(in_order) - 1, F.row_number().over(in_order) - 1 + k)
    return (own.select("user_id", "place", last.alias("last")).where("last > place")
            .select("user_id", F.explode(F.sequence(F.col("place") + 1, F.col("last"))).alias("place")))


def recommend_songs(log: DataFrame, k: int = 10, reach: int = 5, neighbours: int = 20) -> DataFrame:
    """``k`` songs for each listener that others play and they never did, best first.

    A song scores by how often it is heard next to the listener's own songs, plus its share of all
    plays. The most played songs that a listener lacks are always among the candidates, so
    everyone gets ``k`` songs, or all they lack if these are fewer.
    """
    plays = pin(unique_plays(log, ["ts", "userId", "artist", "song"]).where(F.col("artist").isNotNull() & F.col("song").isNotNull()))
    songs = pin(dense_keys(plays.groupBy("artist", "song").agg(F.count("*").alias("plays")), "place", [F.desc("plays"), "artist", "song"]))
    keyed = pin(plays.join(songs.drop("plays"), ["artist", "song"])
                .select(F.col("userId").cast("bigint").alias("user_id"), "sessionId", "itemInSession", "ts", "place"))
    heard = pin(keyed.select("user_id", "place").distinct())
    near = song_neighbours(keyed, reach, neighbours)
    found = (heard.join(near, "place").groupBy("user_id", F.col("other").alias("place")).agg(F.sum("share").alias("share"))
             .join(heard, ["user_id", "place"], "left_anti"))
    totals = songs.agg(F.count("*"), F.sum("plays")).first()
    known = most_played_unheard(heard, totals[0], k).withColumn("share", F.lit(0.0))
    scored = (found.unionByName(known).groupBy("user_id", "place").agg(F.sum("share").alias("share"))
              .join(songs.select("place", "plays"), "place")
              .select("user_id", "place", (F.col("share") + F.col("plays") / (totals[1] or 1)).alias("score")))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "place")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(songs, "place").select("user_id", "rank", "artist", "song", "score")


def recommend_songs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten new songs for every listener of the log."""
    return recommend_songs(Tables(spark, source_dir).log_data)
