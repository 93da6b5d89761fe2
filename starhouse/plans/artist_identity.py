"""Which artist ids and names of the catalogue stand for the same artist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.components import connected_components
from starhouse.session import Tables, pin


def artist_identities(catalogue: DataFrame) -> DataFrame:
    """One row per (artist_id, artist_name) of the catalogue, with the artist it belongs to.

    Entries that share an id, or a name apart from case and white space, are one artist, also
    through chains of others. ``identity`` is the artist's least id; ``ids`` and ``names`` count its
    distinct ids and names. Blank names link nothing, and neither do missing ids; an artist
    without any id has no identity.

    Ids and names are the nodes of a graph and each entry links two of them, so a name that very
    many ids share costs one link for each, not one for every two. Ids sort before names, which makes
    the least node of a component its least id.
    """
    name = F.trim(F.regexp_replace(F.lower("artist_name"), r"\s+", " "))
    entries = pin(catalogue.select("artist_id", "artist_name").distinct().select(
        "*", F.concat(F.lit("1"), "artist_id").alias("a"), F.concat(F.lit("2"), F.when(name != "", name)).alias("b")))
    nodes = connected_components(entries.where("a is not null and b is not null").select("a", "b"))
    # An entry without an id or a usable name stands for itself.
    alone = F.concat(F.lit("3"), F.to_json(F.struct("artist_name")))
    keyed = entries.withColumn("node", F.coalesce("a", "b", alone)).join(nodes, "node", "left")
    found = pin(keyed.select("artist_id", "artist_name", F.coalesce("component", "node").alias("artist")))
    sizes = found.groupBy("artist").agg(F.count_distinct("artist_id").alias("ids"), F.count_distinct("artist_name").alias("names"))
    return found.join(sizes, "artist").select(
        "artist_id", "artist_name", F.when(F.col("artist").startswith("1"), F.expr("substring(artist, 2)")).alias("identity"), "ids", "names")


def artist_identities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The artists behind all ids and names of the catalogue."""
    return artist_identities(Tables(spark, source_dir).song_data)


ARTIST_IDENTITIES_SQL = r"""
WITH RECURSIVE e AS (SELECT DISTINCT artist_id, artist_name, nullif(trim(regexp_replace(lower(artist_name), '\s+', ' ', 'g')), '') AS name FROM song_data),
linked AS (SELECT DISTINCT x.artist_id AS a, y.artist_id AS b FROM e x JOIN e y ON x.name = y.name),
reach AS (SELECT DISTINCT artist_id AS a, artist_id AS b FROM e
          UNION SELECT r.a, l.b FROM reach r JOIN linked l ON l.a = r.b),
root AS (SELECT a AS artist_id, min(b) AS identity FROM reach GROUP BY a),
size AS (SELECT identity, count(DISTINCT artist_id) AS ids, count(DISTINCT artist_name) AS names FROM e JOIN root USING (artist_id) GROUP BY identity)
SELECT artist_id, artist_name, identity, ids, names FROM e JOIN root USING (artist_id) JOIN size USING (identity)
"""
