"""Mixing sources to target weights by pivotal dependent rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.llm.text import documents, word_count
from starhouse.session import pin

#: Most documents that one step of the reduction tree rounds together.
FAN_IN = 128
#: What names a row: rows alike in all but ``nth`` are numbered by it.
_DOC = "struct<doc_id:bigint,source:string,size:bigint,nth:int>"


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most_copies: float) -> DataFrame:
    """Words to take from each source.

    ``sources`` has one row per source with its ``source_size``. Sources in code
    point order, null last, weigh ``weights`` in turn and divide ``share`` times all
    words. No target passes ``most_copies`` times its source; what a capped source
    cannot take is divided among the others by weight. Filling sources in the order
    of cap per weight settles this in one pass: those that end up capped come first.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    table = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sources
              .withColumn("weight", F.element_at(table, (F.row_number().over(in_order) - 1) % len(weights) + 1))
              .withColumn("cap", most_copies * F.col("source_size"))
              .withColumn("all_words", F.sum("source_size").over(Window.partitionBy()) * share)
              .withColumn("all_weight", F.sum("weight").over(Window.partitionBy()))
              .withColumn("cap_before", F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("weight_before", F.sum("weight").over(filling.rowsBetween(Window.unboundedPreceding, -1))))
    left = F.col("all_words") - F.coalesce("cap_before", F.lit(0.0))
    weight_left = F.col("all_weight") - F.coalesce("weight_before", F.lit(0.0))
    # The first source that stays below its cap at its turn sets the level for all later ones.
    level = left / weight_left
    settled = F.min_by(F.when(level * F.col("weight") <= F.col("cap"), level),
                       F.when(level * F.col("weight") <= F.col("cap"), F.col("turn"))).over(Window.partitionBy())
    return ranked.withColumn("turn", F.row_number().over(filling)).withColumn("settled", settled).select(
        "source", "source_size",
        F.least(F.col("cap"), F.coalesce("settled", F.lit(float("inf"))) * F.col("weight")).alias("target"))


def _coin(left: Column, right: Column, seed: int) -> Column:
    """A number in [0, 1) fixed by the pair of documents."""
    return F.pmod(F.xxhash64(left["doc"], right["doc"], F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)


def _pair(state: Column, item: Column, seed: int) -> Column:
    """Move words between the open document and the next until one is settled at 0 or 1."""
    held, p, w = state["open"], state["open"]["p"], state["open"]["size"]
    q, v = item["p"], item["size"]
    up = F.least(w * (1 - p), v * q)          # words the open one can gain from the next
    down = F.least(w * p, v * (1 - q))        # words it can give
    gains = _coin(held, item, seed) * (up + down) < down
    # Which bound was met decides who is settled; the comparison repeats the one in up or down.
    open_settled = F.when(gains, w * (1 - p) <= v * q).otherwise(w * p <= v * (1 - q))
    settled = F.when(open_settled, F.struct(held["doc"].alias("doc"), gains.alias("taken"))).otherwise(
        F.struct(item["doc"].alias("doc"), (~gains).alias("taken")))
    moved = F.when(gains, up).otherwise(-down)
    rest = F.when(open_settled, F.struct(item["doc"].alias("doc"), v.alias("size"), (q - moved / v).alias("p"))).otherwise(
        F.struct(held["doc"].alias("doc"), w.alias("size"), (p + moved / w).alias("p")))
    return F.struct(rest.alias("open"), F.concat(state["settled"], F.array(settled)).alias("settled"))


def _round_groups(items: DataFrame, seed: int) -> DataFrame:
    """Settle all documents of each group but one, the group's residual."""
    lists = items.groupBy("source", "node").agg(F.sort_array(F.collect_list(
        F.struct(F.col("size"), F.col("doc"), F.col("p"))), asc=False).alias("items"))
    first = F.col("items")[0]
    start = F.struct(F.struct(first["doc"].alias("doc"), first["size"].alias("size"), first["p"].alias("p")).alias("open"),
                     F.expr(f"cast(array() as array<struct<doc:{_DOC},taken:boolean>>)").alias("settled"))
    return lists.select("source", "node", F.aggregate(
        F.slice("items", 2, F.greatest(F.size("items") - 1, F.lit(0))), start, lambda s, x: _pair(s, x, seed)).alias("r"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most_copies: int = 2, seed: int = 7) -> DataFrame:
    """How many words a mix takes from each document, so that sources meet their targets.

    Returns one row per input row: ``doc_id``, ``size`` (words; null text 0),
    ``source_size``, ``target``, ``copies`` and ``taken`` (copies x size). Every
    document of a source expects the same number of copies, target over size. The
    whole part is given to each; the fractions are rounded together: two documents
    exchange words at random until one has none or a whole copy, the other goes on
    to the next pair. So a source misses its target by at most half of one document,
    its last residual. Large documents meet first, which leaves a small one for the end.

    A null source is a source of its own. Equal input gives equal output. Rows that repeat
    a doc_id, or have none, are documents of their own.
    """
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                        word_count(F.col("text").cast("string")).alias("size"))
    # Numbering equal rows by their count, not by their place, gives each the same name in every run.
    same = sized.groupBy("doc_id", "source", "size").agg(F.count("*").cast("int").alias("n"))
    named = same.withColumn("nth", F.explode(F.sequence(F.lit(1), "n")))
    sized = pin(named.select("doc_id", "source", "size", F.struct("doc_id", "source", "size", "nth").alias("doc")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(sources, weights, share, most_copies)
    # One row per source: far smaller than the documents, and left to the optimizer to broadcast.
    plan = pin(targets.join(sources.select(F.col("source").alias("s"), "rows"), F.col("source").eqNullSafe(F.col("s")))
               .select(F.col("source").alias("s"), "source_size", "target", "rows",
                       F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("expected")))
    rated = sized.join(plan, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    whole = F.floor("expected")
    most_rows = plan.agg(F.max("rows")).first()[0] or 0
    items = (rated.where((F.col("size") > 0) & (F.col("expected") > whole))
             .select("source", "doc", F.col("size").cast("double").alias("size"), (F.col("expected") - whole).alias("p"),
                     F.pmod(F.xxhash64("doc", F.lit(seed)), F.greatest(F.lit(1), F.ceil(F.col("rows") * 2 / FAN_IN))).alias("node")))
    settled, nodes = [], max(1, -(-2 * most_rows // FAN_IN))
    while True:
        level = pin(_round_groups(items, seed))
        settled.append(level.select(F.inline("r.settled")))
        items = level.select("source", F.col("r.open.doc").alias("doc"), F.col("r.open.size").alias("size"),
                             F.col("r.open.p").alias("p"), F.floor(F.col("node") / FAN_IN).alias("node"))
        if nodes == 1:
            break
        nodes = -(-nodes // FAN_IN)
    rounded = items.select("doc", (F.col("p") >= 0.5).alias("taken"))
    for part in settled:
        rounded = rounded.unionByName(part)
    extra = rounded.select("doc", F.col("taken").cast("int").alias("extra"))
    copies = F.floor("expected") + F.coalesce("extra", F.lit(0))
    return (rated.join(extra, "doc", "left")
            .select("doc_id", "size", "source_size", "target", copies.cast("int").alias("copies"),
                    (copies * F.col("size")).cast("long").alias("taken")))


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of every document in a mix of one and a half times the corpus."""
    return mix_sources(documents(spark, tables_dir))
