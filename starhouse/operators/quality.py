"""Distributed profiling and data-quality checks.  Each returns a small DataFrame.

All checks are aggregations with partial (map-side) combine: a hot value or key
is counted inside each task before the shuffle, so no group is ever gathered
whole in one task or on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.session import pin


# ---------------------------------------------------------------- combining one-row results

def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row frames into one row.

    Each frame is widened to all columns (NULL elsewhere), the frames are
    unioned, and one global aggregate keeps each column's non-NULL value: no
    join, so no Cartesian product appears in the plan.  A column that is NULL
    in its own frame stays NULL.
    """
    fields = [f for df in frames for f in df.schema.fields]
    names = [f.name for f in fields]
    if len(set(names)) != len(names):
        raise ValueError("column names must differ between frames")
    wide = []
    for i, df in enumerate(frames):
        own = set(df.columns)
        wide.append(df.select(F.lit(i).alias("_src"), *[
            (F.col(f"`{f.name}`") if f.name in own else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in fields]))
    u = wide[0]
    for w in wide[1:]:
        u = u.unionByName(w)
    return u.agg(*[F.first(F.col(f"`{n}`"), ignorenulls=True).alias(n) for n in names])


# ---------------------------------------------------------------- quantiles

def exact_quantiles(long_df: DataFrame, group: str, value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None) -> DataFrame:
    """Exact quantiles by linear interpolation between order statistics, per group.

    1. Values are counted per (group, value) with a partial aggregate, so a hot
       value becomes one row and repeated values cost nothing downstream.
    2. The distinct values are range-partitioned and sorted, tagged with their
       partition and position, and pinned in the shared folder.
    3. Row counts per group and per partition (one small row each, bounded by
       the number of groups and partitions, not by the data) locate every order
       statistic needed: which partition holds it and at what rank inside.
    4. Only those partitions compute running counts (a window over one range
       partition, bounded by design) and the needed values are picked with a
       broadcast of the few target ranks.

    NULL values are ignored; groups without values are absent.
    """
    from bisect import bisect_right
    from math import ceil, floor

    spark = long_df.sparkSession
    names = list(names or [f"q{i}" for i in range(len(probs))])
    vals = long_df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")) \
                  .where(F.col("_v").isNotNull())
    counts = vals.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col("_g").asc_nulls_first(), F.col("_v").asc()]
    tagged = (counts.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    pinned = pin(tagged).withColumn("_pid", F.shiftright(F.col("_mid"), 33))

    parts = sorted((r["_pid"], r["_pn"]) for r in pinned.groupBy("_pid").agg(F.sum("_n").alias("_pn")).collect())
    groups = sorted((r["_first"], r["_g"], r["_N"]) for r in pinned.groupBy("_g").agg(
        F.min("_mid").alias("_first"), F.sum("_n").alias("_N")).collect())
    part_ids = [p for p, _ in parts]
    part_start, acc = [], 0
    for _, size in parts:
        part_start.append(acc)
        acc += size

    targets, wanted, pos = [], {}, 0
    for _, g, total in groups:
        for i, p in enumerate(probs):
            h = (total - 1) * p
            lo, hi = pos + floor(h), pos + ceil(h)
            targets.append((g, i, lo, hi, float(h - floor(h))))
            for t in (lo, hi):
                k = bisect_right(part_start, t) - 1
                wanted[t] = (part_ids[k], t - part_start[k])
        pos += total
    out_schema = f"`{group}` {long_df.schema[group].dataType.simpleString()}, " + ", ".join(
        f"{nm} double" for nm in names)
    if not targets:
        return spark.createDataFrame([], out_schema)

    want = spark.createDataFrame([(t, pid, r) for t, (pid, r) in wanted.items()], "_t long, _wpid long, _rank long")
    chosen = pinned.join(F.broadcast(want.select(F.col("_wpid").alias("_pid")).distinct()), "_pid", "inner")
    w = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = chosen.withColumn("_end", F.sum("_n").over(w)).withColumn("_start", F.col("_end") - F.col("_n"))
    hits = running.join(F.broadcast(want), (F.col("_pid") == F.col("_wpid")) & (F.col("_rank") >= F.col("_start"))
                        & (F.col("_rank") < F.col("_end")), "inner").select("_t", "_v")
    gtype = long_df.schema[group].dataType.simpleString()
    tg = spark.createDataFrame(targets, f"_g {gtype}, _i int, _lo long, _hi long, _frac double")
    lo_v = hits.select(F.col("_t").alias("_lo"), F.col("_v").alias("_lov"))
    hi_v = hits.select(F.col("_t").alias("_hi"), F.col("_v").alias("_hiv"))
    q = (tg.join(lo_v, "_lo").join(hi_v, "_hi")
         .select("_g", "_i", (F.col("_lov") + (F.col("_hiv") - F.col("_lov")) * F.col("_frac")).alias("_q")))
    out = q.groupBy("_g").pivot("_i", list(range(len(probs)))).agg(F.first("_q"))
    return out.select(F.col("_g").alias(group), *[F.col(str(i)).alias(nm) for i, nm in enumerate(names)])


# ---------------------------------------------------------------- profiles

def exact_mean(x: Column) -> Column:
    """Mean of an integral column: exact decimal sum, one rounding at the division."""
    return F.sum(x.cast("decimal(38,0)")).cast("double") / F.count(x)


PROFILE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()), T.StructField("count", T.LongType()),
    T.StructField("unique", T.LongType()), T.StructField("top", T.StringType()),
    T.StructField("freq", T.LongType()), T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()), T.StructField("min", T.DoubleType()),
    T.StructField("p25", T.DoubleType()), T.StructField("p50", T.DoubleType()),
    T.StructField("p75", T.DoubleType()), T.StructField("max", T.DoubleType()),
])


def value_counts_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, rows) for every non-NULL value of the text columns."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value") \
               .agg(F.count(F.lit(1)).alias("rows"))


def text_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, unique, top (ties to the least value) and freq per text column."""
    counts = value_counts_long(df, columns)
    agg = counts.groupBy("column_name").agg(
        F.sum("rows").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("unique"),
        F.min_by(F.struct("value", "rows"), F.struct(-F.col("rows"), F.col("value"))).alias("_top"))
    present = agg.select("column_name", "count", "unique", F.col("_top.value").alias("top"),
                         F.col("_top.rows").cast("bigint").alias("freq"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(present, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "unique", "top", "freq")


def numeric_profile(df: DataFrame, columns: Sequence[str], integral: Sequence[str] = ()) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per numeric column.

    Means of integral columns are summed exactly as decimals before dividing.
    """
    aggs = []
    for c in columns:
        x = F.col(c)
        mean = exact_mean(x) if c in integral else F.avg(x.cast("double"))
        aggs.append(F.struct(F.lit(c).alias("column_name"), F.count(x).cast("bigint").alias("count"),
                             mean.alias("mean"), F.stddev_samp(x.cast("double")).alias("std"),
                             F.min(x).cast("double").alias("min"), F.max(x).cast("double").alias("max")))
    moments = df.agg(F.array(*aggs).alias("a")).select(F.explode("a").alias("s")).select("s.*")
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    quart = exact_quantiles(long, "column_name", "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    return moments.join(quart, "column_name", "left")


def profile(df: DataFrame, text_columns: Sequence[str], numeric_columns: Sequence[str],
            integral: Sequence[str] = ()) -> DataFrame:
    """One row per column, in table order: text and numeric statistics."""
    text = text_profile(df, text_columns)
    num = numeric_profile(df, numeric_columns, integral)
    null_d = F.lit(None).cast("double")
    t = text.select("column_name", "count", "unique", "top", "freq", *[null_d.alias(n) for n in
                    ["mean", "std", "min", "p25", "p50", "p75", "max"]])
    n = num.select("column_name", "count", F.lit(None).cast("bigint").alias("unique"),
                   F.lit(None).cast("string").alias("top"), F.lit(None).cast("bigint").alias("freq"),
                   "mean", "std", "min", "p25", "p50", "p75", "max")
    order = {c: i for i, c in enumerate(df.columns)}
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    return t.unionByName(n).withColumn("_o", pos[F.col("column_name")]).orderBy("_o").drop("_o")


def string_lengths(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Least and greatest length in characters of each column's non-NULL values."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.min(F.length(c)).alias("min_length"),
                             F.max(F.length(c)).alias("max_length")) for c in columns])
    return df.agg(arr.alias("a")).select(F.explode("a").alias("s")).select("s.*")


def top_values(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """The k most frequent non-NULL values per column, ranked by count then value.

    The rank filter lets Spark insert a per-partition group limit before the
    window's shuffle, so each column ships at most k rows per partition.
    """
    counts = value_counts_long(df, columns)
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("column_name", F.col("rank").cast("int").alias("rank"), "value",
                         F.col("rows").cast("bigint").alias("rows"))


def time_coverage(df: DataFrame, col: str) -> DataFrame:
    """count, least, greatest, mean and quartiles of a numeric time column."""
    x = F.col(col)
    base = df.agg(F.count(x).cast("bigint").alias("events"), F.min(x).alias("first"), F.max(x).alias("last"),
                  exact_mean(x).alias("mean"))
    q = exact_quantiles(df.select(F.lit("all").alias("_g"), x.alias("_x")), "_g", "_x",
                        [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    return side_by_side(base, q.drop("_g"))


# ---------------------------------------------------------------- checks

def key_uniqueness(tables: Mapping[str, tuple[DataFrame, Sequence[str]]], name_col: str = "table_name",
                   ) -> DataFrame:
    """rows, distinct_keys (NULL counts as a value) and unique per table."""
    parts = []
    for name, (df, keys) in tables.items():
        parts.append(df.agg(F.lit(name).alias(name_col), F.count(F.lit(1)).cast("bigint").alias("rows"),
                            F.count_distinct(F.struct(*keys)).cast("bigint").alias("distinct_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("unique", F.col("rows") == F.col("distinct_keys"))


def functional_dependency(df: DataFrame, left: Sequence[str], right: Sequence[str]) -> DataFrame:
    """violating_keys: left values with more than one distinct right value (NULL = NULL)."""
    pairs = df.select(*left, F.struct(*right).alias("_r")).distinct()
    per_key = pairs.groupBy(*left).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.count_if(F.col("_n") > 1).cast("bigint").alias("violating_keys"))


def null_patterns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows per pattern of NULL columns (names joined by ',', '' when none)."""
    columns = list(columns or df.columns)
    pattern = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return df.groupBy(pattern.alias("null_columns")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def rule_counts(df: DataFrame, rules: Mapping[str, Column], name_col: str = "rule_name",
                count_col: str = "violations") -> DataFrame:
    """Rows breaking each rule, all rules in one pass.  A rule is a Column that is
    true on a violating row."""
    arr = F.array(*[F.struct(F.lit(n).alias(name_col),
                             F.count_if(F.coalesce(c, F.lit(False))).cast("bigint").alias(count_col))
                    for n, c in rules.items()])
    return df.agg(arr.alias("a")).select(F.explode("a").alias("s")).select("s.*")


def implication_violations(when: Column, then: Column) -> Column:
    """True where ``when`` holds and ``then`` does not (a NULL consequence breaks)."""
    return when & ~F.coalesce(then, F.lit(False))


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """orphans (non-NULL child keys without a parent row) and null_keys of one link.

    The child is read once and reduced to its distinct keys with their row counts,
    so a very common key or NULL reaches the join as one row.
    """
    keys = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    counts = child.groupBy(F.col(child_key).alias("_ck")).agg(F.count(F.lit(1)).alias("_n"))
    unmatched = counts.join(keys, F.col("_ck") == F.col("_pk"), "left").where(F.col("_pk").isNull())

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0)).cast("bigint")

    return unmatched.agg(rows(F.col("_ck").isNotNull()).alias("orphans"), rows(F.col("_ck").isNull()).alias("null_keys"))


def control_totals(tables: Mapping[str, tuple[DataFrame, Column | str]], name_col: str = "table_name",
                   count_col: str = "row_count", sum_col: str = "id_sum") -> DataFrame:
    """Row count and exact sum of one integer column per table."""
    parts = []
    for name, (df, col) in tables.items():
        c = F.col(col) if isinstance(col, str) else col
        parts.append(df.agg(F.lit(name).alias(name_col), F.count(F.lit(1)).cast("bigint").alias(count_col),
                            F.sum(c.cast("decimal(38,0)")).cast("decimal(38,0)").alias(sum_col)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def same_multiset(a: DataFrame, b: DataFrame) -> DataFrame:
    """only_in_a and only_in_b: rows of one side not matched on the other (NULL = NULL)."""
    more = F.sum("_side")
    both = a.withColumn("_side", F.lit(1)).union(b.withColumn("_side", F.lit(-1)))
    counts = both.groupBy(*[F.col(f"`{c}`") for c in a.columns]).agg(more.alias("_more"))
    return counts.agg(*[F.coalesce(F.sum(F.greatest(sign * F.col("_more"), F.lit(0))), F.lit(0)).cast("bigint").alias(name)
                        for sign, name in ((1, "only_in_a"), (-1, "only_in_b"))])
