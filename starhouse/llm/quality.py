"""Quality rules with thresholds learned from each language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.text import documents, let, words
from starhouse.session import pin

SYMBOLS = "#*$%&|<>"
#: Rates that get a threshold, each with the slack that any document has above the median.
MEASURES = {"word_length": 2.0, "symbol_share": 0.1, "dup_line_share": 0.2, "repeat_share": 0.2}
#: Size parameter of the quantile sketches: ranks are right to about 0.1 percent.
SKETCH_K = 2000


def _repeat_words(w: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Windows are sorted by hash, so equal ones lie side by side; the windows that
    have an equal neighbour are put back in text order, and each covers the words up
    to the next one, three at most.
    """
    def covered(starts: Column) -> Column:
        gaps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
        return F.aggregate(gaps, F.lit(0), lambda total, g: total + g)

    def repeated(s: Column) -> Column:
        later = F.concat(F.slice(s, 2, F.size(s)), F.array(F.lit(None).cast("struct<h:bigint,at:int>")))
        after = F.zip_with(s, later, lambda a, b: F.struct(a["at"].alias("at"), F.coalesce(a["h"] == b["h"], F.lit(False)).alias("same")))
        return let(after, lambda z: F.array_sort(F.transform(
            F.filter(F.zip_with(z, F.concat(F.array(F.lit(None).cast("struct<at:int,same:boolean>")), F.slice(z, 1, F.size(z) - 1)),
                                lambda a, b: F.when(a["same"] | F.coalesce(b["same"], F.lit(False)), a["at"])),
                     lambda at: at.isNotNull()), lambda at: at)))

    windows = F.zip_with(F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
                         F.slice(w, 3, F.size(w)), lambda ab, c: F.when(c.isNotNull(), F.xxhash64(ab["a"], ab["b"], c)))
    return F.when(F.size(w) < 4, F.lit(0)).otherwise(
        let(F.slice(windows, 1, F.greatest(F.size(w) - 2, F.lit(1))), lambda h: F.when(
            F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at")))),
                lambda s: let(repeated(s), covered)))))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts per document: words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    base = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
                       F.col("source").cast("string").alias("source"), text.alias("text"), lines.alias("lines"), words(text).alias("w"))
    return base.select(
        "doc_id", "lang", "source", F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("w")).cast("long").alias("n_repeat_words"))


def _rates(measured: DataFrame) -> DataFrame:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return measured.withColumns({
        "word_length": F.col("word_chars") / n, "symbol_share": F.col("n_symbols") / n,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / n})


def learn_thresholds(rated: DataFrame, spread: float = 3.0, least_rows: int = 50) -> DataFrame:
    """Upper limits of each rate per language and source.

    One mergeable quantile sketch per group and rate is built over all documents with
    a word. A limit is the upper quartile plus ``spread`` times the distance between
    the quartiles, and at least the median plus the rate's slack. Groups under
    ``least_rows`` documents take the limits of their language, whose sketch is the
    merged sketches of its sources, or else those of all documents.
    """
    sketches = rated.where(F.col("n_words") > 0).groupBy("lang", "source").agg(
        F.count("*").alias("rows"), *[F.kll_sketch_agg_double(F.col(m), F.lit(SKETCH_K)).alias(m) for m in MEASURES])
    sketches = pin(sketches)

    def limits(frame: DataFrame, name: str) -> DataFrame:
        def limit(m: str) -> Column:
            q1, q2, q3 = (F.kll_sketch_get_quantile_double(F.col(m), F.lit(q)) for q in (0.25, 0.5, 0.75))
            return F.greatest(q3 + spread * (q3 - q1), q2 + MEASURES[m])
        return frame.withColumn(name, F.when(F.col("rows") >= least_rows, F.struct(*[limit(m).alias(m) for m in MEASURES])))

    merged = [F.sum("rows").alias("rows"), *[F.kll_merge_agg_double(F.col(m)).alias(m) for m in MEASURES]]
    by_lang = limits(sketches.groupBy("lang").agg(*merged), "of_lang").select(F.col("lang").alias("l"), "of_lang")
    # Four numbers, so they travel as literals.
    overall = limits(sketches.agg(*merged), "of_all").first()["of_all"]
    of_all = F.lit(None) if overall is None else F.struct(*[F.lit(overall[m]).alias(m) for m in MEASURES])
    own = limits(sketches, "of_source").withColumn("of_all", of_all)
    return (own.join(by_lang, F.col("lang").eqNullSafe(F.col("l")))
            .select(F.col("lang").alias("t_lang"), F.col("source").alias("t_source"),
                    F.coalesce("of_source", "of_lang", "of_all").alias("limits")))


def apply_quality_rules(docs: DataFrame, spread: float = 3.0, least_rows: int = 50, least_words: int = 50) -> DataFrame:
    """Judge documents by fixed base rules and by limits learned from their language and source.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``. The base fails
    texts under ``least_words`` words and those with over half of their words in repeated
    three-word windows. Null, empty and blank texts have no words, so they fail. A null
    language or source is a group of its own. Tables too small for any limit keep all that
    passes the base.
    """
    rated = pin(_rates(text_measures(docs)))
    limits = learn_thresholds(rated, spread, least_rows)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    within = F.lit(True)
    for m in MEASURES:
        within = within & F.coalesce(F.col(m) <= F.col(f"limits.{m}"), F.lit(True))
    judged = rated.join(limits, F.col("lang").eqNullSafe(F.col("t_lang")) & F.col("source").eqNullSafe(F.col("t_source")), "left")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & within).alias("kept"))


def apply_quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict for every document."""
    return apply_quality_rules(documents(spark, tables_dir))
