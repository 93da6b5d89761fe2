"""Personal data: fixed forms by rule, and looser ones chosen by boosted trees."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.llm.text import documents
from starhouse.session import pin

#: In the order in which spans are listed.
KINDS = ["email", "ip", "card", "phone"]

# A match starts where a run of its characters starts, or right where the last match ended.
# That finds the same spans as a search from every character, in time linear in the text.
# Repeats of groups are written as lazy runs of single characters with a check of what may
# follow, since the regex engine takes stack space for every repeat of a group.
_LOCAL, _LABEL = "A-Za-z0-9._%+-", "A-Za-z0-9-"
BASE_PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@(?=[{_LABEL}]++\.[{_LABEL}])[{_LABEL}][{_LABEL}.]*?(?<=[{_LABEL}])(?!\.?[{_LABEL}])",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9][0-9\x20-]*?(?<=[0-9])(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: High-recall candidates: spelt-out or spaced addresses, and any number-like run.
LOOSE_PATTERNS = {
    "address": rf"(?<![{_LOCAL}])[{_LOCAL}]++\x20?(?:@|[(\[]at[)\]])\x20?[{_LABEL}]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[{_LABEL}]++){{1,6}}",
    "number": r"\(?[0-9][0-9\x20().-]{1,36}(?<=[0-9])",
}
_HAS = {
    "email": lambda t: t.contains("@"), "phone": lambda t: t.contains("+"),
    "ip": lambda t: t.rlike(r"[0-9]\.[0-9]"), "card": lambda t: t.rlike(r"[0-9][\x20-]?[0-9]"),
    "address": lambda t: t.rlike(r"@|[(\[]at[)\]]"), "number": lambda t: t.rlike("[0-9]"),
}
#: Words that announce contact or payment data.
CUES = "tel|phone|call|fax|mobile|cell|mail|contact|card|visa|account|server|host"
FEATURES = ["is_address", "digits", "groups", "longest", "last", "dots", "hyphens", "blanks", "brackets",
            "luhn", "octets", "joined_before", "joined_after", "cue"]


def _matches(kind: str, text: Column) -> Column:
    """All matches of a kind, with the length of text before each and what surrounds it."""
    pattern = {**BASE_PATTERNS, **LOOSE_PATTERNS}[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    rows = F.zip_with(found, F.arrays_zip(F.slice(between, 1, F.size(found)).alias("before"), F.slice(between, 2, F.size(found)).alias("after")),
                      lambda m, s: F.struct(F.lit(kind).alias("kind"), m.alias("match"), F.length(s["before"]).alias("skipped"),
                                            F.right(s["before"], F.lit(24)).alias("before"), F.left(s["after"], F.lit(1)).alias("after")))
    kept = F.transform(rows, lambda r, i: r.withField("nth", i))
    return F.when(_HAS[kind](text), kept).otherwise(F.expr(
        "cast(array() as array<struct<kind:string,match:string,skipped:int,before:string,after:string,nth:int>>)"))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether the digits pass the Luhn check: from the right, every second one counts double."""
    digits = F.split(F.reverse(_digits(match)), "")
    values = F.transform(digits, lambda d, i: F.when(i % 2 == 0, F.try_to_number(d, F.lit("9")).cast("int")).otherwise(
        F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), F.try_to_number(d, F.lit("9")).cast("int") + 1)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.coalesce(v, F.lit(0))) % 10 == 0


def _octets(match: Column) -> Column:
    """Whether the number consists of four dotted parts of at most 255."""
    parts = F.split(match, r"\.")
    return (F.size(parts) == 4) & F.forall(parts, lambda p: F.coalesce(p.try_cast("double") <= 255, F.lit(False)))


def _valid(kind: Column, match: Column) -> Column:
    n = F.length(_digits(match))
    return (F.when(kind == "ip", _octets(match)).when(kind == "card", n.between(16, 19) & _luhn(match))
            .when(kind == "phone", n.between(8, 15)).otherwise(F.lit(True)))


def _plain(match: Column) -> Column:
    """An address with its signs spelt out or set apart, in the usual form."""
    return F.regexp_replace(F.regexp_replace(match, r"\x20?(?:@|[(\[]at[)\]])\x20?", "@"), r"\x20?[(\[]dot[)\]]\x20?|\x20\.\x20", ".")


def _possible(kind: Column, match: Column, before: Column, after: Column) -> Column:
    """Whether a loose form can be personal data: an address that no sentence end cuts, or a
    number of fitting length and check digit that is neither a date nor part of a word."""
    n = F.length(_digits(match))
    dotted = match.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$")
    date = match.rlike(r"^\(?(?:(?:19|20)[0-9]{2}[.\x20-][01]?[0-9][.\x20-][0-3]?[0-9]|[0-3]?[0-9][.\x20-][0-3]?[0-9][.\x20-](?:19|20)[0-9]{2})(?![0-9])")
    number = F.when(dotted, _octets(match)).otherwise((n.between(8, 15) | (n.between(16, 19) & _luhn(match))) & ~date)
    return F.when(kind == "address", ~_plain(match).contains(" ")).otherwise(
        number & ~before.rlike(r"[\p{L}_]$") & ~after.rlike(r"^[\p{L}_]"))


def _with_features(spans: DataFrame) -> DataFrame:
    """Format features of the written form, without a leading plus, and its surroundings.

    The plus stays out so that numbers written without it are learned from those with it.
    """
    m = _plain(F.col("match"))
    groups = F.filter(F.split(m, "[^0-9]+"), lambda g: g != "")

    def count(pattern: str) -> Column:
        return F.length(m) - F.length(F.regexp_replace(m, pattern, ""))

    number = {
        "is_address": F.col("kind") == "address", "digits": F.length(_digits(m)), "groups": F.size(groups),
        "longest": F.array_max(F.transform(groups, lambda g: F.length(g))), "last": F.length(F.try_element_at(groups, F.lit(-1))),
        "dots": count(r"\."), "hyphens": count("-"), "blanks": count(r"\x20"), "brackets": count("[()]"),
        "luhn": _luhn(m), "octets": _octets(m), "joined_before": F.col("before").rlike(r"[^\x20\n+(]$"),
        "joined_after": F.col("after").rlike(r"[^\x20\n.,;)]"), "cue": F.lower("before").rlike(rf"\b(?:{CUES})\b"),
    }
    return spans.withColumns({name: F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in number.items()})


def _located(found: DataFrame) -> DataFrame:
    """Positions of all matches: what was skipped and matched before, summed up."""
    order = Window.partitionBy("row", "kind").orderBy("nth")
    start = (F.sum("skipped").over(order.rowsBetween(Window.unboundedPreceding, 0))
             + F.coalesce(F.sum(F.length("match")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return found.withColumn("start", start).withColumn("end", F.col("start") + F.length("match"))


def _mark_overlaps(spans: DataFrame) -> DataFrame:
    """Mark spans that share characters with a fixed form (``taken``), and loose ones that do
    so with one of their own family, addresses or numbers (``confirmed``)."""
    order = Window.partitionBy("row").orderBy("start", F.desc("base"), "end")

    def meets(fixed: Column) -> Column:
        last_end = F.max(F.when(fixed, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
        next_start = F.min(F.when(fixed, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
        return F.coalesce(last_end > F.col("start"), F.lit(False)) | F.coalesce(next_start < F.col("end"), F.lit(False))

    marked = spans.withColumns({"on_address": meets(F.col("base") & (F.col("kind") == "email")),
                                "on_number": meets(F.col("base") & (F.col("kind") != "email"))})
    return marked.select("*", (F.col("on_address") | F.col("on_number")).alias("taken"),
                         F.when(F.col("kind") == "address", F.col("on_address")).otherwise(F.col("on_number")).alias("confirmed"))


def choose_candidates(candidates: DataFrame, precision: float, seed: int = 7) -> DataFrame | None:
    """Candidates that boosted trees take for personal data though no fixed form confirms them.

    The trees learn to tell candidates that a fixed form confirms from those that cannot be
    personal data, and every such candidate is an example. Possible ones without a confirmation
    are what is looked for, so they count as neither. On a fifth of the examples, kept apart,
    the threshold is set as low as ``precision`` allows. None if there is no example of
    one of the two classes or no threshold will do.
    """
    candidates = candidates.withColumn("possible", _possible(*map(F.col, ("kind", "match", "before", "after"))))
    by_hash = F.xxhash64("row", "start", "end", F.lit(seed))
    examples = pin(_with_features(candidates.where("confirmed or not possible"))
                   .select(*FEATURES, F.col("confirmed").cast("double").alias("label"), (F.pmod(by_hash, F.lit(5)) == 0).alias("apart")))
    classes = {(r.apart, r.label) for r in examples.select("apart", "label").distinct().collect()}
    if not {(False, 0.0), (False, 1.0), (True, 1.0)} <= classes:
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=seed).fit(assembler.transform(examples.where(~F.col("apart"))))

    def scored(frame: DataFrame) -> DataFrame:
        return trees.transform(assembler.transform(frame)).withColumn("p", vector_to_array("probability")[1])

    # Counted by steps of the probability, so that one window over them is small.
    steps = (scored(examples.where("apart")).where("p > 0.5").groupBy(F.floor(F.col("p") * 10_000).alias("step"))
             .agg(F.min("p").alias("p"), F.sum("label").alias("right"), F.count("*").alias("n")))
    above = Window.orderBy(F.desc("step"))
    share = F.sum("right").over(above) / F.sum("n").over(above)
    threshold = steps.withColumn("share", share).where(F.col("share") >= precision).agg(F.min("p")).first()[0]
    if threshold is None:
        return None
    kind = (F.when(F.col("kind") == "address", "email").when(F.col("octets") == 1, "ip")
            .when(F.col("digits") >= 16, "card").otherwise("phone"))
    return scored(_with_features(candidates.where("possible and not taken"))).where(F.col("p") >= threshold).select(
        "row", kind.alias("kind"), "start", "end")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(F.array(*[F.lit(k) for k in KINDS]), s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, precision: float = 0.98) -> DataFrame:
    """Find e-mail addresses, IP addresses, card numbers and phone numbers in whole texts.

    Returns one row per input row: ``doc_id``, the number of confirmed spans of each kind,
    ``base_spans`` and ``spans`` (``kind:start:end`` in code points, end exclusive, by kind
    and start). Confirmed spans have a fixed form: four parts up to 255, 16 to 19 digits that
    pass the Luhn check, or 8 to 15 digits after a plus. ``spans`` adds what the trees choose
    among looser forms. Null and empty texts have no spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = pin(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                            F.concat(*[_matches(k, text) for k in (*BASE_PATTERNS, *LOOSE_PATTERNS)]).alias("found")))
    spans = _located(found.select("row", F.inline("found")))
    base = F.col("kind").isin(KINDS)
    spans = pin(_mark_overlaps(spans.where(~base | _valid(F.col("kind"), F.col("match"))).withColumn("base", base)))
    fixed = spans.where("base").select("row", "kind", "start", "end", "base")
    chosen = choose_candidates(spans.where("not base"), precision)
    every = fixed if chosen is None else fixed.unionByName(chosen.withColumn("base", F.lit(False)))
    rank = reduce(lambda c, k: c.when(F.col("kind") == k, KINDS.index(k) + 1), KINDS[1:], F.when(F.col("kind") == KINDS[0], 1))
    span = F.struct(rank.alias("kind"), F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"))
    per_row = every.groupBy("row").agg(
        *[F.count(F.when(F.col("base") & (F.col("kind") == k), 1)).alias(f"n_{k}") for k in KINDS],
        F.collect_list(F.when(F.col("base"), span)).alias("fixed"), F.collect_list(span).alias("every"))
    return found.select("row", "doc_id").join(per_row, "row", "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.coalesce(_listed(F.col("fixed")), F.lit("")).alias("base_spans"), F.coalesce(_listed(F.col("every")), F.lit("")).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "*") -> Column:
    """A text with every listed span written over, its length unchanged."""
    parts = F.transform(F.filter(F.split(spans, ","), lambda s: s != ""), lambda s: F.split(s, ":"))
    return F.aggregate(parts, text, lambda t, s: F.overlay(
        t, F.repeat(F.lit(mark), s[2].cast("int") - s[1].cast("int")), s[1].cast("int") + 1, s[2].cast("int") - s[1].cast("int")))


def find_personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with a digest of the confirmed spans."""
    found = find_personal_data(documents(spark, tables_dir))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base_spans", 256).alias("base_sha256"), "spans")
