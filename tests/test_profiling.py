"""Profiles and checks of the music sources and star against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starhouse.operators import quality as Q
from starhouse.plans import profiling as P
from tests.conftest import assert_same_rows

CASES = [
    (P.log_profile_job, P.LOG_PROFILE_SQL),
    (P.catalogue_profile_job, P.CATALOGUE_PROFILE_SQL),
    (P.log_string_lengths_job, P.LOG_STRING_LENGTHS_SQL),
    (P.log_top_values_job, P.LOG_TOP_VALUES_SQL),
    (P.log_time_coverage_job, P.LOG_TIME_COVERAGE_SQL),
    (P.log_null_patterns_job, P.LOG_NULL_PATTERNS_SQL),
    (P.log_column_rules_job, P.LOG_COLUMN_RULES_SQL),
    (P.log_row_rules_job, P.LOG_ROW_RULES_SQL),
    (P.catalogue_duplicate_rows_job, P.CATALOGUE_DUPLICATE_ROWS_SQL),
    (P.catalogue_dependencies_job, P.CATALOGUE_DEPENDENCIES_SQL),
    (P.played_pairs_in_catalogue_job, P.PLAYED_PAIRS_IN_CATALOGUE_SQL),
    (P.star_checks_job, P.STAR_CHECKS_SQL),
    (P.star_control_totals_job, P.STAR_CONTROL_TOTALS_SQL),
    (P.star_foreign_keys_job, P.STAR_FOREIGN_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profiling_matches_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profiling_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_exact_quantiles_against_brute_force(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    rows = [("a", float(v)) for v in rng.integers(0, 50, 101)] + [("b", 3.0)] + [("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.q0, r.q1, r.q2) for r in Q.exact_quantiles(df, "g", "v", [0.25, 0.5, 0.99]).collect()}
    a = np.array([v for g, v in rows if g == "a"])
    assert got["a"] == pytest.approx(tuple(np.quantile(a, [0.25, 0.5, 0.99])))
    assert got["b"] == (3.0, 3.0, 3.0)
    assert "c" not in got


def test_rule_counts_treat_null_as_pass(spark):
    df = spark.createDataFrame([("x",), (None,), ("toolong",)], "s string")
    out = {r.rule_name: r.violations for r in Q.rule_counts(df, {"len": F.length("s") > 3}).collect()}
    assert out == {"len": 1}


def test_exact_quantiles_with_a_hot_value(spark):
    import numpy as np
    rng = np.random.default_rng(11)
    vals = [7.0] * 400 + [float(v) for v in rng.normal(0, 100, 800)]
    rows = [("x", v) for v in vals] + [("y", float(v)) for v in range(10)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r.g: [r[f"q{i}"] for i in range(len(probs))] for r in Q.exact_quantiles(df, "g", "v", probs).collect()}
    assert got["x"] == pytest.approx(list(np.quantile(np.array(vals), probs)))
    assert got["y"] == pytest.approx(list(np.quantile(np.arange(10.0), probs)))


def test_exact_quantiles_of_nothing(spark):
    df = spark.createDataFrame([("a", None)], "g string, v double")
    assert Q.exact_quantiles(df, "g", "v", [0.5]).count() == 0


def test_profile_of_all_null_columns(spark):
    df = spark.createDataFrame([(None, None, "a"), (None, None, "a")], "t string, n double, u string")
    rows = {r.column_name: r for r in Q.profile(df, ["t", "u"], ["n"]).collect()}
    assert rows["t"]["count"] == 0 and rows["t"]["unique"] is None and rows["t"]["top"] is None
    assert rows["n"]["count"] == 0 and rows["n"]["mean"] is None and rows["n"]["p50"] is None
    assert (rows["u"]["count"], rows["u"]["unique"], rows["u"]["top"], rows["u"]["freq"]) == (2, 1, "a", 2)
