"""Row selection per key: latest version, arg-max, duplicates, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row greatest by ``order`` (a struct compared field by
    field, NULLs lowest, false below true, strings by code point).

    ``max_by`` is a partial aggregate, so a key holding a large share of the
    rows is reduced map-side before the shuffle instead of landing whole in one
    task.
    """
    columns = list(columns or df.columns)
    payload = [c for c in columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*_cols(order)))
    out = df.groupBy(*keys).agg(best.alias("_sh_best"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_sh_best.{c}").alias(c) for c in payload]) \
              .select(*columns)


def current_rows(df: DataFrame, key: str, stamp: str) -> DataFrame:
    """Current version per key: greatest ``stamp``, ties broken by the other
    columns in table order."""
    others = [c for c in df.columns if c not in (key, stamp)]
    return latest_per_key(df, [key], [stamp, *others])


def duplicate_rows(df: DataFrame, keys: Sequence[str], count_col: str = "copies",
                   skip_null_keys: bool = True) -> DataFrame:
    """Every row whose key occurs in more than one row, with the key's row count.

    Counts are aggregated per key (map-side partial counts) and joined back,
    rather than a window that would gather a hot key's rows in one task.
    """
    base = df
    if skip_null_keys:
        cond = None
        for k in keys:
            c = F.col(k).isNotNull()
            cond = c if cond is None else cond & c
        base = df.where(cond)
    counts = base.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)
    return base.join(counts, list(keys), "inner").select(*df.columns, count_col)
