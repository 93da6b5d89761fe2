"""Text expressions: strict concatenation, capitalisation, list rendering, joins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_strict(*parts) -> Column:
    """Concatenate columns; any NULL part makes the result NULL (unlike ``concat_ws``).

    Strings name columns; pass separators as ``F.lit``.
    """
    return F.concat(*[_col(p) for p in parts])


def capitalize(s) -> Column:
    """Upper-case the first character and lower-case the rest (one word, not ``initcap``)."""
    c = _col(s)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2147483647)))


def array_literal_text(arr) -> Column:
    """Render an array of strings as brace text: ['Trailers', 'Deleted Scenes'] ->
    {Trailers,"Deleted Scenes"}.

    An element holding a space, comma, double quote, backslash or brace, or an
    empty element, is wrapped in double quotes with quotes and backslashes
    escaped.  An empty array gives {} and a NULL array NULL.
    """
    c = _col(arr)

    def render(x: Column) -> Column:
        escaped = F.regexp_replace(F.regexp_replace(x, r"\\", r"\\\\"), '"', r'\\"')
        needs_quotes = x.rlike(r'[\s,"{}\\]') | (F.length(x) == 0)
        return (F.when(x.isNull(), F.lit("NULL"))
                .when(needs_quotes, F.concat(F.lit('"'), escaped, F.lit('"')))
                .otherwise(x))

    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("{"), F.array_join(F.transform(c, render), ","), F.lit("}")))


def sorted_join(values: Column, sep: str = ", ") -> Column:
    """Join an array of strings in code-point order; NULL for an empty array."""
    arr = F.array_sort(F.filter(values, lambda x: x.isNotNull()))
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def group_concat_distinct(col, sep: str = ", ") -> Column:
    """Aggregate: distinct non-NULL values joined in sorted order, NULL when none.

    ``collect_set`` is a partial aggregate, so duplicates collapse map-side
    before the shuffle.
    """
    return sorted_join(F.collect_set(_col(col)), sep)
