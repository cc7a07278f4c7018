"""String predicates and splitters used by the loaders and word counts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_all(text: Column | str, markers: Iterable[str]) -> Column:
    """Case-sensitive: the text contains every marker."""
    t = _col(text)
    cond = F.lit(True)
    for m in markers:
        cond = cond & t.contains(m)
    return cond


def contains_any(text: Column | str, markers: Iterable[str]) -> Column:
    """Case-sensitive: the text contains at least one marker (True if none given)."""
    t = _col(text)
    markers = list(markers)
    if not markers:
        return F.lit(True)
    cond = F.lit(False)
    for m in markers:
        cond = cond | t.contains(m)
    return cond


def contains_none(text: Column | str, markers: Iterable[str]) -> Column:
    """Case-sensitive: the text contains none of the markers."""
    t = _col(text)
    cond = F.lit(True)
    for m in markers:
        cond = cond & ~t.contains(m)
    return cond


def row_shape_ok(columns: Iterable[str], non_blank: Iterable[str]) -> Column:
    """The row-shape check: no column holds a tab and each ``non_blank`` column has
    a character above U+0020.

    A loader that joins columns with tabs would shift such rows, so they are
    dropped before writing. Built as one SQL expression.
    """
    terms = [f"NOT coalesce(contains(`{c}`, char(9)), false)" for c in columns]
    terms += [f"coalesce(`{c}` RLIKE '[^\\\\x00-\\\\x20]', false)" for c in non_blank]
    return F.expr(" AND ".join(terms) or "true")


def space_tokens(text: Column | str) -> Column:
    """Split on the single space U+0020, as Java's ``String.split(" ")`` does.

    Leading and inner empty tokens stay, trailing empty tokens go; an empty
    line gives one empty token and a line of spaces only gives none. Tabs and
    other white space stay inside tokens.
    """
    t = _col(text)
    trimmed = F.regexp_replace(t, " +\\z", "")
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def report_line(sep: str, prefixes: list[str], columns: list[str]) -> Column:
    """Fixed prefixes and column values joined by ``sep``; a NULL value reads 'null'.

    ``concat_ws`` alone would skip NULLs and shift the fields.
    """
    parts = [F.lit(p) for p in prefixes] + [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns]
    return F.concat_ws(sep, *parts)
