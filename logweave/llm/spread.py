"""Joins in which a few keys may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than this share of all rows is frequent, so there are fewer than 1000 such keys.
FREQUENT = 0.001
# Rows of the table that ``likely_members`` sends to every task; each has 64 marks.
MARK_ROWS = 1 << 20


def spread_join(rows: DataFrame, counted: DataFrame, key: str, count: str) -> DataFrame:
    """The inner join of ``rows`` with ``counted``, which has one row per key.

    ``count`` is how many of ``rows`` have the key. Frequent keys are sent to
    every task, and their rows stay where they are; the others meet by key, in
    a merge join at every size. ``rows`` is read three times and should be a
    stored table.
    """
    least = rows.count() * FREQUENT
    frequent = F.broadcast(counted.where(F.col(count) > least))
    others = rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(
        counted.where(F.col(count) <= least).hint("merge"), key
    )
    return rows.join(frequent, key).unionByName(others)


def likely_members(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key``, a 64-bit hash, isn't among ``members``.

    Each member sets one of 2^26 marks, so what goes to every task is bounded. A
    join must follow; it then moves few rows in vain.
    """
    row = lambda k: F.pmod(k, F.lit(MARK_ROWS))
    mark = lambda k: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(k, 58).cast("int"))
    marks = members.groupBy(row(F.col(key)).alias("mark_row")).agg(F.bit_or(mark(F.col(key))).alias("marks"))
    near = rows.withColumn("mark_row", row(F.col(key))).join(F.broadcast(marks), "mark_row")
    return near.where(F.col("marks").bitwiseAND(mark(F.col(key))) != 0).select(rows.columns)
