"""Data-quality views of raw app log lines: rejects, marker flags, duplicates, resends.

The loaders drop what they cannot read; these operators show what was
dropped and why, so losses can be measured instead of guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.json import parse_object
from logweave.operators.profiles import PROFILES, marker_test
from logweave.operators.staging import once

NOT_OBJECT = "not_object"
NO_MESSAGE = "no_message"
BAD_MESSAGE = "bad_message"


def invalid_lines(lines: DataFrame, keys: list[str], extra: list[str]) -> DataFrame:
    """Rows that cannot be read, once per ``keys``, with ``reason``.

    Parses each line before de-duplicating so the shuffle carries only the
    rejected rows.
    """
    staged = once(lines, [*keys, *extra, "line"], parse_object("`line`"), "_env")
    staged = once(staged, [*keys, *extra, "line", "_env"], parse_object("`_env`['message']"), "_msg")
    reason = (
        F.when(F.col("_env").isNull(), F.lit(NOT_OBJECT))
        .when(F.col("_env")["message"].isNull(), F.lit(NO_MESSAGE))
        .when(F.col("_msg").isNull(), F.lit(BAD_MESSAGE))
    )
    rejected = staged.select(*keys, *extra, reason.alias("reason"), "line").where(F.col("reason").isNotNull())
    return rejected.dropDuplicates(keys)


def marker_flags(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Which profiles' markers each line passes, once per ``keys`` (no parsing)."""
    flags = [
        marker_test(PROFILES["flat"]).alias("flat"),
        marker_test(PROFILES["manual"]).alias("manual"),
        marker_test(PROFILES["auto_android"]).alias("auto_android"),
        marker_test(PROFILES["auto_ios"]).alias("auto_ios"),
    ]
    return lines.select(*keys, *flags).dropDuplicates(keys)


def duplicate_lines(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Line texts found in two or more rows: ``copies`` (rows) and ``files`` (distinct files).

    Aggregates (line, file) pairs first, so the second shuffle carries one
    row per pair instead of one per copy.
    """
    per_file = lines.groupBy("line", file_col).agg(F.count(F.lit(1)).alias("_n"))
    per_line = per_file.groupBy("line").agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("files"))
    return per_line.where(F.col("copies") >= 2)


def resent_payloads(lines: DataFrame) -> DataFrame:
    """Upload texts that arrived inside two or more distinct envelopes.

    ``lines`` counts rows, ``distinct_lines`` distinct envelope texts and
    ``hosts`` distinct non-null hosts among them.
    """
    env = once(lines, ["line"], parse_object("`line`"), "_env")
    # A digest of 256 bits stands for the line, which holds the message once more.
    msgs = env.select(
        F.unhex(F.sha2("line", 256)).alias("line"), F.col("_env")["message"].alias("message"), F.col("_env")["host"].alias("host")
    ).where(F.col("message").isNotNull())
    # The host is part of the line text, so one row per (message, line) keeps it.
    per_line = msgs.groupBy("message", "line").agg(
        F.count(F.lit(1)).alias("_n"), F.first("host", ignorenulls=True).alias("host")
    )
    per_msg = per_line.groupBy("message").agg(
        F.sum("_n").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_distinct("host").alias("hosts"),
    )
    return per_msg.where(F.col("distinct_lines") >= 2)

