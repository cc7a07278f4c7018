"""Word counts over text lines, split on the single space only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import space_tokens


def words(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row per token of each line (see ``space_tokens``), column ``word``."""
    return lines.select(F.explode(space_tokens(value)).alias("word"))


def word_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Occurrences per exact word; partial counts are combined before the shuffle."""
    return words(lines, value).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
