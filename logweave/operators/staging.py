"""Compute an expensive expression once per row, whatever filters follow.

Catalyst pushes a filter below the projection that defines its columns and
substitutes the definitions into the condition. For a cheap column that is a
win; for a JSON parse or a long regular expression it means the work runs
once in the filter and again in the projection. A column produced by a
generator is not substituted, so ``once`` emits the value through a one-row
``explode``: filters above see a plain column and the expression runs once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once(df: DataFrame, keep: list[str], value: Column, name: str) -> DataFrame:
    """``keep`` columns plus ``value`` as ``name``, evaluated exactly once per row."""
    return df.select(*keep, F.explode(F.array(value)).alias(name))
