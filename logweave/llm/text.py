"""Column expressions for document text that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z lower-cased and every other character as it is.

    Texts of ASCII alone take Spark's fast ``lower``; others are translated.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def even_spaces(text: Column, keep: str = "") -> Column:
    """``text`` with each white-space control but those in ``keep`` turned into a space."""
    for control in "\t\n\x0b\f\r":
        if control not in keep:
            text = F.replace(text, F.lit(control), F.lit(" "))
    return text


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for empty text, NULL for NULL.

    Splitting at single spaces spares the regular expression.
    """
    return F.array_remove(F.split(even_spaces(text), " "), "")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def constant_array(values: list, kind: str) -> Column:
    """Numbers as one constant array; Spark folds the text once, however long."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")
