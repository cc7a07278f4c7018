"""Rows that tests of document operators share; all texts are made up."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None):
    """A documents table of the given texts, numbered from 1; NULL texts allowed."""
    rows = [
        (i, t, "en", sources[i - 1] if sources else "s", None if t is None else len(t)) for i, t in enumerate(texts, 1)
    ]
    return spark.createDataFrame(rows, SCHEMA)
