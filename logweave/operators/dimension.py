"""Event dictionary lookups: labels for event ids and ids the dictionary lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Dictionary columns added to an event, with the name each gets.
DIM_LABELS = [
    ("platform", "platform"),
    ("client", "client"),
    ("product", "product"),
    ("page", "dim_page"),
    ("element", "element"),
    ("action", "action"),
]


def dim_labels(dim: DataFrame, labels: list[tuple[str, str]] = DIM_LABELS) -> DataFrame:
    """The dictionary keyed by ``_dim_event_id`` with renamed label columns."""
    return dim.select(
        F.col("event_id").alias("_dim_event_id"), *[F.col(src).alias(dst) for src, dst in labels]
    )


def enrich_events(
    events: DataFrame, dim: DataFrame, labels: list[tuple[str, str]] = DIM_LABELS
) -> DataFrame:
    """Left join of events to the dictionary on exact ``event_id``.

    Every event stays once (the dictionary is unique on ``event_id``); labels
    are NULL where the id is unknown. Spark broadcasts the dictionary while
    it is small, so the events are not shuffled.
    """
    side = dim_labels(dim, labels)
    joined = events.join(side, events["event_id"] == side["_dim_event_id"], "left")
    return joined.select(*events.columns, *[dst for _, dst in labels])


def unknown_ids(events: DataFrame, dim: DataFrame) -> DataFrame:
    """Rows and distinct devices per event id that the dictionary does not hold."""
    side = dim.select(F.col("event_id").alias("_dim_event_id"))
    missing = events.join(side, events["event_id"] == side["_dim_event_id"], "left_anti")
    return missing.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("device_id").alias("devices")
    )
