"""Offset bookkeeping for the event topic: where to resume, lag, and backfills.

Records carry Kafka's columns (topic, partition, offset, timestamp, value).
The ledger holds the offset range each past stream batch read per topic
partition: (batch_id, topic, partition, from_offset, until_offset,
recorded_at), ``until_offset`` exclusive. Every aggregate here is per topic
partition, so results are one row per partition whatever the record volume;
records are only scanned for min and max offsets (partial aggregation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


PARTITION_KEY = ["topic", "partition"]


def retained_ranges(records: DataFrame) -> DataFrame:
    """Per topic partition with records: earliest offset and latest (greatest + 1)."""
    return records.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("earliest_offset"),
        (F.max("offset") + 1).alias("latest_offset"),
    )


def newest_saved(ledger: DataFrame) -> DataFrame:
    """Per ledger partition: from and until offsets of its row with the greatest batch id."""
    return ledger.groupBy(*PARTITION_KEY).agg(
        F.max_by("from_offset", "batch_id").alias("saved_from"),
        F.max_by("until_offset", "batch_id").alias("saved_until"),
    )


def start_offsets(records: DataFrame, ledger: DataFrame, resume_from: str = "from") -> DataFrame:
    """Where reading resumes per topic partition that holds records.

    * an empty ledger: every partition starts at its latest offset;
    * any saved offset below its partition's earliest retained offset: every
      partition starts at its earliest offset;
    * otherwise the saved offset, and earliest for partitions the ledger lacks.

    Ledger partitions without records are ignored. ``resume_from`` picks the
    saved ``from`` offset (re-reading the last batch) or ``until`` offset.
    """
    saved_col = "saved_from" if resume_from == "from" else "saved_until"
    ranges = retained_ranges(records)
    saved = newest_saved(ledger).select(*PARTITION_KEY, F.col(saved_col).alias("saved"))
    joined = ranges.join(saved, PARTITION_KEY, "left")
    # The whole-ledger decision is two booleans, computed from one row per
    # partition and handed to the plan as literals.
    ledger_empty = ledger.limit(1).count() == 0
    any_below = bool(
        joined.agg(F.coalesce(F.bool_or(F.col("saved") < F.col("earliest_offset")), F.lit(False))).first()[0]
    )
    if ledger_empty:
        start = F.col("latest_offset")
    elif any_below:
        start = F.col("earliest_offset")
    else:
        start = F.coalesce(F.col("saved"), F.col("earliest_offset"))
    return joined.select(*PARTITION_KEY, "earliest_offset", "latest_offset", start.alias("start_offset"))


def replay(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after their partition's start offset, unchanged.

    ``starts`` is one row per partition, small enough for Spark to
    broadcast, so the records are filtered in place without a shuffle.
    """
    side = starts.select(*PARTITION_KEY, "start_offset")
    kept = records.join(side, PARTITION_KEY, "inner").where(F.col("offset") >= F.col("start_offset"))
    return kept.select(*records.columns)


def lag(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per topic partition with records: latest offset, committed (newest until) and lag."""
    ranges = retained_ranges(records).select(*PARTITION_KEY, "latest_offset")
    saved = newest_saved(ledger).select(*PARTITION_KEY, F.col("saved_until").alias("committed_offset"))
    joined = ranges.join(saved, PARTITION_KEY, "left")
    return joined.select(
        *PARTITION_KEY,
        "latest_offset",
        "committed_offset",
        (F.col("latest_offset") - F.col("committed_offset")).alias("lag"),
    )


def offset_ranges(batch: DataFrame, batch_id: int) -> DataFrame:
    """The offset range a micro-batch read, per topic partition (until exclusive)."""
    return batch.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")
    ).select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        *PARTITION_KEY,
        "from_offset",
        "until_offset",
        F.current_timestamp().alias("recorded_at"),
    )
