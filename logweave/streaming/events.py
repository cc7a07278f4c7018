"""Streaming transforms of the event topic.

Records are decoded, flattened with a profile's markers and the stream field
list (event id, device, version, time), and checked for row shape. Running
results use Spark's state store: keys never expire unless a watermark is
asked for, and state is checkpointed with the source position, so a restart
neither loses nor double-counts records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import row_shape_ok
from logweave.functions.timefmt import epoch_ms_to_timestamp, minute_key, utc_date_text
from logweave.operators.dimension import DIM_LABELS, enrich_events
from logweave.operators.flatten import STREAM_SPEC, FieldSpec
from logweave.operators.metrics import SKETCH_LG_K, device_sketch
from logweave.operators.profiles import flatten_events
from logweave.operators.staging import once


def decoded_lines(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Record values as UTF-8 text in ``line``; invalid byte sequences become U+FFFD."""
    return records.select(*(keep or []), F.make_valid_utf8(F.col("value").cast("string")).alias("line"))


def stream_rows(
    records: DataFrame,
    spec: FieldSpec = STREAM_SPEC,
    profile: str = "manual",
    dedup: bool = False,
    keep: list[str] | None = None,
) -> DataFrame:
    """Flattened event rows of records that pass the stream row-shape check.

    The check drops rows with a tab in any column or a blank first or last
    column (characters at or below U+0020 only). Without ``dedup`` a record
    delivered twice counts twice; with it, de-duplication spans what the
    DataFrame holds (one micro-batch inside ``foreachBatch``).
    """
    keep = list(keep or [])
    rows = flatten_events(decoded_lines(records, keep), profile, spec, group=keep, dedup=dedup)
    names = spec.names
    return rows.where(row_shape_ok(names, [names[0], names[-1]]))


def running_minute_counts(rows: DataFrame, fallback_minute: str) -> DataFrame:
    """Rows per (event_id, minute, app_version); a late record updates its old minute."""
    keyed = rows.select("event_id", minute_key("event_time", fallback_minute).alias("minute"), "app_version")
    return keyed.groupBy("event_id", "minute", "app_version").agg(F.count(F.lit(1)).alias("events"))


def running_pv_uv(rows: DataFrame) -> DataFrame:
    """Rows (pv) and exact distinct devices (uv) per event id, as one streaming query.

    Streams reject exact distinct aggregates, so the plan unions every row
    (pv = 1) with the first row of each (event_id, device_id) (uv = 1) and sums
    both per event id. The de-duplication state is spread over (event id,
    device) keys, so a hot event id does not sit in one task.
    """
    views = rows.select("event_id", F.lit(1).alias("pv"), F.lit(0).alias("uv"))
    firsts = rows.dropDuplicates(["event_id", "device_id"]).select(
        "event_id", F.lit(0).alias("pv"), F.lit(1).alias("uv")
    )
    return (
        views.unionByName(firsts)
        .groupBy("event_id")
        .agg(F.sum("pv").cast("bigint").alias("pv"), F.sum("uv").cast("bigint").alias("uv"))
    )


def running_uv_approx(rows: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Rows and sketch-estimated distinct devices per event id.

    The state is one bounded HyperLogLog sketch per event id, whatever the
    number of devices.
    """
    counted = rows.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("pv"), device_sketch("device_id", lg_k).alias("_sketch")
    )
    return counted.select("event_id", "pv", F.hll_sketch_estimate("_sketch").alias("uv_approx"))


def enriched_rows(rows: DataFrame, dim: DataFrame) -> DataFrame:
    """Stream rows labelled with the dictionary's page, element and action."""
    labels = [lbl for lbl in DIM_LABELS if lbl[1] in ("dim_page", "element", "action")]
    return enrich_events(rows, dim, labels)


def windowed_counts(rows: DataFrame, delay: str = "10 minutes", width: str = "1 minute", ahead: str = "1 hour") -> DataFrame:
    """Events per one-minute event-time window and event id, closed by a watermark.

    ``rows`` have the ``timestamp`` at which their record arrived. No event can be
    later than that: where a device's clock is ahead by more than ``ahead``, the
    event counts in the minute of its arrival, apart from others as
    ``clock_wrong``. So a wrong clock can't move the watermark and close the
    windows of other devices. Rows without a valid event time are left out, and so
    are those older than the watermark (newest event time less ``delay``).
    Windows behind it are emitted once and leave the state.
    """
    timed = once(rows, ["event_id", "timestamp"], epoch_ms_to_timestamp("event_time"), "own").where(F.col("own").isNotNull())
    wrong = F.col("own") > F.col("timestamp") + F.expr(f"INTERVAL {ahead}")
    timed = timed.select("event_id", wrong.alias("clock_wrong"), F.when(wrong, F.col("timestamp")).otherwise(F.col("own")).alias("event_ts"))
    counts = (
        timed.withWatermark("event_ts", delay)
        .groupBy(F.window("event_ts", width).alias("w"), "event_id", "clock_wrong")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return counts.select(
        F.col("w")["start"].alias("window_start"), F.col("w")["end"].alias("window_end"), "event_id", "clock_wrong", "events"
    )


def archive_rows(records: DataFrame) -> DataFrame:
    """Records with the value decoded as UTF-8 text and ``dt``, the UTC date of the timestamp."""
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
        utc_date_text("timestamp").alias("dt"),
    )
