"""Counts over flattened events: PV/UV, minute counts, device activity, late events.

Every metric is a ``groupBy().agg()`` of built-in aggregates, so Spark runs a
partial aggregate before the shuffle. Exact distinct counts are rewritten by
Catalyst into a first aggregate on (group, value) and a second on group: the
first shuffle spreads a hot event id over many (event id, device) keys and the
second carries at most one row per task and group, so a key holding a third
of all rows does not land whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.json import parse_object
from logweave.functions.timefmt import event_date, minute_key
from logweave.operators.staging import once


def pv_uv(events: DataFrame, keys: list[str], device: str = "device_id") -> DataFrame:
    """Rows (pv) and exact distinct devices (uv) per ``keys``; sentinels count as devices."""
    return events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pv"),
        F.count_distinct(F.col(device)).alias("uv"),
    )


PV_UV_SQL = "SELECT event_id, count(*) AS pv, count(DISTINCT device_id) AS uv FROM {view} GROUP BY event_id"


def pv_uv_sql(events: DataFrame, view: str = "events") -> DataFrame:
    """PV/UV per event id written in SQL over a temporary view of ``events``.

    For analysts who extend the metric in SQL; Catalyst plans it exactly as
    ``pv_uv``. The view lives in the session of ``events``.
    """
    events.createOrReplaceTempView(view)
    return events.sparkSession.sql(PV_UV_SQL.format(view=view))


# log2 of the HyperLogLog sketch's bucket count: 2^14 buckets give a relative
# standard error near 0.8% once a group is large; smaller groups are counted
# exactly in the sketch's list and set modes.
SKETCH_LG_K = 14


def device_sketch(device: str = "device_id", lg_k: int = SKETCH_LG_K) -> Column:
    """Aggregate: a mergeable HyperLogLog sketch (Apache DataSketches) of devices.

    The sketch ignores empty strings, but '' is a device value here, so every
    value is prefixed with '#' (one-to-one, so distinct values stay distinct).
    """
    return F.hll_sketch_agg(F.concat(F.lit("#"), F.col(device)), lg_k)


def pv_uv_approx(events: DataFrame, keys: list[str], device: str = "device_id", lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Rows (pv) and sketch-estimated distinct devices (uv_approx) per ``keys``.

    Each group carries one bounded sketch (at most 2^lg_k bytes), so no
    (group, device) shuffle is needed and a hot group costs no more than a
    small one. Small groups are exact; large ones are within about 1%.
    Sketches merge (``hll_union_agg``), so daily sketches roll up to weeks.
    """
    counted = events.groupBy(*keys).agg(F.count(F.lit(1)).alias("pv"), device_sketch(device, lg_k).alias("_sketch"))
    return counted.select(*keys, "pv", F.hll_sketch_estimate("_sketch").alias("uv_approx"))


def daily_sketches(events: DataFrame, keys: list[str], date: str = "dt", lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per date and ``keys``: rows (pv) and a device sketch, small enough to keep per day."""
    return events.groupBy(date, *keys).agg(F.count(F.lit(1)).alias("pv"), device_sketch("device_id", lg_k).alias("sketch"))


def rollup_sketches(sketches: DataFrame, period: Column, keys: list[str]) -> DataFrame:
    """Merge daily sketches into ``period`` (a column over the date) per ``keys``.

    Unique devices over a week or month come from merging the days' sketches,
    without reading the devices again.
    """
    merged = sketches.groupBy(period.alias("period"), *keys).agg(
        F.sum("pv").cast("bigint").alias("pv"), F.hll_union_agg("sketch").alias("_sketch")
    )
    return merged.select("period", *keys, "pv", F.hll_sketch_estimate("_sketch").alias("uv_approx"))


def minute_counts(
    events: DataFrame,
    fallback_minute: str,
    event_time: str = "event_time",
    keys_before: tuple[str, ...] = ("event_id",),
    keys_after: tuple[str, ...] = ("app_version",),
) -> DataFrame:
    """Rows per (event_id, minute of event time, app_version).

    ``minute`` is 'yyyy-MM-dd HH:mm' (session time zone, UTC in jobs) of a
    valid epoch-millisecond event time, else ``fallback_minute``.
    """
    with_minute = events.select(
        *keys_before, minute_key(event_time, fallback_minute).alias("minute"), *keys_after
    )
    return with_minute.groupBy(*keys_before, "minute", *keys_after).agg(F.count(F.lit(1)).alias("events"))


def device_activity(events: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` (load date and device): events, distinct uploads, distinct event ids."""
    return events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("upload_id").alias("uploads"),
        F.count_distinct("event_id").alias("event_ids"),
    )


def late_events(events: DataFrame, load_date: str = "dt") -> DataFrame:
    """Rows and devices per (load date, event date) for events older than their load.

    Rows with an invalid event time are left out. Dates are 'yyyy-MM-dd'
    text, whose order is date order.
    """
    # The event date goes through ``once`` so the filter reads it instead of
    # re-deriving it (regex, cast and date arithmetic) where it is pushed.
    dated = once(events.select(load_date, "device_id", "event_time"), [load_date, "device_id"], event_date("event_time"), "event_date")
    late = dated.where(F.col("event_date").isNotNull() & (F.col("event_date") < F.col(load_date)))
    return late.groupBy(load_date, "event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("device_id").alias("devices"),
    )


def host_line_counts(lines: DataFrame, group: list[str]) -> DataFrame:
    """Well-formed JSON lines per ``group`` and envelope ``host`` ('null' when absent or null).

    Counted before any de-duplication or marker test.
    """
    parsed = once(lines, group, parse_object("`line`"), "_env")
    valid = parsed.where(F.col("_env").isNotNull())
    hosts = valid.select(*group, F.coalesce(F.col("_env")["host"], F.lit("null")).alias("host"))
    return hosts.groupBy(*group, "host").agg(F.count(F.lit(1)).alias("line_count"))
