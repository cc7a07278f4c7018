"""Visits of devices: sessions of events with no long gap, moves between pages, funnels.

Events that lie in one time slot no longer than the gap always belong to one
visit. So events are first summed up per device and slot, where they are read, and
only slots are put in order per device. A device that sends a tenth of all events
has no more slots than any other that is always on.

Events have ``device_id``, ``event_id`` and ``event_time`` (epoch milliseconds as
text). Events without a valid time are left out, repeated rows count each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.timefmt import epoch_ms
from logweave.operators.staging import once

# Minutes without an event after which the next one starts a new visit.
GAP_MINUTES = 30
MINUTE_MS = 60_000


def event_counts(events: DataFrame, slot_ms: int) -> DataFrame:
    """How often (``n``) each event id occurs at each ``ms`` of a device, with the ``slot`` that it lies in."""
    timed = once(events, ["device_id", "event_id"], epoch_ms("event_time"), "ms").where(F.col("ms").isNotNull())
    counted = timed.groupBy("device_id", "event_id", "ms").agg(F.count(F.lit(1)).alias("n"))
    return counted.withColumn("slot", F.col("ms") - F.pmod("ms", F.lit(slot_ms)))


def slot_visits(slots: DataFrame, gap_ms: int) -> DataFrame:
    """``device_id``, ``slot`` and ``visit``: the time of the first event of the visit that the slot belongs to.

    ``slots`` has the ``first`` and ``last`` time of each device's slots.
    """
    order = Window.partitionBy("device_id").orderBy("slot")
    before = F.lag("last").over(order)
    start = F.when(before.isNull() | (F.col("first") - before > gap_ms), F.col("first"))
    return slots.select("device_id", "slot", start.alias("start")).select(
        "device_id", "slot", F.last("start", ignorenulls=True).over(order).alias("visit")
    )


def device_sessions(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per visit: its device, first and last time, events and different event ids.

    An event more than ``gap_minutes`` (1 at least) after the one before it
    starts a new visit.
    """
    gap_ms = gap_minutes * MINUTE_MS
    timed = once(events, ["device_id", "event_id"], epoch_ms("event_time"), "ms").where(F.col("ms").isNotNull())
    slot = F.col("ms") - F.pmod("ms", F.lit(gap_ms))
    summed = timed.groupBy("device_id", slot.alias("slot"), "event_id").agg(
        F.min("ms").alias("first"), F.max("ms").alias("last"), F.count(F.lit(1)).alias("n")
    )
    slots = summed.groupBy("device_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    placed = summed.join(slot_visits(slots, gap_ms), ["device_id", "slot"])
    return placed.groupBy("device_id", "visit").agg(
        F.max("last").alias("last"), F.sum("n").alias("events"), F.count_distinct("event_id").alias("event_ids")
    ).select(
        "device_id",
        F.timestamp_millis("visit").alias("session_start"),
        F.timestamp_millis("last").alias("session_end"),
        "events",
        "event_ids",
    )


def event_moves(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """How often (``moves``) each device went ``from_event`` straight ``to_event`` within a visit.

    Events are in order of time, then of event id. Slots are a minute long, so
    that even the events of a very busy device are put in order in many tasks.
    """
    counted = event_counts(events, MINUTE_MS)
    within = Window.partitionBy("device_id", "slot").orderBy("ms", "event_id")
    steps = counted.select("device_id", "event_id", "n", F.lead("event_id").over(within).alias("next"))
    again = F.struct(F.col("event_id").alias("to_event"), (F.col("n") - 1).alias("moves"))
    on = F.struct(F.col("next").alias("to_event"), F.when(F.col("next").isNotNull(), 1).otherwise(0).cast("long").alias("moves"))
    inside = steps.select("device_id", F.col("event_id").alias("from_event"), F.explode(F.array(again, on)).alias("step"))
    inside = inside.select("device_id", "from_event", "step.*").where("moves > 0")

    event = F.struct("ms", "event_id")
    ends = counted.groupBy("device_id", "slot").agg(F.min(event).alias("first"), F.max(event).alias("last"))
    following = F.lead("first").over(Window.partitionBy("device_id").orderBy("slot"))
    borders = ends.select("device_id", "last", following.alias("next"))
    borders = borders.where(F.col("next.ms") - F.col("last.ms") <= gap_minutes * MINUTE_MS)
    borders = borders.select("device_id", F.col("last.event_id").alias("from_event"), F.col("next.event_id").alias("to_event"), F.lit(1).cast("long").alias("moves"))
    return inside.unionByName(borders).groupBy("device_id", "from_event", "to_event").agg(F.sum("moves").alias("moves"))


def page_flow(events: DataFrame, dim: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Moves between the pages of the event dictionary, and the devices making them.

    ``dim`` has a ``page`` for each ``event_id``; an id that it lacks has the page
    NULL. Staying on a page is a move too.
    """
    moves = event_moves(events, gap_minutes)
    for side in ("from", "to"):
        moves = moves.join(dim.select(F.col("event_id").alias(f"{side}_event"), F.col("page").alias(f"{side}_page")), f"{side}_event", "left")
    return moves.groupBy("from_page", "to_page").agg(F.sum("moves").alias("moves"), F.count_distinct("device_id").alias("devices"))


def page_funnel(events: DataFrame, dim: DataFrame, pages: list[str], gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """How many visits and devices get through ``pages`` in order; other pages may lie between.

    One row per step (from 1), also for those that nobody reaches. ``share`` is
    that of the visits that reach step 1, NULL if there are none.
    """
    gap_ms = gap_minutes * MINUTE_MS
    counted = event_counts(events, gap_ms)
    slots = counted.groupBy("device_id", "slot").agg(F.min("ms").alias("first"), F.max("ms").alias("last"))
    wanted = counted.join(dim.where(F.col("page").isin(pages)).select("event_id", "page"), "event_id")
    wanted = wanted.join(slot_visits(slots, gap_ms), ["device_id", "slot"])
    # Repeated rows are events of their own: as many as there are steps can matter.
    copy = F.explode(F.sequence(F.lit(1), F.least("n", F.lit(len(pages))).cast("int"))).alias("copy")
    wanted = wanted.select("device_id", "visit", "page", "ms", "event_id", copy)
    place: Column = F.struct("ms", "event_id", "copy")

    reached, visits = [], None
    for step, page in enumerate(pages, 1):
        on_page = wanted.where(F.col("page") == page).select("device_id", "visit", place.alias("place"))
        if visits is not None:
            on_page = on_page.join(visits.withColumnRenamed("place", "before"), ["device_id", "visit"]).where("place > before")
        visits = on_page.groupBy("device_id", "visit").agg(F.min("place").alias("place"))
        total = visits.agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("device_id").alias("devices"))
        reached.append(total.select(F.lit(step).alias("step"), F.lit(page).alias("page"), "sessions", "devices"))
    steps = reached[0]
    for more in reached[1:]:
        steps = steps.unionByName(more)
    first = F.max(F.when(F.col("step") == 1, F.col("sessions"))).over(Window.partitionBy())
    return steps.withColumn("share", F.when(first > 0, F.col("sessions") / first))
