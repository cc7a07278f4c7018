"""Devices over the days of the event table: retention, profiles and unusual volumes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.json import ABSENT, JSON_NULL, NO_PARENT
from logweave.functions.timefmt import epoch_ms

SENTINELS = [ABSENT, JSON_NULL, NO_PARENT]
# Columns of which a profile keeps the latest known value.
PROFILE_COLUMNS = ["app_version", "channel", "os", "city_id"]


def real_date(text: str) -> Column:
    """The date that ``text`` writes as 'yyyy-MM-dd', NULL if it is anything else."""
    return F.when(F.col(text).rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col(text).try_cast("date"))


def device_retention(rows: DataFrame) -> DataFrame:
    """Of the devices first seen on a date, how many came back after so many days.

    ``rows`` has ``device_id`` and ``dt``. The days of each device are gathered
    where rows are read, so a device moves once from each task, however many rows
    it has, with at most as many days as the table.
    """
    dated = rows.select("device_id", real_date("dt").alias("day")).where(F.col("day").isNotNull())
    days = dated.groupBy("device_id").agg(F.collect_set("day").alias("days"))
    first = F.array_min("days").alias("first")
    seen = days.select(first, F.explode("days").alias("day")).groupBy("first", "day").agg(F.count(F.lit(1)).alias("devices"))
    cohort = F.max(F.when(F.col("day") == F.col("first"), F.col("devices"))).over(Window.partitionBy("first"))
    return seen.withColumn("cohort", cohort).select(
        F.date_format("first", "yyyy-MM-dd").alias("first_dt"),
        F.datediff("day", "first").alias("days_after"),
        "devices",
        "cohort",
        (F.col("devices") / F.col("cohort")).alias("share"),
    )


def device_profiles(rows: DataFrame) -> DataFrame:
    """One row per device with its first and last ``dt`` and the latest known value of ``PROFILE_COLUMNS``.

    The latest value has the greatest ``dt``, then the greatest event time (invalid
    ones come last), then is the greatest text. NULL and sentinels are no values,
    and sentinels are no devices.
    """
    timed = rows.where(~F.col("device_id").isin(SENTINELS)).select("device_id", "dt", *PROFILE_COLUMNS, epoch_ms("event_time").alias("ms"))

    def latest(name: str) -> Column:
        known = F.col(name).isNotNull() & ~F.col(name).isin(SENTINELS)
        return F.max(F.when(known, F.struct("dt", "ms", name)))[name].alias(name)

    return timed.groupBy("device_id").agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"), *[latest(c) for c in PROFILE_COLUMNS])


def volume_alerts(rows: DataFrame, days: int = 7) -> DataFrame:
    """Event ids with less than half, or more than twice, the events of a usual day.

    ``rows`` has ``dt`` and ``event_id``. A date is compared with the mean of the
    ``days`` loaded dates before it; the first ones, which have fewer, are not
    judged. An id without events on a date has 0 there.
    """
    counted = rows.groupBy("dt", "event_id").agg(F.count(F.lit(1)).alias("n"))
    # One row per loaded date, so its order is a small matter.
    dates = counted.select("dt").distinct().withColumn("day", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("dt")))
    # Each count is passed on to the dates that are compared with it.
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("ahead")
    passed = counted.join(dates, "dt").select("event_id", "n", "day", ahead)
    own, before = F.when(F.col("ahead") == 0, F.col("n")).otherwise(0), F.when(F.col("ahead") > 0, F.col("n")).otherwise(0)
    judged = passed.groupBy("event_id", (F.col("day") + F.col("ahead")).alias("day")).agg(F.sum(own).alias("events"), F.sum(before).alias("before"))
    alert = F.when(2 * days * F.col("events") < F.col("before"), "drop").when(days * F.col("events") > 2 * F.col("before"), "jump")
    judged = judged.where(F.col("day") > days).join(dates, "day").withColumn("alert", alert).where(F.col("alert").isNotNull())
    return judged.select("dt", "event_id", "events", (F.col("before") / days).alias("baseline"), "alert")
