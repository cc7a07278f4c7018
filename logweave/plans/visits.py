"""Queries on visits, devices and visitors; each takes ``(spark, root)`` like those of ``events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import access, devices, visitors, visits
from logweave.plans.access import access_etl_daily
from logweave.plans.events import event_etl_daily, event_partition_overwrite
from logweave.session import work_path
from logweave.sources.tables import read_table

# From the home page to payment.
FUNNEL_PAGES = ["首页", "商场", "优惠券", "支付"]


def device_sessions(spark: SparkSession, root: str, gap_minutes: int = visits.GAP_MINUTES) -> DataFrame:
    """Visits of each device to the app over all daily loads."""
    return visits.device_sessions(event_etl_daily(spark, root), gap_minutes)


def event_page_flow(spark: SparkSession, root: str) -> DataFrame:
    """Moves between the pages of the app within a visit."""
    return visits.page_flow(event_etl_daily(spark, root), read_table(spark, root, "event_dim"))


def event_funnel(spark: SparkSession, root: str, pages: list[str] | None = None) -> DataFrame:
    """Visits and devices that get through a list of pages, step by step."""
    return visits.page_funnel(event_etl_daily(spark, root), read_table(spark, root, "event_dim"), pages or FUNNEL_PAGES)


def device_retention(spark: SparkSession, root: str) -> DataFrame:
    """Devices active again so many days after their first date, over the event table with its history."""
    return devices.device_retention(event_partition_overwrite(spark, root))


def write_device_profiles(rows: DataFrame, path: str) -> None:
    """Write the profiles of all devices in the event table's ``rows`` to the table at ``path``.

    The same rows give the same table, so a load may be repeated.
    """
    devices.device_profiles(rows).write.mode("overwrite").parquet(path)


def device_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The stored table of device profiles, over the event table with its history."""
    path = work_path(spark, "tables", "device_profiles", unique=True)
    write_device_profiles(event_partition_overwrite(spark, root), path)
    return spark.read.parquet(path)


def event_volume_alerts(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Event ids whose volume on a loaded date drops or jumps against the dates before."""
    return devices.volume_alerts(event_etl_daily(spark, root), days)


def visitor_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """The visitor that each cookie identifier of the access logs belongs to."""
    return visitors.visitor_groups(access_etl_daily(spark, root))


def access_response_times(spark: SparkSession, root: str) -> DataFrame:
    """Response times per date and domain from the nginx logs."""
    return access.response_times(access_etl_daily(spark, root))
