"""App-event queries over a folder of tables.

Each function takes ``(spark, root)``, where ``root`` holds
``app_log_lines.parquet`` and its sibling tables, and returns a DataFrame.
The whole table is one run unless a function says it runs per ``file_date``
(the daily load), in which case de-duplication stays within each date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.text import report_line, row_shape_ok
from logweave.functions.timefmt import DATE_FORMAT, time_formats
from logweave.operators import metrics, quality
from logweave.operators.dimension import enrich_events, unknown_ids
from logweave.operators.flatten import EVENT_SPEC, FieldSpec, default_if_empty, default_if_null
from logweave.functions.json import parse_object
from logweave.operators.profiles import default_spec, flatten_events, marker_test, profile_named, visible_column
from logweave.operators.staging import once
from logweave.session import work_path
from logweave.sinks.tables import overwrite_partitions, write_one_file_per_key
from logweave.sources.tables import read_table

EVENT_COLUMNS = EVENT_SPEC.names
HISTORY_COLUMNS = EVENT_COLUMNS + ["dt"]

DEFAULT_FALLBACK_MINUTE = "1970-01-01 00:00"


def app_lines(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    return read_table(spark, root, "app_log_lines").select(*extra, "line")


def shape_ok(columns: list[str] = EVENT_COLUMNS) -> F.Column:
    """Row-shape check of the event table: no tab anywhere, a visible device id."""
    return row_shape_ok(columns, ["device_id"])


# Profiles over the whole table --------------------------------------------------


def events_manual(spark: SparkSession, root: str) -> DataFrame:
    """Hand-instrumented uploads, one row per logged event (the manual profile)."""
    return flatten_events(app_lines(spark, root), "manual")


def events_bare(spark: SparkSession, root: str) -> DataFrame:
    """Lines that are themselves uploads, one row per logged event."""
    return flatten_events(app_lines(spark, root), "bare")


def events_flat(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct enveloped line with the upload's top-level fields."""
    return flatten_events(app_lines(spark, root), "flat")


def events_manual_received(spark: SparkSession, root: str) -> DataFrame:
    """Manual profile plus the envelope's receive time; re-sent payloads kept."""
    return flatten_events(app_lines(spark, root), "manual_received")


def events_auto_android(spark: SparkSession, root: str) -> DataFrame:
    """Automatically recorded Android uploads, one row per logged event."""
    return flatten_events(app_lines(spark, root), "auto_android")


def events_auto_ios(spark: SparkSession, root: str) -> DataFrame:
    """Automatically recorded iOS page-load and page-leave uploads."""
    return flatten_events(app_lines(spark, root), "auto_ios")


def events_by_profile(spark: SparkSession, root: str, profile: str = "manual") -> DataFrame:
    """Flatten with the named profile; an unknown name means the manual profile."""
    return flatten_events(app_lines(spark, root), profile)


def event_elements_raw(spark: SparkSession, root: str) -> DataFrame:
    """Each logged event's own JSON text next to its upload id."""
    spec = FieldSpec.parse("upload_id,event_log[orig_info]")
    return flatten_events(app_lines(spark, root), "manual", spec)


def events_default_if_empty(spark: SparkSession, root: str, default_value: str = "unknown") -> DataFrame:
    """Manual-profile rows with every '' replaced by ``default_value``."""
    return default_if_empty(events_manual(spark, root), EVENT_COLUMNS, default_value)


def history_default_if_null(spark: SparkSession, root: str, default_value: str = "unknown") -> DataFrame:
    """Previously loaded event rows with NULL replaced in the columns before ``dt``."""
    history = read_table(spark, root, "event_history").select(*HISTORY_COLUMNS)
    return default_if_null(history, EVENT_COLUMNS, default_value)


# Checked rows and their metrics ----------------------------------------------------


def checked_events(spark: SparkSession, root: str) -> DataFrame:
    """Manual-profile rows over the whole log that pass the row-shape check."""
    return events_manual(spark, root).where(shape_ok())


def event_row_shape_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Manual-profile rows that the row-shape check drops."""
    return events_manual(spark, root).where(~shape_ok())


def event_pv_uv(spark: SparkSession, root: str) -> DataFrame:
    """Page views and exact unique devices per event id: the headline metric."""
    return metrics.pv_uv(checked_events(spark, root), ["event_id"])


def event_uv_approx(spark: SparkSession, root: str) -> DataFrame:
    """Page views and approximate unique devices per event id."""
    return metrics.pv_uv_approx(checked_events(spark, root), ["event_id"])


def minute_counts(spark: SparkSession, root: str, fallback_minute: str = DEFAULT_FALLBACK_MINUTE) -> DataFrame:
    """Events per event id, minute of event time and app version."""
    return metrics.minute_counts(checked_events(spark, root), fallback_minute)


def event_time_formats(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct logged event time as a timestamp, two text layouts and back."""
    times = events_manual(spark, root).select("event_time").distinct()
    return times.select("event_time", *time_formats("event_time"))


def enrich_event_dim(spark: SparkSession, root: str) -> DataFrame:
    """Checked events labelled from the event dictionary (NULL labels when unknown)."""
    dim = read_table(spark, root, "event_dim")
    return enrich_events(checked_events(spark, root), dim)


def event_pv_uv_by_action(spark: SparkSession, root: str) -> DataFrame:
    """Page views and unique devices per dictionary page, element and action."""
    return metrics.pv_uv(enrich_event_dim(spark, root), ["dim_page", "element", "action"])


def unknown_event_ids(spark: SparkSession, root: str) -> DataFrame:
    """Event ids sent by the app that the dictionary lacks, with rows and devices."""
    return unknown_ids(checked_events(spark, root), read_table(spark, root, "event_dim"))


# Daily loads (one run per file_date) ------------------------------------------------


def daily_event_rows(lines: DataFrame, profile: str = "manual", spec: FieldSpec | None = None) -> DataFrame:
    """Event-table rows of daily runs: ``lines`` has ``file_date`` and ``line``.

    De-duplication is per run; ``dt`` is the run date as 'yyyy-MM-dd';
    rows failing the row-shape check are dropped.
    """
    prof = profile_named(profile)
    spec = spec or default_spec(prof)
    rows = flatten_events(lines, prof, spec, group=["file_date"])
    rows = rows.select(*spec.names, F.date_format("file_date", DATE_FORMAT).alias("dt"))
    return rows.where(row_shape_ok(spec.names + ["dt"], [visible_column(prof, spec)]))


def event_etl_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rows the daily event load writes, each file_date being one run."""
    return daily_event_rows(app_lines(spark, root, "file_date"))


def upload_etl_daily(
    spark: SparkSession, root: str, fields: str = "device_id,upload_id,app_version,device,note"
) -> DataFrame:
    """Rows of a daily load of uploads, one per distinct line, with the top-level ``fields`` that the caller lists."""
    return daily_event_rows(app_lines(spark, root, "file_date"), "flat", FieldSpec.parse(fields))


def event_pv_uv_daily(spark: SparkSession, root: str) -> DataFrame:
    """Page views and unique devices per load date and event id."""
    return metrics.pv_uv(event_etl_daily(spark, root), ["dt", "event_id"])


def device_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Events, uploads and distinct event ids per load date and device."""
    return metrics.device_activity(event_etl_daily(spark, root), ["dt", "device_id"])


def late_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events loaded on a later day than they happened, per load date and event date."""
    return metrics.late_events(event_etl_daily(spark, root))


def host_report_rows(lines: DataFrame, job: str) -> DataFrame:
    """Report rows per run and host: ``lines`` has ``file_date`` and ``line``."""
    counts = metrics.host_line_counts(lines, ["file_date"])
    report_date = F.date_format("file_date", "yyyyMMdd")
    return counts.select(
        report_date.alias("report_date"),
        F.lit(job).alias("job"),
        "host",
        "line_count",
        F.concat_ws(",", report_date, F.lit(job), report_line(",", [], ["host", "line_count"])).alias("report_line"),
    )


def write_host_reports(rows: DataFrame, report_root: str, job: str) -> list[str]:
    """Write each run's report lines to ``<root>/<yyyyMMdd>/<job>_<yyyy-MM-dd>.log``.

    ``rows`` are ``host_report_rows``; one file per run replaces any earlier one.
    """

    def target(report_date: str) -> str:
        run_date = f"{report_date[:4]}-{report_date[4:6]}-{report_date[6:]}"
        return f"{report_root.rstrip('/')}/{report_date}/{job}_{run_date}.log"

    return write_one_file_per_key(rows, "report_date", "report_line", target, report_root)


def event_host_report(spark: SparkSession, root: str, job: str = "event_etl") -> DataFrame:
    """Well-formed JSON lines per run and collecting host, with the report line.

    Also writes each run's report file under the session's checkpoint folder.
    """
    rows = host_report_rows(app_lines(spark, root, "file_date"), job)
    write_host_reports(rows, work_path(spark, "reports", unique=True), job)
    return rows


def run_audit(lines: DataFrame, profile: str = "manual", spec: FieldSpec = EVENT_SPEC) -> DataFrame:
    """Per run: lines read, JSON lines, lines selected, payloads, rows flattened and written.

    ``lines`` has ``file_date`` and ``line``. Each count is its own
    aggregate joined on ``dt``; all results are one row per date.
    """
    prof = profile_named(profile)
    dt = F.date_format("file_date", DATE_FORMAT).alias("dt")
    staged = once(lines.select(dt, "line"), ["dt", "line"], parse_object("`line`"), "_env")
    staged = once(staged, ["dt", "line", "_env"], parse_object("`_env`['message']"), "_payload")
    msg = F.col("_env")["message"]
    selected = marker_test(prof) & msg.isNotNull() & F.col("_payload").isNotNull()
    read_counts = staged.groupBy("dt").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_env").isNotNull(), 1)).alias("json_lines"),
        F.count(F.when(selected, 1)).alias("selected_lines"),
        F.count_distinct(F.when(selected, msg)).alias("payloads"),
    )
    flat = flatten_events(lines, prof, spec, group=["file_date"])
    flat = flat.select(F.date_format("file_date", DATE_FORMAT).alias("dt"), *spec.names)
    row_counts = flat.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows_flattened"),
        F.count(F.when(row_shape_ok(spec.names, ["device_id"]), 1)).alias("rows_written"),
    )
    out = read_counts.join(row_counts, "dt", "left")
    return out.select(
        "dt",
        "lines",
        "json_lines",
        "selected_lines",
        "payloads",
        F.coalesce("rows_flattened", F.lit(0)).alias("rows_flattened"),
        F.coalesce("rows_written", F.lit(0)).alias("rows_written"),
    )


def event_etl_run_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per daily run, how many lines were read, parsed, selected and de-duplicated,
    and how many event rows were flattened and written."""
    return run_audit(app_lines(spark, root, "file_date"))


# Line quality ---------------------------------------------------------------


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("file_date", T.DateType()),
    ]
)
QUARANTINE_COLUMNS = ["file_name", "line_no", "file_date", "reason", "line"]


def invalid_app_lines(spark: SparkSession, root: str) -> DataFrame:
    """App log lines the enveloped profiles cannot read, once per (file_name, line_no),
    with the first reason: not_object, no_message or bad_message."""
    lines = read_table(spark, root, "app_log_lines").select("file_name", "line_no", "file_date", "line")
    return quality.invalid_lines(lines, ["file_name", "line_no"], ["file_date"]).select(*QUARANTINE_COLUMNS)


def write_quarantine_table(rejected: DataFrame, path: str) -> None:
    """Write rejected lines to the quarantine table at ``path``, partitioned by file_date;
    only the dates present are replaced."""
    overwrite_partitions(rejected.select(*QUARANTINE_COLUMNS), path, ["file_date"])


def quarantine_invalid_lines(spark: SparkSession, root: str) -> DataFrame:
    """Set rejected app log lines aside in a quarantine table and return its contents."""
    path = work_path(spark, "tables", "quarantine", unique=True)
    write_quarantine_table(invalid_app_lines(spark, root), path)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path).select(*QUARANTINE_COLUMNS)


def profile_marker_flags(spark: SparkSession, root: str) -> DataFrame:
    """Which profiles' substring markers each raw line passes."""
    lines = read_table(spark, root, "app_log_lines").select("file_name", "line_no", "line")
    return quality.marker_flags(lines, ["file_name", "line_no"])


def duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicate line texts with their copies and files."""
    lines = read_table(spark, root, "app_log_lines").select("file_name", "line")
    return quality.duplicate_lines(lines).select("line", "copies", "files")


def resent_payload_report(spark: SparkSession, root: str) -> DataFrame:
    """Upload texts found inside two or more distinct envelopes."""
    return quality.resent_payloads(app_lines(spark, root)).select("message", "lines", "distinct_lines", "hosts")


# Partition overwrite ------------------------------------------------------------

HISTORY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in HISTORY_COLUMNS])


def load_into_event_table(new_rows: DataFrame, table_path: str) -> None:
    """Write daily event rows into the table at ``table_path``, replacing only their dates."""
    overwrite_partitions(new_rows.select(*HISTORY_COLUMNS), table_path, ["dt"])


def read_event_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The event table with ``dt`` read as text (not inferred as a date)."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(table_path)


def event_partition_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Final contents of an event table that first holds the earlier loads and then
    receives the daily load of the app logs, date partitions replaced one by one."""
    table_path = work_path(spark, "tables", "event_table", unique=True)
    history = read_table(spark, root, "event_history").select(*HISTORY_COLUMNS)
    history.write.mode("overwrite").partitionBy("dt").parquet(table_path)
    load_into_event_table(event_etl_daily(spark, root), table_path)
    return read_event_table(spark, table_path)


# Daily activity views ------------------------------------------------------------


def event_city_daily_uv(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct devices per load date and city id (sentinels as cities).

    City-level daily active devices for mall operations.
    """
    rows = event_etl_daily(spark, root)
    return rows.groupBy("dt", "city_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("device_id").alias("devices")
    )


def event_version_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices per load date and app version, and their share of the day's devices.

    Tracks how fast a release spreads. A device on two versions in one day
    counts for both, so shares may sum above 1. Versions and
    whole days are counted in one pass over the rows.
    """
    rows = event_etl_daily(spark, root).select("dt", "app_version", "device_id")
    counted = rows.rollup("dt", "app_version").agg(F.count_distinct("device_id").alias("devices"), F.grouping_id().alias("level"))
    whole_day = F.max(F.when(F.col("level") == 1, F.col("devices"))).over(Window.partitionBy("dt"))
    counted = counted.where("level < 3").withColumn("day_devices", whole_day).where("level = 0")
    return counted.select(
        "dt", "app_version", "devices", "day_devices", F.round(F.col("devices") / F.col("day_devices"), 6).alias("share")
    )


def event_uv_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Page views and approximate unique devices per week (starting Monday) and event id.

    Daily device sketches of the daily event loads are merged into weeks, the
    way a team keeps one small sketch per day and answers any date range.
    """
    sketches = metrics.daily_sketches(event_etl_daily(spark, root), ["event_id"])
    week = F.date_format(F.date_trunc("week", F.to_date("dt")), DATE_FORMAT)
    weekly = metrics.rollup_sketches(sketches, week, ["event_id"])
    return weekly.select(F.col("period").alias("week"), "event_id", "pv", "uv_approx")
