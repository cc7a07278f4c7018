"""The daily batch jobs: app-event load with host report, access-log load, quarantine.

Each job takes paths and a run date as arguments, reads that date's log
files as text lines, and writes with dynamic partition overwrite, so a rerun
of a date gives the same table and other dates are never touched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.text import report_line, row_shape_ok
from logweave.operators import access, metrics, quality
from logweave.operators.flatten import FieldSpec
from logweave.operators.profiles import default_spec, flatten_events, profile_named, visible_column
from logweave.sinks.tables import cluster_for_write, insert_partitions, overwrite_partitions, write_single_text_file
from logweave.plans.events import write_quarantine_table
from logweave.sources.tables import read_log_lines


@dataclass(frozen=True)
class EventEtlArgs:
    input_path: str  # the run's log files (a folder or glob)
    table: str  # output: a table name (insert) or a folder path (Parquet)
    spec: str | None  # field list; None means that of the profile
    profile: str  # profile name; unknown names mean 'manual'
    job_name: str
    run_date: str  # 'yyyy-MM-dd'
    report_root: str  # folder of host reports
    check_row_shape: bool = True


def event_rows_for_run(
    lines: DataFrame, spec: FieldSpec, profile: str, run_date: str, check: bool = True
) -> DataFrame:
    """Event-table rows of one run: flattened lines, ``dt`` last, row shape checked.

    The check needs a visible ``device_id`` (the first column when the list has no
    device id, or for the flat profile) and no tab in any column.
    """
    rows = flatten_events(lines, profile, spec).select(*spec.names, F.lit(run_date).alias("dt"))
    if not check:
        return rows
    return rows.where(row_shape_ok(spec.names, [visible_column(profile_named(profile), spec)]))


def host_report_lines(lines: DataFrame, job_name: str, run_date: str) -> DataFrame:
    """Report lines 'yyyyMMdd,job,host,count' of one run."""
    counts = metrics.host_line_counts(lines, [])
    stamp = run_date.replace("-", "")
    return counts.select(report_line(",", [stamp, job_name], ["host", "line_count"]).alias("value"))


def report_path(report_root: str, job_name: str, run_date: str) -> str:
    """<root>/<yyyyMMdd>/<job>_<yyyy-MM-dd>.log"""
    return f"{report_root.rstrip('/')}/{run_date.replace('-', '')}/{job_name}_{run_date}.log"


def _is_path(table: str) -> bool:
    return "/" in table or ":" in table


def run_event_etl(spark: SparkSession, args: EventEtlArgs) -> DataFrame:
    """Load one date of app-event logs and write its host report.

    Returns the rows written (lazily, for inspection).
    """
    spec = FieldSpec.parse(args.spec) if args.spec else default_spec(profile_named(args.profile))
    lines = read_log_lines(spark, args.input_path)
    rows = event_rows_for_run(lines, spec, args.profile, args.run_date, args.check_row_shape)
    # A run writes one dt partition, and its rows are already spread evenly by
    # the de-duplication shuffle, so no clustering shuffle precedes the write.
    if _is_path(args.table):
        overwrite_partitions(rows, args.table, ["dt"], cluster=False)
    else:
        insert_partitions(rows, args.table)
    write_single_text_file(
        host_report_lines(lines, args.job_name, args.run_date),
        report_path(args.report_root, args.job_name, args.run_date),
    )
    return rows


@dataclass(frozen=True)
class AccessEtlArgs:
    input_path: str
    table: str  # a table name (insert) or a folder path (Parquet)
    job_name: str
    run_date: str  # 'yyyy-MM-dd'


def access_rows_for_run(lines: DataFrame, run_date: str) -> DataFrame:
    """Rows of the unified access table for one run."""
    return access.unified_rows(lines.select(F.lit(run_date).alias("run"), "line"), run="run")


def run_access_etl(spark: SparkSession, args: AccessEtlArgs) -> DataFrame:
    """Load one date of Apache and nginx logs into the table partitioned by dt, source, domain."""
    rows = access_rows_for_run(read_log_lines(spark, args.input_path), args.run_date)
    if _is_path(args.table):
        overwrite_partitions(rows, args.table, ["dt", "source", "domain"])
    else:
        insert_partitions(cluster_for_write(rows, ["dt", "source", "domain"]), args.table)
    return rows


def read_access_table(spark: SparkSession, table: str) -> DataFrame:
    """The table that ``run_access_etl`` loads (a folder path or a name), with every column as text.

    A partition folder can't be named by an empty text, so Spark stores an empty
    domain as its NULL partition. No column is ever NULL otherwise; here it is
    '' again.
    """
    schema = T.StructType([T.StructField(name, T.StringType()) for name in access.ACCESS_COLUMNS])
    rows = spark.read.schema(schema).parquet(table) if _is_path(table) else spark.table(table)
    return rows.select(*access.ACCESS_COLUMNS).fillna({"domain": ""})


def write_quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Write rejected app log lines, with their reason, to ``path`` partitioned by file_date.

    ``lines`` has file_name, line_no, file_date and line.
    """
    rejected = quality.invalid_lines(lines, ["file_name", "line_no"], ["file_date"]).select(
        "file_name", "line_no", "file_date", "reason", "line"
    )
    write_quarantine_table(rejected, path)
    return rejected

