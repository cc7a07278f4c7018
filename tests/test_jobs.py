"""Daily jobs: text input, partition-sparing overwrites, reruns and the host report."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from logweave.plans import access as access_plans
from logweave.plans import events
from logweave.plans.jobs import (
    AccessEtlArgs,
    EventEtlArgs,
    read_access_table,
    report_path,
    run_access_etl,
    run_event_etl,
    write_quarantine,
)
from logweave.sources.tables import read_table
from tests.conftest import rows_of_spark


def test_access_table_keeps_an_empty_domain(spark, scratch_dir):
    """One made-up nginx line whose domain is the empty text between two spaces."""
    message = '1.2.3.4 - - [05/Mar/2026:10:00:00 +0800]  "up" "GET /a HTTP/1.1" 200 - 5 0.1 "0.1" "-" "agent" "-" "uid=7"'
    source, table = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "access")
    line = json.dumps({"message": message, "type": "nginx", "host": "web"})
    spark.createDataFrame([(line,)], "value string").write.text(source)
    rows = run_access_etl(spark, AccessEtlArgs(source, table, "access_etl", "2026-03-05"))
    assert [r.domain for r in rows.collect()] == [""]
    assert rows_of_spark(read_access_table(spark, table)) == rows_of_spark(rows)


def test_upload_load_takes_the_callers_fields(spark, sf001, scratch_dir):
    day = _days(spark, sf001, "app_log_lines")[0]
    source = _write_day(spark, sf001, "app_log_lines", day, scratch_dir)
    table, reports = os.path.join(scratch_dir, "uploads"), os.path.join(scratch_dir, "reports")
    fields = "device_id,upload_id,app_version,device,note"
    for _ in range(2):
        run_event_etl(spark, EventEtlArgs(source, table, fields, "flat", "upload_etl", day, reports))
    want = events.upload_etl_daily(spark, sf001, fields).where(F.col("dt") == day)
    stored = spark.read.schema(want.schema).parquet(table)
    assert rows_of_spark(stored) == rows_of_spark(want) and want.count() > 0
    assert os.path.isfile(report_path(reports, "upload_etl", day))
    with pytest.raises(ValueError, match="top-level keys only"):
        run_event_etl(spark, EventEtlArgs(source, table, "device_id,device.os", "flat", "upload_etl", day, reports))


def _write_day(spark, root, table, day, folder):
    """Writes one file_date of a log table as text files: the job's input."""
    lines = read_table(spark, root, table).where(F.col("file_date") == F.lit(day).cast("date")).select("line")
    path = os.path.join(folder, table, day)
    lines.write.text(path)
    return path


def _days(spark, root, table):
    return sorted(str(r[0]) for r in read_table(spark, root, table).select("file_date").distinct().collect())


def test_event_etl_spares_other_dates_and_reruns_identically(spark, sf001, scratch_dir):
    d1, d2 = _days(spark, sf001, "app_log_lines")[:2]
    table = os.path.join(scratch_dir, "events")
    reports = os.path.join(scratch_dir, "reports")
    spec = str(events.EVENT_SPEC)
    for day in (d1, d2):
        src = _write_day(spark, sf001, "app_log_lines", day, scratch_dir)
        run_event_etl(spark, EventEtlArgs(src, table, spec, "manual", "event_etl", day, reports))
    first = rows_of_spark(events.read_event_table(spark, table))
    # Rerun the first date: the table must not change.
    src = os.path.join(scratch_dir, "app_log_lines", d1)
    run_event_etl(spark, EventEtlArgs(src, table, spec, "manual", "event_etl", d1, reports))
    again = rows_of_spark(events.read_event_table(spark, table))
    assert first == again
    want = events.event_etl_daily(spark, sf001).where(F.col("dt").isin(d1, d2))
    assert again == rows_of_spark(want)

    report = report_path(reports, "event_etl", d1)
    assert os.path.isfile(report) and report.endswith(f"/{d1.replace('-', '')}/event_etl_{d1}.log")
    with open(report, encoding="utf-8") as fh:
        lines = sorted(fh.read().splitlines())
    expected = sorted(
        r["report_line"]
        for r in events.event_host_report(spark, sf001).where(F.col("report_date") == d1.replace("-", "")).collect()
    )
    assert lines == expected


def test_event_partition_overwrite_keeps_untouched_history(spark, sf001):
    table = events.event_partition_overwrite(spark, sf001)
    history = read_table(spark, sf001, "event_history")
    new = events.event_etl_daily(spark, sf001)
    new_dates = {r[0] for r in new.select("dt").distinct().collect()}
    kept = history.where(~F.col("dt").isin(*new_dates)).select(*events.HISTORY_COLUMNS)
    assert rows_of_spark(table) == rows_of_spark(kept.unionByName(new))


def test_insert_into_partitioned_table(spark, sf001, scratch_dir):
    d1, d2 = _days(spark, sf001, "app_log_lines")[:2]
    cols = ", ".join(f"{c} string" for c in events.EVENT_COLUMNS)
    spark.sql("DROP TABLE IF EXISTS event_table_test")
    spark.sql(f"CREATE TABLE event_table_test ({cols}, dt string) USING parquet PARTITIONED BY (dt)")
    reports = os.path.join(scratch_dir, "reports")
    for day in (d1, d2, d1):
        src = _write_day(spark, sf001, "app_log_lines", day, os.path.join(scratch_dir, day + str(len(os.listdir(scratch_dir)))))
        run_event_etl(
            spark, EventEtlArgs(src, "event_table_test", str(events.EVENT_SPEC), "manual", "event_etl", day, reports)
        )
    got = spark.table("event_table_test")
    want = events.event_etl_daily(spark, sf001).where(F.col("dt").isin(d1, d2))
    assert rows_of_spark(got.select(*events.HISTORY_COLUMNS)) == rows_of_spark(want)
    spark.sql("DROP TABLE event_table_test")


def test_access_etl_spares_other_dates(spark, sf001, scratch_dir):
    days = _days(spark, sf001, "access_log_lines")[:2]
    table = os.path.join(scratch_dir, "access")
    for day in days + days[:1]:
        src = os.path.join(scratch_dir, "access_log_lines", day)
        if not os.path.exists(src):
            _write_day(spark, sf001, "access_log_lines", day, scratch_dir)
        run_access_etl(spark, AccessEtlArgs(src, table, "access_etl", day))
    schema = ", ".join(f"{c} string" for c in access_plans.access.ACCESS_COLUMNS)
    got = spark.read.schema(schema).parquet(table)
    want = access_plans.access_etl_daily(spark, sf001).where(F.col("dt").isin(*days))
    assert rows_of_spark(got.select(*access_plans.access.ACCESS_COLUMNS)) == rows_of_spark(want)


def test_quarantine_table(spark, sf001, scratch_dir):
    lines = read_table(spark, sf001, "app_log_lines")
    path = os.path.join(scratch_dir, "quarantine")
    written = write_quarantine(lines, path)
    back = spark.read.schema("file_name string, line_no bigint, reason string, line string, file_date date").parquet(path)
    assert rows_of_spark(back.select(*written.columns)) == rows_of_spark(written)


def test_host_reports_one_file_per_run(spark, sf001, scratch_dir):
    rows = events.host_report_rows(read_table(spark, sf001, "app_log_lines").select("file_date", "line"), "event_etl")
    written = events.write_host_reports(rows, scratch_dir, "event_etl")
    days = _days(spark, sf001, "app_log_lines")
    assert len(written) == len(days)
    for day in days:
        path = report_path(scratch_dir, "event_etl", day)
        with open(path, encoding="utf-8") as fh:
            got = sorted(fh.read().splitlines())
        want = sorted(r["report_line"] for r in rows.where(F.col("report_date") == day.replace("-", "")).collect())
        assert got == want
    # Rewriting replaces the files instead of adding to them.
    events.write_host_reports(rows, scratch_dir, "event_etl")
    with open(report_path(scratch_dir, "event_etl", days[0]), encoding="utf-8") as fh:
        assert len(fh.read().splitlines()) == rows.where(F.col("report_date") == days[0].replace("-", "")).count()


def test_command_line_event_etl(spark, sf001, scratch_dir):
    from logweave.__main__ import main

    day = _days(spark, sf001, "app_log_lines")[0]
    src = _write_day(spark, sf001, "app_log_lines", day, scratch_dir)
    table, reports = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "reports")
    assert main(["event-etl", "--input", src, "--table", table, "--date", day, "--report-root", reports]) == 0
    want = events.event_etl_daily(spark, sf001).where(F.col("dt") == day)
    assert rows_of_spark(events.read_event_table(spark, table)) == rows_of_spark(want)
    assert os.path.isfile(report_path(reports, "event_etl", day))
