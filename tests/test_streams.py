"""Streaming jobs: final results against batch answers, restarts and exactly-once sinks."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logweave.functions import timefmt
from logweave.operators import metrics
from logweave.operators.flatten import FieldSpec
from logweave.plans import streams, streams_sql, topic
from logweave.sources.tables import read_table
from logweave.streaming import events as sev
from logweave.streaming.sinks import read_batches, read_latest_snapshot, run_available
from logweave.streaming.sources import received_lines, saved_offsets_json, topic_stream
from tests.conftest import assert_same_rows, rows_of_spark

CASES = [
    (streams.stream_running_minute_counts, streams_sql.STREAM_RUNNING_MINUTE_COUNTS_SQL),
    (streams.stream_restart_minute_counts, streams_sql.STREAM_RUNNING_MINUTE_COUNTS_SQL),
    (streams.stream_running_pv_uv, streams_sql.STREAM_RUNNING_PV_UV_SQL),
    (streams.stream_event_dim_enriched, streams_sql.STREAM_EVENT_DIM_ENRICHED_SQL),
    (streams.stream_topic_archive, streams_sql.STREAM_TOPIC_ARCHIVE_SQL),
    (streams.stream_running_word_counts, streams_sql.STREAM_RUNNING_WORD_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_stream_matches_reference_sql(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


def test_uv_approx_within_five_percent(spark, sf01):
    approx = {r["event_id"]: (r["pv"], r["uv_approx"]) for r in streams.stream_uv_approx(spark, sf01).collect()}
    exact = {r["event_id"]: (r["pv"], r["uv"]) for r in streams.stream_running_pv_uv(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for k, (pv, uv) in exact.items():
        assert approx[k][0] == pv
        assert abs(approx[k][1] - uv) <= 0.05 * uv


def made_up_records(spark, path, batches):
    """Writes one file of made-up uploads per batch; each event is (event id, minutes after noon, arrival likewise)."""
    noon = 1_772_366_400_000
    for batch in batches:
        rows = []
        for i, (event, minute, arrived) in enumerate(batch):
            upload = {"device_id": "d", "app_version": "1", "event_log": [{"event_id": event, "event_time": str(noon + minute * 60_000)}]}
            rows.append(("t", 0, i, noon + arrived * 60_000, json.dumps({"message": json.dumps(upload), "host": "h"})))
        df = spark.createDataFrame(rows, "topic string, partition int, offset long, ms long, value string")
        df = df.select("topic", "partition", "offset", F.timestamp_millis("ms").alias("timestamp"), F.encode("value", "UTF-8").alias("value"))
        df.coalesce(1).write.mode("append").parquet(path)
        yield


def test_a_wrong_clock_closes_no_window_of_others(spark, scratch_dir):
    feed, out, checkpoint = (os.path.join(scratch_dir, name) for name in ("feed", "out", "checkpoint"))
    far = 74 * 365 * 24 * 60  # minutes to the year 2100
    batches = [[("a", 0, 1), ("a", far, 2), ("b", 1, 2)], [("a", 3, 4), ("b", 3, 4), ("a", 3, 5)], [("z", 60, 60)], [("z", 61, 61)]]
    for _ in made_up_records(spark, feed, batches):
        run_available(streams.start_minute_window_watermark(topic_stream(spark, feed), out, checkpoint, available_now=True))
    rows = spark.read.schema(streams.WINDOW_SCHEMA).parquet(out).selectExpr("minute(window_start)", "event_id", "clock_wrong", "events")
    assert {tuple(r) for r in rows.where("event_id <> 'z'").collect()} == {
        (0, "a", False, 1), (2, "a", True, 1), (1, "b", False, 1), (3, "a", False, 2), (3, "b", False, 1)
    }


def test_each_batch_on_its_own(spark, scratch_dir):
    """An upload that is sent again counts once in its batch, and once more in the next one."""
    feed = os.path.join(scratch_dir, "feed")
    batches = [[("a", 0, 1), ("a", 0, 2), ("b", 1, 2)], [("a", 0, 3), ("a", 0, 4), ("a", 2, 4)]]
    jobs = {"rows": streams.start_flatten_events, "metrics": streams.start_batch_metrics}
    for _ in made_up_records(spark, feed, batches):
        for name, start in jobs.items():
            run_available(start(topic_stream(spark, feed), f"{scratch_dir}/{name}", f"{scratch_dir}/{name}-checkpoint", available_now=True))
    found = lambda folder, schema, *columns: {tuple(r) for r in read_batches(spark, f"{scratch_dir}/{folder}", schema).select("batch_id", *columns).collect()}
    assert found("rows", streams.ROWS_SCHEMA, "event_id", "device_id", "app_version", "event_time") == {
        (i, event, "d", "1", str(1_772_366_400_000 + minute * 60_000)) for i, batch in enumerate(batches) for event, minute, _ in batch
    }
    assert read_batches(spark, f"{scratch_dir}/rows", streams.ROWS_SCHEMA).count() == 4
    assert found("metrics/minutes", streams.MINUTE_SCHEMA, "event_id", "minute", "events") == {
        (0, "a", "2026-03-01 12:00", 1), (0, "b", "2026-03-01 12:01", 1), (1, "a", "2026-03-01 12:00", 1), (1, "a", "2026-03-01 12:02", 1)
    }
    assert found("metrics/pv_uv", streams.PV_UV_SCHEMA, "event_id", "pv", "uv") == {(0, "a", 1, 1), (0, "b", 1, 1), (1, "a", 2, 1)}


def test_offsets_saved_in_the_ledger_start_a_stream(spark):
    rows = [(1, "t", 0, 5, 9), (2, "t", 0, 9, 12), (2, "t", 0, 9, 12), (1, "t", 2, 3, 4), (7, "other", 0, 1, 2)]
    ledger = spark.createDataFrame(rows, "batch_id long, topic string, partition int, from_offset long, until_offset long")
    assert json.loads(saved_offsets_json(ledger, {"t": 3, "u": 1})) == {"t": {"0": 9, "1": -2, "2": 3}, "u": {"0": -2}}
    assert saved_offsets_json(ledger.where("false"), {"t": 3}) == "latest"


def test_metrics_take_a_field_list(spark, odd, scratch_dir):
    records = streams._records(spark, odd)
    with pytest.raises(ValueError, match="lacks .'app_version'"):
        streams.start_event_metrics(records, scratch_dir, scratch_dir, spec=FieldSpec.parse("event_log[event_id],device_id,event_log[event_time]"))
    spec = FieldSpec.parse("event_log[event_id],channel,device_id,app_version,event_log[event_time]")
    out = os.path.join(scratch_dir, "out")
    run_available(streams.start_event_metrics(records, out, os.path.join(scratch_dir, "checkpoint"), available_now=True, spec=spec))
    assert rows_of_spark(streams.running_totals(spark, out)) == rows_of_spark(streams.stream_event_metrics(spark, odd))


def test_word_totals_of_each_date_survive_restarts(spark, scratch_dir):
    """Lines of made-up dates arrive file by file; one date comes in two files, one has no words."""
    files = [("2026-01-01 23:59:59", ["a b a", ""]), ("2026-01-02 00:00:00", ["b  É"]), ("2026-01-02 09:00:00", ["a"]), ("2026-01-04 01:00:00", ["  "])]
    feed, out, checkpoint = (os.path.join(scratch_dir, name) for name in ("feed", "out", "checkpoint"))
    for i, (arrived, lines) in enumerate(files):
        rows = spark.createDataFrame([("f", n, line) for n, line in enumerate(lines)], "file_name string, line_no long, value string")
        rows.withColumn("arrived_at", F.lit(arrived).cast("timestamp")).coalesce(1).write.mode("append").parquet(feed)
        for _ in range(1 + i % 2):
            run_available(streams.start_daily_word_totals(received_lines(spark, feed), out, checkpoint, available_now=True))
    first, second = {"a": 2, "b": 1, "": 1}, {"a": 3, "b": 2, "": 2, "É": 1}
    want = {("2026-01-01", w, n) for w, n in first.items()}
    want |= {(date, w, n) for date in ("2026-01-02", "2026-01-04") for w, n in second.items()}
    assert {tuple(r) for r in streams.read_daily_word_totals(spark, out).collect()} == want


def _split_records(spark, root, folder, parts):
    """Writes the topic table as ``parts`` files, in offset order, for a multi-batch stream."""
    records = read_table(spark, root, "topic_records")
    bucket = F.ntile(parts).over(Window.orderBy("topic", "partition", "offset"))
    tagged = records.withColumn("_part", bucket)
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"in-{i}")
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_restart_after_every_batch_counts_each_record_once(spark, odd, scratch_dir):
    parts = _split_records(spark, odd, scratch_dir, 3)
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "checkpoint")
    for i, part in enumerate(parts):
        # A new file arrives, the stream restarts from its checkpoint, reads it and stops.
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(feed, f"{i}-{name}"))
        run_available(streams.start_running_minute_counts(topic_stream(spark, feed), out, checkpoint, available_now=True))
    result = read_latest_snapshot(spark, out, streams.MINUTE_SCHEMA)
    assert_same_rows(result, odd, streams_sql.STREAM_RUNNING_MINUTE_COUNTS_SQL)


def test_archive_is_exactly_once_across_restarts(spark, odd, scratch_dir):
    parts = _split_records(spark, odd, scratch_dir, 2)
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "checkpoint")
    for i, part in enumerate(parts):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(feed, f"{i}-{name}"))
        for _ in range(2):
            run_available(streams.start_topic_archive(topic_stream(spark, feed), out, checkpoint, available_now=True))
    archived = spark.read.schema(streams.ARCHIVE_SCHEMA).parquet(out)
    assert archived.count() == read_table(spark, odd, "topic_records").count()
    assert archived.select("topic", "partition", "offset").distinct().count() == archived.count()


def test_stream_rows_equal_batch_rows(spark, odd):
    batch = sev.stream_rows(read_table(spark, odd, "topic_records"))
    assert_same_rows(batch, odd, streams_sql.STREAM_ROWS_SQL)


def test_event_metrics_totals_equal_batch_answer(spark, odd):
    # The table arrives in one micro-batch, so de-duplication spans all of it.
    records = read_table(spark, odd, "topic_records")
    want = metrics.minute_counts(sev.stream_rows(records, dedup=True), streams.DEFAULT_FALLBACK_MINUTE)
    assert rows_of_spark(streams.stream_event_metrics(spark, odd)) == rows_of_spark(want)


def test_per_batch_outputs(spark, odd):
    ledger = streams.stream_offset_ledger(spark, odd).collect()
    records = read_table(spark, odd, "topic_records")
    ranges = records.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), (F.max("offset") + 1).alias("hi"))
    want = {(r["topic"], r["partition"]): (r["lo"], r["hi"]) for r in ranges.collect()}
    assert {(r["topic"], r["partition"]): (r["from_offset"], r["until_offset"]) for r in ledger} == want
    per_batch = streams.stream_batch_metrics(spark, odd)
    assert set(r["metric"] for r in per_batch.select("metric").distinct().collect()) == {"minute_counts", "pv_uv"}
    windows = streams.stream_minute_window_watermark(spark, odd)
    assert windows.where(F.col("window_end") <= F.col("window_start")).count() == 0


def test_event_metrics_totals_add_up_over_batches_and_restarts(spark, odd, scratch_dir):
    parts = _split_records(spark, odd, scratch_dir, 3)
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "checkpoint")
    per_batch = None
    for i, part in enumerate(parts):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(feed, f"{i}-{name}"))
        run_available(streams.start_event_metrics(topic_stream(spark, feed), out, checkpoint, available_now=True))
        # Each file is one micro-batch, de-duplicated on its own.
        counts = metrics.minute_counts(
            sev.stream_rows(spark.read.parquet(part), dedup=True), streams.DEFAULT_FALLBACK_MINUTE
        )
        per_batch = counts if per_batch is None else per_batch.unionByName(counts)
    want = per_batch.groupBy("event_id", "minute", "app_version").agg(F.sum("events").cast("bigint").alias("events"))
    assert rows_of_spark(streams.running_totals(spark, out)) == rows_of_spark(want)


def test_one_run_keeps_only_newest_snapshots(spark, odd, scratch_dir):
    parts = _split_records(spark, odd, scratch_dir, 3)
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    for i, part in enumerate(parts):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(feed, f"{i}-{name}"))
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "checkpoint")
    records = topic_stream(spark, feed, max_files_per_trigger=1)
    run_available(streams.start_event_metrics(records, out, checkpoint, available_now=True))
    totals = os.path.join(out, "totals")
    days = [d for d in os.listdir(totals) if d.startswith("day=")]
    assert days
    for d in days:
        # Each day keeps at most its two newest snapshots.
        assert len([b for b in os.listdir(os.path.join(totals, d)) if b.startswith("batch_id=")]) <= 2
    assert len([d for d in os.listdir(os.path.join(out, "minutes")) if d.startswith("batch_id=")]) == 3
    per_batch = None
    for part in parts:
        counts = metrics.minute_counts(
            sev.stream_rows(spark.read.parquet(part), dedup=True), streams.DEFAULT_FALLBACK_MINUTE
        )
        per_batch = counts if per_batch is None else per_batch.unionByName(counts)
    want = per_batch.groupBy("event_id", "minute", "app_version").agg(F.sum("events").cast("bigint").alias("events"))
    assert rows_of_spark(streams.running_totals(spark, out)) == rows_of_spark(want)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_batch_uv_approx_within_five_percent_at_every_scale(spark, request, folder):
    from logweave.plans import events

    root = request.getfixturevalue(folder)
    exact = {r["event_id"]: r["uv"] for r in events.event_pv_uv(spark, root).collect()}
    approx = {r["event_id"]: r["uv_approx"] for r in events.event_uv_approx(spark, root).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_uv_approx_within_five_percent_on_largest_tables(spark):
    from logweave.plans import events

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    exact = {r["event_id"]: r["uv"] for r in events.event_pv_uv(spark, root).collect()}
    approx = {r["event_id"]: r["uv_approx"] for r in events.event_uv_approx(spark, root).collect()}
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    stream_exact = {r["event_id"]: r["uv"] for r in streams.stream_running_pv_uv(spark, root).collect()}
    stream_approx = {r["event_id"]: r["uv_approx"] for r in streams.stream_uv_approx(spark, root).collect()}
    assert all(abs(stream_approx[k] - v) <= 0.05 * v for k, v in stream_exact.items())


def test_pv_uv_over_a_flattened_rows_table(spark, odd, scratch_dir):
    rows_table = os.path.join(scratch_dir, "rows")
    run_available(
        streams.start_event_rows_table(
            topic_stream(spark, odd, file_glob="topic_records.parquet"), rows_table, os.path.join(scratch_dir, "c1"), True
        )
    )
    out = os.path.join(scratch_dir, "pv_uv")
    run_available(
        streams.start_pv_uv_over_rows(
            streams.event_rows_stream(spark, rows_table), out, os.path.join(scratch_dir, "c2"), True
        )
    )
    assert_same_rows(read_latest_snapshot(spark, out, streams.PV_UV_SCHEMA), odd, streams_sql.STREAM_RUNNING_PV_UV_SQL)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_weekly_sketch_rollup_within_five_percent(spark, request, folder):
    from logweave.plans import events

    root = request.getfixturevalue(folder)
    daily = events.event_etl_daily(spark, root).withColumn(
        "week", F.date_format(F.date_trunc("week", F.to_date("dt")), "yyyy-MM-dd")
    )
    exact = {
        (r["week"], r["event_id"]): (r["pv"], r["uv"])
        for r in daily.groupBy("week", "event_id").agg(F.count("*").alias("pv"), F.count_distinct("device_id").alias("uv")).collect()
    }
    got = {(r["week"], r["event_id"]): (r["pv"], r["uv_approx"]) for r in events.event_uv_weekly(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, (pv, uv) in exact.items():
        assert got[k][0] == pv and abs(got[k][1] - uv) <= 0.05 * uv


def test_table_of_part_files_streams_whole(spark, sf001, scratch_dir):
    """A topic table stored as a folder gives the same running counts as one file."""
    for name in ("topic_records", "event_dim"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(4).write.parquet(f"{scratch_dir}/{name}.parquet")
    for query in (streams.stream_running_minute_counts, streams.stream_running_pv_uv, streams.stream_topic_archive):
        one, parts = (sorted(map(str, query(spark, root).collect())) for root in (sf001, scratch_dir))
        assert one == parts and one


def test_minutes_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).selectExpr("'1772936678845' t").select(timefmt.minute_key("t", "none").alias("m"), *timefmt.time_formats("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.m, row.ts_text, row.ts_compact) == ("2026-03-08 02:24", "2026-03-08 02:24:38", "20260308022438")


def test_damaged_ledger_counts_as_missing(spark, scratch_dir):
    path = f"{scratch_dir}/ledger.parquet"
    with open(path, "w") as f:
        f.write("made up for the test, no Parquet file")
    assert topic.read_ledger(spark, path).count() == 0
