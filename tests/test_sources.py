"""Sources and small sinks: the dictionary file, text lines, watched folders, SQL views."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from logweave.operators import metrics
from logweave.plans import events, streams
from logweave.sources.tables import read_event_dim, read_log_lines, read_table
from logweave.streaming.sinks import read_latest_snapshot, run_available
from logweave.streaming.sources import text_folder_stream
from tests.conftest import rows_of_spark


def test_event_dim_tsv_round_trip(spark, sf001, scratch_dir):
    dim = read_table(spark, sf001, "event_dim")
    path = os.path.join(scratch_dir, "dim.txt")
    with open(path, "w", encoding="utf-8") as fh:
        for r in dim.collect():
            fh.write("\t".join(r) + "\n")
    back = read_event_dim(spark, path)
    # Labels keep their Chinese text and trailing spaces.
    assert rows_of_spark(back) == rows_of_spark(dim)


def test_log_lines_keep_blank_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "a.log")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"a":1}\n\n  \n中文\n')
    lines = read_log_lines(spark, path)
    assert [r["line"] for r in lines.collect()] == ['{"a":1}', "", "  ", "中文"]
    assert lines.select("file_name").distinct().count() == 1


def test_watched_folder_word_counts_survive_restart(spark, sf001, scratch_dir):
    feed = read_table(spark, sf001, "feed_lines")
    names = sorted(r[0] for r in feed.select("file_name").distinct().collect())
    folder = os.path.join(scratch_dir, "incoming")
    os.makedirs(folder)
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "checkpoint")
    for i, name in enumerate(names):
        rows = feed.where(F.col("file_name") == name).orderBy("line_no").collect()
        with open(os.path.join(folder, f"{i:04d}.txt"), "w", encoding="utf-8") as fh:
            fh.write("".join(r["value"] + "\n" for r in rows))
        if i % 2 == 1 or i == len(names) - 1:
            lines = text_folder_stream(spark, folder)
            run_available(streams.start_running_word_counts(lines, out, checkpoint, available_now=True))
    # Listing the folder again after a restart reads no file twice.
    run_available(streams.start_running_word_counts(text_folder_stream(spark, folder), out, checkpoint, available_now=True))
    got = read_latest_snapshot(spark, out, streams.WORD_SCHEMA)
    want = streams.words.word_counts(feed.select("value"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_pv_uv_in_sql_equals_dataframe(spark, sf001):
    checked = events.checked_events(spark, sf001)
    assert rows_of_spark(metrics.pv_uv_sql(checked, "checked_events")) == rows_of_spark(
        metrics.pv_uv(checked, ["event_id"])
    )


def test_starting_offsets_json(spark):
    starts = spark.createDataFrame(
        [("b", 1, 7), ("a", 0, 10), ("a", 2, 3)], "topic string, partition int, start_offset bigint"
    )
    from logweave.streaming.sources import starting_offsets_json

    assert starting_offsets_json(starts) == '{"a": {"0": 10, "2": 3}, "b": {"1": 7}}'


def test_console_preview_runs(spark, sf001, capfd):
    from logweave.streaming.sinks import start_console_preview
    from logweave.streaming.sources import topic_stream

    records = topic_stream(spark, sf001, file_glob="topic_records.parquet").select("topic", "partition", "offset")
    query = start_console_preview(records, num_rows=3)
    query.processAllAvailable()
    query.stop()
    assert query.exception() is None


def test_socket_source_is_declared_without_connecting(spark):
    from logweave.streaming.sources import socket_stream

    # Declaring the source opens no connection; only starting a query would.
    lines = socket_stream(spark, "localhost", 9)
    assert lines.isStreaming and lines.columns == ["value"]
