"""Streaming jobs over the event topic and the feed folder.

``start_*`` functions start a continuous query on any stream of records
(Kafka or files) and return the ``StreamingQuery``. The ``(spark, root)``
functions run the same plans over the tables in ``root`` with an
``availableNow`` trigger, stop, restart from the checkpoint where the job
promises restarts, and return the sink's contents.

Checkpoints and sink tables live under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logweave.functions.text import space_tokens
from logweave.operators import metrics, offsets, words
from logweave.operators.flatten import STREAM_SPEC, FieldSpec
from logweave.session import work_path
from logweave.sources.tables import read_table
from logweave.streaming import events as sev
from logweave.streaming.sinks import (
    add_to_day_totals,
    dated_writer,
    read_day_totals,
    partition_writer,
    read_batches,
    read_latest_snapshot,
    run_available,
    snapshot_writer,
)
from logweave.streaming.sources import feed_stream, table_source, topic_stream

DEFAULT_FALLBACK_MINUTE = "1970-01-01 00:00"
# Trigger of the continuous event jobs; state checkpoints follow each batch,
# so they are written at most every 10 seconds with this interval.
EVENT_TRIGGER = "5 seconds"
WORD_TRIGGER = "4 seconds"

MINUTE_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("event_id", "minute", "app_version")]
    + [T.StructField("events", T.LongType())]
)
PV_UV_SCHEMA = T.StructType(
    [T.StructField("event_id", T.StringType()), T.StructField("pv", T.LongType()), T.StructField("uv", T.LongType())]
)
UV_APPROX_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("pv", T.LongType()),
        T.StructField("uv_approx", T.LongType()),
    ]
)
WORD_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField(n, T.StringType())
        for n in ("event_id", "device_id", "app_version", "event_time", "dim_page", "element", "action")
    ]
)
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("dt", T.StringType()),
    ]
)
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("from_offset", T.LongType()),
        T.StructField("until_offset", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)
WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("clock_wrong", T.BooleanType()),
        T.StructField("events", T.LongType()),
    ]
)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _records(spark: SparkSession, root: str) -> DataFrame:
    """The topic table of ``root`` as a stream of records."""
    folder, names = table_source(spark, root, "topic_records")
    return topic_stream(spark, folder, file_glob=names)


def _run_folder(spark: SparkSession, name: str) -> str:
    return work_path(spark, "streams", name, unique=True)


# Complete-mode running results ---------------------------------------------------


def start_complete(
    result: DataFrame, out: str, checkpoint: str, available_now: bool = False, interval: str = EVENT_TRIGGER
) -> StreamingQuery:
    """Run a running aggregate in complete mode, snapshotting every batch to ``out``.

    Every batch writes all keys seen so far; none expires.
    """
    writer = result.writeStream.outputMode("complete").foreachBatch(snapshot_writer(out))
    writer = writer.option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_running_minute_counts(
    records: DataFrame,
    out: str,
    checkpoint: str,
    fallback_minute: str = DEFAULT_FALLBACK_MINUTE,
    available_now: bool = False,
) -> StreamingQuery:
    """Running events per (event_id, minute, app_version) over the topic, never expiring."""
    result = sev.running_minute_counts(sev.stream_rows(records), fallback_minute)
    return start_complete(result, out, checkpoint, available_now)


def _run_complete_twice(spark, name, build, schema) -> DataFrame:
    folder = _run_folder(spark, name)
    out, checkpoint = f"{folder}/out", f"{folder}/checkpoint"
    # The second start resumes from the checkpoint and finds nothing new, so
    # the result also shows that a restart does not count records again.
    for _ in range(2):
        run_available(build(out, checkpoint))
    return read_latest_snapshot(spark, out, schema)


def stream_running_minute_counts(
    spark: SparkSession, root: str, fallback_minute: str = DEFAULT_FALLBACK_MINUTE
) -> DataFrame:
    """Running per-minute event counts over the topic table streamed to the end."""
    return _run_complete_twice(
        spark,
        "running_minute_counts",
        lambda out, ck: start_running_minute_counts(_records(spark, root), out, ck, fallback_minute, True),
        MINUTE_SCHEMA,
    )


def stream_restart_minute_counts(
    spark: SparkSession, root: str, fallback_minute: str = DEFAULT_FALLBACK_MINUTE
) -> DataFrame:
    """Running per-minute counts that survive stops and restarts from the checkpoint."""
    return _run_complete_twice(
        spark,
        "restart_minute_counts",
        lambda out, ck: start_running_minute_counts(_records(spark, root), out, ck, fallback_minute, True),
        MINUTE_SCHEMA,
    )


def start_running_pv_uv(records: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Running page views and exact unique devices per event id.

    The plan reads the records in two branches (all rows, first row per
    event and device), so each record is decoded twice. For large topics,
    flatten once with ``start_event_rows_table`` and run
    ``start_pv_uv_over_rows`` on that table's stream instead.
    """
    return start_pv_uv_over_rows(sev.stream_rows(records), out, checkpoint, available_now)


def start_pv_uv_over_rows(rows: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Running page views and exact unique devices per event id over a stream of flattened rows."""
    return start_complete(sev.running_pv_uv(rows), out, checkpoint, available_now)


ROWS_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in STREAM_SPEC.names])


def start_event_rows_table(records: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Flatten the topic once and append its checked rows to a Parquet table (exactly once).

    Downstream streams read the table with ``event_rows_stream`` and skip
    JSON parsing.
    """
    return start_append(sev.stream_rows(records), out, checkpoint, available_now=available_now)


def event_rows_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table written by ``start_event_rows_table`` as a stream."""
    reader = spark.readStream.schema(ROWS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_running_pv_uv(spark: SparkSession, root: str) -> DataFrame:
    """Running page views and exact unique devices per event id over the topic table."""
    return _run_complete_twice(
        spark,
        "running_pv_uv",
        lambda out, ck: start_running_pv_uv(_records(spark, root), out, ck, True),
        PV_UV_SCHEMA,
    )


def start_uv_approx(records: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Running page views and HyperLogLog++ unique devices per event id (bounded state)."""
    return start_complete(sev.running_uv_approx(sev.stream_rows(records)), out, checkpoint, available_now)


def stream_uv_approx(spark: SparkSession, root: str) -> DataFrame:
    """Running page views and approximate unique devices per event id over the topic table."""
    return _run_complete_twice(
        spark,
        "uv_approx",
        lambda out, ck: start_uv_approx(_records(spark, root), out, ck, True),
        UV_APPROX_SCHEMA,
    )


def start_running_word_counts(lines: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Running count per word over a stream of text lines (column ``value``)."""
    return start_complete(words.word_counts(lines), out, checkpoint, available_now, WORD_TRIGGER)


def stream_running_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running word counts over the feed lines streamed file by file."""
    folder, names = table_source(spark, root, "feed_lines")
    return _run_complete_twice(
        spark,
        "running_word_counts",
        lambda out, ck: start_running_word_counts(
            feed_stream(spark, folder, file_glob=names).select("value"), out, ck, True
        ),
        WORD_SCHEMA,
    )


def start_daily_word_totals(lines: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Totals of all words so far, as of each UTC date on which lines were received.

    ``lines`` are those of ``received_lines``. After every batch the totals are
    written to ``out`` under the date of its newest line, also for words that the
    batch lacks, so a word's total never falls from one date to the next. They
    are kept in the checkpoint, from which a restart goes on.
    """
    # A line without words still makes a batch: its date comes with the word NULL.
    received = lines.select("arrived_at", F.explode_outer(space_tokens("value")).alias("word"))
    totals = received.groupBy("word").agg(F.count(F.lit(1)).alias("count"), F.max("arrived_at").alias("seen"))
    writer = totals.writeStream.outputMode("complete").foreachBatch(dated_writer(out, "batch_date", "seen", "word"))
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now, WORD_TRIGGER).start()


def read_daily_word_totals(spark: SparkSession, out: str) -> DataFrame:
    """What ``start_daily_word_totals`` wrote: ``batch_date``, ``word`` and ``count``."""
    schema = T.StructType([*WORD_SCHEMA, T.StructField("batch_date", T.StringType())])
    return spark.read.schema(schema).parquet(out).select("batch_date", "word", "count")


# Appended rows ----------------------------------------------------------------------


def start_append(
    rows: DataFrame,
    out: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    available_now: bool = False,
    interval: str = EVENT_TRIGGER,
) -> StreamingQuery:
    """Append rows to a Parquet table; the file sink's log makes each batch land once."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, available_now, interval).option("path", out).start()


def start_event_dim_enriched(
    records: DataFrame, dim: DataFrame, out: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Append each flattened topic event with its dictionary page, element and action."""
    rows = sev.enriched_rows(sev.stream_rows(records), dim)
    return start_append(rows, out, checkpoint, available_now=available_now)


def stream_event_dim_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Topic events labelled from the event dictionary, appended over the whole stream."""
    folder = _run_folder(spark, "event_dim_enriched")
    dim = read_table(spark, root, "event_dim")
    for _ in range(2):
        run_available(
            start_event_dim_enriched(_records(spark, root), dim, f"{folder}/out", f"{folder}/checkpoint", True)
        )
    return spark.read.schema(ENRICHED_SCHEMA).parquet(f"{folder}/out")


def start_topic_archive(records: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Archive every record as text into a table partitioned by UTC date, exactly once."""
    return start_append(sev.archive_rows(records), out, checkpoint, ["dt"], available_now)


def stream_topic_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record archived as text by date, across a stop and restart."""
    folder = _run_folder(spark, "topic_archive")
    for _ in range(2):
        run_available(start_topic_archive(_records(spark, root), f"{folder}/out", f"{folder}/checkpoint", True))
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{folder}/out")


def start_minute_window_watermark(
    records: DataFrame, out: str, checkpoint: str, delay: str = "10 minutes", available_now: bool = False
) -> StreamingQuery:
    """Append closed one-minute windows of event counts; the watermark bounds state."""
    rows = sev.stream_rows(records, keep=["timestamp"])
    return start_append(sev.windowed_counts(rows, delay), out, checkpoint, None, available_now)


def stream_minute_window_watermark(spark: SparkSession, root: str, delay: str = "10 minutes") -> DataFrame:
    """Closed one-minute event-time windows of event counts over the topic table."""
    folder = _run_folder(spark, "minute_window_watermark")
    run_available(
        start_minute_window_watermark(_records(spark, root), f"{folder}/out", f"{folder}/checkpoint", delay, True)
    )
    return spark.read.schema(WINDOW_SCHEMA).parquet(f"{folder}/out")


# Per-batch outputs (foreachBatch) ---------------------------------------------------


def start_flatten_events(
    records: DataFrame,
    out: str,
    checkpoint: str,
    profile: str = "manual",
    spec: FieldSpec = STREAM_SPEC,
    available_now: bool = False,
) -> StreamingQuery:
    """Flatten each micro-batch with a profile, de-duplicating within the batch only,
    and keep rows that pass the row-shape check; each batch overwrites its folder."""

    def transform(batch: DataFrame, _batch_id: int) -> DataFrame:
        return sev.stream_rows(batch, spec, profile, dedup=True)

    writer = records.writeStream.foreachBatch(partition_writer(out, transform))
    writer = writer.option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, EVENT_TRIGGER).start()


def stream_flatten_events(spark: SparkSession, root: str, profile: str = "manual") -> DataFrame:
    """Per-batch flattened topic events with their batch id."""
    folder = _run_folder(spark, "flatten_events")
    run_available(start_flatten_events(_records(spark, root), f"{folder}/out", f"{folder}/checkpoint", profile, available_now=True))
    return read_batches(spark, f"{folder}/out", ROWS_SCHEMA)


def start_batch_metrics(
    records: DataFrame,
    out: str,
    checkpoint: str,
    fallback_minute: str = DEFAULT_FALLBACK_MINUTE,
    available_now: bool = False,
) -> StreamingQuery:
    """Per micro-batch, write minute counts to ``out/minutes`` and PV/UV to ``out/pv_uv``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = sev.stream_rows(batch, dedup=True).persist()
        try:
            metrics.minute_counts(rows, fallback_minute).write.mode("overwrite").parquet(
                f"{out}/minutes/batch_id={batch_id}"
            )
            metrics.pv_uv(rows, ["event_id"]).write.mode("overwrite").parquet(f"{out}/pv_uv/batch_id={batch_id}")
        finally:
            rows.unpersist()

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, EVENT_TRIGGER).start()


def stream_batch_metrics(spark: SparkSession, root: str, fallback_minute: str = DEFAULT_FALLBACK_MINUTE) -> DataFrame:
    """Per-batch minute counts and PV/UV, in one table with a ``metric`` column."""
    folder = _run_folder(spark, "batch_metrics")
    run_available(start_batch_metrics(_records(spark, root), f"{folder}/out", f"{folder}/checkpoint", fallback_minute, True))
    minutes = read_batches(spark, f"{folder}/out/minutes", MINUTE_SCHEMA).withColumn("metric", F.lit("minute_counts"))
    pv_uv = read_batches(spark, f"{folder}/out/pv_uv", PV_UV_SCHEMA).withColumn("metric", F.lit("pv_uv"))
    both = minutes.unionByName(pv_uv, allowMissingColumns=True)
    return both.select("batch_id", "metric", "event_id", "minute", "app_version", "events", "pv", "uv")


def start_offset_ledger(records: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Per micro-batch, append the offset range read per topic partition to the ledger."""

    def transform(batch: DataFrame, batch_id: int) -> DataFrame:
        return offsets.offset_ranges(batch, batch_id).drop("batch_id")

    writer = records.writeStream.foreachBatch(partition_writer(out, transform))
    writer = writer.option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, EVENT_TRIGGER).start()


def stream_offset_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The offset ledger the stream writes: one row per batch, topic and partition."""
    folder = _run_folder(spark, "offset_ledger")
    run_available(start_offset_ledger(_records(spark, root), f"{folder}/out", f"{folder}/checkpoint", True))
    return read_batches(spark, f"{folder}/out", LEDGER_SCHEMA).select(
        "batch_id", "topic", "partition", "from_offset", "until_offset", "recorded_at"
    )


def start_event_metrics(
    records: DataFrame,
    out: str,
    checkpoint: str,
    fallback_minute: str = DEFAULT_FALLBACK_MINUTE,
    profile: str = "manual",
    available_now: bool = False,
    spec: FieldSpec = STREAM_SPEC,
) -> StreamingQuery:
    """The continuous event-metrics job, one ``foreachBatch`` per micro-batch:

    * flatten the batch with ``profile`` and the field list ``spec``, which must
      give the columns of ``STREAM_SPEC``, de-duplicating within the batch; a row
      needs a visible character in the first and last column of the list;
    * write its minute counts and PV/UV under ``out/minutes`` and ``out/pv_uv``;
    * add its minute counts to the running totals under ``out/totals``, kept
      per day of the minute;
    * write the offset ranges it read under ``out/ledger``.

    Every output is keyed by batch id and overwritten on replay. A day's
    totals snapshot is its previous snapshot plus the batch's counts for that
    day, so a replay writes the same totals and nothing is counted twice, and
    a batch rewrites only the days it touches.
    """
    lacking = [name for name in STREAM_SPEC.names if name not in spec.names]
    if lacking:
        raise ValueError(f"the field list {spec} lacks {lacking}")
    totals_written: dict[str, list[int]] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            rows = sev.stream_rows(batch, spec, profile, dedup=True).persist()
            minutes = metrics.minute_counts(rows, fallback_minute).persist()
            minutes.write.mode("overwrite").parquet(f"{out}/minutes/batch_id={batch_id}")
            metrics.pv_uv(rows, ["event_id"]).write.mode("overwrite").parquet(f"{out}/pv_uv/batch_id={batch_id}")
            add_to_day_totals(
                spark, f"{out}/totals", MINUTE_SCHEMA, ["event_id", "minute", "app_version"], ["events"],
                minutes.withColumn("day", F.substring("minute", 1, 10)), batch_id, "day", written=totals_written,
            )
            offsets.offset_ranges(batch, batch_id).drop("batch_id").write.mode("overwrite").parquet(
                f"{out}/ledger/batch_id={batch_id}"
            )
            minutes.unpersist()
            rows.unpersist()
        finally:
            batch.unpersist()

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, EVENT_TRIGGER).start()


def running_totals(spark: SparkSession, out: str) -> DataFrame:
    """Running minute counts of the event-metrics job, as of its newest batch."""
    return read_day_totals(spark, f"{out}/totals", MINUTE_SCHEMA, "day")


def stream_event_metrics(spark: SparkSession, root: str, fallback_minute: str = DEFAULT_FALLBACK_MINUTE) -> DataFrame:
    """Running minute totals of the continuous event-metrics job over the topic table."""
    folder = _run_folder(spark, "event_metrics")
    for _ in range(2):
        run_available(start_event_metrics(_records(spark, root), f"{folder}/out", f"{folder}/checkpoint", fallback_minute, available_now=True))
    return running_totals(spark, f"{folder}/out")
