"""Stream sinks that survive restarts and replays.

* Appended rows go to Spark's file sink, which commits each batch in its
  ``_spark_metadata`` log, so a replayed batch is not written twice.
* A result that is whole in every batch (complete mode) is written by
  ``foreachBatch`` to ``<path>/batch_id=<id>``, overwriting only that folder,
  so a replayed batch rewrites the same snapshot; readers take the newest.
  Older snapshots that the same writer made are removed once a newer one is
  written, so the folder does not grow with the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from logweave.functions.timefmt import utc_date_text
from logweave.sinks.tables import overwrite_partitions

BATCH_COL = "batch_id"

# Snapshots a writer keeps: the newest and the one before it, so a reader
# that listed the folder just before a write still finds its snapshot.
KEEP_SNAPSHOTS = 2


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def batch_path(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_COL}={batch_id}"


def snapshot_writer(path: str, keep: int = KEEP_SNAPSHOTS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's whole result to its own folder."""
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(path, batch_id))
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > keep:
            _delete(batch.sparkSession, batch_path(path, written.pop(0)))

    return write


def partition_writer(path: str, transform: Callable[[DataFrame, int], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``transform(batch, id)`` to the batch's folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch, batch_id).write.mode("overwrite").parquet(batch_path(path, batch_id))

    return write


def dated_writer(path: str, date: str, seen: str, key: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps a running result as of each date.

    The batch is the whole result (complete mode), with the time that each row was
    last ``seen``. It is written to the partition of the newest UTC date, in place
    of what earlier batches of that date, or a batch that is replayed, left there.
    Rows with a NULL ``key`` tell the date only.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            newest = batch.agg(utc_date_text(F.max(seen)).alias("newest")).first()["newest"]
            if newest is not None:
                rows = batch.where(F.col(key).isNotNull()).drop(seen).withColumn(date, F.lit(newest))
                overwrite_partitions(rows, path, [date], cluster=False)
        finally:
            batch.unpersist()

    return write


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All batch folders under ``path`` with the ``batch_id`` column."""
    full = StructType([*schema.fields, StructField(BATCH_COL, LongType())])
    return spark.read.schema(full).parquet(path)


def newest_batch(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> int | None:
    """The greatest batch id under ``path`` (below ``before`` when given), or None.

    Reads only the partition column, so Spark answers from folder names.
    """
    try:
        batches = read_batches(spark, path, schema).select(BATCH_COL)
    except AnalysisException:
        return None  # nothing written yet
    if before is not None:
        batches = batches.where(F.col(BATCH_COL) < F.lit(before))
    return batches.agg(F.max(BATCH_COL)).first()[0]


def read_snapshot(spark: SparkSession, path: str, schema: StructType, batch_id: int) -> DataFrame:
    return read_batches(spark, path, schema).where(F.col(BATCH_COL) == F.lit(batch_id)).select(*schema.names)


def read_latest_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest batch's snapshot under ``path``, without the ``batch_id`` column."""
    newest = newest_batch(spark, path, schema)
    if newest is None:
        return spark.createDataFrame([], schema)
    return read_snapshot(spark, path, schema, newest)


def add_to_totals(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: list[str],
    counts: list[str],
    delta: DataFrame,
    batch_id: int,
    keep: int = KEEP_SNAPSHOTS,
    written: list[int] | None = None,
) -> None:
    """Write snapshot ``batch_id`` of running totals: the newest earlier snapshot plus ``delta``.

    The earlier snapshot is immutable and a replayed batch has the same
    delta, so a replay writes the same totals again.
    """
    previous = newest_batch(spark, path, schema, before=batch_id)
    merged = delta.select(*keys, *counts)
    if previous is not None:
        merged = read_snapshot(spark, path, schema, previous).unionByName(merged)
    totals = merged.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])
    totals.write.mode("overwrite").parquet(batch_path(path, batch_id))
    if written is not None:
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > keep:
            _delete(spark, batch_path(path, written.pop(0)))


def start_console_preview(
    df: DataFrame, num_rows: int = 20, output_mode: str = "append", interval: str | None = None
) -> StreamingQuery:
    """Print the first ``num_rows`` rows of every micro-batch to the console (for operators)."""
    writer = df.writeStream.format("console").outputMode(output_mode).option("numRows", str(num_rows))
    writer = writer.option("truncate", "false")
    if interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def add_to_day_totals(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: list[str],
    counts: list[str],
    delta: DataFrame,
    batch_id: int,
    day: str,
    keep: int = KEEP_SNAPSHOTS,
    written: dict[str, list[int]] | None = None,
) -> None:
    """Running totals kept per day: rewrite only the days ``delta`` touches, all in one write.

    ``delta`` has a ``day`` column (text). Each touched day's snapshot
    ``<path>/<day>=<d>/batch_id=<id>`` is its newest earlier snapshot plus the
    batch's rows of that day, so a batch costs the size of the days it
    touches (today and a few late days), not of all history. The list of
    touched days is small and comes to the driver, where it picks the folders
    to read.
    """
    days = sorted(r[0] for r in delta.select(day).distinct().collect())
    if not days:
        return
    merged = delta.select(day, *keys, *counts)
    before = _day_snapshots(spark, path, schema, day)
    if before is not None:
        before = before.where(F.col(day).isin(days) & (F.col(BATCH_COL) < F.lit(batch_id)))
        merged = merged.unionByName(_newest_of_day(before, day).select(day, *keys, *counts))
    totals = merged.groupBy(day, *keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])
    overwrite_partitions(totals.withColumn(BATCH_COL, F.lit(batch_id)), path, [day, BATCH_COL])
    for d in days if written is not None else []:
        snapshots = written.setdefault(d, [])
        if batch_id not in snapshots:
            snapshots.append(batch_id)
        while len(snapshots) > keep:
            _delete(spark, batch_path(f"{path}/{day}={d}", snapshots.pop(0)))


def _day_snapshots(spark: SparkSession, path: str, schema: StructType, day: str) -> DataFrame | None:
    full = StructType([*schema.fields, StructField(day, StringType()), StructField(BATCH_COL, LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return None  # nothing written yet


def _newest_of_day(snapshots: DataFrame, day: str) -> DataFrame:
    """The rows of each day's newest snapshot; the newest ones are told by folder names."""
    return snapshots.join(snapshots.groupBy(day).agg(F.max(BATCH_COL).alias(BATCH_COL)), [day, BATCH_COL])


def read_day_totals(spark: SparkSession, path: str, schema: StructType, day: str) -> DataFrame:
    """The newest snapshot of every day written by ``add_to_day_totals``."""
    snapshots = _day_snapshots(spark, path, schema, day)
    if snapshots is None:
        return spark.createDataFrame([], schema)
    return _newest_of_day(snapshots, day).select(*schema.names)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and raise its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")
