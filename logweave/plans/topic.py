"""Batch queries over the event topic's records, its offset ledger and feed lines."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.operators import offsets, words
from logweave.sources.tables import read_table

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("from_offset", T.LongType()),
        T.StructField("until_offset", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The saved offset ledger at ``path``; an empty ledger when missing or unreadable."""
    try:
        df = spark.read.parquet(path)
        df.schema  # resolves the files now, so a missing path is caught here
        return df.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])
    except (PySparkException, Py4JJavaError) as problem:  # a damaged file fails in Java
        logging.getLogger(__name__).warning("no offsets read from %s: %s", path, str(problem)[:200])
        return spark.createDataFrame([], LEDGER_SCHEMA)


def topic_list(topics: str | None) -> list[str] | None:
    if topics is None:
        return None
    return [t.strip() for t in topics.split(",") if t.strip()]


def records_of(spark: SparkSession, root: str, topics: str | None = None) -> DataFrame:
    records = read_table(spark, root, "topic_records")
    wanted = topic_list(topics)
    return records.where(F.col("topic").isin(*wanted)) if wanted else records


def resume_start_offsets(spark: SparkSession, root: str, topics: str | None = None) -> DataFrame:
    """Per topic partition with records: earliest, latest and the offset to resume at."""
    ledger = read_ledger(spark, f"{root.rstrip('/')}/offset_ledger.parquet")
    return offsets.start_offsets(records_of(spark, root, topics), ledger)


def replay_from_ledger(
    spark: SparkSession, root: str, topics: str | None = None, ledger_path: str | None = None
) -> DataFrame:
    """Backfill: every record at or after the ledger's resume offset of its partition.

    ``topics`` is a comma-separated topic list (all topics when None);
    ``ledger_path`` defaults to the folder's ledger table.
    """
    records = records_of(spark, root, topics)
    ledger = read_ledger(spark, ledger_path or f"{root.rstrip('/')}/offset_ledger.parquet")
    starts = offsets.start_offsets(records, ledger)
    return offsets.replay(records, starts).select("topic", "partition", "offset", "timestamp", "value")


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: newest retained offset, last committed offset and the lag."""
    ledger = read_ledger(spark, f"{root.rstrip('/')}/offset_ledger.parquet")
    return offsets.lag(read_table(spark, root, "topic_records"), ledger)


def word_counts_batch(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every word over all feed lines in one batch run."""
    return words.word_counts(read_table(spark, root, "feed_lines").select("value"))
