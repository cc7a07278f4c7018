"""Batch sources: log lines as text, named Parquet tables and the event dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the event dictionary file (headerless, tab-separated, UTF-8).
EVENT_DIM_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType(), True)
        for name in ("event_id", "platform", "client", "product", "page", "element", "action")
    ]
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``<root>/<name>.parquet``.

    Parquet scans push filters and prune columns, so callers select only
    what they use and Spark reads only those columns.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_log_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Log files as one row per line: ``file_name`` and ``line``.

    Text files are split at ``spark.sql.files.maxPartitionBytes`` boundaries,
    so a large daily folder spreads over many tasks.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def read_event_dim(spark: SparkSession, path: str) -> DataFrame:
    """The event dictionary file: seven strings per row, tab-separated, no header.

    Read as text lines split on tabs, so values stay exactly as written:
    empty labels stay '' and trailing spaces stay. Blank lines are skipped;
    missing trailing fields of a short line are NULL.
    """
    fields = F.split(F.col("value"), "\t", -1)
    lines = spark.read.option("encoding", "UTF-8").text(path).where(F.col("value") != "")
    return lines.select(
        *[F.try_element_at(fields, F.lit(i + 1)).alias(f.name) for i, f in enumerate(EVENT_DIM_SCHEMA.fields)]
    )
