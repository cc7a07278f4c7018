"""Intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from logweave.session import work_path


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries built and run in here free the disk that their shuffles take as soon as they end.

    Otherwise it stays taken until the driver happens to collect its garbage.
    For queries that run once: another run would have to shuffle again.
    """
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    It cuts the lineage as a checkpoint does, takes less disk, and its size is
    known when the next join is planned, so Spark can tell small tables.
    """
    path = work_path(df.sparkSession, "stored", unique=True)
    with shuffles_freed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str) -> DataFrame:
    """``df`` stored in buckets of ``key``: joins on it move the other side only.

    It is moved once, when it is written. The table is known to the session's
    catalog under a name of its own.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"logweave_stored_{uuid4().hex}"
    path = work_path(spark, "stored", name)
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("compression", "zstd").option("path", path).saveAsTable(name)
    return spark.table(name)
