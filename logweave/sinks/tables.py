"""Batch sinks: partition overwrites that spare other dates, and the host report file.

Overwrites are dynamic: only the partitions present in the written rows are
replaced, so loading one date never deletes another, and rerunning a date
gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def cluster_for_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by the partition columns before a partitioned write.

    With adaptive execution on, a rebalance hint clusters each partition
    value into few files, splits a hot value (one busy domain, or the single
    date of a daily run) over several tasks and merges small ones. Without
    it a hash shuffle would send a hot value to one task, so rows are left
    where they are and every task writes its own files.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
        return df.hint("rebalance", *partition_by)
    return df


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], cluster: bool = True) -> None:
    """Write ``df`` as Parquet under ``path``, replacing only the partitions it holds.

    ``cluster=False`` skips the clustering shuffle, for rows that are already
    spread evenly and fall in one or few partitions (a daily run).
    """
    (
        (cluster_for_write(df, partition_by) if cluster else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def insert_partitions(df: DataFrame, table: str) -> None:
    """Insert into an existing partitioned table by position, replacing only the
    partitions present in ``df``.

    The session setting is switched to dynamic around the write, since a
    table insert ignores the writer option; the previous value is restored.
    """
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, before)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def write_single_text_file(lines: DataFrame, path: str) -> None:
    """Write the one string column of ``lines`` as one UTF-8 text file at ``path``.

    For small outputs such as reports (one line per host): the rows are
    gathered into one task, written to a fresh folder beside ``path``, and
    the part file is renamed over ``path``, replacing any earlier file.
    """
    spark = lines.sparkSession
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    lines.coalesce(1).write.mode("overwrite").text(staging)
    fs, target, jvm = _fs(spark, path)
    staged = jvm.org.apache.hadoop.fs.Path(staging)
    parts = [s.getPath() for s in fs.listStatus(staged) if s.getPath().getName().startswith("part-")]
    if fs.exists(target):
        fs.delete(target, False)
    fs.mkdirs(target.getParent())
    if parts:
        fs.rename(parts[0], target)
    else:
        fs.create(target).close()
    fs.delete(staged, True)


def write_one_file_per_key(df: DataFrame, key: str, value: str, target_of, staging_root: str) -> list[str]:
    """Write the ``value`` strings of each ``key`` to one UTF-8 text file at ``target_of(key)``.

    For small per-key outputs (a report per run): rows are gathered by key,
    written once to a fresh staging folder under ``staging_root`` with one
    folder per key, then each part file is renamed onto its target, replacing
    an earlier file. Key values must be plain path text (dates, ids).
    Returns the targets written.
    """
    spark = df.sparkSession
    staging = f"{staging_root.rstrip('/')}/.staging-{uuid.uuid4().hex}"
    df.select(key, value).repartition(key).write.partitionBy(key).text(staging)
    fs, staged, jvm = _fs(spark, staging)
    written = []
    for status in fs.listStatus(staged):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith(f"{key}="):
            continue
        target = jvm.org.apache.hadoop.fs.Path(target_of(name[len(key) + 1 :]))
        parts = [s.getPath() for s in fs.listStatus(status.getPath()) if s.getPath().getName().startswith("part-")]
        if fs.exists(target):
            fs.delete(target, False)
        fs.mkdirs(target.getParent())
        if parts:
            fs.rename(parts[0], target)
        else:
            fs.create(target).close()
        written.append(target.toString())
    fs.delete(staged, True)
    return written
