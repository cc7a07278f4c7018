"""Stream sources: the event topic, watched folders of text and sockets.

The topic is read with Spark's Kafka source when brokers are given. Without
brokers (offline backfills, tests) the same columns stream from Parquet files
in a folder, one or more files per micro-batch.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.operators.offsets import newest_saved

# Columns of a topic record, as the Kafka source gives them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# How long a watched folder remembers files it has seen.
MAX_FILE_AGE = "300d"


def topics_of(topics: str | list[str] | None) -> list[str]:
    if topics is None:
        return []
    if isinstance(topics, str):
        return [t.strip() for t in topics.split(",") if t.strip()]
    return list(topics)


def topic_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    bootstrap_servers: str | None = None,
    topics: str | list[str] | None = None,
    starting_offsets: str | None = None,
    max_offsets_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """Records of the subscribed topics: topic, partition, offset, timestamp, value.

    With ``bootstrap_servers`` this is the Kafka source subscribed to the
    comma-separated ``topics``, starting at ``starting_offsets`` (Kafka's JSON
    form, see ``starting_offsets_json``) on a first run; a restart resumes from
    the checkpoint instead. Otherwise Parquet files under ``path`` with the
    same columns stream in (only file names matching ``file_glob`` when
    given), filtered to ``topics`` when given. Offsets that the brokers no
    longer hold stop the stream unless ``fail_on_data_loss`` is False.
    """
    wanted = topics_of(topics)
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(wanted))
            .option("failOnDataLoss", str(fail_on_data_loss).lower())
        )
        if starting_offsets:
            reader = reader.option("startingOffsets", starting_offsets)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load().select(*[f.name for f in TOPIC_SCHEMA.fields])
    if path is None:
        raise ValueError("give either bootstrap_servers or a path of record files")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    records = reader.parquet(path)
    return records.where(F.col("topic").isin(*wanted)) if wanted else records


def table_source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder to stream a Parquet table from, and the file names to take there.

    A table stored as a folder of part files is streamed whole. The source
    takes folders only, so a table of one file is streamed by name from the
    folder around it.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    single = any(f.endswith(f"/{name}.parquet") for f in spark.read.parquet(path).inputFiles())
    return (root, f"{name}.parquet") if single else (path, None)


def starting_offsets_json(starts: DataFrame) -> str:
    """Kafka ``startingOffsets`` JSON from one row per (topic, partition, start_offset).

    Collects one small row per topic partition, which is what the option takes.
    """
    out: dict[str, dict[str, int]] = {}
    for r in starts.select("topic", "partition", "start_offset").collect():
        out.setdefault(r["topic"], {})[str(r["partition"])] = int(r["start_offset"])
    return json.dumps(out, sort_keys=True)


def saved_offsets_json(ledger: DataFrame, partitions: dict[str, int]) -> str:
    """Kafka ``startingOffsets`` that go on where the newest batch in ``ledger`` began.

    ``partitions`` is the number of partitions of each topic. Those that the ledger
    lacks start at their earliest record; with an empty ledger all start at the end.
    """
    rows = newest_saved(ledger).where(F.col("topic").isin(list(partitions))).collect()
    saved = {(r["topic"], r["partition"]): r["saved_from"] for r in rows}
    if not saved:
        return "latest"
    # -2 is Kafka's word for the earliest offset.
    return json.dumps({topic: {str(p): saved.get((topic, p), -2) for p in range(n)} for topic, n in partitions.items()}, sort_keys=True)


def resumed_topic_stream(spark: SparkSession, bootstrap_servers: str, partitions: dict[str, int], ledger: DataFrame, **options) -> DataFrame:
    """The Kafka topics in ``partitions`` from where the offset ledger says.

    That holds for the first start of a stream. When it starts again, its
    checkpoint is newer than the ledger and Spark goes on from there. ``options``
    are those of ``topic_stream``.
    """
    starts = saved_offsets_json(ledger, partitions)
    return topic_stream(spark, bootstrap_servers=bootstrap_servers, topics=list(partitions), starting_offsets=starts, **options)


def text_folder_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lines of text files arriving in ``folder`` (column ``value``).

    Files are read once each, even if listed again, and files up to 300
    days old count.
    """
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder)


def feed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """Feed lines stored as Parquet files under the folder ``path``, streamed file by
    file (only names matching ``file_glob`` when given)."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines read from a TCP socket (column ``value``); for development only,
    as the socket source cannot replay after a failure."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


def received_lines(spark: SparkSession, source: str | tuple[str, int]) -> DataFrame:
    """Lines (``value``) with the time they were received (``arrived_at``).

    ``source`` is the host and port of a socket, or a folder to which feed files
    (Parquet) are added; these are read one at a time, oldest first.
    """
    if isinstance(source, str):
        return feed_stream(spark, source, max_files_per_trigger=1).select("value", "arrived_at")
    host, port = source
    lines = spark.readStream.format("socket").option("host", host).option("port", str(port))
    return lines.option("includeTimestamp", "true").load().withColumnRenamed("timestamp", "arrived_at")
