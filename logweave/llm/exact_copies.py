"""Exact duplicates of whole texts, found through an extendible-hash index on shared files.

A text belongs to the bucket that the directory names for the leading bits of
its hash key. The directory doubles as long as a bucket would hold too many
keys, and overfull buckets split. Within a bucket, texts of one key form a chain
and are told apart by comparing their bytes; equal ones become one entry: a
digest, the document that stays and the number of copies. Buckets are written in
key order, so a task owns a range of keys and its files, and each document looks
its text up in its bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.text import ascii_lower, constant_array
from logweave.session import work_path

# Keys that a bucket may hold before it splits, and how often the directory may double.
BUCKET_ENTRIES = 100_000
MOST_DOUBLINGS = 18


def directory(entries: dict[int, int], capacity: int = BUCKET_ENTRIES, doublings: int = MOST_DOUBLINGS) -> list[int]:
    """Bucket of every value of the keys' leading bits.

    ``entries`` counts keys per value of the first ``doublings`` bits. A bucket is named by the first value that belongs to it. Starting
    from one bucket, the directory doubles while a bucket is overfull.
    """
    size = 1 << doublings
    buckets = {0: size}  # first value and number of values
    width = size
    while width > 1 and any(n == width and sum(entries.get(v, 0) for v in range(b, b + n)) > capacity for b, n in buckets.items()):
        width //= 2
        for b, n in list(buckets.items()):
            if n == 2 * width and sum(entries.get(v, 0) for v in range(b, b + n)) > capacity:
                buckets[b] = buckets[b + width] = width
    return [b for b, n in sorted(buckets.items()) for _ in range(n)]


def _leading(key: Column, doublings: int) -> Column:
    return F.shiftrightunsigned(key, 64 - doublings).cast("int")


def bucket_of(texts: DataFrame, capacity: int = BUCKET_ENTRIES) -> Column:
    """The bucket of a ``key``, by a directory that fits the keys of ``texts``."""
    keys = texts.select("key").distinct().groupBy(_leading(F.col("key"), MOST_DOUBLINGS).alias("leading")).count().checkpoint()
    # Hashed keys are spread evenly: four values to a full bucket leave room to split the fuller ones.
    total = keys.agg(F.sum("count")).first()[0] or 0
    doublings = min(MOST_DOUBLINGS, max(1, (4 * total // capacity).bit_length()))
    leading = F.shiftright("leading", MOST_DOUBLINGS - doublings)
    counts = dict(keys.groupBy(leading).agg(F.sum("count")).collect())
    return F.get(constant_array(directory(counts, capacity, doublings), "int"), _leading(F.col("key"), doublings))


def build_index(texts: DataFrame, bucket: Column, path: str) -> DataFrame:
    """Write the index of ``texts`` (columns ``id``, ``key`` and ``body``) to ``path`` and return it.

    Entries: ``bucket``, ``key``, ``digest`` (SHA-256 of the text), ``keep_id``
    (the largest id) and ``group_size``. Spark combines copies of a text within
    each task before anything is shuffled, comparing whole texts.
    """
    entries = texts.groupBy(bucket.alias("bucket"), "key", "body").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = entries.select("bucket", "key", F.sha2("body", 256).alias("digest"), "keep_id", "group_size").checkpoint()
    entries.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key").write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def find_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per row of ``docs``: which document of its equals stays.

    Texts are equal if identical once A to Z are lower-cased; NULL counts as
    empty. Columns: ``key``, ``keep_id`` (largest key among the equals),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. Rows
    with a NULL key are compared too and give way to any other. Of repeated
    rows with the same key, all that carry the key that stays are kept. An
    empty table gives an empty one.
    """
    body = ascii_lower(F.coalesce(F.col(text), F.lit("")))
    texts = docs.select(F.col(key).alias("id"), body.alias("body")).withColumn("key", F.xxhash64("body"))
    bucket = bucket_of(texts, capacity)
    index = build_index(texts, bucket, work_path(docs.sparkSession, "copies", unique=True))
    found = texts.select("id", bucket.alias("bucket"), "key", F.sha2("body", 256).alias("digest"))
    return found.join(index, ["bucket", "key", "digest"]).select(
        F.col("id").alias(key),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
