"""Joins with frequent keys against plain joins."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from logweave.llm.spread import likely_members, spread_join


def test_spread_join_is_a_join(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 2500).alias("key"))
    counted = rows.groupBy("key").count().where("key % 2 = 0")
    got = Counter(tuple(r) for r in spread_join(rows, counted, "key", "count").select("id", "key", "count").collect())
    assert got == Counter(tuple(r) for r in rows.join(counted, "key").select("id", "key", "count").collect())


def test_members_stay(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("hash"))
    left = {r.id for r in likely_members(rows, rows.where("id % 100 = 0"), "hash").collect()}
    assert left >= set(range(0, 20_000, 100)) and len(left) < 400
    assert likely_members(rows, rows.limit(0), "hash").count() == 0
