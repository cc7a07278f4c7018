"""Exact copies against a plain dictionary, and the index directory's splits."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from logweave.llm.exact_copies import bucket_of, build_index, directory, find_copies
from tests.llm.helpers import documents


def test_matches_dictionary(spark):
    rng = random.Random(8)
    texts = [rng.choice(["Été", "été", "ABC", "abc", "", None, "K", "K", "x" * 90_000, " "]) for _ in range(300)]
    texts += [f"Only one {i}" for i in range(300)]
    docs = documents(spark, texts).withColumn("digest", F.lit(1)).withColumn("body", F.lit(1))
    norm = [("".join(c.lower() if c.isascii() else c for c in t or "")) for t in texts]
    groups = defaultdict(list)
    for i, t in enumerate(norm, 1):
        groups[t].append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in find_copies(docs, capacity=20).collect()} == want


def test_null_and_repeated_keys(spark):
    rows = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b")], "doc_id long, text string")
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in find_copies(rows).collect())
    assert got == {(None, None, 1, True): 1, (None, 3, 3, False): 1, (3, 3, 3, True): 2}
    assert find_copies(rows.limit(0)).count() == 0


def test_equal_texts_meet_in_their_bucket_only(spark, tmp_path):
    """Copies are found through the directory: where it names other buckets for equal keys, they stay apart."""
    rows = [(i, f"text {i % 100}") for i in range(400)]
    texts = spark.createDataFrame(rows, "id long, body string").withColumn("key", F.xxhash64("body"))
    index = build_index(texts, bucket_of(texts, 10), str(tmp_path / "right"))
    assert index.count() == 100 and index.select("bucket").distinct().count() > 5
    assert index.groupBy("bucket").count().where("count > 10").count() == 0
    wrong = F.when(F.col("id") < 200, 0).otherwise(1)
    assert build_index(texts, wrong, str(tmp_path / "wrong")).count() == 200


def test_directory_splits_overfull_buckets_only():
    assert set(directory({5: 10}, 10)) == {0}
    size = 1 << 12
    rng = random.Random(1)
    counts = {v: rng.randint(0, 9) for v in range(size)} | {7: 500}
    buckets = directory(counts, 100, 12)
    held = defaultdict(int)
    for v, b in enumerate(buckets):
        held[b] += counts[v]
    assert len(buckets) == size and buckets == sorted(buckets)
    assert all(n <= 100 or b == 7 for b, n in held.items())
    assert len(held) < size / 8
