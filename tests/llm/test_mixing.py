"""The schedule's deviation from its weights, and mixes that keep every row."""

from __future__ import annotations

import random
from collections import Counter

from logweave.llm.mixing import exact_shares, mix_sources, schedule
from tests.llm.helpers import documents


def test_schedule_stays_within_a_block():
    rng = random.Random(11)
    for _ in range(60):
        shares = {f"s{i}": rng.choice([1, 1, 2, 7, rng.randint(1, 90)]) for i in range(rng.randint(1, 25))}
        order, slots, had = schedule(shares), sum(shares.values()), Counter()
        for now, name in enumerate(order, 1):
            had[name] += 1
            assert all(abs(had[s] * slots - share * now) < slots for s, share in shares.items())
        assert had == Counter(shares)


def test_small_weights_are_exact():
    weights = {"rare": 0.0005, "b": 0.3, "a": 0.6995}
    shares = exact_shares(weights)
    assert shares == {"rare": 1, "b": 600, "a": 1399}
    order, had = schedule(shares), Counter()
    for now in range(1, 50_001):
        had[order[(now - 1) % len(order)]] += 1
        assert all(abs(had[s] - w * now) < 1 + 1e-6 for s, w in weights.items())


def test_weights_that_need_long_cycles():
    weights = {"a": 0.123456789, "b": 0.876543211, "c": 1e-12}
    shares = exact_shares(weights, 1000)
    assert shares == {"a": 123, "b": 877, "c": 1}


def test_mix_follows_weights_and_keeps_rows(spark):
    rng = random.Random(1)
    sources = [rng.choice(["a", "a", "a", "a", "b", "b", None]) for _ in range(3000)]
    texts = [rng.choice([None, "", "x" * rng.randint(1, 300)]) for _ in sources]
    texts[5] = "y" * 20_000
    docs = documents(spark, texts, sources).withColumnRenamed("lang", "slot").withColumnRenamed("n_chars", "share")
    rows = mix_sources(docs, {"a": 2, "b": 1, "": 1}, block_chars=1000, slots=40).orderBy("slot", "place").collect()
    assert sorted(r.doc_id for r in rows) == list(range(1, 3001))
    sizes = Counter()
    for s, t in zip(sources, texts, strict=True):
        sizes[s] += len(t or "")
    had = Counter()
    for r in rows:
        if min(sizes[s] - had[s] for s in sizes) <= 1000:
            break  # from here on a source is used up
        had[r.source] += len(r.text or "")
        whole = sum(had.values())
        # One block, and the end of the longest text, which may reach beyond it.
        assert all(abs(had[s] - w * whole) < 1000 + 20_300 for s, w in (("a", 0.5), ("b", 0.25), (None, 0.25)))
    assert sum(had.values()) > 50_000


def test_odd_tables(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    twice = documents(spark, ["a", "b"]).union(documents(spark, ["a", None]))
    assert mix_sources(twice).count() == 4


def test_documents_move_once_into_order(spark):
    rng = random.Random(3)
    texts = ["x" * rng.randint(0, 3000) for _ in range(2000)]
    docs = documents(spark, texts, [rng.choice("aaab") for _ in texts]).repartition(5).localCheckpoint()
    mixed = mix_sources(docs, block_chars=5000)
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and plan.count("Exchange hashpartitioning") == 0
    for some, number in ((mixed, 2000), (mix_sources(docs.union(docs), block_chars=5000), 4000)):  # keys repeat in the second
        rows = some.collect()
        assert [(r.slot, r.place) for r in rows] == sorted((r.slot, r.place) for r in rows)
        room = Counter()
        for r in rows:  # each source's documents follow one another without gaps
            assert r.place == room[r.source]
            room[r.source] += len(r.text)
        assert len(rows) == number
