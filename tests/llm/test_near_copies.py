"""Groups of near copies against brute force over all pairs."""

from __future__ import annotations

import random

import pytest

from logweave.llm.near_copies import group_near_copies
from tests.llm.helpers import documents


def shingles(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(texts, n, similar):
    sets = [shingles(t, n) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= similar * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g + 1) for s, g in zip(sets, group, strict=True)]


@pytest.mark.parametrize(("n", "similar"), [(3, 90), (5, 80)])
def test_matches_brute_force(spark, n, similar):
    rng = random.Random(21)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    passage = [word() for _ in range(40)]  # many unrelated texts share it
    texts = [" ".join(passage + [word() for _ in range(rng.randint(5, 120))]) for _ in range(80)]
    base = [word() for _ in range(150)]
    for _ in range(120):  # one large group of copies of copies
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
        if rng.random() < 0.1:
            base = copy
    texts += ["one two", "One  TWO", "one", "", None, " \n", "É b c", "é b c", "a b c", "a b c"]
    rng.shuffle(texts)
    docs = documents(spark, texts).withColumnRenamed("lang", "n")
    got = [(r.n_shingles, r.component_id) for r in group_near_copies(docs, n, similar).orderBy("doc_id").collect()]
    assert got == brute_force(texts, n, similar)


def test_odd_tables(spark):
    assert group_near_copies(documents(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (9, "a b c"), (10, "x " * 90_000)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in group_near_copies(rows).collect())
    assert got == [(0, 0), (4, 4), (4, 4), (9, 4), (10, 10)]


def test_links_between_very_long_texts(spark):
    """Three made-up texts of 190,000 words; the second has exactly 90 % in common with the first, the third one word less."""
    shared, own = 180_000, 10_000
    words = [f"w{i}" for i in range(shared)]
    texts = [" ".join(words + [f"{name}{i}" for i in range(own)]) for name in "ab"] + [" ".join(words[:-1] + [f"c{i}" for i in range(own + 1)])]
    rows = group_near_copies(documents(spark, texts), ngram=1, similar=90, of=100).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == [(190_000, 1), (190_000, 1), (190_000, 3)]
