"""Repeated lines against brute force over all pairs of lines."""

from __future__ import annotations

import random

from logweave.llm.line_copies import remove_repeated_lines, repeated_lines
from tests.llm.helpers import documents


def apart(a, b):
    """One word changed, missing or added."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    if len(a) < len(b):
        a, b = b, a
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_matches_brute_force(spark):
    rng = random.Random(14)
    base = [[rng.choice("abcdefgh") for _ in range(rng.randint(3, 12))] for _ in range(12)]

    def altered():
        line = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            i = rng.randrange(len(line))
            line[i : i + 1] = rng.choice([[], ["x"], [line[i], "y"], ["a"]]) or line[i + 1 : i + 1]
        return rng.choice([" ", "  "]).join(line).upper() if rng.random() < 0.3 else " ".join(line)

    texts = ["\n".join(altered() for _ in range(rng.randint(0, 6))) for _ in range(60)] + [None, "", "\n\n"]
    lines = [(d, i, x.lower().split()) for d, t in enumerate(texts, 1) for i, x in enumerate((t or "").split("\n")) if x.split()]
    near = lambda x, y: min(len(x), len(y)) >= 6 and apart(x, y)
    want = {(d, i) for k, (d, i, x) in enumerate(lines) if any(x == y or near(x, y) for _, _, y in lines[:k])}
    got = {(r.doc_id, n) for r in repeated_lines(documents(spark, texts)).collect() for n in r.numbers}
    assert got == want and len(want) > 50


def test_texts_without_repeats(spark):
    first, second = "one two three four five six seven", "eight nine ten eleven twelve thirteen"
    texts = [f"{first}\nshort", f"short\n{first} {second}\n{first.replace('two', '2')}", first, None, "", "word " * 60_000, f"{second}\n{second}"]
    docs = documents(spark, texts).withColumnRenamed("lang", "numbers").withColumnRenamed("source", "row")
    rows = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert rows == {1: texts[0], 2: f"{first} {second}", 4: None, 5: "", 6: texts[5], 7: second}
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_frequent_lines(spark):
    """A line that most documents have, and one that they have with a word of their own."""
    texts = [f"the same menu on each and every page\nvisitor number {i} has come to this page today\n{i} only here" for i in range(3000)]
    rows = {r.doc_id: r.numbers for r in repeated_lines(documents(spark, texts)).collect()}
    assert rows == {i: [0, 1] for i in range(2, 3001)}
