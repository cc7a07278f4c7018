"""Counts against a plain recount, and lines shared by many documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from logweave.llm.quality_rules import apply_quality_rules
from tests.llm.helpers import documents

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def recount(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 3)}
    n = len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return n, sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), n < 50 or 100 * len(covered) > 50 * n


def test_counts_match_plain_recount(spark):
    rng = random.Random(2)
    pool = ["a", "b", "the", "x$$", "été", "🙂", "#", "of", "\n", "\t", "\r\n", " "]
    texts = [rng.choice([" ", "  ", "\n"]).join(rng.choices(pool, k=rng.randint(0, 120))) for _ in range(150)]
    texts += ["", None, " \n ", "a b", "a a a a", "a b c a b c", "w" * 200_000, " ".join(map(str, range(20_000)))]
    rows = {r.doc_id: r for r in apply_quality_rules(documents(spark, texts).withColumnRenamed("lang", "kept")).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts, 1):
        assert tuple(rows[i][c] for c in COUNTS) == recount(text), repr(text)[:200]


def test_site_furniture_depletes(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    prose = lambda n: " ".join(word() for _ in range(n))
    menu = prose(60)
    shared = [f"{menu}\n{prose(8)}" for _ in range(30)]  # almost nothing but the menu
    full = [f"{menu.upper()} \n{prose(200)}" for _ in range(5)]
    copied = prose(80)
    copies = [f"{copied}\n{copied[:100]} {i}" for i in range(40)]  # near copies are not furniture
    other_host = [f"{menu}\n{prose(8)}"]
    texts = shared + full + copies + other_host
    hosts = ["a"] * 75 + ["b"]
    rows = apply_quality_rules(documents(spark, texts, hosts)).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [False] * 30 + [True] * 46
    assert all(r.removed_lines == ([0] if i < 35 else []) for i, r in enumerate(rows))


def test_empty_table(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0
