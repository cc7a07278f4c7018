"""Collocations against counts by plain loops, over made-up texts."""

import random
import re
from collections import Counter

from logweave.llm import collocations as module
from logweave.llm.collocations import collocations, count_phrases, fixed_passages
from tests.llm.helpers import SCHEMA, documents


def by_hand(rows, least, best):
    """Best phrases per language, from every contiguous phrase of every piece."""
    count, total = {}, Counter()
    for text, lang in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    count.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    found = []
    for lang, f in count.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {
            p[i : i + size] for p, b in candidates.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
            if 100 * b >= 80 * f[p[i : i + size]]
        }
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, "s", None) for i, (text, lang) in enumerate(rows)], SCHEMA)


def test_equals_counts_by_hand(spark):
    random.seed(3)
    words = ["a", "B", "c", "d", "É", "token=", "\x1fx"]
    fixed = "one two three four five six seven"
    rows = [(None, "en"), ("", "en"), (" \t\n ", None), ("a a a a a a a a a", "de")]
    for i in range(120):
        text = "".join(random.choice(words) + random.choice([" ", " ", " ", "\t", ", ", "\n"]) for _ in range(random.randrange(60)))
        rows.append((text + (fixed if i % 3 else ""), random.choice(["en", "en", "de", None])))
    for best in (2000, 5):
        got = collocations(table(spark, rows), least=5, best=best).drop("passage_start", "passage_words")
        assert sorted(map(tuple, got.collect())) == by_hand(rows, 5, best)


def test_rare_long_phrases_are_cut_before_they_are_counted(spark, monkeypatch):
    # Every pair is frequent, but "a b c" and "b c d" are not.
    texts = ["a b"] * 5 + ["b c"] * 5 + ["c d"] * 5 + ["a b c d"]
    tables, stored = [], module.stored
    monkeypatch.setattr(module, "stored", lambda df: tables.append(stored(df)) or tables[-1])
    phrases, _ = count_phrases(documents(spark, texts), least=4)
    assert {r.phrase for r in tables[0].collect()} == {"a b", "b c", "c d", "b", "c", "d"}
    assert {r.phrase: r.a for r in phrases.collect()} == {"a b": 6, "b c": 6, "c d": 6, "a": 6, "b": 11, "c": 11, "d": 6}


def test_fixed_passage_is_found_whole(spark):
    passage = "the quick brown fox jumps over the lazy dog again"
    docs = documents(spark, [f"{i} {passage} {i}" for i in range(40)])
    nodes = fixed_passages(count_phrases(docs)[0]).collect()
    assert {(n.passage_start, n.passage_words) for n in nodes} == {("the quick brown", 10)}
    assert len(nodes) == 8


def test_empty_table_and_extra_columns(spark):
    docs = documents(spark, ["x y"] * 40).selectExpr("*", "1 AS phrase", "2 AS `group`", "3 AS a")
    assert collocations(docs.where("false")).count() == 0
    assert [tuple(r)[2:6] for r in collocations(docs).collect()] == [("x y", 40, 40, 40)]
