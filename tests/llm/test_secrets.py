"""Secrets against Python's own regular expressions. All credentials here are made up."""

from __future__ import annotations

import random
import re

from logweave.llm.secrets import find_secrets, fit_models, samples_of
from tests.llm.helpers import documents

PATTERNS = {
    "assign": (r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def plain_search(text):
    spans = []
    for order, (pattern, group, least) in enumerate(PATTERNS.values()):
        for m in re.finditer(pattern, text, re.ASCII | re.IGNORECASE if order == 0 else 0):
            if len(m[group]) >= least:
                spans.append((m.start(), order, m.end()))
    return [(s, list(PATTERNS)[o], e) for s, o, e in sorted(spans)]


def test_known_forms_match_plain_search(spark):
    rng = random.Random(6)
    pool = ["token", "Secret", "API_KEY", ":", "=", " ", "  ", '"', "'", "deadbeef01234567", "0123", "abc", "AKIA", "ABCDEFGH1234567", "é", "🙂", "\n", "x-y.z/1234=", "passwd"]
    texts = ["".join(rng.choices(pool, k=rng.randint(0, 40))) for _ in range(400)]
    texts += ["", None, "token: secret: abcdefghijklmnop", "é" * 60_000 + " deadbeefdeadbeef", "AKIA" * 9]
    docs = documents(spark, texts)
    rows = find_secrets(docs, fit_models(docs.selectExpr("text value", "false secret").limit(0))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(s) for s in r.secrets] == plain_search(r.text or ""), r.text


def test_models_tell_random_strings_from_identifiers(spark):
    rng = random.Random(9)
    key = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=28))
    names = "the connection manager reads from another settings section and returns configuration elements over there version"
    prose = """In the early spring people from all over the country travel to the old town by the river where the best
    market of the season opens on Saturday morning Farmers bring fresh vegetables cheese honey and flowers while musicians
    play in front of the town hall Visitors often stay for several days because there is so much to see The photographer
    who lives next to the station shows pictures of past festivals and sells postcards Children like the small zoo and the
    steam engine which still runs on holidays NASA IBM USA HTML PDF IMAGE DRAFT""".replace("\n", " ")
    train = [prose] + [f"password={key()} {names} {'_'.join(rng.sample(names.split(), 3))}" for _ in range(150)] + [None, ""]
    ratios = fit_models(samples_of(documents(spark, train)))
    keys = [f"see {key()} here" for _ in range(40)]
    identifiers = [f"see {'_'.join(rng.sample(names.split(), 3))}_{i % 9} here" for i in range(40)]
    ordinary = [
        "2024-05-12-release-notes",
        "https://example.org/2024/05/12/spring-festival-photos",
        "ISBN 978-3-16-148410-0",
        "id 3f2b8c1e-9d47-4a6b-8e05-7c1d2f9ab364",
        "IMG_20240512_183022_holiday",
        "call 0049-30-1234567-89",
    ]
    assert [r.secrets for r in find_secrets(documents(spark, ordinary), ratios).collect()] == [[]] * len(ordinary)
    rows = find_secrets(documents(spark, keys + identifiers), ratios).orderBy("doc_id").collect()
    hits = [[(s.start, s.kind, s.end) for s in r.secrets] for r in rows]
    assert sum(h == [(4, "random", 32)] for h in hits[:40]) >= 38
    assert sum(bool(h) for h in hits[40:]) <= 1


def test_empty_table(spark):
    none = documents(spark, [])
    assert find_secrets(none, fit_models(samples_of(none))).count() == 0
