"""License notices: exact phrases against brute force, altered notices within their edits."""

from __future__ import annotations

import random
import re

import pytest

from logweave.llm.licenses import NOTICES, PHRASES, Notice, scan_licenses
from tests.llm.helpers import documents


def scanned(spark, texts):
    rows = scan_licenses(documents(spark, texts).withColumnRenamed("lang", "n_words")).orderBy("doc_id").collect()
    return [r.licenses for r in rows]


def test_exact_phrases_match_brute_force(spark):
    rng = random.Random(5)
    pool = ["under", "the", "MIT", "License", "apache", "version", "2", "cc", "by", "nc", "é", "under the mit license", "cc by-nc", "Apache License, Version 2"]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(pool, k=rng.randint(0, 40))) for _ in range(200)]
    for text, got in zip(texts, scanned(spark, texts), strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text))
        places = [
            (i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()
        ]
        at = [i for i, _ in places]
        want = (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places})))
        assert (got.n_words, got.n_base, got.first_word, got.last_word, got.base_labels) == want
        assert set(got.base_labels.split(",")) <= set(got.labels.split(",")) or not places


def test_altered_notices(spark):
    texts = [
        "Permission is hereby grantd, free of charge, to any persn obtaining a copy of this thing.",
        "Here:\nLicensed under the GNU General Publik License",
        "Permission is granted to sit here free of charge.",
        "the license of the driver",
    ]
    got = scanned(spark, texts)
    assert [g.labels for g in got] == ["mit", "gpl", "", ""]
    assert [(s.start, s.end, s.edits) for s in got[0].spans] == [(0, 13, 2)]
    assert 0.9 < got[0].score < 1 and got[2].score == 0


def test_every_edit_within_the_bound_is_found():
    """Random edits up to the bound never hide a notice: one piece stays whole."""
    rng = random.Random(3)
    for words, label in NOTICES.items():
        notice = Notice(words, label)
        for _ in range(20):
            text = list(words)
            for _ in range(rng.randint(0, notice.edits)):
                i = rng.randrange(1, len(text) - 1)
                text[i : i + 1] = rng.choice([[], ["q"], [text[i], "z"]])
            assert list(notice.find("some words " + "".join(text) + " more words")), "".join(text)


@pytest.mark.parametrize("texts", [[], [None, "", "\n", "x" * 100_000]])
def test_odd_rows(spark, texts):
    assert [(g.n_base, g.first_word, g.labels, g.score, g.spans) for g in scanned(spark, texts)] == [(0, None, "", 0.0, [])] * len(texts)
