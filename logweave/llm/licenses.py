"""Finds short license notices in documents, exact phrases and slightly altered notices.

Texts are reduced to their words, so punctuation and line breaks inside a
notice don't matter. A notice that may differ in ``e`` characters is cut into
``e + 1`` pieces: with at most ``e`` edits one piece at least is unharmed, so
plain searches for the pieces name all candidate places. Only there does the
regex library's bounded-error matching verify the edits and report the span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ASCII letters and digits and everything beyond ASCII belong to words.
WORDS = regex.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Phrases that name a license wherever their words stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening or characteristic words of public licenses' notices, as word sequences.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "subject to the terms of the mozilla public license": "mpl-2",
}

# One edit is allowed for this many characters of a notice, at most MOST_EDITS.
CHARS_PER_EDIT = 10
MOST_EDITS = 4

RESULT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "spans array<struct<label: string, start: long, end: long, edits: int>>"
)


@dataclass
class Notice:
    """A notice, its pieces with their offsets, and the pattern that verifies a place."""

    words: str
    label: str
    pieces: list[tuple[int, str]] = field(init=False)
    edits: int = field(init=False)

    def __post_init__(self):
        size = len(self.words)
        self.edits = min(MOST_EDITS, size // CHARS_PER_EDIT)
        cuts = [size * k // (self.edits + 1) for k in range(self.edits + 2)]
        self.pieces = [(a, self.words[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        self.pattern = regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(self.words)}){{e<={self.edits}}}(?![^ ])")

    def windows(self, text: str) -> Iterator[tuple[int, int]]:
        """Stretches of ``text`` around unharmed pieces, overlapping ones joined."""
        found = []
        for offset, piece in self.pieces:
            at = text.find(piece)
            while at >= 0:
                start = at - offset - self.edits
                found.append((max(0, start), start + len(self.words) + 2 * self.edits))
                at = text.find(piece, at + 1)
        found.sort()
        while found:
            start, end = found.pop(0)
            k = 0
            while k < len(found) and found[k][0] <= end:
                end = max(end, found[k][1])
                k += 1
            del found[:k]
            yield start, end

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Start, end and number of edits of each place of the notice in ``text``."""
        for start, end in self.windows(text):
            # One character more on either side, for the look at the word borders.
            for m in self.pattern.finditer(text, max(0, start - 1), end + 1):
                yield m.start(), m.end(), sum(m.fuzzy_counts)


def scan(text: str, phrases: list[tuple[regex.Pattern, str, str]], notices: list[Notice]) -> tuple:
    """One row of RESULT for a text."""
    # bytes.lower changes A to Z only.
    words = WORDS.findall(text.encode().lower().decode())
    line = " ".join(words)
    word_at = lambda i: line.count(" ", 0, i)
    spans, base = [], []
    for pattern, phrase, label in phrases:
        size = phrase.count(" ") + 1
        for m in pattern.finditer(line):
            base.append((word_at(m.start()), label))
            spans.append((label, base[-1][0], base[-1][0] + size, 0))
    best = 1.0 if base else 0.0
    for notice in notices:
        for start, end, edits in notice.find(line):
            first = word_at(start)
            spans.append((notice.label, first, first + line.count(" ", start, end) + 1, edits))
            best = max(best, 1 - edits / len(notice.words))
    places = [i for i, _ in base]
    names = lambda labels: ",".join(sorted(set(labels)))
    first, last = (min(places), max(places)) if places else (None, None)
    ordered = [dict(zip(("label", "start", "end", "edits"), s, strict=True)) for s in sorted(spans, key=lambda s: s[1:])]
    return len(words), len(places), first, last, names(x for _, x in base), names(s[0] for s in spans), best, ordered


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    result: str = "licenses",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
) -> DataFrame:
    """``docs`` with a struct column ``result`` of what was found in ``text``.

    Its fields: ``n_words``; ``n_base``, ``first_word`` and ``last_word`` for
    places of the exact phrases (NULL positions without any); ``base_labels``
    and ``labels``, sorted and comma-joined, the latter with altered notices;
    ``score``, 1 for an exact phrase or notice, less by the share of edited
    characters, 0 for nothing; ``spans`` with word positions and edits. NULL
    text counts as empty. Every text is read to its end, one by one.
    """
    # Look-arounds instead of spaces, so that neighbouring places both count.
    exact = [(regex.compile(rf"(?<![^ ]){regex.escape(p)}(?![^ ])"), p, label) for p, label in phrases.items()]
    altered = [Notice(words, label) for words, label in notices.items()]

    @F.pandas_udf(RESULT)
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = [scan(t or "", exact, altered) for t in texts]
        columns = [field.split(" ")[0] for field in RESULT.split(", spans")[0].split(", ")] + ["spans"]
        out = pd.DataFrame(rows, columns=columns)
        return out.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn(result, found(F.col(text)))
