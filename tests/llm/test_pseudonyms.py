"""Pseudonyms keep a value's format, map equal values alike and never two values to one.

All personal values here are made up for the tests.
"""

from __future__ import annotations

import re
import time
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from logweave.llm.pseudonyms import check_digit, permute, pseudonymise, pseudonymise_documents
from tests.llm.helpers import documents

KEY = b"key of the tests"


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 300), st.binary(min_size=1, max_size=8))
def test_permutation(size, key):
    assert sorted(permute(i, size, key, "x") for i in range(size)) == list(range(size))


def test_formats_stay():
    card = "404189497460879"
    card += str(check_digit(card))
    text = f"Mail bob.42@mail8.example.com or {card}, {card[:4]} {card[4:8]} {card[8:12]} {card[12:]}; 55.148.143.52 on 2024-02-29 (29.02.2024), +1 (988) 555-2485."
    new, found = pseudonymise(text, KEY)
    assert [f["kind"] for f in found] == ["email", "card", "card", "ip", "date", "date", "phone"]
    mail, plain, spaced, ip, iso, dotted, phone = (new[f["start"] : f["end"]] for f in found)
    assert re.fullmatch(r"[a-z]{3}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com", mail)
    assert plain == spaced.replace(" ", "") != card and check_digit(plain[:-1]) == int(plain[-1])
    assert max(map(int, ip.split("."))) < 256
    assert date.fromisoformat(iso).strftime("%d.%m.%Y") == dotted != "29.02.2024"
    assert re.fullmatch(r"\+1 \([2-9]\d\d\) \d{3}-\d{4}", phone)
    for value in ("bob.42@mail8", card, "55.148.143.52", "2024-02-29", "555-2485"):
        assert value not in new
    assert re.sub(r"[A-Za-z0-9.@]", "", new) == re.sub(r"[A-Za-z0-9.@]", "", text)


def test_invalid_values_stay():
    text = "1234567890123456 and 300.1.1.1, 2023-02-30, version 2.0.1, 12 apples"
    assert pseudonymise(text, KEY) == (text, [])


def test_linked_across_documents(spark):
    texts = ["ask Ann@example.org", None, "", "x ann@example.org y", "é" * 50_000 + " ann@example.org", "ask Ann@example.org"]
    docs = documents(spark, texts).withColumnRenamed("lang", "found")
    rows = {r.doc_id: r for r in pseudonymise_documents(docs).collect()}
    names = {rows[i].text[s.start : s.end] for i in (1, 4, 5, 6) for s in rows[i].personal}
    assert len(names) == 1 and "ann@example.org" not in names
    assert rows[2].text is None and rows[3].text == "" and rows[2].personal == rows[3].personal == []
    assert pseudonymise_documents(docs.limit(0), KEY).count() == 0


def test_long_addresses_and_long_words():
    """Made-up addresses and runs of letters far beyond any real one."""
    long = "a" * 1000 + "@example.com"
    new, found = pseudonymise(f"mail {long} or {long.upper()}.", KEY)
    _, one, _, other = new.split(" ")
    assert len(found) == 2 and one != long and one.lower() == other[:-1].lower() and len(one) == len(long)
    changed, _ = pseudonymise("b" + long[1:], KEY)
    assert changed[64:900] != one[64:900]
    start = time.monotonic()
    text = "x" * 1_000_000 + " -me@example.com 2024-01-02 " + "a.b-c" * 100_000 + "+2024-01-02"
    new, found = pseudonymise(text, KEY)
    assert [f["kind"] for f in found] == ["email", "date", "date"] and time.monotonic() - start < 5
    # Both patterns find the same values.
    for text in ("-a@b.co _c@d.ef,1.2.3.4 x1.2.3.4 a%b@c.de 4111 1111 1111 1111;+49 30 1234 5678", "a+2024-01-02 2024-01-02b"):
        padded = pseudonymise(text + " " + "x" * 2000, KEY)
        assert (padded[0][: -2001], padded[1]) == pseudonymise(text, KEY)
