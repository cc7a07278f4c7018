"""Word windows over made-up texts: rare phrases are cut before anything is moved."""

from __future__ import annotations

import numpy as np

from logweave.llm import windows
from logweave.llm.suffix_tree import END, START, text_tokens


def test_windows_end_before_rare_phrases_of_any_length(spark):
    # "a b" and "b c" are frequent, "a b c" is not.
    texts = ["a b"] * 5 + ["b c"] * 5 + ["a b c"]
    rows = spark.createDataFrame([("", text.encode()) for text in texts], "`group` string, text binary").coalesce(1)
    frequent = windows.frequent_phrases(rows, text_tokens, 4, 3)
    counted = {r.phrase: r.n for r in windows.window_counts(rows, text_tokens, 3, frequent).collect()}
    assert not any(phrase.split(" ") == ["a", "b", "c"] for phrase in counted)
    assert counted[f"{START} a b"] == 6 and counted["a b"] == 1 and counted[f"a b {END}"] == 5


def test_tokens_of_odd_texts():
    texts = ["", " \t\n ", "One\x0btwo\r\nONE", "é x \x01"]
    lot = windows.Lot([text_tokens(text.encode()) for text in texts])
    words = lot.words.to_pylist()
    start, end = START.encode(), END.encode()
    for i, text in enumerate(texts):
        want = [start, *text.encode().lower().split(), end, windows.BREAK]
        assert [words[code] for code in lot.code[lot.text == i]] == want


def test_sparse_counters_take_little_room():
    counts = np.zeros(1 << 16, dtype=np.uint8)
    counts[[0, 1, 300, -1]] = 1, 255, 7, 20
    for case in (counts, counts[::-1], np.ones_like(counts), np.eye(1, 1 << 16, (1 << 16) - 1, dtype=np.uint8)[0]):
        restored = np.zeros_like(counts)
        at, number = windows.unpacked(windows.packed(case))
        restored[at] = number
        assert (restored == case).all()
    assert len(windows.packed(counts)) < 30
