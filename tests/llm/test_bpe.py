"""Merge replay against the tiktoken library, and the exact way back to the text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from logweave.llm import bpe
from tests.llm.helpers import documents

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
with open(RANK_FILE, "rb") as f:
    RANKS = f.read()
VOCABULARY = bpe.Vocabulary(RANKS)
REFERENCE = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=VOCABULARY.ranks, special_tokens={})
ODD = ["", None, " ", "\n\n  \t", "a" * 3000, "aab" * 500, "it's  ILL'll <|endoftext|>", "naïve café 東京 🙂", "x", "x"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(exclude_categories=["Cs"]) | st.sampled_from("  'abehnst\n1"), max_size=60), max_size=8))
def test_block_encodes_like_single_words(texts):
    packed = VOCABULARY.encode_block(texts)
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == [REFERENCE.encode_ordinary(t) for t in texts]
    assert [VOCABULARY.decode(p).decode() for p in packed] == texts


def test_large_block():
    """Blocks of many words replay their frequent merges on arrays."""
    rng = random.Random(7)
    parts = ["th", "e", "ing", "a", "aa", "tion", "é", "er", "in", "s", "on", "q", "1", "."]
    texts = [" ".join("".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(3000)) for _ in range(8)]
    own = bpe.Vocabulary(RANKS)
    packed = own.encode_block(texts)
    assert len(own.packed) > bpe.WORDS_AT_ONCE
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == [REFERENCE.encode_ordinary(t) for t in texts]


def test_lower_rank_made_by_a_merge_goes_first():
    """A merge may make a pair of lower rank than its own; it goes before the word's other places."""
    tokens = [bytes([b]) for b in range(256)]
    ranks = {t: r for r, t in enumerate(tokens)} | {b"bca": 300, b"bc": 400, b"abc": 350}
    lines = [b" ".join((bpe.base64.b64encode(t), str(r).encode())) for t, r in ranks.items()]
    own = bpe.Vocabulary(b"\n".join(lines))
    reference = tiktoken.Encoding("x", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for word in ("bcabc", "abcabcabc", "bcbcabca", "aabcbc"):
        assert np.frombuffer(own.encode_block([word])[0], "<u4").tolist() == reference.encode_ordinary(word)


def test_documents_round_trip(spark):
    docs = documents(spark, ODD).withColumnRenamed("lang", "decoded")
    encoded = bpe.encode_documents(docs, RANK_FILE)
    rows = bpe.decode_documents(encoded, RANK_FILE).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        text = ODD[row.doc_id - 1] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == REFERENCE.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


@pytest.mark.parametrize("texts", [[], [None]])
def test_no_text(spark, texts):
    assert [bytes(r.token_ids) for r in bpe.encode_documents(documents(spark, texts), RANK_FILE).collect()] == [b""] * len(texts)
