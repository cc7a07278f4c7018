"""The suffix tree against plain loops over made-up texts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from logweave.llm import suffix_tree
from logweave.llm.suffix_tree import END, START, fit_suffix_tree, score_texts
from tests.llm.helpers import documents


def words_of(text):
    return [START, *(text or "").lower().split(), END]


class ByHand:
    """The same model from dictionaries: ``states`` maps a context to its counted next words and their total."""

    def __init__(self, texts, depth, least, divergence):
        count = Counter()
        for words in map(words_of, texts):
            for size in range(1, depth + 2):
                count.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
        self.single = Counter({p[0]: n for p, n in count.items() if len(p) == 1 and p != (START,)})
        self.room, self.states = self.single.total() + len(self.single) + 1, {}
        for size in range(1, depth + 1):
            following = defaultdict(dict)
            for phrase, n in count.items():
                if len(phrase) == size + 1 and n >= least:
                    following[phrase[:-1]][phrase[-1]] = n
            kept = {}
            for context, n in following.items():
                state = (n, count[context])
                rest = self.rest(state)
                gain = sum(n * math.log(self.of_state(state, context, w) / self.p(context[1:], w)) for w, n in n.items())
                gain += (count[context] - sum(n.values())) * math.log(rest)
                if gain / count[context] >= divergence:
                    kept[context] = state
            self.states |= kept

    def rest(self, state):
        return 1 - sum(n - suffix_tree.DISCOUNT for n in state[0].values()) / state[1]

    def of_state(self, state, context, word):
        seen = state[0].get(word)
        return (seen - suffix_tree.DISCOUNT if seen else 0) / state[1] + self.rest(state) * self.p(context[1:], word)

    def p(self, context, word):
        if not context:
            return (self.single[word] + 1) / self.room
        state = self.states.get(context)
        return self.of_state(state, context, word) if state else self.p(context[1:], word)

    def score(self, text, depth):
        words = words_of(text)
        return sum(math.log10(self.p(tuple(words[max(0, i - depth) : i]), words[i])) for i in range(1, len(words)))


@pytest.fixture(scope="module")
def texts():
    random.seed(5)
    after = {w: random.choices("abcdefgh", k=3) for w in "abcdefgh"}
    made = [None, "", " \n\t ", "Z"]
    for _ in range(150):
        words = ["a"]
        for _ in range(random.randrange(40)):
            words.append(random.choice(after.get(words[-1], "a")) if random.random() < 0.8 else random.choice(["rare%d" % random.randrange(50), "b"]))
        made.append(" ".join(words))
    return made


@pytest.mark.parametrize("common", [suffix_tree.COMMON, 4])
def test_equals_model_by_hand(spark, texts, common, monkeypatch):
    monkeypatch.setattr(suffix_tree, "COMMON", common)
    learnt, new = texts[:110], texts[110:] + ["never seen\x0bwords", None]
    tree = fit_suffix_tree(documents(spark, learnt), depth=2, least=4)
    model = ByHand(learnt, 2, 4, 0.01)
    assert tree.tokens == model.single.total() and any(len(c) == 2 for c in model.states)
    for some in (learnt, new):
        for row in score_texts(documents(spark, some), tree, ["doc_id"]).collect():
            words = words_of(some[row.doc_id - 1])[1:]
            assert (row.n_tokens, row.n_known) == (len(words), sum(w in model.single for w in words))
            assert row.base_score == pytest.approx(sum(math.log10(model.p((), w)) for w in words))
            assert row.score == pytest.approx(model.score(some[row.doc_id - 1], 2))


def test_lookups_are_not_stored(spark, texts, monkeypatch):
    docs = documents(spark, texts)
    tree = fit_suffix_tree(docs, least=4)
    written = []
    monkeypatch.setattr(suffix_tree, "COMMON", 4)
    monkeypatch.setattr(suffix_tree, "stored", lambda df: written.append(df) or df)
    assert score_texts(docs, tree, ["doc_id"]).count() == len(texts)
    assert not written


def test_states_sum_to_one(texts):
    model = ByHand(texts, 2, 4, 0.01)
    for context in model.states:
        assert sum(model.p(context, w) for w in model.single) + model.p(context, "unseen") == pytest.approx(1)


def test_empty_table_clashing_names_and_repeated_rows(spark):
    docs = documents(spark, ["a b", "a b"]).selectExpr("1 AS doc_id", "text", "7 AS id", "8 AS weight", "9 AS `row`")
    tree = fit_suffix_tree(docs.where("false"))
    assert tree.tokens == 0
    got = score_texts(docs, tree, ["doc_id", "id", "weight", "row"]).collect()
    assert [tuple(r) for r in got] == [(1, 7, 8, 9, 3, 0, 0.0, 0.0)] * 2
    assert score_texts(docs.where("false"), tree, ["doc_id"]).count() == 0
