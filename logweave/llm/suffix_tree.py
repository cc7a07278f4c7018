"""Language-model scores from a probabilistic suffix tree over words.

A state of the tree is a context: the last one or more words before a word. Only
contexts whose next words differ enough from what their shorter suffix predicts
are kept, so contexts are as long as the text warrants. A word is predicted by
the longest state that its history ends with; what a state leaves for words that
it hasn't seen often enough goes to the state of its suffix, and at last to the
smoothed frequency of single words. All probabilities of a state sum to one.

In logarithms the model is a sum of weights, one for each phrase of a text that
the tree knows. The most frequent phrases, up to a fixed number, are looked up
where the text is read; the others are joined with the tree, which is as large as
the collection makes it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.llm import windows
from logweave.llm.stored import stored

# Marks that no word can be: what stands before the first word, and the end, which is predicted as well.
START, END = "\r", "\n"
# So many of the most frequent phrases go to every task.
COMMON = 1 << 18
# Taken off each count, and left to the shorter context.
DISCOUNT = 0.5

_TO_SPACES = bytes.maketrans(b"\t\n\x0b\f\r", b" " * 5)


def text_tokens(text: bytes) -> bytes:
    """A text with A to Z lower-cased and spaces between its words, between the two marks."""
    return b"%b%b%b" % (START.encode(), text.lower().translate(_TO_SPACES), END.encode())


@dataclass
class SuffixTree:
    """What ``score_texts`` needs; ``tokens`` is the number of tokens learnt from, ends included."""

    weights: DataFrame  # phrase, n, weight (of the tree), base (of the word alone), known (1, but 0 for START)
    passing: windows.Passing  # all phrases of the tree pass, and few others
    depth: int
    tokens: int
    unseen: float  # weight of a word without a count


def find_states(continued: DataFrame, divergence: float) -> DataFrame:
    """Contexts to keep as states, with the ``rest`` of the probability that each leaves to its suffix.

    ``continued`` has each ``context`` (``n_context`` times) with a next word (``n``
    times) that the suffix predicts with ``p_suffix``.
    """
    seen = (F.col("n") - DISCOUNT) / F.col("n_context")
    rest = continued.groupBy("context").agg((1 - F.sum(seen)).alias("rest"), (F.first("n_context") - F.sum("n")).alias("n_rest"))
    gain = F.sum(F.col("n") * F.log((seen + F.col("rest") * F.col("p_suffix")) / F.col("p_suffix")))
    gain = (gain + F.first("n_rest") * F.log(F.first("rest"))) / F.first("n_context")
    judged = continued.join(rest, "context").groupBy("context").agg(F.first("rest").alias("rest"), gain.alias("gain"))
    return judged.where(F.col("gain") >= divergence).select("context", "rest")


def fit_suffix_tree(texts: DataFrame, depth: int = 2, least: int = 20, divergence: float = 0.01, text: str = "text") -> SuffixTree:
    """Learns from all ``texts``; a NULL text is an empty one.

    A context of up to ``depth`` words becomes a state if its predictions gain at
    least ``divergence`` (in nats a word) over those of its suffix. Next words that
    follow it fewer than ``least`` times are left to the suffix. From an empty
    table nothing is learnt: every word is unseen.
    """
    texts = texts.select(F.lit("").alias("group"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    frequent = windows.frequent_phrases(texts, text_tokens, least, depth + 1)
    counted = stored(windows.window_counts(texts, text_tokens, depth + 1, frequent))
    phrases = stored(windows.phrase_counts(counted, depth + 1, least, least_single=1))
    predicted = F.col("phrase") != START
    tokens, different = phrases.where("words = 1").where(predicted).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    room = float(tokens + different + 1)

    # ``p``: of the last word after those before it; ``own``: what the phrase adds to the logarithm.
    alone = (F.col("n") + 1) / room
    found = phrases.where("words = 1").select("phrase", "n", alone.alias("p"), F.when(predicted, F.log10(alone)).otherwise(0.0).alias("own"))
    weights = []
    for words in range(2, depth + 2):
        found = stored(found)
        continued = phrases.where(F.col("words") == words).select(
            "phrase", "n", F.substring_index("phrase", " ", words - 1).alias("context"), F.expr("substring(phrase, locate(' ', phrase) + 1)").alias("suffix")
        )
        continued = continued.join(found.select(F.col("phrase").alias("suffix"), F.col("p").alias("p_suffix")), "suffix")
        continued = stored(continued.join(found.select(F.col("phrase").alias("context"), F.col("n").alias("n_context")), "context"))
        states = stored(find_states(continued, divergence))
        passed = found.join(states.withColumnRenamed("context", "phrase"), "phrase", "left")
        weights.append(passed.select("phrase", "n", (F.col("own") + F.coalesce(F.log10("rest"), F.lit(0.0))).alias("weight"), "own"))
        # A context that is no state predicts what its suffix does.
        p = (F.col("n") - DISCOUNT) / F.col("n_context") + F.col("rest") * F.col("p_suffix")
        placed = continued.join(states, "context", "left").withColumn("p", F.coalesce(p, "p_suffix"))
        own = F.log10(F.col("p") / F.col("p_suffix")) - F.coalesce(F.log10("rest"), F.lit(0.0))
        found = placed.select("phrase", "n", "p", own.alias("own"))
    weights.append(found.select("phrase", "n", F.col("own").alias("weight"), "own"))
    single = ~F.col("phrase").contains(" ")
    table = reduce(DataFrame.unionByName, weights).select(
        "phrase", "n", "weight", F.when(single, F.col("own")).otherwise(0.0).alias("base"), (single & predicted).cast("int").alias("known")
    )
    table = stored(table)
    return SuffixTree(table, tree_phrases(table, depth + 1), depth, tokens, -math.log10(room))


def tree_phrases(weights: DataFrame, size: int) -> windows.Passing:
    """What phrases of up to ``size`` tokens must pass to be among ``weights``."""

    def counters(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, lot in windows.lots(batches, bytes):
            first = np.flatnonzero(np.diff(lot.text, prepend=-1))
            length = np.bincount(lot.text) - 1  # without the break
            for words, (_, _, counter) in enumerate(lot.phrases(size, {}), 1):
                yield counter[first[length == words]]

    known = windows.reached(weights.select(F.col("phrase").cast("binary").alias("text")), counters, 1)
    return dict.fromkeys(range(1, size + 1), known)


def most_common(weights: DataFrame, most: int) -> pa.Table:
    """Up to ``most`` of the most frequent phrases, told by a count that all others stay below."""
    step = F.floor(F.log2("n") * 16).alias("step")
    room, lowest = most, None
    for found, phrases in sorted(weights.groupBy(step).count().collect(), reverse=True):
        if phrases > room:
            break
        room, lowest = room - phrases, found
    return weights.where(step >= F.lit(lowest)).select("phrase", "weight", "base", "known").toArrow()


def score_texts(docs: DataFrame, tree: SuffixTree, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs``, with ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each text.

    ``score`` is the base-10 logarithm of the text's probability, its end
    included, and ``base_score`` that by single words alone. A NULL text is an
    empty one, which has its end only.
    """
    shared = docs.sparkSession.sparkContext.broadcast((most_common(tree.weights, COMMON), tree.passing))
    depth, unseen_word = tree.depth, tree.unseen

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, passing = shared.value
        words = pc.add(pc.count_substring(common["phrase"], " "), 1)
        common = [common.filter(pc.equal(words, size)).combine_chunks() for size in range(1, depth + 2)]
        # Behind the common phrases' values stand those of one that the tree doesn't know; what others have beyond these is added later.
        unknown = [(unseen_word, unseen_word, 0)] + [(0, 0, 0)] * depth
        values = [np.vstack([np.column_stack([c[name] for name in ("weight", "base", "known")]), u]) for c, u in zip(common, unknown)]
        for rows, lot in windows.lots(batches, text_tokens):
            texts = len(rows)
            sums, asked = np.zeros((3, texts)), []
            for size, (on, kind, _) in enumerate(lot.phrases(depth + 1, passing), 1):
                if size == 1:
                    # Words that don't pass are not in the tree; the start always is, unless the tree is empty.
                    unseen = np.bincount(lot.text[lot.whole & ~on], minlength=texts) * unseen_word
                    sums[:2] += unseen
                at = np.flatnonzero(on)
                number, start = windows.distinct(kind, at)
                phrases = lot.written(start, size)
                known = pc.index_in(phrases, common[size - 1]["phrase"].combine_chunks()).fill_null(-1).to_numpy()
                text = lot.text[at]
                for i in range(3):
                    sums[i] += np.bincount(text, values[size - 1][known, i][number], texts)
                other = known[number] < 0
                both, times = np.unique(text[other] * len(phrases) + number[other], return_counts=True)
                of, which = (pa.array(part) for part in np.divmod(both, max(len(phrases), 1)))
                asked.append((rows.column("id").take(of), phrases.take(which), pa.array(times, pa.int64())))
            n_tokens = pa.array(np.bincount(lot.text, minlength=texts) - 2, pa.int64())
            whole = pa.StructArray.from_arrays([rows.column("row"), n_tokens, *map(pa.array, sums)], ["row", "n_tokens", "weight", "base", "known"])
            nothing = pa.nulls(texts, pa.string()), pa.array(np.zeros(texts, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([rows.column("id"), whole, *nothing], ["id", "whole", "phrase", "n"])
            for ids, phrases, times in asked:
                yield pa.RecordBatch.from_arrays([ids, pa.nulls(len(ids), whole.type), phrases, times], ["id", "whole", "phrase", "n"])

    rows = docs.select(F.monotonically_increasing_id().alias("id"), F.struct(*keep).alias("row"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    whole = T.StructType([rows.schema["row"], T.StructField("n_tokens", T.LongType())])
    for name in ("weight", "base", "known"):
        whole = whole.add(name, "double")
    # One row for each text, and one for each of its phrases that is still to be looked up.
    asked = rows.mapInArrow(score, T.StructType([rows.schema["id"]]).add("whole", whole).add("phrase", "string").add("n", "long"))
    # Phrases move as hashes of 64 bits: among 100 million, two are alike once in some thousand collections.
    # The rows of texts, which ask for nothing, are spread by their ids.
    asked = asked.select("whole", "n", "id", F.xxhash64(F.coalesce("phrase", F.col("id").cast("string"))).alias("key"))
    unseen = F.when(F.contains("phrase", F.lit(" ")), 0.0).otherwise(tree.unseen)
    weights = tree.weights.select(F.xxhash64("phrase").alias("key"), (F.col("weight") - unseen).alias("weight"), (F.col("base") - unseen).alias("base"), "known")
    summed = asked.join(weights, "key", "left").groupBy("id").agg(
        F.first("whole", ignorenulls=True).alias("whole"),
        F.sum(F.col("n") * F.coalesce("weight", F.lit(0.0))).alias("weight"),
        F.sum(F.col("n") * F.coalesce("base", F.lit(0.0))).alias("base"),
        F.sum(F.col("n") * F.coalesce("known", F.lit(0))).alias("known"),
    )
    total = lambda name: F.col(f"whole.{name}") + F.col(name)
    return summed.select(
        "whole.row.*", "whole.n_tokens", total("known").cast("long").alias("n_known"), total("base").alias("base_score"), total("weight").alias("score")
    )
