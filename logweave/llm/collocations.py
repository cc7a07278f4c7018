"""Phrases whose words occur together far more often than apart, by language.

Counts come from a weighted graph of word sequences: an edge is a window of
``longest`` words, between the nodes of its first and its last words, and the
counts of shorter phrases follow from what flows through the nodes and what ends
there (see ``windows``). Where a node has one way in and one way out, edges are
parts of a longer fixed passage; such paths are compacted to one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm import windows
from logweave.llm.stored import stored
from logweave.operators.graph import components

# No phrase goes beyond these characters.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_TO_BREAKS = bytes.maketrans(PIECE_ENDS + b"\t", windows.BREAK * len(PIECE_ENDS) + b" ")


def piece_words(text: bytes) -> bytes:
    """A text with A to Z lower-cased, spaces between its words and a break at each piece end."""
    return text.lower().translate(_TO_BREAKS)


def count_phrases(
    docs: DataFrame, least: int = 30, longest: int = 4, text: str = "text", language: str = "lang"
) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words that occur ``least`` times, and all words per language.

    The first has ``lang``, ``phrase``, ``words`` and ``a`` (its number), the
    second ``lang`` and ``n``. A NULL language is ``und``; a NULL or empty text
    has no words, and an empty table gives two empty ones.
    """
    texts = docs.select(F.coalesce(language, F.lit("und")).alias("group"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    frequent = windows.frequent_phrases(texts, piece_words, least, longest)
    counted = stored(windows.window_counts(texts, piece_words, longest, frequent))
    total = counted.groupBy(F.col("group").alias("lang")).agg(F.sum("n").alias("n"))
    phrases = windows.phrase_counts(counted, longest, least)
    return stored(phrases.select(F.col("group").alias("lang"), "phrase", "words", F.col("n").alias("a"))), total


def part(phrase: Column | str, start: int, end: int) -> Column:
    """The words of ``phrase`` from ``start`` (from 0) up to ``end``."""
    return F.array_join(F.slice(F.split(phrase, " "), start + 1, end - start), " ")


def weakest_cut(phrases: DataFrame, longest: int) -> DataFrame:
    """Phrases of two words or more with ``l``, ``r`` and ``score`` of their lowest-scoring cut.

    ``l`` and ``r`` count the two parts, and the score is how often the parts
    are together, in millionths of half of their sum. The first such cut counts.
    """
    cuts = [
        F.when(F.col("words") > k, F.struct(F.lit(k).alias("k"), F.substring_index("phrase", " ", k).alias("left"), part("phrase", k, longest).alias("right")))
        for k in range(1, longest)
    ]
    cut = phrases.where("words > 1").select("lang", "phrase", "words", "a", F.explode(F.array_compact(F.array(*cuts))).alias("cut"))
    cut = cut.select("lang", "phrase", "words", "a", "cut.*")
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    # Whole decimals: the products may not fit 64 bits.
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    lowest = cut.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def swallowed(phrases: DataFrame, longest: int, percent: int) -> DataFrame:
    """``lang`` and ``phrase`` of those that lie inside one longer phrase ``percent`` % of the time or more."""
    inside = [
        F.when(F.col("words") >= start + length, part("phrase", start, start + length))
        for length in range(2, longest)
        for start in range(longest - length + 1)
    ]
    inner = F.explode(F.array_distinct(F.array_compact(F.array(*inside)))).alias("phrase")
    longer = phrases.where("words > 2").select("lang", inner, F.col("phrase").alias("longer"), F.col("a").alias("together"))
    longer = longer.where(F.col("phrase") != F.col("longer")).groupBy("lang", "phrase").agg(F.max("together").alias("together"))
    return longer.join(phrases, ["lang", "phrase"]).where(100 * F.col("together") >= percent * F.col("a")).select("lang", "phrase")


def fixed_passages(phrases: DataFrame, longest: int = 4) -> DataFrame:
    """Paths of the phrase graph without a fork: ``lang``, ``node``, ``passage_start`` and ``passage_words``.

    One row for each ``node`` (a phrase of ``longest`` - 1 words) on a path of
    two edges or more. The passage starts with the words of ``passage_start``;
    in one that runs in a circle, that is its first phrase in order.
    """
    edges = phrases.where(F.col("words") == longest).select(
        "lang", F.substring_index("phrase", " ", longest - 1).alias("a"), part("phrase", 1, longest).alias("b")
    )
    once = lambda end: edges.groupBy("lang", end).count().where("count = 1").select("lang", end)
    steps = stored(edges.where("a <> b").join(once("a"), ["lang", "a"]).join(once("b"), ["lang", "b"]))
    name = lambda end: F.struct("lang", F.col(end).alias("phrase"))
    path = components(steps.select(name("a").alias("a"), name("b").alias("b"))).select("node.lang", F.col("node.phrase").alias("node"), "component")
    entered = steps.select("lang", F.col("b").alias("node"), F.lit(True).alias("entered"))
    placed = stored(path.join(entered, ["lang", "node"], "left"))
    first = F.coalesce(F.min(F.when(F.col("entered").isNull(), F.col("node"))), F.min("node"))
    passages = placed.groupBy("component").agg(first.alias("passage_start"), (F.count("*") + longest - 2).alias("passage_words"))
    return placed.join(passages.where(F.col("passage_words") > longest), "component").select("lang", "node", "passage_start", "passage_words")


def collocations(
    docs: DataFrame, least: int = 30, longest: int = 4, best: int = 2000, percent: int = 80, text: str = "text", language: str = "lang"
) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words of each language.

    One row per phrase: ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (all words of the language) and ``score``. Phrases that occur
    fewer than ``least`` times are left out, and so are those ``swallowed`` by a
    longer one. Equal scores rank by number, then in the order of their bytes.
    ``passage_start`` and ``passage_words`` tell of the longer fixed passage that
    the phrase begins in, if any. An empty table gives no rows.
    """
    phrases, total = count_phrases(docs, least, longest, text, language)
    scored = weakest_cut(phrases, longest).join(swallowed(phrases, longest, percent), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    ranked = ranked.withColumn("node", F.when(F.col("words") >= longest - 1, F.substring_index("phrase", " ", longest - 1)))
    return (
        ranked.join(total, "lang")
        .join(fixed_passages(phrases, longest), ["lang", "node"], "left")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score", "passage_start", "passage_words")
    )
