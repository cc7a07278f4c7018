"""Near copies: groups of documents linked by the Jaccard similarity of their word n-grams.

The join is exact. N-grams are hashed and put in one global order, those that
many documents share last. Similar sets must share an n-gram among their first
few, so only these are indexed. The order is cut into fragments; the overlap of
a candidate pair is counted in each fragment separately and summed per pair.

Documents with equal sets are joined as one. Within the list of an n-gram,
everything is first compared with one central document. What then hangs
together needs no comparison any more; only strays meet the whole list. So a
large group of near copies costs about one comparison a document, and no link
between groups is lost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.stored import stored, stored_by
from logweave.llm.text import ascii_lower, bind, words
from logweave.operators.graph import components

# Counters over which n-gram frequencies are summed; their number bounds what the driver sees.
COUNTERS = 1 << 18
# The order is cut into this many ranges of hashes.
FRAGMENT_BITS = 3
# From this size on, sets are also kept with hashes of 64 bits.
LONG_SET = 10_000


def ngram_set(text: Column, n: int) -> Column:
    """Hashes of the different ``n``-grams of words; of all words together if there are fewer."""

    def windows(word: Column) -> Column:
        hashed = F.transform(word, lambda w, i: F.xxhash64(w, *[F.get(word, i + k) for k in range(1, n)]))
        count = F.when(F.size(word) == 0, 0).otherwise(F.greatest(F.size(word) - n + 1, F.lit(1)))
        return F.array_distinct(F.slice(hashed, F.lit(1), count))

    return bind(words(ascii_lower(F.coalesce(text, F.lit("")))), windows)


def frequent_counters(sets: DataFrame) -> np.ndarray:
    """Which counters hold an n-gram of many documents: far more than their chance share.

    Each n-gram adds to one of COUNTERS; the counts are summed in Spark.
    """
    counts = sets.select(F.explode("tokens").alias("token")).groupBy((F.pmod("token", F.lit(COUNTERS))).cast("int").alias("counter")).count().toArrow()
    table = np.zeros(COUNTERS, dtype=np.int64)
    table[counts["counter"].to_numpy()] = counts["count"].to_numpy()
    usual = np.median(table)
    return table > usual + 6 * np.sqrt(usual) + 10


class NearCopies:
    """The join for one similarity, ``similar`` / ``of`` (say 90 / 100)."""

    def __init__(self, similar: int, of: int):
        self.similar, self.of = similar, of

    def linked(self, a: Column, b: Column, both: Column) -> Column:
        """Whether sets of sizes ``a`` and ``b`` with ``both`` elements in common link."""
        return self.of * both >= self.similar * (a + b - both)

    def first_tokens(self, sets: DataFrame, frequent: np.ndarray, single: DataFrame) -> DataFrame:
        """The indexed n-grams of each set in ``single``: ``token`` and ``x`` with ``at`` (its place in the global order), ``row`` and ``n``."""
        similar, of = self.similar, self.of

        @F.pandas_udf("array<int>")
        def first(column: pd.Series) -> pd.Series:
            out = []
            for tokens in column:
                last = frequent[tokens % COUNTERS]
                size = len(tokens) - -(-similar * len(tokens) // of) + 1
                out.append(tokens[np.lexsort((tokens, last))[:size]])
            return pd.Series(out)

        picked = sets.join(single, "row", "left_semi").select("row", "n", F.posexplode(first("tokens")).alias("at", "token"))
        return picked.select("token", F.struct("at", "row", "n").alias("x"))

    def may_link(self, x: str, y: str) -> Column:
        """Whether two sets can link if the first n-gram they share is this one, by sizes and places."""
        a, b = F.col(f"{x}.n"), F.col(f"{y}.n")
        most = F.least(a - F.col(f"{x}.at"), b - F.col(f"{y}.at"))
        return (self.of * F.least(a, b) >= self.similar * F.greatest(a, b)) & self.linked(a, b, most)

    def overlaps(self, pairs: DataFrame, sets: DataFrame, fragments: range) -> DataFrame:
        """What each pair shares in ``fragments``, counted one by one and summed, and the size of both parts.

        The parts of the first set go to where the second one is stored.
        """
        of_fragment = lambda f: F.filter("tokens", lambda t: F.shiftright(t, 32 - FRAGMENT_BITS) == f)
        parts = F.array(*[of_fragment(f) for f in fragments])
        side = lambda x: sets.select(F.col("row").alias(x), F.col("n").alias(f"n_{x}"), parts.alias(f"parts_{x}"))
        both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
        total = lambda sizes: F.aggregate(sizes, F.lit(0), lambda x, y: x + y)
        shared = F.zip_with("parts_a", "parts_b", lambda x, y: F.size(F.array_intersect(x, y)))
        sizes = [total(F.transform(f"parts_{x}", F.size)).alias(f"size_{x}") for x in "ab"]
        return both.select("a", "b", "n_a", "n_b", total(shared).alias("shared"), *sizes)

    def verify(self, pairs: DataFrame, sets: DataFrame, long: DataFrame) -> DataFrame:
        """The pairs (``a``, ``b``) that link: overlaps are counted by fragment and summed per pair.

        Pairs that share too little of the first fragments can't link, whatever
        the others hold, so the rest is counted for the others alone. Where both
        sets are ``long``, equal hashes of 32 bits can hide a link, so all pairs
        that come close are counted again in 64 bits.
        """
        pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        side = 1 << (FRAGMENT_BITS - 1)
        n_a, n_b, shared = F.col("n_a"), F.col("n_b"), F.col("shared")
        both_long = F.least(n_a, n_b) >= LONG_SET
        # Four times as many as are expected to meet by chance.
        hidden = F.when(both_long, 8 + F.pow(F.greatest(n_a, n_b), F.lit(2)) / (1 << 31)).otherwise(0)
        begun = self.overlaps(pairs, sets, range(-side, 1 - side))
        most = shared + F.least(n_a - F.col("size_a"), n_b - F.col("size_b"))
        begun = stored(begun.where(self.linked(n_a, n_b, most + hidden)))
        rest = self.overlaps(begun, sets, range(1 - side, side)).select("a", "b", F.col("shared").alias("more"))
        summed = begun.join(rest, ["a", "b"]).withColumn("shared", shared + F.col("more"))
        close = stored(summed.where(self.linked(n_a, n_b, shared + hidden)).select("a", "b", "n_a", "n_b", "shared", both_long.alias("long")))
        full = lambda x: long.select(F.col("row").alias(x), F.col("full").alias(f"full_{x}"))
        again = close.where("long").select("a", "b", "n_a", "n_b").join(full("a"), "a").join(full("b"), "b")
        again = again.where(self.linked(n_a, n_b, F.size(F.array_intersect("full_a", "full_b"))))
        return stored(close.where(~F.col("long") & self.linked(n_a, n_b, shared)).select("a", "b").unionByName(again.select("a", "b")))

    def links(self, sets: DataFrame, single: DataFrame, long: DataFrame) -> DataFrame:
        """Links (``a``, ``b``) that hold together every group among the sets named in ``single``."""
        index = stored(self.first_tokens(sets, frequent_counters(sets), single))
        lists = index.groupBy("token").agg(F.min("x").alias("y"), F.count("*").alias("sets"))
        index = stored(index.join(stored(lists.where("sets > 1").drop("sets")), "token"))
        central = index.where(F.col("x.row") != F.col("y.row")).where(self.may_link("x", "y"))
        links = self.verify(central.select(F.col("x.row").alias("a"), F.col("y.row").alias("b")), sets, long)

        group = stored(components(links).select(F.col("node").alias("row"), "component"))
        placed = index.select("token", "x", F.col("x.row").alias("row")).join(group, "row", "left")
        placed = stored(placed.select("token", "x", F.coalesce("component", "row").alias("own")))
        main = placed.groupBy("token", "own").count().groupBy("token")
        main = main.agg(F.max_by("own", F.struct("count", "own")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
        strays = placed.join(main, "token").where("own <> main").select("token", F.col("x").alias("y"), F.col("own").alias("other"))
        apart = placed.join(strays, "token").where("own <> other").where(self.may_link("x", "y"))
        return links.unionByName(self.verify(apart.select(F.col("x.row").alias("a"), F.col("y.row").alias("b")), sets, long))


def group_near_copies(
    docs: DataFrame, ngram: int = 5, similar: int = 80, of: int = 100, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles`` and ``component_id``.

    Two documents link if the n-grams they share are at least ``similar`` in
    ``of`` of all n-grams of both; A to Z are lower-cased. ``component_id`` is
    the smallest key that links lead to. Texts without a word have no n-grams
    and link with nothing, and so do rows with a NULL key. Rows that share a key
    are one document, with one of their texts.

    Overlaps of sets below LONG_SET are counted on 32-bit hashes, so for a few
    pairs the overlap is one too high or too low; sizes are exact.
    """
    whole = docs.select(F.col(key).alias("id"), F.explode(F.array(F.sort_array(ngram_set(F.col(text), ngram)))).alias("full"))
    sets = stored_by(
        whole.select(
            "id",
            F.monotonically_increasing_id().alias("row"),
            F.size("full").alias("n"),
            F.struct(F.xxhash64("full").alias("a"), F.xxhash64(F.lit(1), "full").alias("b")).alias("whole"),
            F.array_distinct(F.transform("full", lambda x: F.shiftright(x, 32).cast("int"))).alias("tokens"),
            F.when(F.size("full") >= LONG_SET, F.col("full")).alias("full"),
        ),
        "row",
    )
    # One row stands for all equal sets, and one for each key.
    equal = stored(sets.where("id is not null and n > 0").groupBy("n", "whole").agg(F.min(F.struct("id", "row")).alias("first")))
    single = stored(equal.groupBy("first.id").agg(F.min("first.row").alias("row")))
    group = components(NearCopies(similar, of).links(sets, single, sets.where("full IS NOT NULL"))).select(F.col("node").alias("row"), "component")
    group = stored(group.join(single, "row"))
    group = group.join(group.groupBy("component").agg(F.min("id").alias("component_id")), "component").select("id", "component_id")
    equal = equal.select("n", "whole", F.col("first.id").alias("id")).join(group, "id", "left")
    equal = equal.select("n", "whole", F.coalesce("component_id", "id").alias("component"))
    return sets.select("id", "n", "whole").join(equal, ["n", "whole"], "left").select(
        F.col("id").alias(key),
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )
