"""A quality classifier made of rules over text statistics.

Trees are grown on labelled documents, every path from a root is read as a
conjunctive rule ("few symbols and many different words"), and a lasso logistic
regression keeps the rules that matter and weighs them. The fitted model is a
short list of rules, compiled into a column expression that scores any number
of documents inside Spark's generated code.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.staging import once

# Labelled rows to learn from; of more, those with the lowest hashes are taken.
TRAINING_ROWS = 20_000
TREES, DEPTH, LASSO, SEED = 20, 3, 0.002, 17


def statistics(text: Column) -> Column:
    """A struct of statistics of a text, each a double; shares of an empty text are 0."""
    whole = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.char_length(whole), F.lit(1))
    share = lambda pattern: F.regexp_count(whole, F.lit(pattern)) / chars

    def of_words(word: Column) -> Column:
        return F.struct(
            F.log1p(F.size(word).cast("double")).alias("log_words"),
            (chars / F.size(word)).alias("word_length"),
            (F.size(F.array_distinct(word)) / F.size(word)).alias("different_words"),
            share(r"\p{Lu}").alias("capitals"),
            share(r"[#*$%&|<>=@^~_\\]").alias("symbols"),
            share(r"[!?.,;:]").alias("marks"),
        )

    # Bound to a variable, the split words are made once for all statistics.
    return F.transform(F.array(F.split(whole, " ")), of_words)[0]


@dataclass(frozen=True)
class Rule:
    """Bounds that all hold together: ``(statistic, above, limit)``."""

    bounds: tuple[tuple[str, bool, float], ...]

    def column(self, stats: Column) -> Column:
        held = F.lit(True)
        for name, above, limit in self.bounds:
            held &= stats[name] > limit if above else stats[name] <= limit
        return held.cast("double")


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the score is the logistic function of their sum."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, stats: Column) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total += F.lit(weight) * rule.column(stats)
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """The path to every node below the root, from a tree model's printed form."""
    rules, path = set(), {}
    for line in description.splitlines():
        m = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if m:
            depth = len(m[1])
            path = {d: b for d, b in path.items() if d < depth} | {depth: (names[int(m[2])], m[3] == ">", float(m[4]))}
            rules.add(Rule(tuple(sorted(path.values()))))
    return rules


def with_statistics(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with a struct of the text's statistics, worked out once per row."""
    return once(docs, ["*"], statistics(F.col(text)), name)


def fit_rules(labelled: DataFrame, text: str = "text", label: str = "quality") -> RuleModel:
    """Learn a model from texts labelled 1 (good) or 0; rows without label are left out.

    Call it with at most a few ten thousand rows (see ``labelled_sample``):
    their statistics are kept in the shared checkpoint folder while the trees
    and weights are fitted. With one label alone, or without rows, the model
    has no rules and scores every text as that label's share (1 without rows).
    """
    rows = with_statistics(labelled.select(F.col(text).alias("text"), F.col(label).cast("double").alias("label")), "text", "stats")
    rows = rows.where(F.col("label").isNotNull()).select("label", "stats").checkpoint().coalesce(4)
    count, good = rows.agg(F.count("*"), F.sum("label")).first()
    if not count or good in (0, count):
        return RuleModel(30.0 if not count or good else -30.0, {})
    names = rows.schema["stats"].dataType.names
    vectors = rows.select("label", "stats", array_to_vector(F.array(*[F.col("stats")[n] for n in names])).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featureSubsetStrategy="onethird").fit(vectors)
    rules = sorted(set().union(*(tree_rules(t.toDebugString, names) for t in forest.trees)), key=lambda r: r.bounds)
    if not rules:
        return RuleModel(0.0, {})
    held = rows.select("label", array_to_vector(F.array(*[r.column(F.col("stats")) for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=60).fit(held)
    weights = {r: float(w) for r, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w}
    return RuleModel(float(lasso.intercept), weights)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts of at most ``rows`` labelled documents, chosen by hash: columns ``text`` and ``label``."""
    chosen = (
        labels.where(F.col(label).isNotNull())
        .select(F.col(key).alias("labelled_key"), F.col(label).alias("label"))
        .orderBy(F.xxhash64("labelled_key"), "labelled_key", "label")
        .limit(rows)
    )
    # The limit above bounds what is broadcast.
    return docs.select(F.col(key).alias("text_key"), "text").join(F.broadcast(chosen), F.expr("text_key = labelled_key")).select("text", "label")


def score_quality(docs: DataFrame, model: RuleModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the model's score in column ``score``: 0 to 1, higher for better texts.

    NULL text is scored as an empty one.
    """
    stats = "_statistics"
    scored = with_statistics(docs.drop(score), text, stats)
    return once(scored, ["*"], model.score(F.col(stats)), score).drop(stats)
