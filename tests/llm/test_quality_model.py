"""The rule ensemble on texts made up for the tests: held-out accuracy and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from logweave.llm.quality_model import fit_rules, labelled_sample, score_quality, tree_rules
from tests.llm.helpers import documents


def made(rng, good):
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 200))]
    if good:
        return " ".join(words) + "."
    return rng.choice([" ".join(w.upper() + "!!" for w in words), " ".join(f"{w}$$$" for w in words), " ".join([words[0]] * 90)])


def test_held_out_accuracy(spark):
    rng = random.Random(12)
    truth = [rng.random() < 0.8 for _ in range(500)]
    docs = documents(spark, [made(rng, good) for good in truth])
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(truth[:300], 1)] + [(5000, None)], "doc_id long, quality int")
    model = fit_rules(labelled_sample(docs, labels), label="label")
    rows = score_quality(docs.withColumn("score", F.lit("x")).where("doc_id > 300"), model).collect()
    right = sum((r.score >= 0.3) == truth[r.doc_id - 1] for r in rows)
    assert len(rows) == 200 and right >= 196
    odd = score_quality(documents(spark, ["", None, "x" * 200_000, " \n "]), model).collect()
    assert all(0 <= r.score <= 1 for r in odd) and odd[0].score == odd[1].score


def test_without_both_labels(spark):
    docs = documents(spark, ["a b", "c"])
    for labels, want in ([], 1.0), ([(1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0):
        model = fit_rules(labelled_sample(docs, spark.createDataFrame(labels, "doc_id long, quality int")), label="label")
        assert [round(r.score, 6) for r in score_quality(docs, model).collect()] == [want] * 2


def test_rules_are_paths():
    printed = "DecisionTree\n  If (feature 0 <= 0.5)\n   If (feature 1 <= 2.0)\n    Predict: 0.0\n   Else (feature 1 > 2.0)\n    Predict: 1.0\n  Else (feature 0 > 0.5)\n   Predict: 1.0\n"
    got = {r.bounds for r in tree_rules(printed, ["a", "b"])}
    a, b = ("a", False, 0.5), ("b", False, 2.0)
    assert got == {(a,), (a, b), (a, ("b", True, 2.0)), (("a", True, 0.5),)}
