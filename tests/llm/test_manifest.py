"""Manifests against a tree built by plain loops, over made-up rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from logweave.llm.manifest import build_manifest, row_digest


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([hashed(*last[i : i + 2]) for i in range(0, len(last), 2)])
    return levels


def climb(levels, at, digest):
    siblings = []
    for level in levels[:-1]:
        pair = level[at - at % 2 : at - at % 2 + 2]
        siblings += [d for i, d in enumerate(pair) if i != at % 2]
        pair[at % 2] = digest
        digest, at = hashed(*pair), at // 2
    return siblings, digest


def rows_of(spark, sizes):
    """Digests in groups of the given sizes; every third row claims another one."""
    rows = [(lang, i, hashed(str(lang), str(i)), hashed("changed", str(i)) if i % 3 == 0 else None) for lang, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "lang string, id long, leaf string, other string").repartition(5)
    return rows, df.select("lang", "id", F.unhex("leaf").alias("digest"), F.unhex("other").alias("claim"))


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_equals_tree_by_hand(spark, levels):
    rows, df = rows_of(spark, {"b": 13, None: 1, "é": 2, "": 8, "a": 33})
    built = build_manifest(df, "lang", ["id"], levels)
    got = {(r.lang, r.id): r for r in built.prove("claim").collect()}
    langs = [None, "", "a", "b", "é"]
    trees = {lang: levels_of([leaf for of, _, leaf, _ in rows if of == lang]) for lang in langs}
    top = levels_of([trees[lang][-1][0] for lang in langs])
    assert built.root == top[-1][0] and len(got) == len(rows)
    for lang, i, leaf, other in rows:
        below, digest = climb(trees[lang], i, other or leaf)
        above, digest = climb(top, langs.index(lang), digest)
        row = got[lang, i]
        assert (row.subroot, row.folded_root, row.proof_sha256) == (trees[lang][-1][0], digest, hashed(*below, *above))
        assert (row.folded_root == built.root) == (other is None)


def test_one_row_repeated_rows_and_none(spark):
    _, df = rows_of(spark, {"a": 2})
    one = build_manifest(df.where("id = 1"), "lang", ["id"])
    assert one.root == hashed("a", "1") and one.prove("claim").first().proof_sha256 == hashed()
    twice = build_manifest(df.where("id = 1").unionAll(df.where("id = 1")), "lang", ["id"])
    assert twice.root == hashed(one.root, one.root) and twice.prove("claim").count() == 2
    none = build_manifest(df.where("false"), "lang", ["id"])
    assert none.root is None and none.prove("claim").count() == 0


def test_row_digest_tells_null_from_text(spark):
    df = spark.createDataFrame([(7, "é"), (None, "-"), (None, None), (None, "")], "n long, t string")
    digests = [r[0] for r in df.select(row_digest([F.col("n"), F.col("t")])).collect()]
    assert digests == [hashed("1:7", "2:é"), hashed("-", "1:-"), hashed("-", "-"), hashed("-", "0:")]
