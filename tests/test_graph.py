"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from logweave.operators.graph import components


def test_components_match_union_find(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)]  # a long path
    links += [(500, i) for i in range(501, 600)]  # a star around its smallest node
    links += [(999, i) for i in range(700, 760)]  # and around its largest
    links += [(rng.randint(2000, 2100), rng.randint(2000, 2100)) for _ in range(60)] + [(7, 7), (8, None)]
    rng.shuffle(links)
    parent: dict[int, int] = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if b is not None and a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    want = {(x, root(x)) for x in parent}
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
