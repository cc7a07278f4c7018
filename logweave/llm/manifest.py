"""Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

Every row is a leaf. Neighbours are hashed together, pair by pair, until one
digest is left for each group of rows, and these are hashed likewise to the root.
A changed row, or one that is missing or added, changes the root.

The tree is stored as rows that know their parent. A row holds the siblings of
several levels (a storey), so that a tree over billions of leaves is four
storeys high. To prove a leaf, a recursive query climbs from it: at each step it
finds the parent's row, appends its siblings and folds them into the digest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.llm.stored import stored

# Levels in a storey: a task hashes up to 2^10 neighbours at once.
LEVELS = 10


def row_digest(columns: list[Column]) -> Column:
    """The digest of a row: of all its values, each with its length in bytes before it, or ``-`` for NULL."""
    written = [F.concat(F.octet_length(c.cast("string")), F.lit(":"), c.cast("string")) for c in columns]
    return F.sha2(F.concat(*[F.coalesce(w, F.lit("-")) for w in written]), 256)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place`` (from 0 by ``order``) and ``total``, both within their ``group``.

    Rows are sorted by ranges, however large a group is, and only the number of
    rows in each range is summed up.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged = stored(ranged.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()))
    parts = ranged.groupBy(group, "part").agg(F.min("at").alias("start"), F.count("*").alias("rows"))
    whole = Window.partitionBy(group)
    before = F.sum("rows").over(whole.orderBy("part")) - F.col("rows")
    parts = parts.select(group, "part", (F.col("start") - before).alias("start"), F.sum("rows").over(whole).alias("total"))
    return ranged.join(parts, [group, "part"]).withColumn("place", F.col("at") - F.col("start")).drop("part", "at", "start")


def climb_block(block: pa.Table, levels: int) -> pa.Table:
    """Neighbours of one storey with the ``siblings`` that each meets on its way up.

    A node without a neighbour meets NULL and is hashed alone. The digest that
    all lead to is the ``top`` of the first.
    """
    block = block.sort_by("place")
    height = min(levels, (block["total"][0].as_py() - 1).bit_length())
    level, met = [digest.hex() for digest in block["digest"].to_pylist()], [[] for _ in range(len(block))]
    for up in range(height):
        for i, siblings in enumerate(met):
            beside = i >> up ^ 1
            siblings.append(bytes.fromhex(level[beside]) if beside < len(level) else None)
        level = [sha256("".join(level[i : i + 2]).encode()).hexdigest() for i in range(0, len(level), 2)]
    top = [bytes.fromhex(level[0])] + [None] * (len(block) - 1)
    return block.append_column("siblings", pa.array(met, pa.list_(pa.binary()))).append_column("top", pa.array(top, pa.binary()))


def build_storeys(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The storeys of all trees, lowest first, and the one node that is left of each tree.

    ``nodes`` has ``tree``, ``node`` (a name), ``place``, ``total`` and ``digest``;
    other columns stay with the lowest storey. A storey adds ``parent``, the name
    of the node above, and ``siblings``.
    """
    storeys, tops = [], []
    while True:
        block = F.shiftright("place", levels)
        schema = T.StructType([*nodes.schema, T.StructField("siblings", T.ArrayType(T.BinaryType())), T.StructField("top", T.BinaryType())])
        grown = nodes.groupBy("tree", block).applyInArrow(lambda table: climb_block(table, levels), schema)
        storeys.append(stored(grown.withColumn("parent", F.concat_ws("/", "tree", F.lit(len(storeys) + 1), block))))
        above = storeys[-1].where("top is not null").select(
            "tree",
            F.col("parent").alias("node"),
            block.alias("place"),
            F.ceil(F.col("total") / (1 << levels)).alias("total"),
            F.col("top").alias("digest"),
        )
        tops.append(above.where("total = 1"))
        nodes = above.where("total > 1")
        if nodes.isEmpty():
            return storeys, reduce(DataFrame.unionByName, tops)


def folded(digest: str, siblings: str, place: str) -> str:
    """SQL: ``digest`` after it was hashed with each of ``siblings``, on the side that ``place`` tells."""
    return f"""aggregate(
        transform({siblings}, (s, i) -> struct(coalesce(lower(hex(s)), '') AS digest, (shiftright({place}, i) & 1) = 1 AS before)),
        {digest},
        (own, s) -> sha2(if(s.before, concat(s.digest, own), concat(own, s.digest)), 256)
    )"""


# Climbs from all leaves at once. The first two storeys grow with the table and
# are joined as such; what lies above is about a millionth of it.
CLIMB_SQL = f"""
WITH RECURSIVE climb (row, parent, digest, siblings) AS (
    SELECT l.row, coalesce(n.parent, l.parent),
           if(n.node IS NULL, l.digest, {folded("l.digest", "n.siblings", "n.place")}),
           if(n.node IS NULL, l.siblings, concat(l.siblings, n.siblings))
    FROM (SELECT row, parent, {folded("claim", "siblings", "place")} AS digest, siblings FROM {{leaves}}) l
    LEFT JOIN {{second}} n ON l.parent = n.node
  UNION ALL
    SELECT c.row, n.parent, {folded("c.digest", "n.siblings", "n.place")}, concat(c.siblings, n.siblings)
    FROM climb c JOIN {{upper}} n ON c.parent = n.node
)
SELECT row.*, digest AS folded_root, sha2(array_join(transform(siblings, s -> lower(hex(s))), ''), 256) AS proof_sha256
FROM climb WHERE parent = '{{root_node}}' LIMIT ALL
"""


@dataclass
class Manifest:
    """A built tree; ``root`` is its digest as hex text, None for an empty table."""

    storeys: list[DataFrame]  # of the groups' trees; the first holds the leaves
    upper: list[DataFrame]  # from the groups' digests to the root
    subroots: DataFrame  # ``tree`` and ``subroot``
    root_node: str
    root: str | None

    def prove(self, claim: str) -> DataFrame:
        """Climbs from every leaf to the root, starting with the digest in column ``claim``.

        ``claim`` is one of the columns given to ``build_manifest``: the digest
        (binary) of the row as it is now, NULL if it is the leaf's own. Returns the
        columns given there, with ``subroot``, ``folded_root`` (where the claim
        leads to) and ``proof_sha256`` (the digest of all siblings on the way, from
        below and left to right), as hex text. A claim is true if its
        ``folded_root`` is the ``root``.
        """
        links = ["node", "parent", "place", "siblings"]
        leaves, above = self.storeys[0], [s.select(links) for s in self.storeys[1:]]
        own = [c for c in leaves.columns if c not in (*links, "total", "top")]
        start = F.lower(F.hex(F.coalesce(claim, "digest")))
        leaves = leaves.select(F.struct(own).alias("row"), "parent", "place", "siblings", start.alias("claim"))
        second = above[0] if above else self.upper[0].select(links).where("false")
        upper = reduce(DataFrame.unionByName, [*above[1:], *[s.select(links) for s in self.upper]])
        query = CLIMB_SQL.replace("{root_node}", self.root_node)
        found = leaves.sparkSession.sql(query, leaves=leaves, second=second, upper=upper)
        return found.join(self.subroots, "tree").drop("tree")


def build_manifest(rows: DataFrame, group: str, order: list[str], levels: int = LEVELS) -> Manifest:
    """The manifest of ``rows``, which have the ``digest`` (binary) of each row of a dataset.

    There is one tree per value of the text column ``group``, with its leaves in
    ``order`` and equal rows as leaves of their own. NULL is a group too, the
    first; the others follow in the order of their bytes. A single leaf is its
    own root, and an empty table has no root. The other columns of ``rows`` stay
    with the leaves; ``tree``, ``node``, ``parent``, ``place``, ``total``,
    ``siblings`` and ``top`` can't be among them.
    """
    trees = rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), group), F.lit(""))).withColumn("node", F.lit("").cast("string"))
    storeys, tops = build_storeys(numbered(stored(trees), "tree", [*order, "digest"]), levels)
    subroots = tops.select("tree", F.lower(F.hex("digest")).alias("subroot"))
    whole = tops.select(F.col("tree").alias("of"), F.lit("root").alias("tree"), "node", "digest")
    upper, root = build_storeys(numbered(whole, "tree", ["of"]), levels)
    last = root.first()
    return Manifest(storeys, upper, stored(subroots), last["node"] if last else "", last["digest"].hex() if last else None)
