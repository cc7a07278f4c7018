"""Identifiers of web visitors, joined where a chain of requests links them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.graph import components

ID_KINDS = ["uid", "wpid", "u_uid"]


def visitor_groups(rows: DataFrame, kinds: list[str] = ID_KINDS, none: str = "-") -> DataFrame:
    """``id_kind``, ``id_value`` and ``visitor`` of every identifier in the columns ``kinds`` of ``rows``.

    Identifiers in one row belong to one visitor, and so do those that further
    rows link to them. ``visitor`` is the least text 'kind:value' of its group, by
    code points. ``none`` and NULL are no identifiers. Equal combinations are
    merged where they are read, so traffic adds no links.
    """
    ids = F.array(*[F.when(F.col(k) != none, F.concat(F.lit(f"{k}:"), k)) for k in kinds])
    found = rows.select(F.array_compact(ids).alias("ids")).where(F.size("ids") > 0).distinct().checkpoint()
    group = components(found.select(F.col("ids")[0].alias("a"), F.explode("ids").alias("b")))
    every = found.select(F.explode("ids").alias("node")).distinct().join(group, "node", "left")
    kind = F.substring_index("node", ":", 1)
    return every.select(
        kind.alias("id_kind"),
        F.expr("substring(node, locate(':', node) + 1)").alias("id_value"),
        F.coalesce("component", "node").alias("visitor"),
    )
