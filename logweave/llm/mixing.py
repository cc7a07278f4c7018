"""Interleaves sources to target weights by proportionate-fair scheduling.

The characters of a source are cut into blocks of one size. With weight ``w``
(a share of all slots), block ``i`` of a source may not start before slot
``i / w`` and is due before slot ``(i + 1) / w``. Among the released blocks
the one due earliest goes first. So at any point of the mix no source is a
whole block ahead of its share or behind it. Weights are whole numbers of
slots per cycle, and every cycle repeats the same schedule, so one cycle is
scheduled and documents find their slot by a join.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logweave.llm.stored import stored

# Characters in a block; slots in a cycle when weights follow from the sources' sizes.
BLOCK_CHARS = 20_000
CYCLE_SLOTS = 500
# A cycle for given weights has so many slots at most.
MOST_SLOTS = 1 << 20
# Each source is dealt over stretches of about so many rows, whose sizes are summed up apart.
STRETCH_ROWS = 50_000


def schedule(shares: dict[str, int]) -> list[str]:
    """Sources in the order of a cycle's slots; each has as many slots as its share.

    Ties between blocks due at the same time go to the heavier source, then by name.
    """
    slots = sum(shares.values())
    waiting = [(0, name, 0) for name in shares]  # release, source, number of its block
    heapq.heapify(waiting)
    ready: list[tuple[int, int, str, int]] = []
    order = []
    for now in range(slots):
        while waiting and waiting[0][0] <= now:
            _, name, i = heapq.heappop(waiting)
            due = -(-(i + 1) * slots // shares[name])
            heapq.heappush(ready, (due, -shares[name], name, i))
        _, _, name, i = heapq.heappop(ready)
        order.append(name)
        if i + 1 < shares[name]:
            heapq.heappush(waiting, ((i + 1) * slots // shares[name], name, i + 1))
    return order


def own_shares(chars: dict[str, int], flatness: float, slots: int) -> dict[str, int]:
    """Slots per cycle of each source by its size to the power of ``flatness``, 1 at least."""
    weighed = {name: max(n, 1) ** flatness for name, n in chars.items()}
    total = sum(weighed.values())
    return {name: max(1, round(slots * w / total)) for name, w in weighed.items()}


def exact_shares(weights: dict[str, float], most: int = MOST_SLOTS) -> dict[str, int]:
    """The smallest whole numbers in proportion to ``weights``, read as the decimals they are written as.

    If they add up to more than ``most``, the slots of ``most`` are dealt out by
    largest remainder, 1 at least; a source is then less than one block off
    after a whole cycle.
    """
    exact = {name: Fraction(str(w)) for name, w in weights.items()}
    if any(w <= 0 for w in exact.values()):
        raise ValueError("weights must be above 0")
    scale = math.lcm(*(w.denominator for w in exact.values()))
    whole = {name: int(w * scale) for name, w in exact.items()}
    common = math.gcd(*whole.values())
    total = sum(whole.values())
    if total // max(common, 1) <= most:
        return {name: n // common for name, n in whole.items()}
    shares = {name: n * most // total for name, n in whole.items()}
    by_rest = sorted(whole, key=lambda name: (-(whole[name] * most % total), name))
    for name in by_rest[: most - sum(shares.values())]:
        shares[name] += 1
    return {name: max(1, n) for name, n in shares.items()}


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    flatness: float = 0.5,
    block_chars: int = BLOCK_CHARS,
    slots: int = CYCLE_SLOTS,
) -> DataFrame:
    """``docs`` with their place in the mix: sort by ``slot``, then ``place``.

    Weights are shares of characters by source name, kept exactly (see
    ``exact_shares``). Sources not named get the least weight given. Without
    weights a source weighs its characters to the power of ``flatness``, which
    lifts small sources, rounded to whole ones of ``slots``. Every row stays,
    once: when a source is used up, its slots are empty and the others go on in
    proportion. Within a source the order is shuffled by a hash of the key.
    Rows without source are a source of their own, NULL or empty texts take no
    room, and a text longer than a block keeps its source's next slots free.
    Columns ``slot`` and ``place`` are replaced if ``docs`` has them; all others
    stay, whatever their names. An empty table gives an empty one. The driver
    sees one row per source.

    The result is in the order of the mix. Places are worked out on the lengths of
    the texts, so a document moves once, to its part of the mix. Where keys
    repeat, documents are sorted once more.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in ("slot", "place")]
    rows = docs.select(
        *[F.col(f"`{c}`").alias(f"kept{i}") for i, c in enumerate(kept)],
        F.col(key).alias("key"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
        F.xxhash64(F.col(key), F.lit("mix")).alias("shuffled"),
        F.coalesce(F.char_length(text), F.lit(0)).cast("long").alias("chars"),
    )
    lengths = stored(rows.select("source", "shuffled", "chars"))
    stretch = F.pmod("shuffled", F.lit(lengths.count() // STRETCH_ROWS + 1))
    rows, lengths = rows.withColumn("stretch", stretch), lengths.withColumn("stretch", stretch)
    # Rows per source and stretch are summed in each task first; what is left is small.
    sizes = stored(lengths.groupBy("source", "stretch").agg(F.sum("chars").alias("chars")))
    chars = {r["source"]: r["chars"] for r in sizes.groupBy("source").agg(F.sum("chars").alias("chars")).collect()}
    if weights and chars:
        shares = exact_shares({name: weights.get(name, min(weights.values())) for name in chars})
    else:
        shares = own_shares(chars, flatness, slots)
    turns: dict[str, int] = defaultdict(int)
    cycle = []
    for at, name in enumerate(schedule(shares)):
        cycle.append((name, turns[name], at, shares[name]))
        turns[name] += 1
    cycle = spark.createDataFrame(cycle, "source string, turn long, at long, share long")

    def with_slot(placed: DataFrame) -> DataFrame:
        block = F.floor(F.col("place") / block_chars)
        placed = placed.join(F.broadcast(cycle.where("turn = 0").select("source", "share")), "source")
        placed = placed.withColumns({"cycle": F.floor(block / F.col("share")), "turn": block % F.col("share")}).drop("share")
        slot = F.col("cycle") * sum(shares.values()) + F.col("at")
        return placed.join(F.broadcast(cycle.drop("share")), ["source", "turn"]).withColumn("slot", slot)

    # Where a document starts within its source: the stretches before its own, and the documents before it there.
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("source", "stretch", F.coalesce(F.sum("chars").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("source", "stretch").orderBy("shuffled")
    placed = lengths.withColumns({
        "within": F.coalesce(F.sum("chars").over(own.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "again": F.lag("shuffled").over(own) == F.col("shuffled"),
    }).join(starts, ["source", "stretch"])
    placed = with_slot(placed.withColumn("place", F.col("before") + F.col("within")))

    # The mix is cut into parts; each holds one run of a stretch's documents, told by its first hash.
    parts = placed.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "slot", "place")
    parts = parts.withColumn("part", F.spark_partition_id()).groupBy("source", "stretch", "part")
    parts = parts.agg(F.min("shuffled").alias("first"), F.min("place").alias("start"), F.max("again").alias("again"))
    following = F.lead("first").over(Window.partitionBy("source", "stretch").orderBy("part"))
    parts = stored(parts.withColumn("following", following))
    in_run = (F.col("shuffled") >= F.col("first")) & (F.col("following").isNull() | (F.col("shuffled") < F.col("following")))
    rows = rows.join(parts.drop("again"), ["source", "stretch"]).where(in_run).drop("first", "following")

    run = Window.partitionBy("part", "source", "stretch").orderBy("shuffled", "key").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum("chars").over(run), F.lit(0))
    mixed = with_slot(rows.repartitionByRange("part").withColumn("place", F.col("start") + within))
    # Documents with one key stay together, and the last of them may belong to a later part.
    repeated = parts.agg(F.max("again")).first()[0]
    mixed = mixed.orderBy("slot", "place") if repeated else mixed.sortWithinPartitions("slot", "place")
    return mixed.select(*[F.col(f"kept{i}").alias(c) for i, c in enumerate(kept)], "slot", "place")
