"""Takes out lines that repeat an earlier line of the collection, exactly or but for one word.

Two lines are one word apart exactly if leaving out a word of either makes them
equal: the same place in both for a changed word, one place in the longer for a
missing word. So every line would emit its variants, each without one word, as
hashed keys, and equal keys meet. Since one edit leaves the first or the last
half of a line whole, only lines that share a half with another line emit
variants, and only of their other half. Groups of equal keys are reduced to
their earliest line, never to pairs, and the edit between a line and that
earliest one is verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.spread import likely_members, spread_join
from logweave.llm.stored import stored
from logweave.llm.text import ascii_lower, bind, even_spaces
from logweave.operators.staging import once

# Of shorter lines only exact copies are repeats: one word of few may be all that they say.
LEAST_WORDS = 6


def normal_lines(text: Column) -> Column:
    """Lines of a text, A to Z lower-cased, with spaces for other white space."""
    return F.split(even_spaces(ascii_lower(text), keep="\n"), "\n")


def single_spaced(line: Column) -> Column:
    """The words of a line with one space between them."""
    return F.when(F.contains(line, F.lit("  ")), F.array_join(F.array_remove(F.split(line, " "), ""), " ")).otherwise(F.trim(line))


def size_in_words(line: Column) -> Column:
    """Number of words of a single-spaced line that has any."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1


def some_words(line: Column, n: Column) -> Column:
    """The first ``n`` words of a single-spaced line, or the last ``-n``."""
    return F.call_function("substring_index", line, F.lit(" "), n)


def halves(line: Column, size: Column) -> list[tuple[Column, Column, Column]]:
    """Each half of a line as a hash, with the other words and their number.

    Two ways to halve it: as it is, and as a line one word shorter would be.
    """
    found = []
    for n in (F.floor(size / 2).cast("int"), F.floor((size - 1) / 2).cast("int")):
        for side, half, rest in (("first", n, n - size), ("last", -n, size - n)):
            found.append((F.xxhash64(F.lit(side), n, some_words(line, half)), some_words(line, rest), size - n))
    return found


def one_edit(a: Column, b: Column) -> Column:
    """Whether two arrays of words differ in one word: changed, missing or added."""
    longer, shorter = F.when(F.size(a) >= F.size(b), a).otherwise(b), F.when(F.size(a) >= F.size(b), b).otherwise(a)

    def verify(x: Column) -> Column:
        differs = F.transform(x["longer"], lambda w, i: ~w.eqNullSafe(F.get(x["shorter"], i)))
        at = F.array_position(differs, True).cast("int")  # from 1; behind the shorter line at the latest
        rest = lambda words, start: F.slice(words, start, F.size(x["longer"]))
        changed = rest(x["longer"], at + 1) == rest(x["shorter"], at + 1)
        missing = rest(x["longer"], at + 1) == rest(x["shorter"], at)
        return F.when(F.size(x["longer"]) == F.size(x["shorter"]), changed).otherwise(missing)

    return (F.abs(F.size(a) - F.size(b)) <= 1) & bind(F.struct(longer.alias("longer"), shorter.alias("shorter")), verify)


def variants(half: Column) -> Column:
    """Keys of a line that has ``half.key`` in common with others: each ``key`` with whether the line is ``whole`` there.

    One key per place in ``half.rest``, of ``half.size`` words, leaves out the
    word there, and one cuts the whole line there, as if a word had been left
    out. Two lines that share a key at a place differ in the word there, or one
    has a word more.
    """

    def entry(i: Column, after: Column, whole: bool) -> Column:
        key = F.xxhash64(half["key"], i, some_words(half["rest"], i), some_words(half["rest"], after - half["size"]))
        return F.struct(key.alias("key"), F.lit(whole).alias("whole"))

    return F.concat(
        F.transform(F.sequence(F.lit(0), half["size"] - 1), lambda i: entry(i, i + 1, False)),
        F.transform(F.sequence(F.lit(0), half["size"]), lambda i: entry(i, i, True)),
    )


def near_repeats(lines: DataFrame, first: DataFrame) -> DataFrame:
    """``hash`` of each line that is one word apart from a line found earlier.

    ``lines`` has all places of lines (``doc``, ``number``, ``hash``, ``line``),
    ``first`` one row per different line with its ``first`` place and ``halves``.
    """
    parts = stored(first.select("hash", "first.doc", "first.number", F.explode("first.halves").alias("half")))
    common = stored(parts.groupBy("half").agg(F.count("*").alias("lines")).where("lines > 1"))
    near = stored(spread_join(parts, common, "half", "lines").groupBy("hash", "doc", "number").agg(F.collect_list("half").alias("shared")))
    # Rows may share a key, so the hash counts too.
    near = likely_members(lines, near, "hash").join(near.hint("merge"), ["hash", "doc", "number"]).dropDuplicates(["hash"])
    # Numbered in order of their places, lines are compared by one number.
    near = stored(near.orderBy("doc", "number").select(F.monotonically_increasing_id().alias("id"), "hash", "line", "shared"))

    cut = [F.struct(key.alias("key"), rest.alias("rest"), n.alias("size")) for key, rest, n in halves(F.col("line"), F.col("size"))]
    sized = once(near, ["id", "line", "shared"], size_in_words(F.col("line")), "size")
    half = sized.select("id", "shared", F.explode(F.array_distinct(F.array(*cut))).alias("half")).where(F.array_contains("shared", F.col("half.key")))
    keys = stored(half.select("id", F.explode(variants(F.col("half"))).alias("v")).select("id", "v.*"))
    earliest = keys.groupBy("key").agg(
        F.min(F.when(~F.col("whole"), F.col("id"))).alias("cut"), F.min(F.when(F.col("whole"), F.col("id"))).alias("uncut"), F.count("*").alias("lines")
    )
    # A whole line meets lines with a word more; any other meets those too that differ in the word.
    before = F.when(F.col("whole"), F.col("cut")).otherwise(F.least("cut", "uncut"))
    found = spread_join(keys, stored(earliest.where("lines > 1")), "key", "lines").select("id", before.alias("before")).where("before < id").distinct()
    found = stored(found.join(near.select("id", "hash", "line"), "id"))
    earlier = found.groupBy("before").agg(F.count("*").alias("later")).join(near.select(F.col("id").alias("before"), F.col("line").alias("earlier")), "before")
    checked = spread_join(found, stored(earlier), "before", "later").where(one_edit(F.split("line", " "), F.split("earlier", " ")))
    return checked.select("hash").distinct()


def repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", least_words: int = LEAST_WORDS) -> DataFrame:
    """``key`` and ``numbers``: the lines (from 0) of each document that repeat an earlier one.

    Earlier means a smaller key, or a smaller number in the same document. A
    line counts as repeated whatever becomes of the earlier one. Lines of fewer
    than ``least_words`` words are repeated by exact copies only, lines without
    words never. Documents without repeated lines are left out, and so are rows
    with a NULL key; an empty table gives an empty one.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.posexplode(normal_lines(F.col(text))).alias("number", "raw"))
    lines = once(texts, ["doc", "number"], single_spaced(F.col("raw")), "line").where("line <> ''")
    lines = once(lines, ["doc", "number", "line"], size_in_words(F.col("line")), "size")
    parts = F.array_distinct(F.array(*[half for half, _, _ in halves(F.col("line"), F.col("size"))]))
    lines = stored(
        lines.select("doc", "number", F.xxhash64("line").alias("hash"), F.when(F.col("size") >= least_words, F.col("line")).alias("line"), F.when(F.col("size") >= least_words, parts).alias("halves"))
    )
    # One row per different line, with its first place; copies are reduced in each task.
    first = stored(lines.groupBy("hash").agg(F.min(F.struct("doc", "number", "halves")).alias("first"), F.count("*").alias("copies")))
    near = near_repeats(lines.where("line is not null").drop("halves"), first).withColumn("near", F.lit(True))
    known = first.join(near.hint("merge"), "hash", "left").where("copies > 1 or near")
    known = stored(known.select("hash", F.struct("first.doc", "first.number").alias("first"), "copies", F.coalesce("near", F.lit(False)).alias("near")))
    repeated = spread_join(lines.select("doc", "number", "hash"), known, "hash", "copies").where(F.col("near") | (F.struct("doc", "number") > F.col("first")))
    return repeated.groupBy(F.col("doc").alias(key)).agg(F.sort_array(F.collect_set("number")).alias("numbers"))


def remove_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``.

    See ``repeated_lines`` for what counts. Documents of which no word is left
    are copies and go; those that had no word before stay as they are, and so do
    rows with a NULL key. Any further columns are kept, whatever their names.
    """
    found = repeated_lines(docs, text, key, least_words).select(F.col(key).alias("of"), "numbers")

    def left(line: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(line) - 1), F.col("numbers"))
        return F.array_join(F.transform(kept, lambda i: F.get(line, i)), "\n")

    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(found, F.col("row")[key] == F.col("of"), "left")
    whole = F.col("row")[text]
    joined = joined.select("row", "numbers", F.when(F.col("numbers").isNull(), whole).otherwise(bind(F.split(whole, "\n"), left)).alias("left"))
    joined = joined.where(F.col("numbers").isNull() | F.col("left").rlike(r"[^\x20\x09-\x0D]"))
    return joined.select(*[F.col("left").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
