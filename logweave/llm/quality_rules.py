"""Quality rules: counts within a text, and lines that many documents of a host share.

Site menus, banners and notices recur on the documents of a host. Normalised
lines are hashed, the distinct documents of each are counted per host, and
lines above the limits are taken out. A document of which little remains is
rejected. Copies of a document share all their lines without being site
furniture, so documents count as different only if the text around the line
differs: a sketch of the other lines, which near copies mostly share, tells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.text import bind, words

# A text needs this many words, and no more than half of them in repeated windows of three.
LEAST_WORDS = 50
MOST_REPEATED = 0.5
SYMBOLS = r"[#*$%&|<>]"

# A line is furniture when more than this many different documents of the host have it,
# and they make up this share of all that have it (among near copies, few sketches differ) ...
MOST_DOCUMENTS = 20
LEAST_DIFFERENT = 0.2
# ... and a document is depleted when less than this share of its characters is left without such lines.
LEAST_LEFT = 0.2


def _window(word: Column, w: Column, i: Column) -> Column:
    """Hash of the word ``w`` at position ``i`` and the two that follow."""
    return F.xxhash64(w, F.get(word, i + 1), F.get(word, i + 2))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows of three whose hash occurs twice or more.

    ``windows`` holds structs of hash ``h`` and position ``i``. Sorted, equal
    windows are neighbours; each covers three words less those that the next one covers.
    """

    def repeated(ordered: Column) -> Column:
        same = lambda s, k: (s["h"] == F.get(ordered, k - 1)["h"]) | (s["h"] == F.get(ordered, k + 1)["h"])
        return F.sort_array(F.transform(F.filter(ordered, same), lambda s: s["i"]))

    def covered(at: Column) -> Column:
        own = F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3))))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    distinct = F.size(F.array_distinct(F.transform(windows, lambda s: s["h"])))
    return F.when(distinct == F.size(windows), 0).otherwise(bind(bind(F.sort_array(windows), repeated), covered))


def text_counts(text: Column) -> Column:
    """A struct of counts of one text, NULL counting as a text without words.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` (words in three-word windows found at least twice).
    """
    whole = F.coalesce(text, F.lit(""))

    def of_lines(line: Column) -> Column:
        return F.size(line) - F.size(F.array_distinct(line))

    def of_words(word: Column) -> Column:
        hashed = F.transform(word, lambda w, i: F.struct(_window(word, w, i).alias("h"), i.alias("i")))
        windows = F.slice(hashed, 1, F.greatest(F.size(word) - 2, F.lit(0)))
        return F.struct(
            F.size(word).cast("long").alias("n_words"),
            F.char_length(F.array_join(word, "")).cast("long").alias("word_chars"),
            F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            bind(F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), of_lines).cast("long").alias("n_dup_lines"),
            bind(windows, _repeated_words).cast("long").alias("n_repeat_words"),
        )

    return bind(words(whole), of_words)


def apply_quality_rules(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    key: str = "doc_id",
    most_documents: int = MOST_DOCUMENTS,
    least_left: float = LEAST_LEFT,
) -> DataFrame:
    """One row per row of ``docs``: its key, counts, removed lines and verdict.

    Columns: ``key``, those of ``text_counts``, ``base_failed``
    (too few words, or mostly repeated ones), ``removed_lines`` (numbers of the text's lines above the limits, from 0), ``left_share`` (of
    characters without them) and ``kept``. Lines are compared lower-cased and
    trimmed. Rows without host share one host; repeated rows count as copies
    and each gets its own verdict.

    Two tables are small against the texts and go through the shared
    checkpoint folder: counts with line hashes, and from there every document
    is found again by the row number given to it once.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    place = F.coalesce(F.col(host).cast("string"), F.lit(""))
    lines = F.transform(
        F.split(whole, "\n"),
        lambda x, i: F.struct(
            F.xxhash64(place, F.trim(F.lower(x))).alias("line"),
            F.char_length(x).alias("chars"),
            i.alias("number"),
            bind(F.split(x, " "), lambda word: F.array_min(F.transform(word, lambda w, k: _window(word, w, k)))).alias("least"),
        ),
    )
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).alias("key"),
        text_counts(F.col(text)).alias("counts"),
        F.filter(lines, lambda x: x["chars"] > 0).alias("lines"),
    ).checkpoint()

    # The sketch of the other lines is their least window hash: the text's least, or its second where the line has it.
    least = F.sort_array(F.array_distinct(F.transform("lines", lambda x: x["least"])))
    at = rows.select("row", F.slice(least, 1, 2).alias("first"), F.explode("lines").alias("x")).select(
        "row", "x.line", "x.chars", "x.number", F.when(F.col("x.least") == F.get("first", F.lit(0)), F.get("first", F.lit(1))).otherwise(F.get("first", F.lit(0))).alias("around")
    )
    # Places per line and sketch first, so that a line found everywhere is counted in many tasks.
    frequent = (
        at.groupBy("line", "around")
        .agg(F.count("*").alias("places"))
        .groupBy("line")
        .agg(F.count("*").alias("different"), F.sum("places").alias("places"))
        .where((F.col("different") > most_documents) & (F.col("different") > LEAST_DIFFERENT * F.col("places")))
        .select("line")
    )
    removed = at.join(frequent, "line").groupBy("row").agg(F.sum("chars").alias("gone"), F.sort_array(F.collect_list("number")).alias("removed_lines"))

    chars = F.greatest(F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + x["chars"]), F.lit(1))
    failed = (F.col("counts.n_words") < LEAST_WORDS) | (F.col("counts.n_repeat_words") > MOST_REPEATED * F.col("counts.n_words"))
    return (
        rows.select("row", "key", "counts", chars.alias("chars"))
        .join(removed, "row", "left")
        .select(
            F.col("key").alias(key),
            "counts.*",
            failed.alias("base_failed"),
            F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
            (1 - F.coalesce(F.col("gone"), F.lit(0)) / F.col("chars")).alias("left_share"),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("left_share") >= least_left))
    )
