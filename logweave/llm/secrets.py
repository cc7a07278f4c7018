"""Finds credentials in texts: known forms by pattern, random strings by their characters.

Keys and passwords follow each other's characters at random, words and
identifiers don't. Two Markov models of neighbouring characters are counted,
one on samples labelled as secrets and one on ordinary words, dates and numbers. A string whose
log-likelihood ratio per character favours the first is reported. Spark has no function
for the places of matches, so texts are split at them: the lengths of the
pieces and of the matches give the places.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.text import bind, constant_array

# Kinds in order of listing: the pattern, the group that must be long, and how long.
FORMS = {
    "assign": (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    # In these, a run of at least the length is the same as a run that is then measured.
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
KINDS = [*FORMS, "random"]

# Strings that the models judge: long runs of letters, digits and signs used in keys, with a digit.
# UUIDs are as random as keys, but they name things and open none.
UUID = r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![A-Za-z0-9+/_-])"
CANDIDATE = rf"(?<![A-Za-z0-9+/_-])(?!{UUID})(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{{16,}}"
# Log-likelihood ratio per pair of characters from which a string counts as random.
LEAST_RATIO = 0.5

# Weight of a character's overall frequency against what was seen after the one before it.
PRIOR = 20
# Characters fall into these classes for the models; letters and digits one each, the rest together.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
CLASSES = len(ALPHABET) + 1


def matches(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Places of the leftmost, non-overlapping matches: an array of ``start``, ``end`` and ``value``.

    Positions are code points from 0, ``end`` exclusive. Matches whose
    ``group`` is shorter than ``least`` are left out afterwards.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    held = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))

    def placed(parts: Column) -> Column:
        # Each match starts after the pieces up to it and the matches before it.
        start = F.aggregate(
            F.arrays_zip(F.transform(parts["gaps"], F.char_length).alias("gap"), parts["found"].alias("found"), parts["held"].alias("held")),
            F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int, value: string>>").alias("spans")),
            lambda so_far, x: F.struct(
                (so_far["at"] + x["gap"] + F.coalesce(F.char_length(x["found"]), F.lit(0))).alias("at"),
                F.when(
                    F.char_length(x["held"]) >= least,
                    F.concat(
                        so_far["spans"],
                        F.array(
                            F.struct(
                                (so_far["at"] + x["gap"]).alias("start"),
                                (so_far["at"] + x["gap"] + F.char_length(x["found"])).alias("end"),
                                x["held"].alias("value"),
                            )
                        ),
                    ),
                )
                .otherwise(so_far["spans"])
                .alias("spans"),
            ),
        )
        return start["spans"]

    none = F.array().cast("array<struct<start: int, end: int, value: string>>")
    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), found.alias("found"), held.alias("held"))
    return F.when(text.rlike(pattern), bind(parts, placed)).otherwise(none)


def _pairs(value: Column) -> Column:
    """The string's neighbouring characters, as numbers of pairs of classes."""
    # The place in ALPHABET, from 1; 0, the class of all others, for none.
    classes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return bind(classes, lambda c: F.slice(F.transform(c, lambda a, i: a * CLASSES + F.get(c, i + 1)), 1, F.greatest(F.size(c) - 1, F.lit(0))))


def fit_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios per pair of characters, learnt from labelled strings.

    ``samples`` has columns ``value`` and ``secret`` (boolean); rows with a NULL
    are left out. All samples are counted in Spark; what comes back has at most
    one row per pair of classes and label. Without samples every ratio is 0.
    """
    counted = (
        samples.where("value is not null and secret is not null")
        .select("secret", F.explode(_pairs(F.col("value"))).alias("pair"))
        .groupBy("secret", "pair")
        .count()
        .collect()
    )
    counts = {label: [0] * CLASSES**2 for label in (True, False)}
    for row in counted:
        counts[row["secret"]][row["pair"]] = row["count"]
    secret, plain = _followers(counts[True]), _followers(counts[False])
    return [math.log(s) - math.log(p) for s, p in zip(secret, plain, strict=True)]


def _followers(counts: list[int]) -> list[float]:
    """Probability of each pair's second character after its first.

    After a first character that was seen little, it leans on how often the
    second stands anywhere.
    """
    anywhere = [sum(counts[b::CLASSES]) + 1 for b in range(CLASSES)]
    whole = sum(anywhere)
    out = []
    for a in range(CLASSES):
        own = counts[a * CLASSES : (a + 1) * CLASSES]
        out += [(n + PRIOR * any_ / whole) / (sum(own) + PRIOR) for n, any_ in zip(own, anywhere, strict=True)]
    return out


def ordinary_numbers(spark: SparkSession) -> DataFrame:
    """``value``: the dates of thirty years as file names and page addresses have them, and numbers as long."""
    day = F.date_add(F.lit("2000-01-01").cast("date"), F.col("id").cast("int"))
    forms = [F.date_format(day, form) for form in ("yyyy-MM-dd-", "/yyyy/MM/dd/", "yyyyMMdd_")]
    # A multiplier spreads the numbers over all digits.
    number = F.lpad((F.col("id") * 7_919_317 % 100_000_000).cast("string"), 8, "0")
    return spark.range(30 * 365).select(F.explode(F.array(*forms, F.concat(number, F.lit("-")))).alias("value"))


def samples_of(docs: DataFrame, text: str = "text") -> DataFrame:
    """Labelled strings: values in a known secret form, and ordinary words of the texts, with dates and numbers.

    Words are those of letters and connecting signs, the stuff of identifiers;
    each different word of the texts counts once.
    """
    forms = [F.transform(matches(F.col(text), *form), lambda m: m["value"]) for form in FORMS.values()]
    secret = docs.select(F.explode(F.flatten(F.array(*forms))).alias("value"), F.lit(True).alias("secret"))
    plain = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?<!\S)(?:[A-Z]+|[A-Za-z][a-z]*)(?:[_-][A-Za-z]+)*(?!\S)"), F.lit(0)))).alias("value"))
    plain = plain.groupBy("value").count().select("value").unionByName(ordinary_numbers(docs.sparkSession))
    return secret.unionByName(plain.select("value", F.lit(False).alias("secret")))


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text", found: str = "secrets") -> DataFrame:
    """``docs`` with an array column ``found`` of secrets: ``start``, ``kind`` and ``end``.

    Kinds are those of FORMS, and ``random`` for strings that only the models
    report; they leave out what a known form covers. The array is ordered by
    start, then by the kinds' order. NULL text counts as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    table = constant_array([round(r, 4) for r in ratios], "double")

    def as_kind(spans: Column, kind: str) -> Column:
        return F.transform(spans, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"), m["end"].alias("end")))

    def random(value: Column) -> Column:
        mean = lambda p: F.aggregate(p, F.lit(0.0), lambda total, pair: total + F.get(table, pair)) / F.size(p)
        return bind(_pairs(value), mean) >= LEAST_RATIO

    known = F.flatten(F.array(*[as_kind(matches(whole, *form), kind) for kind, form in FORMS.items()]))
    judged = F.filter(matches(whole, CANDIDATE), lambda m: random(m["value"]))

    def together(base: Column) -> Column:
        new = F.filter(as_kind(judged, "random"), lambda m: ~F.exists(base, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
        names = F.array(*map(F.lit, KINDS))
        return F.transform(
            F.sort_array(F.concat(base, new)),
            lambda m: F.struct(m["start"].alias("start"), F.get(names, m["order"]).alias("kind"), m["end"].alias("end")),
        )

    return docs.withColumn(found, bind(known, together))
