"""Cookie parsing for access logs.

A pair is ``KEY=VALUE`` found anywhere in the cookie text, left to right and
without overlap: KEY is a run of ASCII word characters, VALUE a non-empty run
of word characters, '-' and '|'. Separators are ignored, so ``x-uid=5`` sets
``uid`` and ``uid=a.b`` gives ``a``. When a key repeats, its last pair wins.

Keys and values come from two ``regexp_extract_all`` calls over the same
pattern, so their arrays line up. The last pair of a key is found with
``array_position`` on the reversed keys: native array functions only, no
lambda functions, so it stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The pair pattern of the access-log loader: key, '=', value.
COOKIE_PAIR_PATTERN = r"([A-Za-z0-9_]+)=([A-Za-z0-9_|-]+)"

# Identity columns taken from the cookie, and the key each one reads.
IDENTITY_KEYS = [
    ("uid", "uid"),
    ("wpid", "wpid"),
    ("u_uid", "U_UID"),
    ("city_id", "city_id"),
    ("plaza_id", "plaza_id"),
    ("promotion_from", "promotion_from"),
]

MISSING = "-"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cookie_keys(cookie: Column | str) -> Column:
    """Keys of all pairs, in order (empty for NULL)."""
    return F.regexp_extract_all(F.coalesce(_col(cookie), F.lit("")), F.lit(COOKIE_PAIR_PATTERN), 1)


def cookie_values(cookie: Column | str) -> Column:
    """Values of all pairs, in the order of ``cookie_keys``."""
    return F.regexp_extract_all(F.coalesce(_col(cookie), F.lit("")), F.lit(COOKIE_PAIR_PATTERN), 2)


def _from_end(keys: Column, key: Column) -> Column:
    """1-based position of the key's last pair counted from the end (0 if absent)."""
    return F.array_position(F.reverse(keys), key)


def cookie_value(keys: Column, values: Column, key: str) -> Column:
    """Value of the last pair with ``key``, or '-' when there is none."""
    back = _from_end(keys, F.lit(key))
    return F.when(back > 0, F.element_at(values, -back.cast("int"))).otherwise(F.lit(MISSING))


def identity_columns(keys: Column, values: Column) -> list[Column]:
    """The six identity columns; ``wpid`` is '-' whenever ``plaza_id`` is present."""
    cols = []
    for name, key in IDENTITY_KEYS:
        value = cookie_value(keys, values, key)
        if name == "wpid":
            value = F.when(F.array_contains(keys, F.lit("plaza_id")), F.lit(MISSING)).otherwise(value)
        cols.append(value.alias(name))
    return cols


def identity_sql(keys: str = "`_keys`", values: str = "`_values`") -> list[str]:
    """The six identity columns as SQL expressions over key and value array columns,
    for building a projection in one call."""
    out = []
    for name, key in IDENTITY_KEYS:
        back = f"array_position(reverse({keys}), '{key}')"
        value = f"CASE WHEN {back} > 0 THEN element_at({values}, -CAST({back} AS INT)) ELSE '{MISSING}' END"
        if name == "wpid":
            value = f"CASE WHEN array_contains({keys}, 'plaza_id') THEN '{MISSING}' ELSE {value} END"
        out.append(f"{value} AS `{name}`")
    return out


def last_pair_rows(df: DataFrame, keep: list[str], cookie: str = "cookie") -> DataFrame:
    """One row per ``keep`` row and distinct cookie key, with the key's last value.

    Each pair is exploded with its position and kept when no later pair has
    the same key. No shuffle: rows stay in the partition they came from.
    """
    staged = df.select(*keep, cookie_keys(cookie).alias("_keys"), cookie_values(cookie).alias("_values"))
    exploded = staged.select(
        *keep, "_keys", F.posexplode(F.arrays_zip(F.col("_keys").alias("k"), F.col("_values").alias("v")))
    )
    last = F.col("pos") == F.size("_keys") - _from_end(F.col("_keys"), F.col("col")["k"])
    return exploded.where(last).select(
        *keep, F.col("col")["k"].alias("cookie_key"), F.col("col")["v"].alias("cookie_value")
    )
