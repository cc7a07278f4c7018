"""Turn a column of JSON uploads into a table, driven by a field list.

A field list ("spec") is a comma-separated list of items, output in list order:

* ``key``            a top-level key; the column is named ``key``;
* ``a.b.key``        a key inside nested objects; the column is named ``key``;
* ``arr[key]``       a key of each element of the top-level array ``arr``; the
                     upload gives one row per element;
* ``arr[orig_info]`` the element's own compact JSON text.

Missing values are sentinels, never NULL: '-' for an absent key, 'null' for a
JSON null, '' when a parent object (or the array) is absent, null or not an
object. An absent, null or non-array array gives one row with '' in the
element columns; an empty array gives no row; a null element gives a row with
'' in the element columns. A string that holds JSON text is a string, not an object or
array, and numbers keep the digits they were written with.

Each level is parsed once into ``map<string,string>`` and held in its own
column (through ``staging.once``, so filters on the output, such as the
row-shape check, read map lookups instead of parsing again).
Everything stays in built-in expressions (no Python UDF), and the explode is
a plain ``Generate`` inside the same stage: flattening adds no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.json import (
    ABSENT,
    NO_PARENT,
    QUOTED,
    array_text_sql,
    element_text_sql,
    marked_sql,
    member_text_sql,
    parse_array_sql,
    parse_object_sql,
    sql_name,
    sql_string,
)
from logweave.operators.staging import once

# Item forms of a field list.
_TOP = re.compile(r"^\w+$")
_NESTED = re.compile(r"^\w+(?:\.\w+)+$")
_ARRAY = re.compile(r"^(\w+)\[(\w+)\]$")

# Element key that stands for the whole element's JSON text.
RAW_ELEMENT = "orig_info"


@dataclass(frozen=True)
class SpecItem:
    kind: str  # 'top', 'nested' or 'array'
    path: tuple[str, ...]  # parents then key; for 'array': (array name, key)
    name: str  # output column

    @property
    def key(self) -> str:
        return self.path[-1]


@dataclass(frozen=True)
class FieldSpec:
    """A parsed field list."""

    items: tuple[SpecItem, ...]

    @classmethod
    def parse(cls, text: str) -> FieldSpec:
        items = []
        for raw in text.split(","):
            item = raw.strip()
            if _TOP.match(item):
                items.append(SpecItem("top", (item,), item))
            elif _NESTED.match(item):
                parts = tuple(item.split("."))
                items.append(SpecItem("nested", parts, parts[-1]))
            elif (m := _ARRAY.match(item)) is not None:
                items.append(SpecItem("array", (m.group(1), m.group(2)), m.group(2)))
            else:
                raise ValueError(f"bad field-list item {raw!r}")
        names = [i.name for i in items]
        dupes = sorted({n for n in names if names.count(n) > 1})
        if dupes:
            raise ValueError(f"field list names these columns twice: {dupes}")
        arrays = {i.path[0] for i in items if i.kind == "array"}
        if len(arrays) > 1:
            raise ValueError(f"field list reads more than one array: {sorted(arrays)}")
        return cls(tuple(items))

    @property
    def names(self) -> list[str]:
        return [i.name for i in self.items]

    @property
    def array_name(self) -> str | None:
        for i in self.items:
            if i.kind == "array":
                return i.path[0]
        return None

    def __str__(self) -> str:
        out = []
        for i in self.items:
            if i.kind == "array":
                out.append(f"{i.path[0]}[{i.path[1]}]")
            else:
                out.append(".".join(i.path))
        return ",".join(out)


# The field list of the daily event table.
EVENT_SPEC = FieldSpec.parse(
    "device_id,upload_id,app_version,channel,tag,device.os,device.geo.city_id,"
    "event_log[seq],event_log[event_id],event_log[event_time],event_log[page]"
)

# The field list of the streaming metrics: event id, device, version, time.
STREAM_SPEC = FieldSpec.parse("event_log[event_id],device_id,app_version,event_log[event_time]")


def _parent_col(path: tuple[str, ...]) -> str:
    return "_obj_" + "_".join(path)


def flatten(
    df: DataFrame,
    spec: FieldSpec,
    payload: str = "payload",
    keep: list[str] | None = None,
    null_as_absent: bool = False,
    overrides: dict[str, Column] | None = None,
    require_object: bool = True,
) -> DataFrame:
    """Flatten the JSON text in ``payload`` by ``spec``.

    Returns ``keep`` columns followed by one string column per spec item.
    Rows whose payload is not a JSON object are dropped when
    ``require_object`` (the default). ``null_as_absent`` reads JSON nulls as
    missing keys. ``overrides`` maps an output name to a column that replaces
    the extracted value (for example a value carried from the envelope).
    """
    keep = list(keep or [])
    overrides = dict(overrides or {})
    p = "_obj"
    carry = keep + [f"_ovr_{k}" for k in overrides]
    staged = df.select(*keep, *[v.alias(f"_ovr_{k}") for k, v in overrides.items()], F.col(payload).alias("_text"))
    staged = once(staged, carry, F.expr(marked_sql("`_text`")), "_marked")
    staged = once(staged, carry, F.expr(parse_object_sql("`_marked`")), p)
    if require_object:
        staged = staged.where(F.col(p).isNotNull())
    carry = carry + [p]

    # One parsed column per distinct parent path, shallow first.
    parents: list[tuple[str, ...]] = []
    for item in spec.items:
        if item.kind == "nested":
            for depth in range(1, len(item.path)):
                prefix = item.path[:depth]
                if prefix not in parents:
                    parents.append(prefix)
    for prefix in parents:
        up = p if len(prefix) == 1 else _parent_col(prefix[:-1])
        member = f"{sql_name(up)}[{sql_string(prefix[-1])}]"
        staged = once(staged, carry, F.expr(parse_object_sql(member, raw=False)), _parent_col(prefix))
        carry.append(_parent_col(prefix))

    arr = spec.array_name
    if arr is not None:
        text, element = f"`{p}`[{sql_string(arr)}]", "`_el`"
        if any(i.kind == "array" and i.key == RAW_ELEMENT for i in spec.items):
            text, element = array_text_sql(text), f"replace(`_el`, '{QUOTED}', '')"
        elements = f"coalesce({parse_array_sql(text)}, array(CAST(NULL AS STRING)))"
        staged = staged.select(*carry, F.explode(F.expr(elements)).alias("_el"))
        staged = once(staged, carry + ["_el"], F.expr(parse_object_sql(element, raw=False)), "_el_obj")

    # The output columns as SQL expressions: one call builds the whole projection.
    outputs = []
    for item in spec.items:
        if item.name in overrides:
            value = sql_name(f"_ovr_{item.name}")
        elif item.kind == "top":
            value = member_text_sql(sql_name(p), item.key, ABSENT, null_as_absent)
        elif item.kind == "nested":
            parent = sql_name(_parent_col(item.path[:-1]))
            inner = member_text_sql(parent, item.key, ABSENT, null_as_absent)
            value = f"CASE WHEN {parent} IS NULL THEN {sql_string(NO_PARENT)} ELSE {inner} END"
        elif item.key == RAW_ELEMENT:
            value = f"coalesce({element_text_sql('`_el`')}, {sql_string(NO_PARENT)})"
        else:
            inner = member_text_sql("`_el_obj`", item.key, ABSENT, null_as_absent)
            value = f"CASE WHEN `_el_obj` IS NULL THEN {sql_string(NO_PARENT)} ELSE {inner} END"
        outputs.append(f"{value} AS {sql_name(item.name)}")
    return staged.selectExpr(*[sql_name(k) for k in keep], *outputs)


def flatten_top_level(
    df: DataFrame,
    keys: list[str],
    payload: str = "payload",
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per payload with top-level keys only: '' when absent, 'null' for JSON null.

    Rows whose payload is not a JSON object are dropped.
    """
    keep = list(keep or [])
    staged = once(df, keep, F.expr(marked_sql(sql_name(payload))), "_marked")
    staged = once(staged, keep, F.expr(parse_object_sql("`_marked`")), "_obj").where(F.col("_obj").isNotNull())
    outputs = [f"{member_text_sql('`_obj`', k, NO_PARENT)} AS {sql_name(k)}" for k in keys]
    return staged.selectExpr(*[sql_name(k) for k in keep], *outputs)


def default_if_empty(df: DataFrame, columns: list[str], default: str) -> DataFrame:
    """Replace values that are exactly '' in ``columns``; NULL and other sentinels stay."""
    cols = set(columns)
    fill = sql_string(default)
    return df.selectExpr(
        *[
            (f"CASE WHEN {sql_name(c)} = '' THEN {fill} ELSE {sql_name(c)} END AS {sql_name(c)}" if c in cols else sql_name(c))
            for c in df.columns
        ]
    )


def default_if_null(df: DataFrame, columns: list[str], default: str) -> DataFrame:
    """Replace NULL in ``columns``; '' and other sentinels stay."""
    cols = set(columns)
    fill = sql_string(default)
    return df.selectExpr(
        *[(f"coalesce({sql_name(c)}, {fill}) AS {sql_name(c)}" if c in cols else sql_name(c)) for c in df.columns]
    )
