"""JSON column functions that keep the log's three missing-value sentinels.

Documents are parsed into ``map<string,string>``: unlike a struct schema, a
map tells an absent key (not in the map) from a JSON ``null`` (in the map with
a NULL value). String values come back unquoted, integers as written and
nested objects or arrays as compact JSON text in input key order.

Such a map tells neither a string that holds JSON text from an object, nor how a
decimal number was written. Where that matters, ``marked_sql`` marks both in the
text before it is parsed, and ``unmarked_sql`` takes the marks out of the values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict JSON: no single quotes, no NaN/Infinity, no unquoted control
# characters, no leading zeros.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowComments": "false",
}

# Sentinels written in place of SQL NULL.
ABSENT = "-"  # key missing from its object
JSON_NULL = "null"  # key present with JSON null
NO_PARENT = ""  # a parent object (or the array) is missing, null or not an object

MAP_SCHEMA = "map<string,string>"
ARRAY_SCHEMA = "array<string>"

def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """A Spark SQL identifier for the column ``name``."""
    return "`" + name.replace("`", "``") + "`"


_OPTIONS_SQL = "map(" + ", ".join(f"{sql_string(k)}, {sql_string(v)}" for k, v in STRICT_JSON.items()) + ")"


def only_object_sql(text_sql: str, schema: str) -> str:
    """SQL: the text as one JSON object of the map type ``schema``, NULL if it is anything else.

    The JSON reader stops after the first complete value, so the text is read
    as the first of two elements of an array: text with more behind the object,
    or with a second object, makes no such array. The second element holds a
    checksum of the text, which text that ends the array itself can't give.
    """
    closing = f"CAST(xxhash64({text_sql}) AS STRING)"
    pair = f"""from_json(concat('[', {text_sql}, ',{{"":"', {closing}, '"}}]'), 'array<{schema}>', {_OPTIONS_SQL})"""
    return f"get(get(filter(array({pair}), x -> size(x) = 2 AND CAST(get(x, 1)[''] AS STRING) = {closing}), 0), 0)"


# A code point that no text holds (Unicode keeps it for internal use).
MARK = "\ufdd0"
QUOTED = "\ufdd1"
# A number with a fraction or an exponent, as a value.
_DECIMAL = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?+|[eE][+-]?[0-9]++)"
# Everything up to the next such number: whole strings, integers and what is between.
_BEFORE_DECIMAL = r"""(?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE0-9]))*+"""
# The quote that opens a string holding an object or array.
_JSON_STRING = r"""([:,\[]\s*+)"(?=\s*+[{\[])"""


def marked_decimals_sql(text_sql: str) -> str:
    """SQL: JSON text with each decimal number as a string that starts with MARK."""
    found = rf"[:,\[]\s*+{_DECIMAL}\s*+[,}}\]]"
    marked = f"regexp_replace({text_sql}, {sql_string(rf'\G({_BEFORE_DECIMAL})({_DECIMAL})')}, '$1\"{MARK}$2\"')"
    return f"CASE WHEN {text_sql} RLIKE {sql_string(found)} THEN {marked} ELSE {text_sql} END"


def marked_sql(text_sql: str) -> str:
    """SQL: ``marked_decimals_sql`` with MARK also before JSON text that stands in a string."""
    return f"regexp_replace({marked_decimals_sql(text_sql)}, {sql_string(_JSON_STRING)}, '$1\"{MARK}')"


def unmarked_sql(value_sql: str) -> str:
    """SQL: a value parsed from marked text, as it was written."""
    numbers = f"""regexp_replace({value_sql}, '"{MARK}({_DECIMAL.replace(chr(92), chr(92) * 2)})"', '$1')"""
    return f"CASE WHEN contains({value_sql}, '{MARK}') THEN replace({numbers}, '{MARK}', '') ELSE {value_sql} END"


def parse_object_sql(text_sql: str, raw: bool = True) -> str:
    """SQL: the text as ``map<string,string>``; NULL unless it is one JSON object.

    Blank text, scalars, arrays, truncated text and text with trailing content
    all give NULL.

    ``raw=False`` is for text the JSON reader itself produced (a nested value
    or an array element): it is already one compact JSON value, so nothing can
    follow it.
    """
    if not raw:
        return f"from_json({text_sql}, '{MAP_SCHEMA}', {_OPTIONS_SQL})"
    return only_object_sql(text_sql, MAP_SCHEMA)


def parse_array_sql(text_sql: str) -> str:
    """SQL: the text as ``array<string>`` of element texts; NULL unless a JSON array.

    A JSON ``null`` element stays NULL; an object element is its compact JSON
    text with keys in input order.
    """
    return f"from_json({text_sql}, '{ARRAY_SCHEMA}', {_OPTIONS_SQL})"


def array_text_sql(text_sql: str) -> str:
    """SQL: the compact text of an array with QUOTED behind each opening quote, so that strings stay known."""
    return f"""regexp_replace({text_sql}, '([\\\\[,])"', '$1"{QUOTED}')"""


def element_text_sql(element_sql: str) -> str:
    """SQL: the own JSON text of an element parsed from ``array_text_sql`` of a marked text."""
    bare = f"replace({element_sql}, '{QUOTED}', '')"
    own = f"replace({bare}, '{MARK}', '')"
    string = f"startswith({element_sql}, '{QUOTED}') AND NOT {bare} RLIKE '^{MARK}-?[0-9]'"
    return f"CASE WHEN {string} THEN substring(to_json(array({own})), 2, char_length(to_json(array({own}))) - 2) ELSE {unmarked_sql(bare)} END"


def member_text_sql(obj_sql: str, key: str, absent: str = "-", null_as_absent: bool = False) -> str:
    """SQL: text of a member with sentinels, ``absent`` if missing and 'null' if JSON null.

    The object may come from marked text.

    With ``null_as_absent`` a JSON null reads as a missing key. Being one
    expression string, a wide projection costs one call into the JVM.
    """
    value = unmarked_sql(f"{obj_sql}[{sql_string(key)}]")
    if null_as_absent:
        return f"coalesce({value}, {sql_string(absent)})"
    return (
        f"CASE WHEN map_contains_key({obj_sql}, {sql_string(key)}) "
        f"THEN coalesce({value}, 'null') ELSE {sql_string(absent)} END"
    )


def parse_object(text_sql: str) -> Column:
    """``parse_object_sql`` as a column."""
    return F.expr(parse_object_sql(text_sql))
