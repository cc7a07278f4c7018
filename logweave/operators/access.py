"""Apache and nginx access lines: layouts, routing, cookies and the unified table.

Lines arrive in shipper envelopes (JSON with ``type`` and ``message``). The
envelope is parsed once into ``map<string,variant>`` so the message's JSON
type is known: only a JSON string is an access line. A line is cut at the
delimiters of its layout, one after another; a line that lacks one gives no
row. Both layouts are read in one scan, so the union of the two sources costs
no extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.cookies import cookie_keys, cookie_values, identity_sql
from logweave.functions.json import only_object_sql, sql_name, sql_string
from logweave.operators.staging import once

# What follows "[...] " in each layout: one (field, delimiter) after another. A field runs to the
# first occurrence of its delimiter; None is text that no column takes. The cookie comes last and
# runs to the quote that ends the line. A path starts with the slash of the delimiter before it.
# nginx puts its timing in ``bytes``, the forwarded address in ``refer`` and the referrer in
# ``client_parameter``.
LAYOUTS = {
    "apache": [
        ("domain", ' "'), (None, " /"), ("request", " "), (None, '" '), ("status", " "), ("status_vice", " "),
        ("bytes", ' "'), ("refer", '" "'), ("client_parameter", '" '), (None, ' "'),
    ],
    "nginx": [
        ("domain", ' "'), (None, '" "'), (None, " /"), ("request", " "), (None, '" '), ("status", " "), ("status_vice", " "),
        (None, " "), (None, ' "'), ("bytes", '" "'), ("client_parameter", '" "'), (None, '" "'), ("refer", '" "'),
    ],
}

# Where the domain starts, searched behind the time: Apache keeps the domain and the method free of
# spaces, nginx has the domain between the last bracket and the first quote.
DOMAIN_START = {"apache": r'\] [^ ]++ "[^ ]++ /', "nginx": r'(?s)\] (?:(?!\] [^"]| ").)*+ "'}

FIELDS = [
    "client_ip", "hourkey", "request", "status", "status_vice",
    "bytes", "refer", "client_parameter", "cookie", "domain",
]
IDENTITY = ["uid", "wpid", "u_uid", "city_id", "plaza_id", "promotion_from"]

# Columns of the unified access table, in order.
ACCESS_COLUMNS = [
    "client_ip", "hourkey", "request", "status", "status_vice", "bytes", "refer",
    "client_parameter", "cookie", *IDENTITY, "dt", "source", "domain",
]

# Value of ``source`` for each routed type (the nginx label is spelt 'ngnix').
SOURCE_LABELS = {"apache": "apache", "nginx": "ngnix"}

def envelope_fields(df: DataFrame, keep: list[str], line: str = "line") -> DataFrame:
    """Adds ``valid`` (line is a JSON object), ``type`` (text, NULL if absent or
    null) and ``message`` (NULL unless a JSON string)."""
    staged = once(df, keep, F.expr(only_object_sql(sql_name(line), "map<string,variant>")), "_env")
    env = F.col("_env")
    msg = env["message"]
    return staged.select(
        *keep,
        env.isNotNull().alias("valid"),
        F.variant_get(env["type"], "$", "string").alias("type"),
        F.when(F.schema_of_variant(msg) == "STRING", F.variant_get(msg, "$", "string")).alias("message"),
    )


def _by_type(expr_of) -> str:
    """CASE over the routed types, with ``expr_of(type)`` for each."""
    return "CASE " + " ".join(f"WHEN `type` = '{name}' THEN {expr_of(name)}" for name in LAYOUTS) + " END"


def _taken(delimiter: str) -> int:
    """How many characters of a delimiter the next field doesn't get: a slash is the path's."""
    return len(delimiter.rstrip("/"))


def _next_start(text: str, delimiter: str, start: str) -> str:
    """SQL: behind the first ``delimiter`` from ``start`` on; NULL if there is none."""
    return f"nullif(locate({delimiter}, {text}, {start}), 0) + length(rtrim('/', {delimiter}))"


def cut_lines(df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, ``type``, ``message`` and where its fields start.

    ``_head`` is the text before the domain; ``_starts`` has the place of each
    part of the layout. Both are NULL for a message that doesn't have the whole
    layout. Taking the first place of every delimiter finds the layout wherever
    it fits, so no text is searched twice and long lines cost no more than
    their length.
    """
    kept = [sql_name(k) for k in keep]
    # Any white-space character counts as a space; places stay the same.
    even = df.selectExpr(*kept, "`type`", "`message`", r"translate(`message`, '\t\n\u000b\u000c\r', '     ') AS `_even`")
    # IP, space, any text, space and bracket, any text, colon, time, space.
    place = "nullif(locate(' ', `_even`), 0) + 1"
    for delimiter in ("' ['", "':'", "' '"):
        place = _next_start("`_even`", delimiter, place)
    timed = once(even, [*keep, "type", "message", "_even"], F.expr(place), "_timed")
    found = _by_type(lambda name: f"regexp_instr(substr(`_even`, `_timed`), {sql_string(DOMAIN_START[name])})")
    placed = once(timed, [*keep, "type", "message", "_even"], F.expr(f"`_timed` + nullif({found}, 0) + 1"), "_domain")
    delimiters = _by_type(lambda name: "array(" + ", ".join(sql_string(d) for _, d in LAYOUTS[name]) + ")")
    starts = (
        f"aggregate({delimiters}, array(`_domain`), "
        f"(found, d) -> array_append(found, {_next_start('`_even`', 'd', 'element_at(found, -1)')}))"
    )
    cut = once(placed, [*keep, "type", "message", "_even", "_domain"], F.expr(starts), "_starts")
    whole = "endswith(`message`, '\"') AND element_at(`_starts`, -1) <= length(`message`)"
    return cut.selectExpr(
        *kept, "`type`", "`message`",
        f"CASE WHEN {whole} THEN substr(`_even`, 1, `_domain` - 3) END AS `_head`",
        f"CASE WHEN {whole} THEN `_starts` END AS `_starts`",
    )


def routed_lines(df: DataFrame, keep: list[str], types: tuple[str, ...] = ("apache", "nginx")) -> DataFrame:
    """Envelopes of the routed types with a text message: ``keep``, ``type``, ``message``."""
    env = envelope_fields(df, keep)
    return env.where(F.col("valid") & F.col("type").isin(*types) & F.col("message").isNotNull()).select(
        *keep, "type", "message"
    )


# The time stands in the last bracket before the domain that has a colon and a space behind it.
_TIME = r"(?s)^.* \[(?:(?! \[)[^:])*+:([^ ]*+) "


def _field(field: str) -> str:
    """SQL of one field of a cut message."""
    if field == "client_ip":
        return "substring_index(`_head`, ' ', 1)"
    if field == "hourkey":
        return f"regexp_extract(`_head`, {sql_string(_TIME)}, 1)"
    if field == "cookie":
        return "substr(`message`, element_at(`_starts`, -1), length(`message`) - element_at(`_starts`, -1))"

    def part(name: str) -> str:
        at = [f for f, _ in LAYOUTS[name]].index(field)
        return f"substr(`message`, `_starts`[{at}], `_starts`[{at + 1}] - `_starts`[{at}] - {_taken(LAYOUTS[name][at][1])})"

    return _by_type(part)


def parse_access(df: DataFrame, keep: list[str]) -> DataFrame:
    """Rows whose message has the whole layout of its type, as ``keep``, ``type`` and the ten fields.

    ``df`` has ``type`` and ``message``.
    """
    cut = cut_lines(df, keep).where("`_starts` IS NOT NULL")
    return cut.selectExpr(*[sql_name(k) for k in keep], "`type`", *[f"{_field(f)} AS `{f}`" for f in FIELDS])


def with_identity(df: DataFrame) -> DataFrame:
    """Adds the six cookie identity columns after the existing ones."""
    staged = df.select("*", cookie_keys("cookie").alias("_keys"), cookie_values("cookie").alias("_values"))
    return staged.selectExpr(*[sql_name(c) for c in df.columns], *identity_sql())


def unparsed(df: DataFrame, keep: list[str]) -> DataFrame:
    """Routed envelopes whose message is missing, not text or off-layout."""
    env = envelope_fields(df, keep)
    routed = env.where(F.col("valid") & F.col("type").isin("apache", "nginx"))
    return cut_lines(routed, keep).where("`_starts` IS NULL").select(*keep, "type", "message")


def type_routing(df: DataFrame) -> DataFrame:
    """JSON lines per envelope type, with the parser each type is routed to."""
    env = envelope_fields(df, [])
    counts = env.where(F.col("valid")).groupBy("type").agg(F.count(F.lit(1)).alias("lines"))
    route = F.when(F.col("type").isin("apache", "nginx"), F.col("type")).otherwise(F.lit("dropped"))
    return counts.select("type", "lines", route.alias("route"))


def unified_rows(lines: DataFrame, run: str = "file_date") -> DataFrame:
    """The 18-column access table of daily runs from envelopes with ``run`` and ``line``.

    Repeated (type, message) pairs count once per run; ``dt`` is the run date.
    """
    routed = routed_lines(lines, [run]).distinct()
    parsed = parse_access(routed, [run])
    parsed = with_identity(parsed)
    source = F.when(F.col("type") == "apache", F.lit(SOURCE_LABELS["apache"])).otherwise(
        F.lit(SOURCE_LABELS["nginx"])
    )
    dt = F.date_format(F.col(run), "yyyy-MM-dd") if run == "file_date" else F.col(run)
    return parsed.select(
        *[c for c in ACCESS_COLUMNS if c not in ("dt", "source", "domain")],
        dt.alias("dt"),
        source.alias("source"),
        "domain",
    )


def response_times(rows: DataFrame, percents: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Quantiles of the response time per ``dt`` and ``domain``, from the nginx rows of the access table.

    Their ``bytes`` column holds seconds; other text is ``untimed``. A quantile is
    the least time that occurs and that so many percent of the rows don't exceed.
    Equal times are counted first, so a busy domain costs its different times.
    """
    nginx = rows.where(F.col("source") == SOURCE_LABELS["nginx"])
    seconds = F.when(F.col("bytes").rlike(r"\A[0-9]+(\.[0-9]+)?\z"), F.col("bytes").cast("double"))
    counted = nginx.groupBy("dt", "domain", seconds.alias("seconds")).agg(F.count(F.lit(1)).alias("n"))
    site = Window.partitionBy("dt", "domain")
    timed = F.when(F.col("seconds").isNotNull(), F.col("n")).otherwise(0)
    counted = counted.select("dt", "domain", "seconds", "n", timed.alias("timed")).withColumn("all", F.sum("timed").over(site))
    counted = counted.withColumn("up_to", F.sum("timed").over(site.orderBy("seconds")))
    quantiles = [F.min(F.when(100 * F.col("up_to") >= p * F.col("all"), F.col("seconds"))).alias(f"p{p}") for p in percents]
    return counted.groupBy("dt", "domain").agg(
        F.sum("n").alias("requests"), F.sum(F.col("n") - F.col("timed")).alias("untimed"), *quantiles, F.max("seconds").alias("slowest")
    )
