"""Epoch-millisecond text to timestamps, minute keys and text layouts.

Logged event times are text. Only an optionally signed decimal integer that
fits in 64 bits and lands in the years 0001 to 9999 counts as an instant;
anything else ('', '-', 'null', words, out-of-range numbers) gives NULL.
Text layouts are always UTC wall-clock time, whatever the session time zone:
they format a ``timestamp_ntz`` built from the epoch by arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Milliseconds since 1970-01-01T00:00Z of 0001-01-01T00:00:00.000Z and of
# 9999-12-31T23:59:59.999Z, the range a timestamp column holds.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"
COMPACT_FORMAT = "yyyyMMddHHmmss"
DATE_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_sql(name: str) -> str:
    """SQL of ``epoch_ms`` for the string column ``name``."""
    col = f"`{name}`"
    as_long = f"CASE WHEN {col} RLIKE '\\\\A[+-]?[0-9]+\\\\z' THEN try_cast({col} AS BIGINT) END"
    return f"CASE WHEN {as_long} BETWEEN {MIN_EPOCH_MS} AND {MAX_EPOCH_MS} THEN {as_long} END"


def utc_wall_clock_sql(ms_sql: str) -> str:
    """SQL of ``utc_wall_clock``: the UTC wall-clock time of epoch milliseconds."""
    days = f"floor(({ms_sql}) / {MS_PER_DAY})"
    return (
        f"CAST(date_from_unix_date(CAST({days} AS INT)) AS TIMESTAMP_NTZ) "
        f"+ make_dt_interval(0, 0, 0, CAST((({ms_sql}) - {days} * {MS_PER_DAY}) / 1000 AS DECIMAL(18,3)))"
    )


def epoch_ms(text: Column | str) -> Column:
    """The text as epoch milliseconds (bigint), or NULL if it is not a valid instant."""
    if isinstance(text, str):
        return F.expr(epoch_ms_sql(text))
    t = text
    as_long = F.when(t.rlike("\\A[+-]?[0-9]+\\z"), t.try_cast("bigint"))
    return F.when(as_long.between(MIN_EPOCH_MS, MAX_EPOCH_MS), as_long)


def epoch_ms_to_timestamp(text: Column | str) -> Column:
    """The instant of valid epoch-millisecond text as a timestamp, else NULL."""
    return F.timestamp_millis(epoch_ms(text))


MS_PER_DAY = 86_400_000


def utc_wall_clock(ms: Column) -> Column:
    """The UTC wall-clock time of epoch milliseconds as ``timestamp_ntz``."""
    days = F.floor(ms / F.lit(MS_PER_DAY))
    ms_of_day = ms - days * F.lit(MS_PER_DAY)
    midnight = F.date_from_unix_date(days.cast("int")).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(secs=(ms_of_day / F.lit(1000)).cast("decimal(18,3)"))


def _wall_text(wall: Column, length: int) -> Column:
    """The first characters of 'yyyy-MM-dd HH:mm:ss'; date_format would pass through the session's time zone."""
    return F.substring(wall.cast("string"), 1, length)


def utc_date_text(ts: Column | str) -> Column:
    """'yyyy-MM-dd' UTC date of a timestamp column."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MS_PER_DAY * 1000))
    return F.date_format(F.date_from_unix_date(days.cast("int")), DATE_FORMAT)


def minute_key(text: Column | str, fallback_minute: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm' of the event time, or ``fallback_minute`` when invalid.

    The fallback is an argument rather than the wall clock, so reruns agree.
    """
    if isinstance(text, str) and isinstance(fallback_minute, str):
        wall = utc_wall_clock_sql(epoch_ms_sql(text))
        fb = "'" + fallback_minute.replace("\\", "\\\\").replace("'", "\\'") + "'"
        return F.expr(f"coalesce(substring(cast({wall} as string), 1, 16), {fb})")
    fb = F.lit(fallback_minute) if isinstance(fallback_minute, str) else fallback_minute
    return F.coalesce(_wall_text(utc_wall_clock(epoch_ms(text)), 16), fb)


def event_date(text: Column | str) -> Column:
    """'yyyy-MM-dd' UTC date of the event time, or NULL when invalid."""
    if isinstance(text, str):
        return F.expr(f"date_format({utc_wall_clock_sql(epoch_ms_sql(text))}, '{DATE_FORMAT}')")
    return F.date_format(utc_wall_clock(epoch_ms(text)), DATE_FORMAT)


def time_formats(text: Column | str) -> list[Column]:
    """The conversions of one event-time text: timestamp, two layouts and back.

    Returns ``event_ts``, ``ts_text`` ('yyyy-MM-dd HH:mm:ss'), ``ts_compact``
    ('yyyyMMddHHmmss') and ``epoch_ms`` (from the timestamp), all NULL when
    the text is not a valid instant.
    """
    ts = epoch_ms_to_timestamp(text)
    wall = utc_wall_clock(epoch_ms(text))
    return [
        ts.alias("event_ts"),
        _wall_text(wall, 19).alias("ts_text"),
        F.translate(_wall_text(wall, 19), "- :", "").alias("ts_compact"),
        F.unix_millis(ts).alias("epoch_ms"),
    ]


def parse_compact(text: Column | str) -> Column:
    """Parse UTC 'yyyyMMddHHmmss' text into epoch milliseconds (NULL when malformed)."""
    return _ntz_to_epoch_ms(F.try_to_timestamp(_col(text), F.lit(COMPACT_FORMAT)).cast("timestamp_ntz"))


def parse_seconds_text(text: Column | str) -> Column:
    """Parse UTC 'yyyy-MM-dd HH:mm:ss' text into epoch milliseconds (NULL when malformed)."""
    return _ntz_to_epoch_ms(F.try_to_timestamp(_col(text), F.lit(SECOND_FORMAT)).cast("timestamp_ntz"))


def _ntz_to_epoch_ms(ntz: Column) -> Column:
    days = F.datediff(F.to_date(ntz), F.lit("1970-01-01").cast("date"))
    ms_of_day = (
        F.hour(ntz) * 3_600_000 + F.minute(ntz) * 60_000 + (F.second(ntz) * 1000)
    ).cast("bigint")
    return days.cast("bigint") * F.lit(MS_PER_DAY) + ms_of_day
