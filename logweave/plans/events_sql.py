"""Reference SQL (DuckDB dialect) stating what the app-event queries return.

Each constant is a complete query over views named after the tables
(``app_log_lines``, ``event_dim``, ``event_history``). DuckDB's JSON
functions are an independent parser, so agreement with the Spark plans is a
real check. Tests run these and compare.
"""

from __future__ import annotations


def _text(doc: str, path: str, absent: str = "'-'", null: str = "'null'") -> str:
    """SQL for the text of ``doc`` at ``path`` with the sentinels."""
    return (
        f"CASE WHEN json_type({doc}, '{path}') IS NULL THEN {absent} "
        f"WHEN json_type({doc}, '{path}') = 'NULL' THEN {null} "
        f"WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') "
        f"ELSE json_extract({doc}, '{path}')::VARCHAR END"
    )


def _is_object(doc: str, path: str = "$") -> str:
    return f"coalesce(json_type({doc}, '{path}') = 'OBJECT', false)"


def _element(key: str) -> str:
    return f"CASE WHEN {_is_object('el')} THEN {_text('el', '$.' + key)} ELSE '' END"


# Valid enveloped lines with their payload text (message as text, inline
# objects as their compact JSON).
_ENVELOPES = """
WITH j AS (SELECT a.*, CASE WHEN json_valid(a.line) THEN a.line END AS jl FROM app_log_lines a)
SELECT j.*,
       CASE WHEN json_type(jl, '$.message') = 'VARCHAR' THEN json_extract_string(jl, '$.message')
            ELSE json_extract(jl, '$.message')::VARCHAR END AS payload
FROM j
WHERE json_type(jl) = 'OBJECT' AND json_type(jl, '$.message') <> 'NULL'
"""

MANUAL_MARKERS = (
    "contains(line, 'message') AND contains(line, 'event_log') AND NOT contains(line, 'auto_record_point')"
)

_FLATTEN_COLUMNS = f"""
  {_text('p', '$.device_id')} AS device_id,
  {_text('p', '$.upload_id')} AS upload_id,
  {_text('p', '$.app_version')} AS app_version,
  {_text('p', '$.channel')} AS channel,
  {_text('p', '$.tag')} AS tag,
  CASE WHEN {_is_object('p', '$.device')} THEN {_text('p', '$.device.os')} ELSE '' END AS os,
  CASE WHEN {_is_object('p', '$.device')} AND {_is_object('p', '$.device.geo')}
       THEN {_text('p', '$.device.geo.city_id')} ELSE '' END AS city_id,
  {_element('seq')} AS seq,
  {_element('event_id')} AS event_id,
  {_element('event_time')} AS event_time,
  {_element('page')} AS page
"""


def manual_events_sql(group: str = "") -> str:
    """Manual-profile rows; with ``group`` (such as file_date) payloads merge per group."""
    sel_group = f"{group}, " if group else ""
    return f"""
WITH env AS ({_ENVELOPES}),
payloads AS (
  SELECT DISTINCT {sel_group}p FROM (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS p FROM env WHERE {MANUAL_MARKERS}
  ) WHERE json_type(p) = 'OBJECT'
),
exploded AS (
  SELECT {sel_group}p, unnest(CASE WHEN json_type(p, '$.event_log') = 'ARRAY'
                       THEN json_extract(p, '$.event_log[*]') ELSE [NULL::JSON] END) AS el
  FROM payloads
)
SELECT {sel_group}{_FLATTEN_COLUMNS} FROM exploded
"""


EVENTS_MANUAL_SQL = manual_events_sql()

# Row-shape check of the event table.
ROW_SHAPE_OK = (
    "NOT (contains(device_id, chr(9)) OR contains(upload_id, chr(9)) OR contains(app_version, chr(9)) "
    "OR contains(channel, chr(9)) OR contains(tag, chr(9)) OR contains(os, chr(9)) "
    "OR contains(city_id, chr(9)) OR contains(seq, chr(9)) OR contains(event_id, chr(9)) "
    "OR contains(event_time, chr(9)) OR contains(page, chr(9))) "
    "AND regexp_matches(device_id, '[^\\x00-\\x20]')"
)

EVENT_PV_UV_SQL = f"""
WITH em AS ({EVENTS_MANUAL_SQL})
SELECT event_id, count(*) AS pv, count(DISTINCT device_id) AS uv
FROM em WHERE {ROW_SHAPE_OK} GROUP BY event_id
"""

EVENT_ETL_DAILY_SQL = f"""
WITH em AS ({manual_events_sql('file_date')})
SELECT device_id, upload_id, app_version, channel, tag, os, city_id, seq, event_id, event_time, page,
       strftime(file_date, '%Y-%m-%d') AS dt
FROM em WHERE {ROW_SHAPE_OK}
"""

EVENT_PV_UV_DAILY_SQL = f"""
WITH d AS ({EVENT_ETL_DAILY_SQL})
SELECT dt, event_id, count(*) AS pv, count(DISTINCT device_id) AS uv FROM d GROUP BY dt, event_id
"""

DEVICE_DAILY_ACTIVITY_SQL = f"""
WITH d AS ({EVENT_ETL_DAILY_SQL})
SELECT dt, device_id, count(*) AS events, count(DISTINCT upload_id) AS uploads,
       count(DISTINCT event_id) AS event_ids
FROM d GROUP BY dt, device_id
"""

EVENT_ROW_SHAPE_REJECTS_SQL = f"""
WITH em AS ({EVENTS_MANUAL_SQL}) SELECT * FROM em WHERE NOT ({ROW_SHAPE_OK})
"""

UNKNOWN_EVENT_IDS_SQL = f"""
WITH em AS ({EVENTS_MANUAL_SQL})
SELECT event_id, count(*) AS rows, count(DISTINCT device_id) AS devices
FROM em WHERE {ROW_SHAPE_OK} AND event_id NOT IN (SELECT event_id FROM event_dim)
GROUP BY event_id
"""

ENRICH_EVENT_DIM_SQL = f"""
WITH em AS ({EVENTS_MANUAL_SQL}), ok AS (SELECT * FROM em WHERE {ROW_SHAPE_OK})
SELECT ok.*, d.platform, d.client, d.product, d.page AS dim_page, d.element, d.action
FROM ok LEFT JOIN event_dim d ON ok.event_id = d.event_id
"""

EVENT_PV_UV_BY_ACTION_SQL = f"""
WITH e AS ({ENRICH_EVENT_DIM_SQL})
SELECT dim_page, element, action, count(*) AS pv, count(DISTINCT device_id) AS uv
FROM e GROUP BY dim_page, element, action
"""

# Valid event time: signed decimal integer in 64 bits, within years 1..9999.
VALID_MS = (
    "CASE WHEN regexp_full_match(event_time, '[+-]?[0-9]+') "
    "AND TRY_CAST(event_time AS BIGINT) BETWEEN -62135596800000 AND 253402300799999 "
    "THEN TRY_CAST(event_time AS BIGINT) END"
)

MINUTE_COUNTS_SQL = f"""
WITH em AS ({EVENTS_MANUAL_SQL}),
v AS (SELECT *, {VALID_MS} AS ms FROM em WHERE {ROW_SHAPE_OK})
SELECT event_id,
       coalesce(strftime(make_timestamp(ms * 1000), '%Y-%m-%d %H:%M'), '1970-01-01 00:00') AS minute,
       app_version, count(*) AS events
FROM v GROUP BY ALL
"""

EVENT_TIME_FORMATS_SQL = f"""
WITH em AS ({EVENTS_MANUAL_SQL}),
t AS (SELECT DISTINCT event_time FROM em),
v AS (SELECT event_time, {VALID_MS} AS ms FROM t)
SELECT event_time, make_timestamp(ms * 1000) AS event_ts,
       strftime(make_timestamp(ms * 1000), '%Y-%m-%d %H:%M:%S') AS ts_text,
       strftime(make_timestamp(ms * 1000), '%Y%m%d%H%M%S') AS ts_compact,
       ms AS epoch_ms
FROM v
"""

LATE_EVENT_COUNTS_SQL = f"""
WITH d AS ({EVENT_ETL_DAILY_SQL}),
v AS (SELECT dt, device_id, strftime(make_timestamp({VALID_MS} * 1000), '%Y-%m-%d') AS event_date FROM d)
SELECT dt, event_date, count(*) AS rows, count(DISTINCT device_id) AS devices
FROM v WHERE event_date IS NOT NULL AND event_date < dt GROUP BY dt, event_date
"""

EVENT_HOST_REPORT_SQL = """
WITH j AS (SELECT file_date, CASE WHEN json_valid(line) THEN line END AS jl FROM app_log_lines),
v AS (
  SELECT strftime(file_date, '%Y%m%d') AS report_date,
         coalesce(json_extract_string(jl, '$.host'), 'null') AS host
  FROM j WHERE json_type(jl) = 'OBJECT'
)
SELECT report_date, 'event_etl' AS job, host, count(*) AS line_count,
       report_date || ',event_etl,' || host || ',' || count(*)::VARCHAR AS report_line
FROM v GROUP BY report_date, host
"""

PROFILE_MARKER_FLAGS_SQL = """
SELECT DISTINCT file_name, line_no,
  contains(line, 'message') AS flat,
  contains(line, 'message') AND contains(line, 'event_log') AND NOT contains(line, 'auto_record_point') AS manual,
  contains(line, 'message') AND contains(line, 'event_log') AND contains(line, 'auto_record_point') AS auto_android,
  contains(line, 'message') AND contains(line, 'event_log')
    AND (contains(line, 'FFVCLOAD') OR contains(line, 'FFVCDISAPPEAR')) AS auto_ios
FROM app_log_lines
"""

DUPLICATE_LINE_REPORT_SQL = """
SELECT line, count(*) AS copies, count(DISTINCT file_name) AS files
FROM app_log_lines GROUP BY line HAVING count(*) >= 2
"""

RESENT_PAYLOAD_REPORT_SQL = f"""
WITH env AS ({_ENVELOPES})
SELECT payload AS message, count(*) AS lines, count(DISTINCT line) AS distinct_lines,
       count(DISTINCT json_extract_string(jl, '$.host')) AS hosts
FROM env GROUP BY payload HAVING count(DISTINCT line) >= 2
"""

QUARANTINE_INVALID_LINES_SQL = """
WITH j AS (SELECT DISTINCT file_name, line_no, file_date, line,
                  CASE WHEN json_valid(line) THEN line END AS jl FROM app_log_lines),
m AS (SELECT *, CASE WHEN json_type(jl, '$.message') = 'VARCHAR' THEN json_extract_string(jl, '$.message')
                     ELSE json_extract(jl, '$.message')::VARCHAR END AS msg FROM j),
t AS (
  SELECT *,
    CASE WHEN coalesce(json_type(jl) <> 'OBJECT', true) THEN 'not_object'
         WHEN json_type(jl, '$.message') IS NULL OR json_type(jl, '$.message') = 'NULL' THEN 'no_message'
         WHEN NOT coalesce(json_type(CASE WHEN json_valid(msg) THEN msg END) = 'OBJECT', false)
              THEN 'bad_message' END AS reason
  FROM m
)
SELECT file_name, line_no, file_date, reason, line FROM t WHERE reason IS NOT NULL
"""

HISTORY_DEFAULT_IF_NULL_SQL = """
SELECT coalesce(device_id, 'unknown') AS device_id, coalesce(upload_id, 'unknown') AS upload_id,
       coalesce(app_version, 'unknown') AS app_version, coalesce(channel, 'unknown') AS channel,
       coalesce(tag, 'unknown') AS tag, coalesce(os, 'unknown') AS os, coalesce(city_id, 'unknown') AS city_id,
       coalesce(seq, 'unknown') AS seq, coalesce(event_id, 'unknown') AS event_id,
       coalesce(event_time, 'unknown') AS event_time, coalesce(page, 'unknown') AS page, dt
FROM event_history
"""

EVENTS_DEFAULT_IF_EMPTY_SQL = f"""
WITH em AS ({EVENTS_MANUAL_SQL})
SELECT {", ".join(f"CASE WHEN {c} = '' THEN 'unknown' ELSE {c} END AS {c}" for c in
                  ["device_id", "upload_id", "app_version", "channel", "tag", "os", "city_id", "seq",
                   "event_id", "event_time", "page"])}
FROM em
"""


# Other profiles -------------------------------------------------------------------

ANDROID_MARKERS = "contains(line, 'message') AND contains(line, 'event_log') AND contains(line, 'auto_record_point')"
IOS_MARKERS = (
    "contains(line, 'message') AND contains(line, 'event_log') "
    "AND (contains(line, 'FFVCLOAD') OR contains(line, 'FFVCDISAPPEAR'))"
)


def _text_nulls_absent(doc: str, path: str) -> str:
    """Like ``_text`` but a JSON null reads as an absent key."""
    return _text(doc, path, null="'-'")


def _flatten_columns(text) -> str:
    def el(key: str) -> str:
        return f"CASE WHEN {_is_object('el')} THEN {text('el', '$.' + key)} ELSE '' END"

    return f"""
  {text('p', '$.device_id')} AS device_id,
  {text('p', '$.upload_id')} AS upload_id,
  {text('p', '$.app_version')} AS app_version,
  {text('p', '$.channel')} AS channel,
  {text('p', '$.tag')} AS tag,
  CASE WHEN {_is_object('p', '$.device')} THEN {text('p', '$.device.os')} ELSE '' END AS os,
  CASE WHEN {_is_object('p', '$.device')} AND {_is_object('p', '$.device.geo')}
       THEN {text('p', '$.device.geo.city_id')} ELSE '' END AS city_id,
  {el('seq')} AS seq,
  {el('event_id')} AS event_id,
  {el('event_time')} AS event_time,
  {el('page')} AS page
"""


def profile_events_sql(markers: str) -> str:
    """Rows of a payload-merging enveloped profile with the given marker test."""
    return manual_events_sql().replace(MANUAL_MARKERS, markers)


EVENTS_AUTO_ANDROID_SQL = profile_events_sql(ANDROID_MARKERS)
EVENTS_AUTO_IOS_SQL = profile_events_sql(IOS_MARKERS)

EVENTS_BARE_SQL = f"""
WITH d AS (SELECT DISTINCT line FROM app_log_lines),
j AS (SELECT CASE WHEN json_valid(line) THEN line END AS p FROM d),
payloads AS (SELECT p FROM j WHERE json_type(p) = 'OBJECT'),
exploded AS (
  SELECT p, unnest(CASE WHEN json_type(p, '$.event_log') = 'ARRAY'
                   THEN json_extract(p, '$.event_log[*]') ELSE [NULL::JSON] END) AS el
  FROM payloads
)
SELECT {_FLATTEN_COLUMNS} FROM exploded
"""

EVENTS_FLAT_SQL = f"""
WITH d AS (SELECT DISTINCT line FROM app_log_lines WHERE contains(line, 'message')),
j AS (SELECT line, CASE WHEN json_valid(line) THEN line END AS jl FROM d),
env AS (
  SELECT CASE WHEN json_type(jl, '$.message') = 'VARCHAR' THEN json_extract_string(jl, '$.message')
              ELSE json_extract(jl, '$.message')::VARCHAR END AS payload
  FROM j WHERE json_type(jl) = 'OBJECT' AND json_type(jl, '$.message') <> 'NULL'
),
p AS (SELECT CASE WHEN json_valid(payload) THEN payload END AS p FROM env)
SELECT {_text('p', '$.device_id', "''")} AS device_id, {_text('p', '$.upload_id', "''")} AS upload_id,
       {_text('p', '$.app_version', "''")} AS app_version, {_text('p', '$.channel', "''")} AS channel,
       {_text('p', '$.tag', "''")} AS tag
FROM p WHERE json_type(p) = 'OBJECT'
"""

EVENTS_MANUAL_RECEIVED_SQL = f"""
WITH d AS (SELECT DISTINCT line FROM app_log_lines WHERE {MANUAL_MARKERS}),
j AS (SELECT line, CASE WHEN json_valid(line) THEN line END AS jl FROM d),
env AS (
  SELECT CASE WHEN json_type(jl, '$.message') = 'VARCHAR' THEN json_extract_string(jl, '$.message')
              ELSE json_extract(jl, '$.message')::VARCHAR END AS payload,
         {_text('jl', '$.receive_time', "'-'", "'-'")} AS receive_time
  FROM j WHERE json_type(jl) = 'OBJECT' AND json_type(jl, '$.message') <> 'NULL'
),
payloads AS (
  SELECT p, receive_time FROM (SELECT CASE WHEN json_valid(payload) THEN payload END AS p, receive_time FROM env)
  WHERE json_type(p) = 'OBJECT'
),
exploded AS (
  SELECT p, receive_time, unnest(CASE WHEN json_type(p, '$.event_log') = 'ARRAY'
                                 THEN json_extract(p, '$.event_log[*]') ELSE [NULL::JSON] END) AS el
  FROM payloads
)
SELECT {_flatten_columns(_text_nulls_absent)}, receive_time FROM exploded
"""

EVENTS_BY_PROFILE_SQL = EVENTS_MANUAL_SQL

def _elements_raw_sql() -> str:
    base = manual_events_sql()
    head = base[: base.rindex("SELECT")]
    return head + f"SELECT {_text('p', '$.upload_id')} AS upload_id, CASE WHEN el IS NULL OR json_type(el) = 'NULL' THEN '' ELSE el::VARCHAR END AS orig_info FROM exploded"


EVENT_ELEMENTS_RAW_SQL = _elements_raw_sql()


def _run_audit_sql() -> str:
    flat = manual_events_sql("file_date")
    return f"""
WITH j AS (SELECT file_date, line, CASE WHEN json_valid(line) THEN line END AS jl FROM app_log_lines),
m AS (
  SELECT file_date, line, jl,
         CASE WHEN json_type(jl, '$.message') = 'VARCHAR' THEN json_extract_string(jl, '$.message')
              ELSE json_extract(jl, '$.message')::VARCHAR END AS payload
  FROM j
),
s AS (
  SELECT *, coalesce({MANUAL_MARKERS} AND json_type(jl) = 'OBJECT' AND json_type(jl, '$.message') <> 'NULL'
                     AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false) AS selected
  FROM m
),
reads AS (
  SELECT strftime(file_date, '%Y-%m-%d') AS dt, count(*) AS lines,
         count(*) FILTER (WHERE json_type(jl) = 'OBJECT') AS json_lines,
         count(*) FILTER (WHERE selected) AS selected_lines,
         count(DISTINCT CASE WHEN selected THEN payload END) AS payloads
  FROM s GROUP BY ALL
),
f AS ({flat}),
rows AS (
  SELECT strftime(file_date, '%Y-%m-%d') AS dt, count(*) AS rows_flattened,
         count(*) FILTER (WHERE {ROW_SHAPE_OK}) AS rows_written
  FROM f GROUP BY ALL
)
SELECT reads.dt, lines, json_lines, selected_lines, payloads,
       coalesce(rows_flattened, 0) AS rows_flattened, coalesce(rows_written, 0) AS rows_written
FROM reads LEFT JOIN rows USING (dt)
"""


EVENT_ETL_RUN_AUDIT_SQL = _run_audit_sql()

EVENT_PARTITION_OVERWRITE_SQL = f"""
WITH n AS ({EVENT_ETL_DAILY_SQL})
SELECT device_id, upload_id, app_version, channel, tag, os, city_id, seq, event_id, event_time, page, dt
FROM event_history WHERE dt NOT IN (SELECT DISTINCT dt FROM n)
UNION ALL
SELECT * FROM n
"""

EVENT_CITY_DAILY_UV_SQL = f"""
WITH d AS ({EVENT_ETL_DAILY_SQL})
SELECT dt, city_id, count(*) AS events, count(DISTINCT device_id) AS devices FROM d GROUP BY dt, city_id
"""

EVENT_VERSION_ADOPTION_SQL = f"""
WITH d AS ({EVENT_ETL_DAILY_SQL}),
v AS (SELECT dt, app_version, count(DISTINCT device_id) AS devices FROM d GROUP BY ALL),
t AS (SELECT dt, count(DISTINCT device_id) AS day_devices FROM d GROUP BY ALL)
SELECT v.dt, app_version, devices, day_devices, round(devices / day_devices, 6) AS share
FROM v JOIN t USING (dt)
"""

_UPLOAD_COLUMNS = ", ".join(f"{_text('p', '$.' + key, chr(39) * 2)} AS {key}" for key in ("device_id", "upload_id", "app_version", "device", "note"))

UPLOAD_ETL_DAILY_SQL = f"""
WITH d AS (SELECT DISTINCT file_date, line FROM app_log_lines WHERE contains(line, 'message')),
j AS (SELECT file_date, CASE WHEN json_valid(line) THEN line END AS jl FROM d),
env AS (
  SELECT file_date, CASE WHEN json_type(jl, '$.message') = 'VARCHAR' THEN json_extract_string(jl, '$.message')
                         ELSE json_extract(jl, '$.message')::VARCHAR END AS payload
  FROM j WHERE json_type(jl) = 'OBJECT' AND json_type(jl, '$.message') <> 'NULL'
),
p AS (SELECT file_date, CASE WHEN json_valid(payload) THEN payload END AS p FROM env),
r AS (SELECT {_UPLOAD_COLUMNS}, strftime(file_date, '%Y-%m-%d') AS dt FROM p WHERE json_type(p) = 'OBJECT')
SELECT * FROM r
WHERE NOT contains(concat_ws(' ', device_id, upload_id, app_version, device, note), chr(9))
  AND regexp_matches(device_id, '[^\\x00-\\x20]')
"""
