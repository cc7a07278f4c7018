"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs.

A stream run to the end over the topic table must equal these batch answers.
Record values are decoded as UTF-8 text and flattened by the manual
profile's markers with the stream field list, without de-duplication.
"""

from __future__ import annotations

from logweave.plans.events_sql import MANUAL_MARKERS, _element, _text

# Records flattened: event id, device, version, event time; rows with a tab
# or a blank first or last column are dropped.
STREAM_ROWS_SQL = f"""
WITH r AS (SELECT decode(value) AS line FROM topic_records),
j AS (SELECT line, CASE WHEN json_valid(line) THEN line END AS jl FROM r WHERE {MANUAL_MARKERS}),
env AS (
  SELECT CASE WHEN json_type(jl, '$.message') = 'VARCHAR' THEN json_extract_string(jl, '$.message')
              ELSE json_extract(jl, '$.message')::VARCHAR END AS payload
  FROM j WHERE json_type(jl) = 'OBJECT' AND json_type(jl, '$.message') <> 'NULL'
),
p AS (SELECT CASE WHEN json_valid(payload) THEN payload END AS p FROM env),
x AS (
  SELECT p, unnest(CASE WHEN json_type(p, '$.event_log') = 'ARRAY'
                   THEN json_extract(p, '$.event_log[*]') ELSE [NULL::JSON] END) AS el
  FROM p WHERE json_type(p) = 'OBJECT'
),
f AS (
  SELECT {_element('event_id')} AS event_id, {_text('p', '$.device_id')} AS device_id,
         {_text('p', '$.app_version')} AS app_version, {_element('event_time')} AS event_time
  FROM x
)
SELECT * FROM f
WHERE NOT (contains(event_id, chr(9)) OR contains(device_id, chr(9)) OR contains(app_version, chr(9))
           OR contains(event_time, chr(9)))
  AND regexp_matches(event_id, '[^\\x00-\\x20]') AND regexp_matches(event_time, '[^\\x00-\\x20]')
"""

_VALID_MS = (
    "CASE WHEN regexp_full_match(event_time, '[+-]?[0-9]+') "
    "AND TRY_CAST(event_time AS BIGINT) BETWEEN -62135596800000 AND 253402300799999 "
    "THEN TRY_CAST(event_time AS BIGINT) END"
)

STREAM_RUNNING_MINUTE_COUNTS_SQL = f"""
WITH s AS ({STREAM_ROWS_SQL})
SELECT event_id,
       coalesce(strftime(make_timestamp(({_VALID_MS}) * 1000), '%Y-%m-%d %H:%M'), '1970-01-01 00:00') AS minute,
       app_version, count(*) AS events
FROM s GROUP BY ALL
"""

STREAM_RUNNING_PV_UV_SQL = f"""
WITH s AS ({STREAM_ROWS_SQL})
SELECT event_id, count(*) AS pv, count(DISTINCT device_id) AS uv FROM s GROUP BY event_id
"""

STREAM_EVENT_DIM_ENRICHED_SQL = f"""
WITH s AS ({STREAM_ROWS_SQL})
SELECT s.event_id, s.device_id, s.app_version, s.event_time, d.page AS dim_page, d.element, d.action
FROM s LEFT JOIN event_dim d ON s.event_id = d.event_id
"""

STREAM_TOPIC_ARCHIVE_SQL = """
SELECT topic, "partition", "offset", "timestamp", decode(value) AS value,
       strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt
FROM topic_records
"""

STREAM_RUNNING_WORD_COUNTS_SQL = """
WITH t AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS ws
  FROM feed_lines
)
SELECT w AS word, count(*) AS count FROM (SELECT unnest(ws) AS w FROM t) GROUP BY w
"""
