"""Reference SQL (DuckDB dialect) for the offset and word-count queries."""

from __future__ import annotations

_RANGES = """
SELECT topic, "partition", min("offset") AS earliest_offset, max("offset") + 1 AS latest_offset
FROM topic_records GROUP BY topic, "partition"
"""

_SAVED = """
SELECT topic, "partition", arg_max(from_offset, batch_id) AS saved_from, arg_max(until_offset, batch_id) AS saved_until
FROM offset_ledger GROUP BY topic, "partition"
"""

RESUME_START_OFFSETS_SQL = f"""
WITH r AS ({_RANGES}), s AS ({_SAVED}),
j AS (SELECT r.*, s.saved_from FROM r LEFT JOIN s USING (topic, "partition")),
f AS (SELECT (SELECT count(*) FROM offset_ledger) = 0 AS empty,
             coalesce(bool_or(saved_from < earliest_offset), false) AS below FROM j)
SELECT topic, "partition", earliest_offset, latest_offset,
       CASE WHEN f.empty THEN latest_offset WHEN f.below THEN earliest_offset
            ELSE coalesce(saved_from, earliest_offset) END AS start_offset
FROM j, f
"""

REPLAY_FROM_LEDGER_SQL = f"""
WITH st AS ({RESUME_START_OFFSETS_SQL})
SELECT t.topic, t."partition", t."offset", t."timestamp", t.value
FROM topic_records t JOIN st USING (topic, "partition") WHERE t."offset" >= st.start_offset
"""

CONSUMER_LAG_SQL = f"""
WITH r AS ({_RANGES}), s AS ({_SAVED})
SELECT topic, "partition", latest_offset, saved_until AS committed_offset, latest_offset - saved_until AS lag
FROM r LEFT JOIN s USING (topic, "partition")
"""

WORD_COUNTS_BATCH_SQL = """
WITH t AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS ws
  FROM feed_lines
)
SELECT w AS word, count(*) AS count FROM (SELECT unnest(ws) AS w FROM t) GROUP BY w
"""
