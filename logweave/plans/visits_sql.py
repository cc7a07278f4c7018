"""DuckDB SQL stating what the queries of ``visits`` return."""

from __future__ import annotations

from logweave.plans.access_sql import ACCESS_ETL_DAILY_SQL
from logweave.plans.events_sql import EVENT_ETL_DAILY_SQL, EVENT_PARTITION_OVERWRITE_SQL, VALID_MS

# Events in order, each with the number of its visit.
_VISITS = f"""
daily AS ({EVENT_ETL_DAILY_SQL}),
timed AS (SELECT device_id, event_id, {VALID_MS} AS ms FROM daily),
placed AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ms, event_id) AS place FROM timed WHERE ms IS NOT NULL),
gaps AS (SELECT *, ms - lag(ms) OVER (PARTITION BY device_id ORDER BY place) > 1800000 AS late FROM placed),
visits AS (SELECT *, count(*) FILTER (WHERE late) OVER (PARTITION BY device_id ORDER BY place) AS visit FROM gaps)
"""

DEVICE_SESSIONS_SQL = f"""
WITH {_VISITS}
SELECT device_id, make_timestamp(min(ms) * 1000) AS session_start, make_timestamp(max(ms) * 1000) AS session_end,
       count(*) AS events, count(DISTINCT event_id) AS event_ids
FROM visits GROUP BY device_id, visit
"""

EVENT_PAGE_FLOW_SQL = f"""
WITH {_VISITS},
paged AS (SELECT v.*, d.page FROM visits v LEFT JOIN event_dim d ON v.event_id = d.event_id),
steps AS (
  SELECT device_id, page AS from_page, lead(page) OVER w AS to_page, lead(place) OVER w AS next_at
  FROM paged WINDOW w AS (PARTITION BY device_id, visit ORDER BY place)
)
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT device_id) AS devices
FROM steps WHERE next_at IS NOT NULL GROUP BY from_page, to_page
"""

EVENT_FUNNEL_SQL = f"""
WITH {_VISITS},
paged AS (SELECT v.device_id, v.visit, v.place, d.page FROM visits v JOIN event_dim d ON v.event_id = d.event_id),
s1 AS (SELECT device_id, visit, min(place) AS place FROM paged WHERE page = '首页' GROUP BY ALL),
s2 AS (SELECT p.device_id, p.visit, min(p.place) AS place FROM paged p JOIN s1 s ON p.device_id = s.device_id AND p.visit = s.visit AND p.place > s.place WHERE page = '商场' GROUP BY ALL),
s3 AS (SELECT p.device_id, p.visit, min(p.place) AS place FROM paged p JOIN s2 s ON p.device_id = s.device_id AND p.visit = s.visit AND p.place > s.place WHERE page = '优惠券' GROUP BY ALL),
s4 AS (SELECT p.device_id, p.visit, min(p.place) AS place FROM paged p JOIN s3 s ON p.device_id = s.device_id AND p.visit = s.visit AND p.place > s.place WHERE page = '支付' GROUP BY ALL),
steps AS (
  SELECT 1 AS step, '首页' AS page, count(*) AS sessions, count(DISTINCT device_id) AS devices FROM s1
  UNION ALL SELECT 2, '商场', count(*), count(DISTINCT device_id) FROM s2
  UNION ALL SELECT 3, '优惠券', count(*), count(DISTINCT device_id) FROM s3
  UNION ALL SELECT 4, '支付', count(*), count(DISTINCT device_id) FROM s4
)
SELECT *, sessions / nullif((SELECT sessions FROM steps WHERE step = 1), 0) AS share FROM steps
"""

DEVICE_RETENTION_SQL = f"""
WITH stored AS ({EVENT_PARTITION_OVERWRITE_SQL}),
days AS (SELECT DISTINCT device_id, try_cast(dt AS DATE) AS day FROM stored
         WHERE regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_cast(dt AS DATE) IS NOT NULL),
first AS (SELECT device_id, day, min(day) OVER (PARTITION BY device_id) AS first FROM days),
cohorts AS (SELECT first, count(DISTINCT device_id) AS cohort FROM first GROUP BY first)
SELECT strftime(first, '%Y-%m-%d') AS first_dt, (day - first)::INTEGER AS days_after, count(*) AS devices,
       cohort, count(*) / cohort AS share
FROM first JOIN cohorts USING (first) GROUP BY first, day, cohort
"""


def _latest(column: str) -> str:
    known = f"{column} NOT IN ('', '-', 'null')"
    return f"""(list({column} ORDER BY dt DESC, ms DESC NULLS LAST, {column} DESC) FILTER (WHERE {known}))[1] AS {column}"""


DEVICE_PROFILES_SQL = f"""
WITH stored AS ({EVENT_PARTITION_OVERWRITE_SQL}),
timed AS (SELECT *, {VALID_MS} AS ms FROM stored)
SELECT device_id, min(dt) AS first_dt, max(dt) AS last_dt, {_latest("app_version")}, {_latest("channel")}, {_latest("os")}, {_latest("city_id")}
FROM timed WHERE device_id NOT IN ('', '-', 'null') GROUP BY device_id
"""

EVENT_VOLUME_ALERTS_SQL = f"""
WITH daily AS ({EVENT_ETL_DAILY_SQL}),
dates AS (SELECT dt, row_number() OVER (ORDER BY dt) AS day FROM (SELECT DISTINCT dt FROM daily)),
ids AS (SELECT DISTINCT event_id FROM daily),
counted AS (SELECT dt, event_id, count(*) AS n FROM daily GROUP BY ALL),
filled AS (SELECT dates.dt, day, ids.event_id, coalesce(n, 0) AS n FROM dates CROSS JOIN ids LEFT JOIN counted USING (dt, event_id)),
judged AS (SELECT dt, day, event_id, n, avg(n) OVER (PARTITION BY event_id ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline FROM filled)
SELECT dt, event_id, n AS events, baseline, CASE WHEN n < baseline / 2 THEN 'drop' ELSE 'jump' END AS alert
FROM judged WHERE day > 7 AND (n < baseline / 2 OR n > baseline * 2)
"""

ACCESS_RESPONSE_TIMES_SQL = f"""
WITH loaded AS ({ACCESS_ETL_DAILY_SQL}),
timed AS (SELECT dt, domain, CASE WHEN regexp_full_match(bytes, '[0-9]+([.][0-9]+)?') THEN bytes::DOUBLE END AS seconds FROM loaded WHERE source = 'ngnix'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dt, domain ORDER BY seconds NULLS LAST) AS place, count(seconds) OVER (PARTITION BY dt, domain) AS n FROM timed)
SELECT dt, domain, count(*) AS requests, count(*) - count(seconds) AS untimed,
       min(seconds) FILTER (WHERE 100 * place >= 50 * n) AS p50, min(seconds) FILTER (WHERE 100 * place >= 95 * n) AS p95,
       min(seconds) FILTER (WHERE 100 * place >= 99 * n) AS p99, max(seconds) AS slowest
FROM ranked GROUP BY dt, domain
"""
