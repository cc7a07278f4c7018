"""Reference SQL (DuckDB dialect) stating what the access-log queries return.

DuckDB parses the JSON, and lines are read by the number of each quoted part.
That holds for lines without quotes inside their fields, so agreement with the
Spark plans on such lines is an independent check. Tests run these and compare.
"""

from __future__ import annotations

from logweave.functions.cookies import COOKIE_PAIR_PATTERN

_ENVELOPES = """
WITH j AS (SELECT *, CASE WHEN json_valid(line) THEN line END AS jl FROM access_log_lines)
SELECT file_name, line_no, file_date,
       coalesce(json_type(jl) = 'OBJECT', false) AS valid,
       json_extract_string(jl, '$.type') AS type,
       CASE WHEN json_type(jl, '$.message') = 'VARCHAR' THEN json_extract_string(jl, '$.message') END AS message
FROM j
"""

# Quoted parts of a line: text outside quotes has odd numbers, text inside even ones.
_PARTS = """
SELECT *, string_split(message, '"') AS q, string_split(string_split(message, '"')[1], ' [')[-1] AS dated,
       CASE type WHEN 'apache' THEN 2 WHEN 'nginx' THEN 4 END AS r,
       CASE type WHEN 'apache' THEN 9 WHEN 'nginx' THEN 15 END AS n_parts
FROM ({envelopes}) e
WHERE valid AND type IN ('apache', 'nginx')
"""

# Whether the whole layout is there.
_WHOLE = "coalesce(len(q) = n_parts AND q[-1] = '', false)"

_FIELDS = "f.client_ip, f.hourkey, f.request, f.status, f.status_vice, f.bytes, f.refer, f.client_parameter, f.cookie, f.domain"


def _parsed(types: str, key: str) -> str:
    return f"""
SELECT DISTINCT {key}, type, {{
  'client_ip': split_part(q[1], ' ', 1), 'hourkey': split_part(substr(dated, instr(dated, ':') + 1), ' ', 1),
  'domain': rtrim(substr(dated, instr(dated, '] ') + 2)), 'request': split_part(substr(q[r], instr(q[r], ' /') + 1), ' ', 1),
  'status': split_part(q[r + 1], ' ', 2), 'status_vice': split_part(q[r + 1], ' ', 3),
  'bytes': CASE type WHEN 'apache' THEN split_part(q[3], ' ', 4) ELSE q[6] END,
  'refer': CASE type WHEN 'apache' THEN q[4] ELSE q[12] END,
  'client_parameter': CASE type WHEN 'apache' THEN q[6] ELSE q[8] END,
  'cookie': q[-2]}} AS f
FROM ({_PARTS.format(envelopes=_ENVELOPES)}) p WHERE type IN ({types}) AND {_WHOLE}
"""


def _both(key: str) -> str:
    return _parsed("'apache', 'nginx'", key)


ACCESS_APACHE_SQL = f"""
SELECT file_name, line_no, {_FIELDS} FROM ({_parsed("'apache'", 'file_name, line_no')})
"""

ACCESS_NGINX_SQL = f"""
SELECT file_name, line_no, {_FIELDS} FROM ({_parsed("'nginx'", 'file_name, line_no')})
"""

COOKIE_PAIRS_SQL = f"""
WITH p AS (
  SELECT file_name, line_no,
         regexp_extract_all(f.cookie, '{COOKIE_PAIR_PATTERN}', 1) AS ks,
         regexp_extract_all(f.cookie, '{COOKIE_PAIR_PATTERN}', 2) AS vs
  FROM ({_both('file_name, line_no')})
),
u AS (SELECT file_name, line_no, unnest(ks) AS k, unnest(vs) AS v, unnest(range(1, len(ks) + 1)) AS i FROM p)
SELECT file_name, line_no, k AS cookie_key, arg_max(v, i) AS cookie_value FROM u GROUP BY file_name, line_no, k
"""


def _cookie(cookie: str, key: str) -> str:
    return (
        f"coalesce(list_last(list_filter(list_zip(regexp_extract_all({cookie}, '{COOKIE_PAIR_PATTERN}', 1), "
        f"regexp_extract_all({cookie}, '{COOKIE_PAIR_PATTERN}', 2)), lambda x: x[1] = '{key}'))[2], '-')"
    )


def _has(cookie: str, key: str) -> str:
    return f"list_contains(regexp_extract_all({cookie}, '{COOKIE_PAIR_PATTERN}', 1), '{key}')"


def _identity(cookie: str) -> str:
    return f"""
  {_cookie(cookie, 'uid')} AS uid,
  CASE WHEN {_has(cookie, 'plaza_id')} THEN '-' ELSE {_cookie(cookie, 'wpid')} END AS wpid,
  {_cookie(cookie, 'U_UID')} AS u_uid,
  {_cookie(cookie, 'city_id')} AS city_id,
  {_cookie(cookie, 'plaza_id')} AS plaza_id,
  {_cookie(cookie, 'promotion_from')} AS promotion_from
"""


COOKIE_IDENTITY_SQL = f"""
SELECT file_name, line_no, {_identity('f.cookie')} FROM ({_both('file_name, line_no')})
"""

ACCESS_ETL_DAILY_SQL = f"""
WITH r AS ({_both('file_date, message')})
SELECT {_FIELDS.replace(', f.domain', '')}, {_identity('f.cookie')},
       strftime(file_date, '%Y-%m-%d') AS dt,
       CASE WHEN type = 'apache' THEN 'apache' ELSE 'ngnix' END AS source, f.domain AS domain
FROM r
"""

ACCESS_DOMAIN_DAILY_TRAFFIC_SQL = f"""
WITH a AS ({ACCESS_ETL_DAILY_SQL})
SELECT dt, source, domain, count(*) AS requests, count(DISTINCT client_ip) AS clients,
       count(DISTINCT CASE WHEN uid <> '-' THEN uid END) AS users
FROM a GROUP BY dt, source, domain
"""

ACCESS_STATUS_COUNTS_SQL = f"""
WITH a AS ({ACCESS_ETL_DAILY_SQL})
SELECT dt, domain, status, count(*) AS requests FROM a GROUP BY dt, domain, status
"""

ACCESS_TOP_PATHS_SQL = f"""
WITH a AS ({ACCESS_ETL_DAILY_SQL}),
c AS (SELECT domain, split_part(request, '?', 1) AS path, count(*) AS requests FROM a GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY domain ORDER BY requests DESC, path COLLATE "binary" ASC) AS rank FROM c)
SELECT domain, path, requests, rank::INTEGER AS rank FROM r WHERE rank <= 10
"""

ACCESS_TYPE_ROUTING_SQL = f"""
SELECT type, count(*) AS lines,
       CASE WHEN type IN ('apache', 'nginx') THEN type ELSE 'dropped' END AS route
FROM ({_ENVELOPES}) e WHERE valid GROUP BY type
"""

ACCESS_UNPARSED_LINES_SQL = f"""
SELECT DISTINCT file_name, line_no, type, message FROM ({_PARTS.format(envelopes=_ENVELOPES)}) p WHERE NOT {_WHOLE}
"""

ACCESS_HOURLY_REQUESTS_SQL = f"""
WITH a AS ({ACCESS_ETL_DAILY_SQL})
SELECT dt, domain, substr(hourkey, 1, 2) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE starts_with(status, '5')) AS server_errors,
       count(*) FILTER (WHERE starts_with(status, '4')) AS client_errors
FROM a GROUP BY ALL
"""
