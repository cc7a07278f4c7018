"""Access-log queries against the DuckDB reference SQL on the given tables."""

from __future__ import annotations

import pytest

from logweave.plans import access, access_sql
from tests.conftest import assert_same_rows

CASES = [
    (access.access_apache, access_sql.ACCESS_APACHE_SQL),
    (access.access_nginx, access_sql.ACCESS_NGINX_SQL),
    (access.cookie_pairs, access_sql.COOKIE_PAIRS_SQL),
    (access.cookie_identity, access_sql.COOKIE_IDENTITY_SQL),
    (access.access_etl_daily, access_sql.ACCESS_ETL_DAILY_SQL),
    (access.access_domain_daily_traffic, access_sql.ACCESS_DOMAIN_DAILY_TRAFFIC_SQL),
    (access.access_status_counts, access_sql.ACCESS_STATUS_COUNTS_SQL),
    (access.access_top_paths, access_sql.ACCESS_TOP_PATHS_SQL),
    (access.access_type_routing, access_sql.ACCESS_TYPE_ROUTING_SQL),
    (access.access_unparsed_lines, access_sql.ACCESS_UNPARSED_LINES_SQL),
    (access.access_hourly_requests, access_sql.ACCESS_HOURLY_REQUESTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(query(spark, root), root, sql)
