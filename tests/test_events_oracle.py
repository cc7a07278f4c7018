"""App-event queries against the DuckDB reference SQL on the given tables."""

from __future__ import annotations

import pytest

from logweave.plans import events, events_sql
from tests.conftest import assert_same_rows

CASES = [
    (events.events_manual, events_sql.EVENTS_MANUAL_SQL),
    (events.event_pv_uv, events_sql.EVENT_PV_UV_SQL),
    (events.event_etl_daily, events_sql.EVENT_ETL_DAILY_SQL),
    (events.upload_etl_daily, events_sql.UPLOAD_ETL_DAILY_SQL),
    (events.event_pv_uv_daily, events_sql.EVENT_PV_UV_DAILY_SQL),
    (events.device_daily_activity, events_sql.DEVICE_DAILY_ACTIVITY_SQL),
    (events.event_row_shape_rejects, events_sql.EVENT_ROW_SHAPE_REJECTS_SQL),
    (events.unknown_event_ids, events_sql.UNKNOWN_EVENT_IDS_SQL),
    (events.enrich_event_dim, events_sql.ENRICH_EVENT_DIM_SQL),
    (events.event_pv_uv_by_action, events_sql.EVENT_PV_UV_BY_ACTION_SQL),
    (events.minute_counts, events_sql.MINUTE_COUNTS_SQL),
    (events.event_time_formats, events_sql.EVENT_TIME_FORMATS_SQL),
    (events.late_event_counts, events_sql.LATE_EVENT_COUNTS_SQL),
    (events.event_host_report, events_sql.EVENT_HOST_REPORT_SQL),
    (events.profile_marker_flags, events_sql.PROFILE_MARKER_FLAGS_SQL),
    (events.duplicate_line_report, events_sql.DUPLICATE_LINE_REPORT_SQL),
    (events.resent_payload_report, events_sql.RESENT_PAYLOAD_REPORT_SQL),
    (events.quarantine_invalid_lines, events_sql.QUARANTINE_INVALID_LINES_SQL),
    (events.history_default_if_null, events_sql.HISTORY_DEFAULT_IF_NULL_SQL),
    (events.events_default_if_empty, events_sql.EVENTS_DEFAULT_IF_EMPTY_SQL),
    (events.events_bare, events_sql.EVENTS_BARE_SQL),
    (events.events_flat, events_sql.EVENTS_FLAT_SQL),
    (events.events_manual_received, events_sql.EVENTS_MANUAL_RECEIVED_SQL),
    (events.events_auto_android, events_sql.EVENTS_AUTO_ANDROID_SQL),
    (events.events_auto_ios, events_sql.EVENTS_AUTO_IOS_SQL),
    (events.events_by_profile, events_sql.EVENTS_BY_PROFILE_SQL),
    (events.event_elements_raw, events_sql.EVENT_ELEMENTS_RAW_SQL),
    (events.event_etl_run_audit, events_sql.EVENT_ETL_RUN_AUDIT_SQL),
    (events.event_partition_overwrite, events_sql.EVENT_PARTITION_OVERWRITE_SQL),
    (events.event_city_daily_uv, events_sql.EVENT_CITY_DAILY_UV_SQL),
    (events.event_version_adoption, events_sql.EVENT_VERSION_ADOPTION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(query(spark, root), root, sql)
