"""Offset and word-count queries against the DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from logweave.operators import offsets
from logweave.plans import topic, topic_sql
from tests.conftest import assert_same_rows

CASES = [
    (topic.resume_start_offsets, topic_sql.RESUME_START_OFFSETS_SQL),
    (topic.replay_from_ledger, topic_sql.REPLAY_FROM_LEDGER_SQL),
    (topic.consumer_lag, topic_sql.CONSUMER_LAG_SQL),
    (topic.word_counts_batch, topic_sql.WORD_COUNTS_BATCH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(query(spark, root), root, sql)


def _records(spark, rows):
    return spark.createDataFrame(
        [(t, p, o, dt.datetime(2026, 3, 1), b"x") for t, p, o in rows],
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
    )


def _ledger(spark, rows):
    return spark.createDataFrame(
        [(b, t, p, f, u, dt.datetime(2026, 3, 1)) for b, t, p, f, u in rows], topic.LEDGER_SCHEMA
    )


# Two partitions with earliest (10, 20) and latest (50, 60).
RETAINED = [("t", 0, o) for o in range(10, 50)] + [("t", 1, o) for o in range(20, 60)]


def _starts(spark, ledger_rows):
    got = offsets.start_offsets(_records(spark, RETAINED), _ledger(spark, ledger_rows)).collect()
    return {r["partition"]: r["start_offset"] for r in got}


def test_empty_ledger_starts_at_latest(spark):
    assert _starts(spark, []) == {0: 50, 1: 60}


def test_saved_offsets_resume_there(spark):
    assert _starts(spark, [(1, "t", 0, 10, 15), (1, "t", 1, 30, 35)]) == {0: 10, 1: 30}


def test_one_offset_below_retention_resets_all(spark):
    assert _starts(spark, [(1, "t", 0, 9, 15), (1, "t", 1, 30, 35)]) == {0: 10, 1: 20}


def test_newest_batch_wins_and_gone_partitions_are_ignored(spark):
    ledger = [(1, "t", 0, 5, 12), (2, "t", 0, 12, 20), (2, "t", 9, 1, 2)]
    # Partition 1 has no ledger row, so it starts at its earliest offset.
    assert _starts(spark, ledger) == {0: 12, 1: 20}


def test_missing_ledger_reads_as_empty(spark, scratch_dir):
    assert topic.read_ledger(spark, f"{scratch_dir}/no-such-ledger").count() == 0
