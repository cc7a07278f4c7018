"""Visits, devices and visitors: reference SQL on the tables, and made-up rows with edge cases."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from logweave.operators import devices, visits
from logweave.operators.visitors import visitor_groups
from logweave.plans import access_sql, visits as plans, visits_sql
from tests.conftest import assert_same_rows, duck, rows_of_spark

CASES = [
    (plans.device_sessions, visits_sql.DEVICE_SESSIONS_SQL),
    (plans.event_page_flow, visits_sql.EVENT_PAGE_FLOW_SQL),
    (plans.event_funnel, visits_sql.EVENT_FUNNEL_SQL),
    (plans.device_retention, visits_sql.DEVICE_RETENTION_SQL),
    (plans.device_profiles, visits_sql.DEVICE_PROFILES_SQL),
    (plans.event_volume_alerts, visits_sql.EVENT_VOLUME_ALERTS_SQL),
    (plans.access_response_times, visits_sql.ACCESS_RESPONSE_TIMES_SQL),
]
MINUTE = 60_000
EVENTS = "device_id string, event_id string, event_time string"


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(query(spark, root), root, sql)


def visits_by_hand(rows, gap):
    """Each visit as its device and its (time, event id) pairs in order."""
    found = []
    for device in {r[0] for r in rows}:
        events = sorted((int(t), e) for d, e, t in rows if d == device and t.lstrip("-").isdigit())
        for i, event in enumerate(events):
            if i == 0 or event[0] - events[i - 1][0] > gap:
                found.append((device, []))
            found[-1][1].append(event)
    return found


@pytest.fixture(scope="module")
def made_up():
    """Gaps of 30 minutes exactly and one millisecond more, repeated rows, times before 1970 and no times."""
    random.seed(4)
    rows = [("busy", random.choice("abc"), str(i * MINUTE // 2)) for i in range(600)] + [("odd", "a", "-"), ("", "a", "")]
    for device in "pqrs":
        time = -5 * 60 * MINUTE
        for _ in range(80):
            time += random.choice([0, 0, 1, MINUTE, 29 * MINUTE, 30 * MINUTE, 30 * MINUTE + 1, 200 * MINUTE])
            rows += [(device, random.choice("abcd"), str(time))] * random.choice([1, 1, 3])
    random.shuffle(rows)
    return rows


def test_sessions_by_hand(spark, made_up):
    got = visits.device_sessions(spark.createDataFrame(made_up, EVENTS)).selectExpr(
        "device_id", "unix_millis(session_start)", "unix_millis(session_end)", "events", "event_ids"
    )
    want = Counter((d, e[0][0], e[-1][0], len(e), len({i for _, i in e})) for d, e in visits_by_hand(made_up, 30 * MINUTE))
    assert rows_of_spark(got) == want and ("busy", 0, 599 * MINUTE // 2, 600, 3) in want


def test_moves_and_funnel_by_hand(spark, made_up):
    events = spark.createDataFrame(made_up, EVENTS)
    dim = spark.createDataFrame([("a", "home"), ("b", "mall"), ("d", "home")], "event_id string, page string")
    page = {"a": "home", "b": "mall", "d": "home"}
    found = visits_by_hand(made_up, 30 * MINUTE)
    moves, by = Counter(), {}
    for device, visit in found:
        for (_, a), (_, b) in zip(visit, visit[1:]):
            moves[page.get(a), page.get(b)] += 1
            by.setdefault((page.get(a), page.get(b)), set()).add(device)
    assert rows_of_spark(visits.page_flow(events, dim)) == Counter((*k, n, len(by[k])) for k, n in moves.items())
    assert moves.total() == sum(len(v) for _, v in found) - len(found)

    steps = ["home", "home", "mall", "home", "nowhere"]
    reached = [[] for _ in steps]
    for device, visit in found:
        step = 0
        for _, event in visit:
            if step < len(steps) and page.get(event) == steps[step]:
                reached[step].append(device)
                step += 1
    want = [(i, p, len(r), len(set(r)), len(r) / len(reached[0])) for i, (p, r) in enumerate(zip(steps, reached), 1)]
    assert rows_of_spark(visits.page_funnel(events, dim, steps)) == rows_of_spark(spark.createDataFrame(want))
    none = visits.page_funnel(events.where("false"), dim, ["home"]).collect()
    assert [tuple(r) for r in none] == [(1, "home", 0, 0, None)]


def test_retention_leaves_out_impossible_dates(spark):
    rows = [("d", "2026-02-28"), ("d", "2026-02-28"), ("d", "2026-03-01"), ("e", "2026-02-30"), ("e", "2026-3-1"), ("-", "2026-03-01"), ("f", None)]
    got = devices.device_retention(spark.createDataFrame(rows, "device_id string, dt string"))
    assert rows_of_spark(got) == Counter([("2026-02-28", 0, 1, 1, 1.0), ("2026-02-28", 1, 1, 1, 1.0), ("2026-03-01", 0, 1, 1, 1.0)])


def groups_by_hand(rows):
    """Union-find over the identifiers of each row."""
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for row in rows:
        ids = [f"{k}:{v}" for k, v in zip(("uid", "wpid", "u_uid"), row) if v != "-"]
        for one in ids:
            a, b = sorted((top(ids[0]), top(one)))
            parent[b] = a
    return Counter((*x.split(":", 1), top(x)) for x in parent)


def test_visitors_over_a_long_chain_and_a_common_identifier(spark):
    chain = []
    for i in range(500):  # uid i - wpid i - uid i + 1 ...: a chain of 1,000 identifiers
        chain += [(f"{i}", f"{i}", "-"), (f"{i + 1}", f"{i}", "-")]
    common = [("-", f"x{i}", "everyone") for i in range(1500)]
    other = [("-", "-", "-"), ("0", "-", "-"), ("a:b", "-", "-"), ("-", "a:b", "-"), ("É", "e", "e"), ("É", "e", "e")]
    rows = chain + common + other
    random.shuffle(rows)
    got = visitor_groups(spark.createDataFrame(rows, "uid string, wpid string, u_uid string"))
    assert rows_of_spark(got) == groups_by_hand(rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_visitors_of_the_access_table(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = duck(root).sql(f"SELECT uid, wpid, u_uid FROM ({access_sql.ACCESS_ETL_DAILY_SQL})").fetchall()
    assert rows_of_spark(plans.visitor_identity_groups(spark, root)) == groups_by_hand(rows)
