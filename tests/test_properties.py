"""Spark column functions against brute-force Python on generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logweave.functions.cookies import IDENTITY_KEYS, cookie_keys, cookie_values, identity_columns, last_pair_rows
from logweave.functions.text import space_tokens
from logweave.functions.timefmt import MAX_EPOCH_MS, MIN_EPOCH_MS, epoch_ms

PAIR = re.compile(r"([A-Za-z0-9_]+)=([A-Za-z0-9_|-]+)")

SETTINGS = settings(
    max_examples=4, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture]
)

# Made-up cookie fragments for the test: keys, separators and odd values.
cookie_part = st.sampled_from(
    ["uid", "wpid", "U_UID", "u_uid", "city_id", "plaza_id", "promotion_from", "x-uid", "puid", "=", ";", " ", "-",
     "|", ".", "%7B", "a", "7", "中", "\t", "_"]
)
cookie_text = st.lists(cookie_part, max_size=14).map("".join)


def brute_pairs(cookie: str) -> dict[str, str]:
    pairs: dict[str, str] = {}
    for m in PAIR.finditer(cookie):
        pairs[m.group(1)] = m.group(2)
    return pairs


def brute_identity(cookie: str) -> tuple[str, ...]:
    pairs = brute_pairs(cookie)
    out = []
    for name, key in IDENTITY_KEYS:
        value = pairs.get(key, "-")
        if name == "wpid" and "plaza_id" in pairs:
            value = "-"
        out.append(value)
    return tuple(out)


@SETTINGS
@given(st.lists(cookie_text, min_size=1, max_size=60))
def test_cookies_match_brute_force(spark, cookies):
    df = spark.createDataFrame(list(enumerate(cookies)), "id int, cookie string")
    got = {r[0]: tuple(r[1:]) for r in df.select("id", *identity_columns(cookie_keys("cookie"), cookie_values("cookie"))).collect()}
    assert got == {i: brute_identity(c) for i, c in enumerate(cookies)}
    rows = {(r[0], r[1], r[2]) for r in last_pair_rows(df, ["id"]).collect()}
    assert rows == {(i, k, v) for i, c in enumerate(cookies) for k, v in brute_pairs(c).items()}


def brute_tokens(line: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(["a", "B", " ", "\t", "中", "Ａ"]), max_size=10), min_size=1, max_size=60))
def test_space_tokens_match_brute_force(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "id int, value string")
    got = {r[0]: list(r[1]) for r in df.select("id", space_tokens("value")).collect()}
    assert got == {i: brute_tokens(s) for i, s in enumerate(lines)}


def brute_epoch(text: str):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    if not -(2**63) <= value < 2**63:
        return None
    return value if MIN_EPOCH_MS <= value <= MAX_EPOCH_MS else None


epoch_text = st.one_of(
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.integers(min_value=MIN_EPOCH_MS - 5, max_value=MIN_EPOCH_MS + 5).map(str),
    st.integers(min_value=MAX_EPOCH_MS - 5, max_value=MAX_EPOCH_MS + 5).map(str),
    st.sampled_from(["", " 5", "5 ", "+5", "-0", "1e3", "1.0", "null", "-", "０"]),
)


@SETTINGS
@given(st.lists(epoch_text, min_size=1, max_size=80))
def test_epoch_validation_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    got = {r[0]: r[1] for r in df.select("id", epoch_ms("t")).collect()}
    assert got == {i: brute_epoch(t) for i, t in enumerate(texts)}


# Generated uploads: every key may be absent, null, a scalar, an object or an array.
text_value = st.text(alphabet=st.sampled_from(["a", "b", "中", "é", "\t", " ", "/", '"', "\\", "-"]), max_size=5)
scalar = st.one_of(st.none(), st.booleans(), st.integers(min_value=-(10**20), max_value=10**20), text_value)
element = st.one_of(
    scalar,
    st.dictionaries(st.sampled_from(["ev", "seq", "z"]), scalar, max_size=3),
)
geo = st.one_of(scalar, st.dictionaries(st.sampled_from(["c", "q"]), scalar, max_size=2))
device = st.one_of(scalar, st.fixed_dictionaries({}, optional={"os": scalar, "geo": geo}))
upload = st.fixed_dictionaries(
    {},
    optional={
        "id": st.one_of(scalar, st.dictionaries(st.sampled_from(["k", "j"]), scalar, max_size=2)),
        "dev": device,
        "log": st.one_of(scalar, st.lists(element, max_size=4)),
    },
)

FLAT_SPEC = "id,dev.os,dev.geo.c,log[ev],log[orig_info]"


def _json(value) -> str:
    import json

    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _text(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    if isinstance(value, int):
        return str(value)
    return _json(value)


def _member(obj: dict, key: str) -> str:
    return _text(obj[key]) if key in obj else "-"


def brute_flatten(doc: dict) -> list[tuple[str, ...]]:
    top = _member(doc, "id")
    dev = doc.get("dev")
    os_ = _member(dev, "os") if isinstance(dev, dict) else ""
    geo_obj = dev.get("geo") if isinstance(dev, dict) else None
    c = _member(geo_obj, "c") if isinstance(geo_obj, dict) else ""
    log = doc.get("log")
    if not isinstance(log, list):
        return [(top, os_, c, "", "")]
    rows = []
    for el in log:
        ev = _member(el, "ev") if isinstance(el, dict) else ""
        raw = "" if el is None else _json(el)  # its own JSON text, quotes included
        rows.append((top, os_, c, ev, raw))
    return rows


@SETTINGS
@given(st.lists(upload, min_size=1, max_size=40))
def test_flatten_matches_brute_force(spark, docs):
    from collections import Counter

    from logweave.operators.flatten import FieldSpec, flatten

    texts = [_json(d) for d in docs]
    df = spark.createDataFrame([(t,) for t in texts], "payload string")
    got = Counter(tuple(r) for r in flatten(df, FieldSpec.parse(FLAT_SPEC)).collect())
    want = Counter(row for d in docs for row in brute_flatten(d))
    assert got == want


# Made-up access-line fields for the test.
bare = st.text(alphabet="a1./:-=?", min_size=1, max_size=8)
quoted = st.text(alphabet="a1[]:/; -", max_size=12)


@SETTINGS
@given(st.lists(st.tuples(*[bare] * 6, *[quoted] * 4), min_size=1, max_size=60))
def test_access_lines_give_back_their_fields(spark, made):
    from logweave.operators.access import parse_access

    rows, expected = [], {}
    for i, (ip, time, domain, path, status, size, refer, agent, other, cookie) in enumerate(made):
        start = f"{ip} - - [05/Mar/2026:{time} +0800] {domain} "
        apache = f'{start}"GET /{path} HTTP/1.1" {status} 0 {size} "{refer}" "{agent}" 12 "{cookie}"'
        nginx = f'{start}"{domain}" "GET /{path} HTTP/1.1" {status} - 9 0.1 "{size}" "{agent}" "{other}" "{refer}" "{cookie}"'
        rows += [(2 * i, "apache", apache), (2 * i + 1, "nginx", nginx), (-1, "apache", apache[:-1]), (-1, "nginx", apache)]
        for n, vice in ((2 * i, "0"), (2 * i + 1, "-")):
            expected[n] = (ip, time, "/" + path, status, vice, size, refer, agent, cookie, domain)
    df = spark.createDataFrame(rows, "id int, type string, message string")
    got = {r[0]: tuple(r)[2:] for r in parse_access(df, ["id"]).collect()}
    assert got == expected



def brute_flatten_nulls_absent(doc: dict) -> list[tuple[str, ...]]:
    """As ``brute_flatten``, with every JSON null member read as missing."""

    def member(obj: dict, key: str) -> str:
        return _text(obj[key]) if obj.get(key) is not None else "-"

    top = member(doc, "id")
    dev = doc.get("dev")
    os_ = member(dev, "os") if isinstance(dev, dict) else ""
    geo_obj = dev.get("geo") if isinstance(dev, dict) else None
    c = member(geo_obj, "c") if isinstance(geo_obj, dict) else ""
    log = doc.get("log")
    if not isinstance(log, list):
        return [(top, os_, c, "")]
    return [(top, os_, c, member(el, "ev") if isinstance(el, dict) else "") for el in log]


@SETTINGS
@given(st.lists(upload, min_size=1, max_size=40))
def test_flatten_nulls_as_absent_matches_brute_force(spark, docs):
    from collections import Counter

    from logweave.operators.flatten import FieldSpec, flatten

    df = spark.createDataFrame([(_json(d),) for d in docs], "payload string")
    got = Counter(tuple(r) for r in flatten(df, FieldSpec.parse("id,dev.os,dev.geo.c,log[ev]"), null_as_absent=True).collect())
    assert got == Counter(row for d in docs for row in brute_flatten_nulls_absent(d))


# Generated topics: per partition a retained offset range, plus ledger rows
# (batch id, partition, from offset) that may point at gone partitions.
retained = st.dictionaries(
    st.integers(min_value=0, max_value=4),
    st.tuples(st.integers(min_value=0, max_value=30), st.integers(min_value=1, max_value=5)),
    min_size=1,
    max_size=4,
)
ledger_rows = st.lists(
    st.tuples(st.integers(min_value=1, max_value=6), st.integers(min_value=0, max_value=5), st.integers(min_value=0, max_value=40)),
    max_size=8,
)


def brute_starts(ranges: dict, ledger: list) -> dict:
    bounds = {p: (lo, lo + n) for p, (lo, n) in ranges.items()}
    newest: dict[int, tuple[int, int]] = {}
    for batch, part, frm in ledger:
        if part not in newest or batch >= newest[part][0]:
            newest[part] = (batch, frm)
    saved = {p: frm for p, (_, frm) in newest.items()}
    if not ledger:
        return {p: hi for p, (lo, hi) in bounds.items()}
    if any(p in bounds and frm < bounds[p][0] for p, frm in saved.items()):
        return {p: lo for p, (lo, hi) in bounds.items()}
    return {p: saved.get(p, lo) for p, (lo, hi) in bounds.items()}


@SETTINGS
@given(retained, ledger_rows)
def test_start_offsets_match_brute_force(spark, ranges, ledger):
    import datetime as dt

    from logweave.operators.offsets import start_offsets

    # One ledger row per (batch, partition): repeated saves are equal rows.
    ledger = list({(b, p): (b, p, f) for b, p, f in ledger}.values())
    records = spark.createDataFrame(
        [("t", p, o, dt.datetime(2026, 3, 1), b"x") for p, (lo, n) in ranges.items() for o in range(lo, lo + n)],
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
    )
    saved = spark.createDataFrame(
        [(b, "t", p, f, f + 1, dt.datetime(2026, 3, 1)) for b, p, f in ledger],
        "batch_id bigint, topic string, partition int, from_offset bigint, until_offset bigint, recorded_at timestamp",
    )
    got = {r["partition"]: r["start_offset"] for r in start_offsets(records, saved).collect()}
    assert got == brute_starts(ranges, ledger)
