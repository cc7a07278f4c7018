"""Edge cases of the column functions and operators on small rows built here."""

from __future__ import annotations

import json

import pytest

from logweave.functions.cookies import cookie_keys, cookie_values, identity_columns, last_pair_rows
from logweave.functions.json import parse_object
from logweave.functions.text import row_shape_ok, space_tokens
from logweave.functions.timefmt import epoch_ms, minute_key, time_formats
from logweave.operators.flatten import FieldSpec, default_if_empty, default_if_null, flatten
from logweave.operators.profiles import Profile, flatten_events

SPEC = FieldSpec.parse("id,dev.os,log[ev]")


def _flat(spark, payloads, spec=SPEC, **kw):
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    return sorted(tuple(r) for r in flatten(df, spec, **kw).collect())


@pytest.mark.parametrize(
    "payload,rows",
    [
        ('{"id":"a","dev":{"os":"x"},"log":[{"ev":"p"},{"ev":"q"}]}', [("a", "x", "p"), ("a", "x", "q")]),
        ('{"dev":{},"log":[{}]}', [("-", "-", "-")]),
        ('{"id":null,"dev":{"os":null},"log":[{"ev":null}]}', [("null", "null", "null")]),
        ('{"id":7}', [("7", "", "")]),
        ('{"id":"a","log":[]}', []),
        ('{"id":"","log":[{"ev":"p"}]}', [("", "", "p")]),
        ('{"id":"a\\tb","log":[{"ev":"p"}]}', [("a\tb", "", "p")]),
        ('{"id":"a","log":[{"ev":"p"},null,{"ev":"q"}]}', [("a", "", ""), ("a", "", "p"), ("a", "", "q")]),
        ('{"id":"a","dev":"android","log":null}', [("a", "", "")]),
        ('{"id":12345678901234567890,"log":[{"ev":{"k":1, "j":[1, 2]}}]}', [("12345678901234567890", "", '{"k":1,"j":[1,2]}')]),
        ('{"id":"中文","log":"not an array"}', [("中文", "", "")]),
    ],
)
def test_flatten_sentinels(spark, payload, rows):
    assert _flat(spark, [payload]) == sorted(rows)


@pytest.mark.parametrize(
    "text",
    ["", "   ", "[1,2]", '"str"', "null", '{"a":1', '{"a":1} junk', "{'a':1}", '{"a":NaN}', "-- restarted --"],
)
def test_not_json_objects(spark, text):
    # Made-up lines for the test: blanks, scalars, arrays, truncated and junk text.
    df = spark.createDataFrame([(text,)], "line string")
    assert df.select(parse_object("line").isNotNull()).first()[0] is False


def flat_upload(spark, payload, fields):
    """Rows of one made-up upload, inside its envelope as text and as an object."""
    found = []
    for message in (json.dumps(payload), payload):
        line = '{"message":%s,"host":"h"}' % message
        rows = flatten_events(spark.createDataFrame([(line,)], "line string"), Profile("any"), FieldSpec.parse(fields))
        found.append([tuple(r) for r in rows.collect()])
    assert found[0] == found[1]
    return found[0]


def test_numbers_keep_their_text_and_strings_their_type(spark):
    assert flat_upload(spark, '{"a":1.50,"b":1e3,"c":-0.0,"d":"x:1.50,","e":{"f":[2.10,"1.0"]},"n":12}', "a,b,c,d,e,n") == [
        ("1.50", "1e3", "-0.0", "x:1.50,", '{"f":[2.10,"1.0"]}', "12")
    ]
    # Strings that hold JSON text are no parents and no arrays.
    assert flat_upload(spark, '{"device":"{\\"os\\":1}","event_log":"[{\\"seq\\":1}]"}', "device,device.os,event_log[seq]") == [('{"os":1}', "", "")]
    assert flat_upload(spark, '{"l":[{"k":1.50,"s":"[1.50]"},"abc","{\\"k\\":2}",2.50,null,7]}', "l[orig_info],l[k],l[s]") == [
        ('{"k":1.50,"s":"[1.50]"}', "1.50", "[1.50]"), ('"abc"', "", ""), ('"{\\"k\\":2}"', "", ""), ("2.50", "", ""), ("", "", ""), ("7", "", ""),
    ]


@pytest.mark.parametrize("rest", [",null] junk", ',{"":"1"}] junk', '{"b":2}', " x", "]"])
def test_text_behind_an_object_makes_it_none(spark, rest):
    lines = spark.createDataFrame([('{"message":"{}","host":"h"}' + rest,)], "line string")
    assert lines.select(parse_object("line").isNull()).first()[0]


def test_json_objects_with_white_space(spark):
    df = spark.createDataFrame([(' {"a":1} \n',), ("{}",)], "line string")
    assert [r[0] for r in df.select(parse_object("line").isNotNull()).collect()] == [True, True]


def test_null_as_absent(spark):
    rows = _flat(spark, ['{"id":null,"dev":null,"log":[{"ev":null},null]}'], null_as_absent=True)
    assert rows == sorted([("-", "", "-"), ("-", "", "")])


def test_raw_element_keeps_key_order_and_escapes(spark):
    spec = FieldSpec.parse("id,log[orig_info]")
    payload = '{"id":1,"log":[{"z":1,"a":"t\\tb","n":"中"}, null]}'
    assert _flat(spark, [payload], spec) == sorted([("1", '{"z":1,"a":"t\\tb","n":"中"}'), ("1", "")])


def test_spec_errors():
    with pytest.raises(ValueError):
        FieldSpec.parse("a,b[c],d[e]")
    with pytest.raises(ValueError):
        FieldSpec.parse("a,x.a")
    with pytest.raises(ValueError):
        FieldSpec.parse("a.b[c]")
    assert FieldSpec.parse(" a, b.c ,d[e]").names == ["a", "c", "e"]


def test_profiles_overlap_and_dedup(spark):
    # Made-up envelopes for the test.
    ios = '{"message":"{\\"device_id\\":\\"d\\",\\"tag\\":\\"FFVCLOAD\\",\\"event_log\\":[{\\"event_id\\":\\"e\\"},{\\"event_id\\":\\"e\\"}]}","host":"h1"}'
    relayed = ios.replace('"h1"', '"h2"')
    lines = spark.createDataFrame([(ios,), (ios,), (relayed,)], "line string")
    spec = FieldSpec.parse("device_id,event_log[event_id]")
    # The payload merges across envelopes, identical events inside it stay.
    assert flatten_events(lines, "manual", spec).count() == 2
    assert flatten_events(lines, "auto_ios", spec).count() == 2
    assert flatten_events(lines, "auto_android", spec).count() == 0
    # The receive-time profile merges raw lines only, so the relayed copy stays.
    received = flatten_events(lines, "manual_received", spec).collect()
    assert len(received) == 4 and {r["receive_time"] for r in received} == {"-"}
    assert flatten_events(lines, "no-such-profile", spec).count() == 2
    flat = flatten_events(lines, "flat").collect()
    assert len(flat) == 2 and flat[0]["upload_id"] == ""


@pytest.mark.parametrize(
    "cookie,expected",
    [
        ("uid=1; uid=2", {"uid": "2"}),
        ("uid=a-b.c", {"uid": "a-b"}),
        ("uid=%7B", {"uid": "-"}),
        ("puid=3", {"uid": "-"}),
        ("-", {"uid": "-"}),
        ("x-uid=5", {"uid": "5"}),
        ("U_UID=9; u_uid=8", {"u_uid": "9"}),
        ("wpid=4; plaza_id=-", {"wpid": "-", "plaza_id": "-"}),
        ("wpid=4; plaza_id=", {"wpid": "4", "plaza_id": "-"}),
        ("uid=a|b; city_id=10", {"uid": "a|b", "city_id": "10"}),
    ],
)
def test_cookie_identity(spark, cookie, expected):
    df = spark.createDataFrame([(cookie,)], "cookie string")
    row = df.select(*identity_columns(cookie_keys("cookie"), cookie_values("cookie"))).first().asDict()
    for k, v in expected.items():
        assert row[k] == v


def test_cookie_last_pairs(spark):
    df = spark.createDataFrame([(1, "a=1; b=2; a=3; c=4; b=5"), (2, "-"), (3, None)], "id int, cookie string")
    rows = sorted(tuple(r) for r in last_pair_rows(df, ["id"]).collect())
    assert rows == [(1, "a", "3"), (1, "b", "5"), (1, "c", "4")]


@pytest.mark.parametrize(
    "line,tokens",
    [
        ("a b", ["a", "b"]),
        ("  a", ["", "", "a"]),
        ("a  b  ", ["a", "", "b"]),
        ("", [""]),
        ("   ", []),
        ("x\ty", ["x\ty"]),
        ("中 Ａ", ["中", "Ａ"]),
    ],
)
def test_space_tokens(spark, line, tokens):
    df = spark.createDataFrame([(line,)], "value string")
    assert df.select(space_tokens("value")).first()[0] == tokens


@pytest.mark.parametrize(
    "text,ms,minute",
    [
        ("1772936678845", 1772936678845, "2026-03-08 02:24"),
        ("-1", -1, "1969-12-31 23:59"),
        ("+5", 5, "1970-01-01 00:00"),
        (" 5", None, "fallback"),
        ("", None, "fallback"),
        ("n/a", None, "fallback"),
        ("99999999999999999999", None, "fallback"),
        ("253402300799999", 253402300799999, "9999-12-31 23:59"),
        ("253402300800000", None, "fallback"),
        ("-62135596800000", -62135596800000, "0001-01-01 00:00"),
    ],
)
def test_event_times(spark, text, ms, minute):
    df = spark.createDataFrame([(text,)], "t string")
    # event_ts is left out: Python cannot hold every timestamp Spark can.
    formats = [c for c in time_formats("t")][1:]
    row = df.select(epoch_ms("t").alias("ms"), minute_key("t", "fallback").alias("m"), *formats).first()
    assert row["ms"] == ms and row["m"] == minute
    if ms is not None:
        assert row["epoch_ms"] == ms


def test_minute_key_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("1772936678845",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        row = df.select(minute_key("t", "x"), *time_formats("t")[1:]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row[0] == "2026-03-08 02:24" and row["ts_compact"] == "20260308022438"


def test_row_shape(spark):
    rows = [("d", "x"), ("", "x"), (" \u0001", "x"), (" ", "x"), ("d", "a\tb"), ("\u00a0", "x")]
    df = spark.createDataFrame(rows, "device_id string, page string")
    kept = [r[0] for r in df.where(row_shape_ok(["device_id", "page"], ["device_id"])).collect()]
    # U+00A0 is above U+0020, so a no-break space counts as visible.
    assert kept == ["d", "\u00a0"]


def test_defaults(spark):
    df = spark.createDataFrame([("", "-", None, " ")], "a string, b string, c string, d string")
    assert tuple(default_if_empty(df, df.columns, "unknown").first()) == ("unknown", "-", None, " ")
    assert tuple(default_if_null(df, df.columns, "unknown").first()) == ("", "-", "unknown", " ")


def test_flatten_adds_no_shuffle_or_python(spark):
    df = spark.createDataFrame([('{"id":1,"log":[]}',)], "payload string")
    plan = flatten(df, SPEC)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Generate" in plan


def test_text_layouts_parse_back(spark):
    from logweave.functions.timefmt import parse_compact, parse_seconds_text

    df = spark.createDataFrame([("20260308022438", "2026-03-08 02:24:38"), ("2026030", "bad")], "c string, s string")
    rows = df.select(parse_compact("c"), parse_seconds_text("s")).collect()
    assert tuple(rows[0]) == (1772936678000, 1772936678000)
    assert tuple(rows[1]) == (None, None)


# Access lines made up for the test, with their fields written out by hand.
ACCESS_LINES = [
    ("apache", '1.2.3.4 - a [b:c d] [05/Mar/2026:10:20:30 +0800] a.com "GET /p?q=[1] HTTP/1.1" 200 0 12 "r" "x [y:z] w" 7 "k=1"',
     ("1.2.3.4", "10:20:30", "/p?q=[1]", "200", "0", "12", "r", "x [y:z] w", "k=1", "a.com")),
    ("nginx", '1.2.3.4\t- - [05/Mar/2026:10:20:30 +0800] a.com "up" "GET /p H" 200 - 9 0.1 "0.2" "r" "x" "5.6.7.8" ""',
     ("1.2.3.4", "10:20:30", "/p", "200", "-", "0.2", "5.6.7.8", "r", "", "a.com")),
    ("apache", '1.2.3.4 - - [05/Mar/2026:10:20:30 +0800] "GET /health H" 200 0 12 "r" "x" 7 "k=1"', None),
    ("nginx", '1.2.3.4 - - [05/Mar/2026:10:20:30 +0800] a.com "up" "GET p H" 200 - 9 0.1 "0.2" "r" "x" "5.6.7.8" ""', None),
    ("apache", "", None),
]


def test_access_lines_by_hand(spark):
    from logweave.operators.access import parse_access

    df = spark.createDataFrame([(i, t, m) for i, (t, m, _) in enumerate(ACCESS_LINES)], "id int, type string, message string")
    got = {r[0]: tuple(r)[2:] for r in parse_access(df, ["id"]).collect()}
    assert got == {i: fields for i, (_, _, fields) in enumerate(ACCESS_LINES) if fields}


def test_long_lines_off_the_layout_are_read_once(spark):
    import time

    from logweave.operators.access import parse_access

    line = '1.2.3.4 - - [05/Mar/2026:10:20:30 +0800] a.com "GET /p H" 200 0 12 ' + 'word [ : ] " / ' * 100_000
    df = spark.createDataFrame([(t, line) for t in ("apache", "nginx")], "type string, message string")
    parse_access(df.limit(0), []).count()
    start = time.monotonic()
    assert parse_access(df, []).count() == 0
    assert time.monotonic() - start < 20


def test_only_one_json_object_is_an_object(spark):
    texts = {
        '{"a":1}': {"a": "1"}, ' {"a":null} ': {"a": None}, "{}": {},
        '{"a":1} {"b":2}': None, '{"a":1},{"b":2}': None, '{"a":1}] {"b":2}': None, '{"a":1} x': None, '{"a":1},null': None,
        '{"a":1': None, "": None, " ": None, "5": None, "null": None, "[]": None, '[{"a":1}]': None, '"a"': None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", parse_object("t")).collect()} == texts
