from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from eventide.functions.timefmt import event_time_millis
from eventide.operators.decode import decode_chat, decode_event, decode_login_lines
from tests.conftest import topic_rows

# Lenient JSON cases: payload, uid under numeric defaults, tag; None means undecodable.
EVENT_CASES = [
    ('{"uid":1,"tag":"a",}', 1, "a"),
    ('{"uid":1,"tag":"a,}"}', 1, "a,}"),
    ('{"tag":"a"}', 0, "a"),
    ('{"uid":null}', 0, None),
    ('{"uid":""}', 0, None),
    ('{"UID":1}', 0, None),
    ('{"uid":"7","tag":5}', 7, "5"),
    ('{"uid":1.9}', 1, None),
    ('{"uid":true}', 1, None),
    ('{\n  "uid":2,\n  "tag":"b",\n}', 2, "b"),
]
BAD_EVENTS = [
    '{"uid":"x"}', "oops", '{"uid":3000000000}', "[]", "null", '{"uid":1', '{"uid":1} junk', None,
    '{"uid":1}]}', '{"uid":1}}', '{"uid":1}] [{"uid":2}', '{"uid":1},{"uid":2}', '{"uid":1}],"x":[{}',
]


def test_event_defaults(spark):
    df = topic_rows(spark, [c[0] for c in EVENT_CASES] + BAD_EVENTS)
    out = decode_event(df, defaults=True, on_error="drop").orderBy("offset").collect()
    assert [(r.uid, r.tag) for r in out] == [(c[1], c[2]) for c in EVENT_CASES]


def test_event_nullable_keeps_missing_null(spark):
    df = topic_rows(spark, ['{"tag":"a"}', '{"uid":null,"create_time":"5"}', '{"UID":1}'])
    out = decode_event(df, defaults=False, on_error="drop").orderBy("offset").collect()
    assert [(r.uid, r.create_time) for r in out] == [(None, None), (None, 5), (None, None)]


def test_keep_flags_bad_and_quarantine_lists_them(spark):
    df = topic_rows(spark, [c[0] for c in EVENT_CASES] + BAD_EVENTS)
    kept = decode_event(df, defaults=True, on_error="keep")
    assert kept.count() == len(EVENT_CASES) + len(BAD_EVENTS)
    assert kept.filter("bad").count() == len(BAD_EVENTS)
    bad = decode_event(df, defaults=True, on_error="quarantine", keep=("offset", "value"))
    assert sorted(r.offset for r in bad.collect()) == list(range(len(EVENT_CASES), len(EVENT_CASES) + len(BAD_EVENTS)))


def test_fail_policy_raises(spark):
    df = topic_rows(spark, ['{"uid":1}', "oops"])
    with pytest.raises(PySparkException):
        decode_event(df, on_error="fail").collect()


def test_require_time_marks_missing_time_bad(spark):
    df = topic_rows(spark, ['{"uid":1,"create_time":10}', '{"uid":1}'])
    assert decode_event(df, require_time=True, on_error="drop").count() == 1


def test_chat_decoding(spark):
    payloads = [
        '{"userId":"7","msgType":1.9}',
        '{ \n  "userId":1,\n  "msgType":2,\n  "to":100,\n  "sendTime":5,\n}',
        '{"userId":1,"msgType":2,"text":"hello, }"}',
        '{"userId":"u1"}',
        '{"sendTime":99999999999999999999}',
        "not json",
    ]
    out = decode_chat(topic_rows(spark, payloads), on_error="drop").orderBy("offset").collect()
    assert [(r.user_id, r.msg_type, r.to_id, r.send_time, r.msg_count) for r in out] == [
        (7, 1, 0, 0, 1),
        (1, 2, 100, 5, 1),
        (1, 2, 0, 0, 1),
    ]


def test_login_lines(spark):
    lines = [
        "ann:1704067205:1",
        "bob:1704067209:2:extra",
        ":1704067211:3",
        "ann:+001704067205:-4",
        "ann:1704067205",
        "ann:x:1",
        "ann:1704067205:1.9",
        "ann: 1704067205:1",
        "ann:1704067205:3000000000",
        None,
    ]
    out = decode_login_lines(topic_rows(spark, lines), on_error="drop").orderBy("offset").collect()
    assert [(r.name, r.epoch_s, r.n) for r in out] == [
        ("ann", 1704067205, 1),
        ("bob", 1704067209, 2),
        ("", 1704067211, 3),
        ("ann", 1704067205, -4),
    ]


def test_decoder_parses_once(spark):
    df = decode_chat(topic_rows(spark, ['{"userId":1}']), on_error="drop").filter(F.col("user_id") > 0)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_login_numbers_allow_no_trailing_line_feed(spark):
    out = decode_login_lines(topic_rows(spark, ["ann:1704067205\n:1", "ann:1704067205:1\n", "ann:1704067205:1"]), on_error="drop")
    assert [(r.offset, r.n) for r in out.collect()] == [(2, 1)]


def test_event_times_keep_the_whole_bigint_range(spark):
    times = [9000000000000000000, -9000000000000000000, 5]
    chat = decode_chat(topic_rows(spark, [f'{{"sendTime":{t}}}' for t in times]), on_error="drop")
    assert [r.send_time for r in chat.orderBy("offset").collect()] == times
    events = decode_event(topic_rows(spark, [f'{{"create_time":{t}}}' for t in times]), on_error="drop")
    assert [r.create_time for r in events.orderBy("offset").collect()] == times
    lines = decode_login_lines(topic_rows(spark, [f"a:{t}:1" for t in times]), on_error="drop")
    assert [r.epoch_s for r in lines.orderBy("offset").collect()] == times


def test_times_that_no_timestamp_holds_are_named(spark):
    df = spark.createDataFrame([(9000000000000000000,)], "ms long")
    with pytest.raises(PySparkException, match="event time beyond the range of timestamps"):
        df.select(event_time_millis(F.col("ms"))).collect()


# Deliberately malformed payloads, and one number with a long fraction.
STRICT_CASES = [
    ('{"userId":1}}', None),
    ('{"userId":1}{"userId":2}', None),
    ('{"userId":1},{"userId":2}', None),
    ("{'userId':1}", None),
    ('{"userId":1,"text":NaN}', None),
    ('{"userId":"true"}', None),
    ('{"userId":true,}', 1),
    ('{"userId":"0.99999999999999999999"}', 0),
    ('{"userId":"-7.9"}', -7),
]


def test_only_well_formed_objects_decode(spark):
    out = decode_chat(topic_rows(spark, [payload for payload, _ in STRICT_CASES]), on_error="drop").collect()
    assert {r.offset: r.user_id for r in out} == {i: n for i, (_, n) in enumerate(STRICT_CASES) if n is not None}
