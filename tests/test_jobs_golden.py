"""Small hand-made inputs with known results for each windowed job."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from eventide.operators.decode import decode_chat, decode_event, decode_login_lines
from eventide.plans.chat import both_reports, count_by_type, count_by_user
from eventide.plans.events import rollup_events, with_event_table_time
from eventide.plans.login import count_logins, total_logins
from tests.conftest import T0, topic_rows


def _chat(spark, rows):
    payloads = []
    for user, mtype, to, send in rows:
        d = {"msgType": mtype, "to": to, "sendTime": T0 + send}
        if user is not None:
            d["userId"] = user
        payloads.append(json.dumps(d))
    return decode_chat(topic_rows(spark, payloads), on_error="drop")


F1 = [(1, 2, 100, 0), (1, 2, 100, 4000), (2, 1, 100, 5000), (2, 3, 100, 6000), (None, 9, 100, 7000), (1, 4, 100, 9999), (1, 5, 100, 10000)]


def test_chat_counts_by_user(spark):
    out = count_by_user(_chat(spark, F1)).collect()
    got = {(r.user_id, int(r.window_start.timestamp()) - T0 // 1000): r.msg_count for r in out}
    assert got == {(0, 0): 1, (1, 0): 3, (2, 0): 2, (1, 10): 1}
    line = [r.line for r in out if r.user_id == 1 and r.msg_count == 3][0]
    assert line == "用户ID :1 发言数 :3   windowStart :2024年01月01日 00时00分00秒   windowSEnd :2024年01月01日 00时00分10秒"


def test_chat_counts_by_type(spark):
    out = count_by_type(_chat(spark, F1)).collect()
    got = {(r.msg_type, int(r.window_start.timestamp()) - T0 // 1000): (r.label, r.msg_count) for r in out}
    assert got == {
        (1, 0): ("APPID", 1),
        (2, 0): ("BROADCAST", 2),
        (3, 0): ("BROADCAST_GROUP", 1),
        (4, 0): ("ROOM", 1),
        (9, 0): (None, 1),
        (5, 10): ("SINGLE_CHAT", 1),
    }
    lines = {r.msg_type: r.line for r in out}
    assert lines[9] == ""
    assert lines[2].startswith("BROADCAST :2 发言数 :2   windowStart :2024年01月01日 00时00分00秒")


def test_legacy_labels(spark):
    out = count_by_type(_chat(spark, F1), legacy_labels=True).collect()
    assert {r.msg_type: r.label for r in out} == {1: "SINGLE_CHAT", 2: "SINGLE_CHAT", 3: "SINGLE_CHAT", 4: "SINGLE_CHAT", 5: "SINGLE_CHAT", 9: None}


def test_both_reports_sum_to_input(spark):
    msgs = _chat(spark, F1)
    rep = both_reports(count_by_user(msgs), count_by_type(msgs))
    sums = {r.report: r.s for r in rep.groupBy("report").agg(F.sum("msg_count").alias("s")).collect()}
    assert sums == {"user": 7, "type": 7}


F2 = [
    ("im", 7, None, None, 30500),
    ("shop", 7, "send", None, 10000),
    ("im", 7, "read", "vip", 59999),
    ("im", 8, None, "new", 58000),
    ("game", 7, "send", "x", 60000),
]


def test_rollup_first_values_by_arrival(spark):
    payloads = [
        json.dumps({k: v for k, v in zip(("biz_tag", "uid", "event", "tag", "create_time"), (b, u, e, t, T0 + c)) if v is not None})
        for b, u, e, t, c in F2
    ]
    ev = decode_event(topic_rows(spark, payloads), defaults=False, require_time=True, on_error="drop", keep=("timestamp", "partition", "offset"))
    out = rollup_events(with_event_table_time(ev)).collect()
    got = {(r.biz_tag, r.event, r.tag, r.create_time - T0, r.uid, r.num) for r in out}
    assert got == {("im", "send", "vip", 30500, 7, 2), ("im", None, "new", 58000, 8, 0), ("game", "send", "x", 60000, 7, 1)}
    assert len(out) == 3


def test_rollup_null_uid_is_a_group(spark):
    payloads = ['{"create_time":%d,"event":"a"}' % (T0 + 1), '{"create_time":%d,"uid":null}' % (T0 + 2)]
    ev = decode_event(topic_rows(spark, payloads), require_time=True, on_error="drop", keep=("timestamp", "partition", "offset"))
    out = rollup_events(with_event_table_time(ev)).collect()
    assert [(r.uid, r.num, r.event) for r in out] == [(None, 1, "a")]


def test_login_totals(spark):
    lines = ["ann:1704067205:1", "ann:1704067203:4", "bob:1704067209:2:extra", "ann:1704067210:-1", ":1704067211:3"]
    decoded = decode_login_lines(topic_rows(spark, lines), on_error="drop", keep=("timestamp", "partition", "offset"))
    out = total_logins(decoded).collect()
    got = {(r.name, int(r.window_start.timestamp()) - T0 // 1000): (r.total, r.first_epoch_s) for r in out}
    assert got == {
        ("ann", 0): (5, 1704067205),
        ("bob", 0): (2, 1704067209),
        ("ann", 10): (-1, 1704067210),
        ("", 10): (3, 1704067211),
    }
    assert {r.line for r in out if r.name == "ann" and r.total == 5} == {"用户 : ann login num : 5"}


def test_login_counts_changelog(spark):
    recs = spark.createDataFrame(
        [(1, "ann", T0, 1), (2, "bob", T0 + 100, None), (3, "ann", T0 + 200, 5), (4, "ann", T0 + 9999, None), (5, "ann", T0 + 10000, 1), (6, None, T0 + 10001, 1)],
        "seq long, name string, login_time long, num int",
    )
    out = count_logins(recs).collect()
    got = {(r.name, int(r.window_start.timestamp()) - T0 // 1000): (r.is_add, r.cnt) for r in out}
    assert got == {("ann", 0): (True, 2), ("bob", 0): (True, 0), ("ann", 10): (True, 1), (None, 10): (True, 1)}
    rec = [r.record for r in out if r.name == "ann" and r.cnt == 2][0]
    assert rec == (
        "(true,Result{name='ann', cnt=2, start=2024-01-01 00:00:00.0, end=2024-01-01 00:00:10.0, "
        "rowTime=2024-01-01 00:00:09.999})"
    )
    assert [r.record for r in out if r.name is None][0].startswith("(true,Result{name='null', cnt=1,")


def test_incremental_aggregate_result_step(spark):
    from eventide.operators.custom import incremental_aggregate

    msgs = _chat(spark, F1).withColumn("event_time", F.timestamp_millis("send_time"))
    out = incremental_aggregate(
        msgs, ["user_id"], "event_time", "10 seconds",
        {"n": F.count(F.lit(1)), "rooms": F.count_if(F.col("msg_type") == 4)},
        lambda acc: {"n": acc["n"], "room_share": acc["rooms"] / acc["n"]},
    ).collect()
    got = {(r.user_id, int(r.window_start.timestamp()) - T0 // 1000): (r.n, r.room_share) for r in out}
    assert got[(1, 0)] == (3, 1 / 3) and got[(2, 0)] == (2, 0.0)
