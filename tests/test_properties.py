"""Results do not depend on partitioning or input order; window counts add up."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.decode import decode_chat, decode_login_lines
from eventide.plans.chat import count_by_type, count_by_user
from eventide.plans.login import total_logins
from tests.conftest import T0, topic_rows

messages = st.lists(
    st.tuples(st.integers(0, 5), st.integers(0, 7), st.integers(0, 60_000), st.booleans()),
    min_size=1,
    max_size=40,
)


def _payloads(rows):
    out = []
    for user, mtype, t, pretty in rows:
        d = {"userId": user, "msgType": mtype, "to": 100, "sendTime": T0 + t}
        out.append(json.dumps(d, indent=2)[:-1] + ",\n}" if pretty else json.dumps(d))
    return out


@settings(max_examples=8, deadline=None)
@given(messages, st.integers(1, 7), st.randoms())
def test_chat_counts_independent_of_partitioning(spark, rows, parts, rnd):
    payloads = _payloads(rows)
    base = decode_chat(topic_rows(spark, payloads), on_error="fail")
    shuffled = list(enumerate(payloads))
    rnd.shuffle(shuffled)
    other = decode_chat(topic_rows(spark, [(0, i, p) for i, p in shuffled]).repartition(parts), on_error="fail")
    for fn in (count_by_user, count_by_type):
        a = sorted(tuple(r) for r in fn(base).drop("line").collect())
        b = sorted(tuple(r) for r in fn(other).drop("line").collect())
        assert a == b
    total = count_by_user(other).agg(F.sum("msg_count")).first()[0]
    assert total == len(rows)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["ann", "Ann", "ann ", "", "βob"]), st.integers(0, 40), st.integers(-3, 9)), min_size=1, max_size=30), st.integers(1, 5))
def test_login_totals_add_up(spark, rows, parts):
    lines = [f"{name}:{T0 // 1000 + s}:{n}" for name, s, n in rows]
    decoded = decode_login_lines(topic_rows(spark, lines).repartition(parts), on_error="fail", keep=("timestamp", "partition", "offset"))
    totals = total_logins(decoded).collect()
    assert sum(r.total for r in totals) == sum(n for _, _, n in rows)
    assert {r.name for r in totals} == {name for name, _, _ in rows}
    for r in totals:
        start = int(r.window_start.timestamp())
        firsts = [T0 // 1000 + s for name, s, n in rows if name == r.name and start <= T0 // 1000 + s < start + 10]
        assert r.first_epoch_s == firsts[0]
