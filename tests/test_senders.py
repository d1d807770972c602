"""Running values, sender tags and floods against plain Python on random rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.running import latest, running_sum, running_values
from eventide.plans.senders import find_floods, tag_senders
from tests.conftest import T0

MESSAGES = "partition int, offset long, timestamp timestamp, user_id int, msg_type int, send_time long"
EVENTS = "partition int, offset long, timestamp timestamp, uid int, create_time long, tag string"


@pytest.mark.parametrize("slices", [1, 7])
def test_running_values_split_a_busy_key(spark, slices):
    rng = random.Random(1)
    rows = [(rng.choice(["busy"] * 8 + ["a", "b", None]), i, rng.choice([None, i]), rng.randint(-3, 3)) for i in range(400)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "name string, at int, x int, n int")
    values = {"total": running_sum(F.col("n")), "last": latest(F.col("x"))}
    got = {(r.name, r.at): (r.total, r.last) for r in running_values(df, ["name"], ["at"], values, num_slices=slices).collect()}
    totals, last, want = {}, {}, {}
    for name, at, x, n in sorted(rows, key=lambda r: r[1]):
        totals[name] = totals.get(name, 0) + n
        last[name] = last.get(name) if x is None else x
        want[name, at] = totals[name], last[name]
    assert got == want


def test_tags_of_senders(spark):
    rng, now = random.Random(2), F.timestamp_millis(F.lit(T0))
    events = [(0, i, rng.choice([0, 1, 1, 1, 2, None]), rng.choice([None, *range(0, 60, 3)]), rng.choice([None, "", "vip ", f"t{i}"])) for i in range(80)]
    messages = [(1, i, rng.choice([0, 1, 1, 2, 3]), 5, rng.randint(-5, 70)) for i in range(80)]
    sent = spark.createDataFrame(messages, "partition int, offset long, user_id int, msg_type int, send_time long")
    known = spark.createDataFrame(events, "partition int, offset long, uid int, create_time long, tag string")
    found = tag_senders(sent.withColumn("timestamp", now), known.withColumn("timestamp", now)).collect()

    def tag(user, at):
        before = [(e[3], e[1], e[4]) for e in events if e[2] == user and e[3] is not None and e[3] <= at and e[4] is not None]
        return (max(before)[2], max(before)[0]) if before and user else (None, None)

    assert sorted(map(tuple, found)) == sorted((*m, *tag(m[2], m[4])) for m in messages)


def floods(times, least):
    times, groups = sorted(times), []
    for t in times:
        burst = [i for i, x in enumerate(times) if t <= x < t + 10_000]
        if len(burst) >= least:
            if groups and groups[-1][0] & set(burst):
                groups[-1] = (groups[-1][0] | set(burst), max(groups[-1][1], len(burst)))
            else:
                groups.append((set(burst), len(burst)))
    return [(times[min(g)], times[max(g)], len(g), peak) for g, peak in groups]


@pytest.mark.parametrize("stretch", [10_000, 25_000, 600_000])
def test_floods_match_brute_force(spark, stretch):
    rng = random.Random(stretch)
    rows = [(user, rng.randint(-40, 80) * rng.choice([500, 2500, 2501])) for user in range(1, 30) for _ in range(3 * user)]
    rows = [r for r in rows if r[1]] + [(1, 10**9 + s * 1000) for s in (0, 4, 9, 13, 30)]
    left_out = [(0, 5), (None, 5), (1, 0), (1, None)] * 6
    df = spark.createDataFrame(rows + left_out, "user_id int, send_time long")
    want = [(user, *f) for user in range(1, 30) for f in floods([t for u, t in rows if u == user], 3)]
    assert (1, 10**9, 10**9 + 13_000, 4, 3) in want
    assert sorted(map(tuple, find_floods(df, 3, stretch_ms=stretch).collect())) == sorted(want)


def test_running_values_compute_their_input_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    df = spark.range(1000).selectExpr("id % 7 AS name", "id AS at").mapInArrow(count, "name long, at long")
    running_values(df, ["name"], ["at"], {"total": running_sum(F.col("at"))}, num_slices=4)
    assert seen.value == 1000
