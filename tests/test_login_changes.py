"""Running totals and sessions of logins over several runs, against plain Python record by record."""

from __future__ import annotations

import os
import random

from eventide.schemas import LOGIN_RECORD, TOPIC
from eventide.streaming.running_totals import start_login_running_totals
from eventide.streaming.sessions import start_login_sessions
from tests.conftest import T0, topic_rows

ONCE = {"availableNow": True}


def in_steps(spark, work, steps, schema, start):
    """Let a job read ``steps`` one after the other, stopping it in between."""
    watched = os.path.join(work, "in")
    for i, step in enumerate(steps):
        step.write.parquet(os.path.join(watched, f"step={i}"))
        stream = spark.readStream.schema(schema).option("basePath", watched).parquet(watched)
        start(stream.drop("step")).await_all()


def test_running_totals_replace_old_ones(spark, work):
    rng = random.Random(6)
    lines = [(rng.randrange(3), i, rng.choice(["bot"] * 5 + ["ann", "Ann ", ""]), rng.choice([0, 0, 1, 2, -3])) for i in range(90)]
    rows = [topic_rows(spark, [(p, i, f"{name}:{T0 // 1000}:{n}")], start_ms=T0 + i) for p, i, name, n in lines]

    def part(a, b):
        found = rows[a]
        for row in rows[a + 1 : b]:
            found = found.union(row)
        return found.coalesce(1)

    bad = topic_rows(spark, [(0, 1000, "no line")], start_ms=T0 + 30)
    out, additions = os.path.join(work, "out"), os.path.join(work, "additions")
    # The last step brings early records again.
    steps = [part(0, 40).union(bad), part(40, 90).union(part(0, 3)), part(38, 45)]
    in_steps(spark, work, steps, TOPIC, lambda s: start_login_running_totals(s, work, out=out, additions_out=additions, trigger=ONCE))
    want, totals = [], {}
    for p, i, name, n in lines:
        if name not in totals:
            want.append((p, i, True, name, n))
        elif n:
            want += [(p, i, False, name, totals[name]), (p, i, True, name, totals[name] + n)]
        totals[name] = totals.get(name, 0) + n
    assert any(not w[2] for w in want)
    found = spark.read.parquet(out).drop("batch").collect()
    assert sorted(map(tuple, found)) == sorted(want)
    left = sorted(map(tuple, spark.read.parquet(additions).drop("batch").collect()))
    assert left == sorted(w for w in want if w[2])


def sessions(records):
    """``(seq, name, login_time, num)`` one by one."""
    top, names, closed = None, {}, []
    for _, name, at, num in sorted(records, key=lambda r: r[0]):
        if at is None:
            continue
        mark = None if top is None else top - 3000
        top = at if top is None else max(top, at)
        mine = names.setdefault(name, [])
        if mark is not None:
            closed += [(name, *s) for s in mine if s[1] + 10_000 <= mark]
            mine[:] = [s for s in mine if s[1] + 10_000 > mark]
            if at + 10_000 <= mark:
                continue
        near = [s for s in mine if s[0] - 10_000 <= at <= s[1] + 10_000]
        mine[:] = [s for s in mine if s not in near]
        near.append((at, at, 1, int(num is not None)))
        first, last, count, some = zip(*near)
        mine.append((min(first), max(last), sum(count), sum(some)))
    return closed + [(name, *s) for name, mine in names.items() for s in mine if s[1] + 10_000 <= top - 3000]


def test_sessions_match_one_record_at_a_time(spark, work):
    rng, records, now = random.Random(8), [], T0
    for seq in range(900):
        now += rng.choice([0, 100, 700, 3000, 9000])
        late = rng.choice([0] * 6 + [4000, 9000, 12_000, 13_000, 30_000])
        at = None if rng.random() < 0.02 else now - late
        records.append((seq, rng.choice(["bot"] * 6 + ["ann", "Ann", "bo", None]), at, rng.choice([1, 0, None])))
    # A late record between two open sessions makes them one.
    later = now + 100_000
    records += [(1000, "bridge", later, 1), (1001, "bridge", later + 12_000, 1), (1002, "bridge", later + 6000, None)]
    records += [(1003, "end", later + 60_000, 1)]
    out = os.path.join(work, "sessions")
    steps = [spark.createDataFrame([r for r in records if a <= r[0] < b], LOGIN_RECORD) for a, b in ((0, 300), (300, 301), (301, 1001), (1001, 2000))]
    in_steps(spark, work, steps, LOGIN_RECORD, lambda s: start_login_sessions(s, work, out=out, trigger=ONCE))
    want = sessions(records)
    assert ("bridge", later, later + 12_000, 3, 2) in want
    found = spark.read.parquet(out).selectExpr("name", "unix_millis(first_login)", "unix_millis(last_login)", "records", "cnt")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert spark.table("login_records").isStreaming
