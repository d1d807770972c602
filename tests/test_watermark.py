"""The distributed watermark replay against a record-by-record loop."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.operators.watermark import mark_late, replay_watermark


def _brute(rows):
    # rows: (arrival, event); returns arrival -> max event of earlier rows
    out, best = {}, None
    for arr, ev in sorted(rows):
        out[arr] = best
        best = ev if best is None else max(best, ev)
    return out


def _replayed(spark, rows, slices):
    df = spark.createDataFrame(rows, "arr long, ev long")
    out, overall = replay_watermark(df, "ev", ["arr"], num_slices=slices)
    return {r.arr: r.max_before for r in out.collect()}, overall


def test_replay_matches_loop(spark):
    rnd = random.Random(7)
    rows = [(i * 3 + rnd.randint(0, 2), rnd.randint(0, 10_000)) for i in range(2_000)]
    rows = list({a: (a, e) for a, e in rows}.values())
    want = _brute(rows)
    for slices in (1, 3, 16):
        got, overall = _replayed(spark, rows, slices)
        assert got == want
        assert overall == max(e for _, e in rows)


def test_hot_instant_still_splits(spark):
    # Most rows share one broker instant; the order columns still split them across slices.
    rows = [(0, i, (i * 7919) % 1000) for i in range(3_000)] + [(1, i, 5) for i in range(10)]
    df = spark.createDataFrame(rows, "ts long, off long, ev long")
    out, _ = replay_watermark(df, "ev", ["ts", "off"], num_slices=8)
    got = {(r.ts, r.off): r.max_before for r in out.collect()}
    want = _brute([((t, o), e) for t, o, e in rows])
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=100), min_size=1, max_size=60), st.integers(1, 6))
def test_replay_property(spark, events, slices):
    rows = list(enumerate(events))
    got, _ = _replayed(spark, rows, slices)
    assert got == _brute(rows)


def test_f5_late_rows(spark):
    # One key, 10 s windows, 3 s delay; the weights identify rows in sums.
    steps = [[(1, 1), (9, 2)], [(12, 4)], [(2, 8)], [(13, 16)], [(5, 32), (10, 64)], [(23, 128)]]
    rows, arr = [], 0
    for step in steps:
        for sec, n in step:
            rows.append((arr, sec * 1_000_000, (sec // 10 + 1) * 10 * 1_000_000, n))
            arr += 1
    df = spark.createDataFrame(rows, "arr long, ev long, wend long, n long")
    df = df.selectExpr("arr", "ev", "timestamp_micros(wend) AS window_end", "n")
    marked, final_wm = mark_late(df, "ev", "window_end", ["arr"], 3_000_000, num_slices=3)
    late = sorted(r.n for r in marked.filter("late").collect())
    assert late == [32]
    kept = marked.filter("not late").groupBy("window_end").sum("n")
    closed = {int(r["window_end"].timestamp()): r["sum(n)"] for r in kept.filter(kept.window_end <= final_wm).collect()}
    assert closed == {10: 11, 20: 84}


def test_input_is_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    df = spark.range(1000).selectExpr("id AS arr", "id AS ev").mapInArrow(count, "arr long, ev long")
    replay_watermark(df, "ev", ["arr"], num_slices=4)
    assert seen.value == 1000
