from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from eventide.plans.events import shard_of
from eventide.sinks.upsert import RollupUpsertTable

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_shards_are_stable(spark):
    df = spark.createDataFrame([("im",), ("im",), (None,), ("shop",), (None,), (" im",)], "biz_tag string")
    out = df.select("biz_tag", shard_of(F.col("biz_tag"), 4).alias("s")).collect()
    per_tag = {}
    for r in out:
        per_tag.setdefault(r.biz_tag, set()).add(r.s)
        assert 0 <= r.s < 4
    assert all(len(v) == 1 for v in per_tag.values())
    again = {r.biz_tag: r.s for r in df.select("biz_tag", shard_of(F.col("biz_tag"), 4).alias("s")).collect()}
    assert again == {k: next(iter(v)) for k, v in per_tag.items()}


def test_upsert_merges_overlapping_runs(spark, work):
    def ev(rows):
        return spark.createDataFrame(rows, "timestamp timestamp, partition int, offset long, biz_tag string, uid int, event string, tag string, create_time long").withColumn(
            "ts", F.timestamp_seconds(F.expr("create_time div 1000"))
        )

    import datetime as dt
    t = lambda s: dt.datetime(2024, 1, 1, 0, 0, s, tzinfo=dt.timezone.utc)
    r1 = [(t(1), 0, 1, "im", 7, None, None, 1704067200500), (t(2), 0, 2, "shop", 7, "send", None, 1704067201000)]
    r2 = [(t(2), 0, 2, "shop", 7, "send", None, 1704067201000), (t(3), 0, 3, "im", 7, "read", "vip", 1704067202000), (t(4), 0, 4, None, None, "x", None, 1704067203000)]
    table = RollupUpsertTable(spark, os.path.join(work, "table"))
    assert table.merge(ev(r1), 0)
    assert table.merge(ev(r2), 1)
    assert not table.merge(ev(r2), 1)
    rows = sorted(table.read().collect(), key=lambda r: (r.uid is None, r.uid))
    assert [(r.uid, r.biz_tag, r.event, r.tag, r.num) for r in rows] == [(7, "im", "send", "vip", 2), (None, None, "x", None, 1)]


def test_upsert_rewrites_only_touched_days(spark, work):
    import datetime as dt

    def ev(rows):
        return spark.createDataFrame(rows, "timestamp timestamp, partition int, offset long, biz_tag string, uid int, event string, tag string, create_time long").withColumn(
            "ts", F.timestamp_seconds(F.expr("create_time div 1000"))
        )

    day1, day2 = 1704067200000, 1704067200000 + 86_400_000
    t = dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)
    table = RollupUpsertTable(spark, os.path.join(work, "days"))
    table.merge(ev([(t, 0, 1, "a", 1, "x", None, day1), (t, 0, 2, "b", 2, "y", None, day2)]), 0)
    table.merge(ev([(t, 0, 3, "c", 2, "z", None, day2 + 1000)]), 1)
    assert table.manifest() == {"2024-01-01": 0, "2024-01-02": 1}
    rows = {(r.uid, r.num, r.biz_tag) for r in table.read().collect()}
    assert rows == {(1, 1, "a"), (2, 2, "b")}


def test_half_written_marker_is_not_seen_and_numbers_are_taken_once(spark, work):
    table = RollupUpsertTable(spark, os.path.join(work, "rollup"))
    table._publish(0, {"days": {}, "batches": [7]})
    # What a writer leaves that stopped before it renamed its marker.
    with open(os.path.join(work, "rollup", "_log", ".0000000001-stopped"), "w"):
        pass
    assert table.committed_batches() == [7] and table.read().count() == 0
    with pytest.raises(Exception, match="(?i)exist"):
        table._publish(0, {"days": {}, "batches": [8]})
    assert table.committed_batches() == [7]
