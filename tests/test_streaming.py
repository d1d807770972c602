"""Streaming jobs run on files step by step, against the batch replay of the same input."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from eventide.schemas import TOPIC
from eventide.streaming.jobs import chat_report_frames, start_login_totals
from eventide.streaming.ontime import OnTimeStage
from tests.conftest import T0, topic_rows

ONCE = {"availableNow": True}


def test_late_rows_and_restart_stepwise(spark, work):
    # One name, 10 s windows, 3 s delay; each step is one run on the same checkpoint.
    steps = [[(1, 1), (9, 2)], [(12, 4)], [(2, 8)], [(13, 16)], [(5, 32), (10, 64)], [(23, 128)]]
    watched, table = os.path.join(work, "in"), os.path.join(work, "totals")
    emitted_after = []
    offset = 0
    for i, step in enumerate(steps):
        lines = []
        for sec, n in step:
            lines.append((0, offset, f"ann:{T0 // 1000 + sec}:{n}"))
            offset += 1
        topic_rows(spark, lines, start_ms=T0 + 1000 * offset).write.parquet(os.path.join(watched, f"step={i}"))
        stream = spark.readStream.schema(TOPIC).option("basePath", watched).parquet(watched)
        job = start_login_totals(stream, work, out=os.path.join(work, "text"), trigger=ONCE, table=table)
        job.await_all()
        got = spark.read.parquet(table).collect() if os.path.isdir(table) else []
        emitted_after.append(sorted((int(r.window_start.timestamp()) - T0 // 1000, r.total) for r in got))
    assert emitted_after[2] == []
    assert emitted_after[3] == [(0, 11)]
    assert emitted_after[5] == [(0, 11), (10, 84)]
    late = job.stage.late_records(spark).collect()
    assert [(r.n, int(r.watermark.timestamp()) - T0 // 1000) for r in late] == [(32, 10)]
    text = [r.value for r in spark.read.text(os.path.join(work, "text")).collect()]
    assert sorted(text) == ["xxxxxxxxxxxx :> 用户 : ann login num : 11", "xxxxxxxxxxxx :> 用户 : ann login num : 84"]


def test_ingest_and_scan_streams_write_each_record_once(spark, data_dir, work):
    from eventide import jobs
    from eventide.streaming.jobs import start_event_ingest, start_quarantine, start_topic_scan

    folder = os.path.join(data_dir, "sf0.001")
    feed = spark.read.parquet(jobs.table(folder, "event_feed"))
    cut = feed.agg(F.percentile_approx("offset", 0.5)).first()[0]
    watched = os.path.join(work, "in")
    ingest, scan, bad = (os.path.join(work, n) for n in ("ingest", "scan", "bad"))
    # The second run re-delivers part of the first one.
    for i, part in enumerate([feed.filter(F.col("offset") <= cut), feed.filter(F.col("offset") >= cut // 2)]):
        part.write.parquet(os.path.join(watched, f"run={i}"))
        stream = spark.readStream.schema(TOPIC).option("basePath", watched).parquet(watched)
        for job in (
            start_event_ingest(stream, os.path.join(work, "j1"), out=ingest, trigger=ONCE),
            start_topic_scan(stream, os.path.join(work, "j2"), out=scan, trigger=ONCE),
            start_quarantine(stream, "event", os.path.join(work, "j3"), out=bad, trigger=ONCE),
        ):
            job.await_all()
    got = spark.read.parquet(ingest).drop("batch")
    want = jobs.event_ingest(spark, folder)
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0
    scanned = spark.read.parquet(scan).drop("batch")
    assert scanned.count() == jobs.stream_topic_scan(spark, folder).count()
    assert scanned.groupBy("partition", "offset").count().filter("count > 1").count() == 0
    records = feed.select("partition", "offset").distinct().count()
    assert spark.read.parquet(bad).count() + jobs.stream_json_table(spark, folder).count() == records


def test_a_record_delivered_again_later_is_not_late(spark, work):
    first = topic_rows(spark, [(0, 0, f"ann:{T0 // 1000 + 1}:1"), (0, 1, f"ann:{T0 // 1000 + 9}:2")])
    later = topic_rows(spark, [(0, 2, f"ann:{T0 // 1000 + 30}:4")], start_ms=T0 + 30_000)
    watched, table = os.path.join(work, "in"), os.path.join(work, "totals")
    for i, step in enumerate([first, later, first.union(later)]):
        step.write.parquet(os.path.join(watched, f"step={i}"))
        stream = spark.readStream.schema(TOPIC).option("basePath", watched).parquet(watched)
        job = start_login_totals(stream, work, out=os.path.join(work, "text"), trigger=ONCE, table=table)
        job.await_all()
    assert [(r.name, r.total) for r in spark.read.parquet(table).collect()] == [("ann", 3)]
    assert job.stage.late_records(spark).count() == 0
    kept = os.listdir(os.path.join(work, "on_time_stage", "on_time"))
    assert len([name for name in kept if name.startswith("batch=")]) == 2


def test_a_published_batch_is_left_alone(spark, work):
    stage = OnTimeStage(work, event_time="at", size="10 seconds", order=["seq"], delay_s=0)
    rows = spark.createDataFrame([(1, T0), (2, T0 + 1000)], "seq long, ms long").selectExpr(
        "seq", "timestamp_millis(ms) as at"
    )
    stage(rows, 0)
    before = sorted(os.listdir(os.path.join(stage.on_time_path, "batch=0")))
    stage(rows, 0)
    assert sorted(os.listdir(os.path.join(stage.on_time_path, "batch=0"))) == before
    for batch_id in range(1, 5):
        stage(rows, batch_id)
    assert len(os.listdir(stage.maxima_path)) == 2


def test_a_partition_days_behind_loses_nothing(spark, work):
    day = 86_400_000
    now = topic_rows(spark, [(0, 0, f"ann:{T0 // 1000 + 1}:1"), (0, 1, f"ann:{T0 // 1000 + 30}:2")], start_ms=T0)
    # Broker times two days earlier; the second record is on time by its event time, the first is late.
    behind = topic_rows(spark, [(1, 0, f"ann:{T0 // 1000 + 2}:4"), (1, 1, f"ann:{T0 // 1000 + 31}:8")], start_ms=T0 - 2 * day)
    end = topic_rows(spark, [(0, 2, f"ann:{T0 // 1000 + 60}:16"), (0, 3, f"ann:{2**62}:1")], start_ms=T0 + 1000)
    watched, table = os.path.join(work, "in"), os.path.join(work, "totals")
    for i, step in enumerate([now, behind, end]):
        step.write.parquet(os.path.join(watched, f"step={i}"))
        stream = spark.readStream.schema(TOPIC).option("basePath", watched).parquet(watched)
        job = start_login_totals(stream, work, out=os.path.join(work, "text"), trigger=ONCE, table=table)
        job.await_all()
    assert sorted(r.total for r in spark.read.parquet(table).collect()) == [1, 10]
    assert [r.n for r in job.stage.late_records(spark).collect()] == [4]
    # A time beyond all timestamps is set aside, and the job goes on.
    assert [r.epoch_s for r in spark.read.parquet(job.stage.untimed_path).collect()] == [2**62]


def test_chat_reports_keep_no_list_of_records(spark, tmp_path):
    # Copies are removed before the on-time stage, so the windows hold counts only.
    on_time = spark.readStream.schema("partition int, offset long, user_id int, msg_type int, event_time timestamp").parquet(str(tmp_path))
    for frame in chat_report_frames(on_time.withWatermark("event_time", "0 seconds")):
        assert "Deduplicate" not in frame._jdf.queryExecution().logical().toString()
