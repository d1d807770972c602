from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from eventide import jobs
from eventide.functions.render import render_record
from eventide.plans import events, login
from eventide.schemas import TOPIC
from eventide.streaming.jobs import event_table_stream


def test_rollup_sql_matches_dataframe_rollup(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    events.register_event_table(events.event_table(spark, jobs.table(folder, "event_feed"), with_arrival=True), "msg_event_batch")
    got = events.rollup_from_sql(spark, "msg_event_batch")
    want = jobs.event_minute_rollup(spark, folder)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streaming_view_insert_select(spark, data_dir, work):
    folder = os.path.join(data_dir, "sf0.001")
    watched = os.path.join(work, "in")
    spark.read.parquet(jobs.table(folder, "event_feed")).write.parquet(os.path.join(watched, "run=0"))
    stream = spark.readStream.schema(TOPIC).option("basePath", watched).parquet(watched)
    event_table_stream(stream)
    rows = events.rollup_from_sql(spark)
    assert rows.isStreaming and rows.columns == list(events.ROLLUP_COLUMNS)
    q = rows.writeStream.format("memory").queryName("rollup_sql").outputMode("append").option(
        "checkpointLocation", os.path.join(work, "ck")).trigger(availableNow=True).start()
    q.awaitTermination()
    got = spark.table("rollup_sql")
    batch = jobs.event_minute_rollup(spark, folder)
    # One micro-batch drops nothing; windows still open at the end are not emitted yet.
    assert got.exceptAll(batch).count() == 0
    table = jobs.stream_json_table(spark, folder)
    closed_before = table.agg(F.max("ts")).first()[0].timestamp() - 5
    n_closed = table.select("uid", F.window("ts", "1 minute").alias("w")).distinct().filter(
        F.unix_timestamp("w.end") <= closed_before).count()
    assert got.count() == n_closed


def test_login_table_for_sql(spark):
    recs = spark.createDataFrame([(1, "ann", 1704067200000, 1), (2, "ann", None, 1), (3, "bob", 1704067201000, None)],
                                 "seq long, name string, login_time long, num int")
    login.register_login_table(recs, "logins_t")
    out = spark.sql("SELECT name, count(num) AS cnt FROM logins_t GROUP BY name, window(event_time, '10 seconds')").collect()
    assert sorted((r.name, r.cnt) for r in out) == [("ann", 1), ("bob", 0)]


def test_render_record_prints_null(spark):
    df = spark.createDataFrame([("a", None, 3)], "name string, kind string, n int")
    out = df.select(render_record("Msg", {"name": F.col("name"), "kind": F.col("kind"), "n": F.col("n")}, quoted=("name", "kind"))).first()[0]
    assert out == "Msg{name='a', kind='null', n=3}"


def test_watermark_declared_in_sql(spark, data_dir, work):
    from eventide.operators.decode import decode_event

    folder = os.path.join(data_dir, "sf0.001")
    watched = os.path.join(work, "in")
    spark.read.parquet(jobs.table(folder, "event_feed")).write.parquet(os.path.join(watched, "run=0"))
    counts = []
    for how in ("sql", "dataframe"):
        stream = spark.readStream.schema(TOPIC).option("basePath", watched).parquet(watched)
        ev = events.with_event_table_time(decode_event(stream, require_time=True, on_error="drop", keep=("partition", "offset", "timestamp")))
        if how == "sql":
            ev.createOrReplaceTempView("raw_msg_event")
            table = events.watermark_by_sql(spark, "raw_msg_event", "msg_event_sql")
        else:
            table = ev.withWatermark("ts", "5 seconds")
        agg = table.groupBy("uid", F.window("ts", "1 minute")).count()
        name = f"wm_{how}"
        q = agg.writeStream.format("memory").queryName(name).outputMode("append").option(
            "checkpointLocation", os.path.join(work, how)).trigger(availableNow=True).start()
        q.awaitTermination()
        counts.append(spark.table(name).count())
    assert counts[0] == counts[1] > 0
