from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from eventide import jobs


def _folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_topic_health_adds_up(spark, data_dir):
    folder = _folder(data_dir)
    health = jobs.topic_health(spark, folder)
    per_topic = {r.topic: r for r in health.groupBy("topic").agg(
        F.sum("rows").alias("rows"), F.sum("records").alias("records"), F.sum("undecodable").alias("bad"), F.sum("late").alias("late")
    ).collect()}
    assert per_topic["chat_msg"].records - per_topic["chat_msg"].bad == jobs.decode_chat(spark, folder).count()
    assert per_topic["user_login"].records - per_topic["user_login"].bad == jobs.decode_login_lines(spark, folder).count()
    assert per_topic["msg_event"].late == jobs.stream_late_rows(spark, folder).count()
    assert per_topic["msg_event"].rows == spark.read.parquet(jobs.table(folder, "event_feed")).count()


def test_topic_health_decodes_payloads_once(spark, data_dir):
    # The decoded columns are saved before the counts, so these must not parse anything again.
    health = jobs.topic_health(spark, _folder(data_dir))
    assert "from_json" not in health._jdf.queryExecution().optimizedPlan().toString()


def test_name_variants(spark):
    # Made-up names for the test.
    lines = spark.createDataFrame(
        [(None, b"ann:1:1", "user_login", 0, 0, None, 1), (None, b"Ann :1:1", "user_login", 0, 1, None, 1), (None, b"bob:1:1", "user_login", 0, 2, None, 1)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    recs = spark.createDataFrame([(1, "ann", 1, 1), (2, "ANN", 2, 1), (3, None, 3, 1)], "seq long, name string, login_time long, num int")
    import tempfile
    d = tempfile.mkdtemp()
    lines.write.parquet(os.path.join(d, "login_feed.parquet"))
    recs.write.parquet(os.path.join(d, "login_records.parquet"))
    out = {(r.source, r.spelling): r.spellings for r in jobs.login_name_variants(spark, d).collect()}
    assert out == {("user_login", "ann"): 2, ("user_login", "Ann "): 2, ("login_records", "ann"): 2, ("login_records", "ANN"): 2}
