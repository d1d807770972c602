"""Plan shape: pushdown, pruning, JVM-side expressions and shuffles per job."""

from __future__ import annotations

import os

from eventide import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_chat_counts_plan(spark, data_dir):
    df = jobs.chat_user_counts(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # One shuffle by record id (decoding and copy removal), one by (user, window).
    assert plan.count("Exchange") == 2
    assert "hashpartitioning(partition" in plan


def test_scan_prunes_columns(spark, data_dir):
    df = jobs.decode_login_lines(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "key" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_rollup_plan_shuffles_twice(spark, data_dir):
    plan = _plan(jobs.event_minute_rollup(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("Exchange") == 2
    assert "Python" not in plan


BATCH_JOBS = [
    "chat_user_counts", "chat_type_counts", "chat_room_counts", "decode_chat", "event_ingest",
    "decode_event_nullable", "event_minute_rollup", "event_rollup_shards", "decode_login_lines",
    "login_totals", "login_counts", "quarantine_bad_payloads", "topic_scan", "custom_flat_map",
    "custom_aggregate", "custom_reduce", "custom_window_finish", "login_name_variants",
    "generated_chat_counts", "generated_login_totals", "generated_login_counts",
]


def test_batch_jobs_stay_in_the_jvm(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in BATCH_JOBS:
        plan = _plan(getattr(jobs, name)(spark, folder))
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
            assert node not in plan, (name, node)


def test_topic_scans_read_only_needed_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("chat_user_counts", "event_minute_rollup", "login_totals"):
        plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        schemas = [line for line in plan.split("\n") if "ReadSchema" in line]
        assert schemas and all("key:" not in s and "timestampType" not in s for s in schemas), name


def test_cluster_builder_applies_settings():
    from eventide.session import CLUSTER_SETTINGS, cluster_builder

    class Builder:
        def __init__(self):
            self.conf = {}

        def config(self, k, v):
            self.conf[k] = v
            return self

    b = cluster_builder(Builder(), shuffle_partitions=4000, checkpoint_dir="/shared/ck")
    assert all(b.conf[k] == v for k, v in CLUSTER_SETTINGS.items())
    assert b.conf["spark.sql.shuffle.partitions"] == "4000" and b.conf["spark.checkpoint.dir"] == "/shared/ck"
