from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from eventide.schemas import TOPIC

# 2024-01-01 00:00:00 UTC in epoch milliseconds.
T0 = 1704067200000


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventide-tests-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("eventide-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def work(tmp_path) -> str:
    return str(tmp_path)


def topic_rows(spark, values, *, topic="t", partition=0, start_ms=T0, step_ms=1):
    """Kafka-shaped rows from payload strings (or ``(partition, offset, value)`` triples)."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, tuple):
            p, o, text = v
        else:
            p, o, text = partition, i, v
        ts = dt.datetime.fromtimestamp((start_ms + i * step_ms) / 1000, tz=dt.timezone.utc)
        rows.append((None, None if text is None else text.encode("utf-8"), topic, p, o, ts, 1))
    return spark.createDataFrame(rows, TOPIC)
