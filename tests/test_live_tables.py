"""Tables and reports that live jobs write, read back by name or as text."""

from __future__ import annotations

import os
import uuid

from eventide import jobs
from eventide.plans import events
from eventide.plans.sql import load
from eventide.schemas import TOPIC
from eventide.streaming.jobs import start_event_table
from tests.conftest import T0, topic_rows

ONCE = {"availableNow": True}


def _event(uid: int, second: int) -> str:
    return f'{{"userId":{uid},"uid":{uid},"event":"e","create_time":{T0 + 1000 * second}}}'


def _stream(spark, watched):
    return spark.readStream.schema(TOPIC).option("basePath", watched).parquet(watched)


def test_a_query_windows_the_event_table_while_it_grows(spark, work):
    watched, name = os.path.join(work, "in"), f"grown_{uuid.uuid4().hex[:8]}"
    counts = os.path.join(work, "counts")
    steps = [
        [(0, 0, _event(1, 5)), (0, 1, _event(1, 50))],
        [(0, 1, _event(1, 50)), (0, 2, _event(1, 64)), (0, 3, "no event")],
        [(0, 4, _event(1, 66))],
        [(0, 5, _event(1, 200))],
    ]
    closed = []
    for i, step in enumerate(steps):
        topic_rows(spark, step, start_ms=T0 + 1000 * i).write.parquet(f"{watched}/step={i}")
        start_event_table(_stream(spark, watched), work, table=name, trigger=ONCE).await_all()
        spark.sql(events.EVENT_STREAM_SQL.format(table=name)).createOrReplaceTempView("grown")
        per_minute = spark.sql("SELECT window(ts, '1 minute').start AS start, count(*) AS n FROM grown GROUP BY window(ts, '1 minute')")
        query = per_minute.writeStream.option("checkpointLocation", f"{work}/second").trigger(**ONCE)
        query.format("parquet").start(counts).awaitTermination()
        closed.append(sorted(r.n for r in spark.read.schema("start timestamp, n long").parquet(counts).collect()))
    # The first minute closes once an event is more than 5 s past its end.
    assert closed == [[], [], [2], [2, 2]]
    assert sorted(r.offset for r in spark.table(name).collect()) == [0, 1, 2, 4, 5]
