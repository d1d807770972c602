"""Login sessions: records of a name that are at most ten seconds apart, given once when they close.

Lateness and closing follow the watermark before each single record.  Within a micro-batch, most records
of a busy name just prolong its current session.  Such rows are first put together where they are, so
that only the rest of a name, in order of arrival, meets in one task, which goes through it once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.watermark import default_slices, replay_watermark
from eventide.plans.login import register_login_table
from eventide.schemas import RECORD_ORDER
from eventide.streaming.jobs import DEFAULT_TRIGGER, Job, start_query
from eventide.streaming.kept import KeptTable

GAP_MS = 10_000
DELAY_MS = 3_000
SESSIONS = "name string, first_login timestamp, last_login timestamp, records bigint, cnt bigint"
OPEN = "name string, first bigint, last bigint, records bigint, cnt bigint"
END = 2**63 - 1


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge rows, sorted by name and arrival, into sessions; those still open at the end are marked so."""
    name, sessions = None, []
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["name"] != name:
                done += [(name, *s, True) for s in sessions]
                name, sessions = row["name"], []
            done += [(name, *s, False) for s in sessions if s[1] + GAP_MS <= row["mark"]]
            sessions = [s for s in sessions if s[1] + GAP_MS > row["mark"]]
            near = [s for s in sessions if s[0] - GAP_MS <= row["last"] and row["first"] <= s[1] + GAP_MS]
            sessions = [s for s in sessions if s not in near]
            near.append((row["first"], row["last"], row["records"], row["cnt"]))
            first, last, records, counts = zip(*near)
            sessions.append((min(first), max(last), sum(records), sum(counts)))
        yield _rows(done)
    yield _rows([(name, *s, True) for s in sessions])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), *[pa.int64()] * 4, pa.bool_()]
    names = ["name", "first", "last", "records", "cnt", "open"]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)


def merge_sessions(
    records: DataFrame, open_before: DataFrame | None = None, latest_before: int | None = None
) -> tuple[DataFrame, DataFrame, int | None]:
    """Sessions that close with these records, those still open, and the latest login so far (epoch ms).

    ``records`` holds login records with a time, in order of ``seq``; ``open_before`` and
    ``latest_before`` are what earlier records left.  A record is late, and left out, if ten seconds
    after it are not after the watermark.
    """
    marked, latest = replay_watermark(records.withColumn("at", F.col("login_time")), "at", RECORD_ORDER)
    latest = max((t for t in (latest, latest_before) if t is not None), default=None)
    before = F.greatest("max_before", F.lit(latest_before).cast("bigint"))
    marked = marked.withColumn("mark", F.coalesce(before - DELAY_MS, F.lit(-END))).where(F.col("at") + GAP_MS > F.col("mark"))
    # A record ahead of the watermark joins whatever is near it.  So if it is near the name's last record,
    # and both are ahead, the two can count as one row at the place of the first.
    ahead = F.when(F.col("at") > F.col("mark"), F.col("at"))
    marked = marked.withColumn("ahead", ahead).repartitionByRange(default_slices(records), "name", *RECORD_ORDER)
    marked = marked.withColumn("slice", F.spark_partition_id()).checkpoint()
    arrival = Window.partitionBy("slice", "name").orderBy(*RECORD_ORDER)
    near = F.coalesce(F.abs(F.col("ahead") - F.lag("ahead").over(arrival)) <= GAP_MS, F.lit(False))
    marked = marked.withColumn("fresh", (~near).cast("int")).withColumn("row", F.sum("fresh").over(arrival))
    order = F.struct(*RECORD_ORDER)
    rows = marked.groupBy("slice", "name", "row").agg(
        F.min(order).alias("order"), F.min("mark").alias("mark"), F.min("at").alias("first"), F.max("at").alias("last"),
        F.count("*").alias("records"), F.count("num").alias("cnt"),
    )
    rows = rows.drop("slice", "row")
    if open_before is not None:
        rows = rows.unionByName(open_before.withColumn("mark", F.lit(-END)), allowMissingColumns=True)
    rows = rows.repartition("name").sortWithinPartitions(F.col("name"), F.col("order").asc_nulls_first())
    merged = rows.select("name", "mark", "first", "last", "records", "cnt").mapInArrow(_merge, f"{OPEN}, open boolean")
    merged = merged.checkpoint()
    is_open = F.col("open") & (F.col("last") + GAP_MS > F.lit(-END if latest is None else latest - DELAY_MS))
    times = [F.timestamp_millis(old).alias(new) for old, new in (("first", "first_login"), ("last", "last_login"))]
    return merged.where(~is_open).select("name", *times, "records", "cnt"), merged.where(is_open).drop("open"), latest


def start_login_sessions(
    records: DataFrame, work: str, *, out: str, trigger: dict = DEFAULT_TRIGGER, name: str = "login_records"
) -> Job:
    """Write each session to ``out`` once, when it closes.

    The records are first exposed to SQL as a streaming table called ``name``, with their login time as
    event time, and read from there.  Micro-batches must bring them in order of ``seq``.
    """
    register_login_table(records, name)
    logins = records.sparkSession.table(name).where("event_time IS NOT NULL").select(*RECORD_ORDER)
    still_open, latest = KeptTable(f"{work}/open"), KeptTable(f"{work}/latest")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = latest.before(spark, batch_id)
        closed, left, now = merge_sessions(batch, still_open.before(spark, batch_id), last.first()["latest"] if last else None)
        closed.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        still_open.write(left, batch_id)
        latest.write(spark.createDataFrame([(now,)], "latest long"), batch_id)

    return Job([start_query(logins, f"{work}/checkpoints/sessions", trigger, sink=write)])
