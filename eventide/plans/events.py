"""Business-event jobs: typed ingest, the declared event table, and the one-minute rollup.

The rollup keeps, per user and one-minute event-time window, the first non-NULL
``biz_tag``, ``event``, ``tag`` and ``create_time`` in arrival order (each column on its
own, so they may come from different records) and ``num``, the count of non-NULL
``event``.  Its output has no window column, as the database table it feeds has none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timefmt import event_time_millis, truncated_event_time
from eventide.operators.decode import decode_event
from eventide.operators.windows import first_by, window_aggregate
from eventide.schemas import ARRIVAL, ROLLUP_COLUMNS
from eventide.sources.topics import decoded_records, read_topic

WINDOW = "1 minute"
WATERMARK_DELAY = "5 seconds"
TABLE_NAME = "msg_event"


def event_records(
    spark: SparkSession, event_feed: str, *, defaults: bool, require_time: bool, on_error: str = "drop"
) -> DataFrame:
    """Distinct decoded business events with partition, offset and broker time."""
    raw = read_topic(spark, event_feed, ("partition", "offset", "timestamp", "value"))
    return decoded_records(
        raw,
        lambda df: decode_event(
            df,
            defaults=defaults,
            require_time=require_time,
            on_error=on_error,
            keep=("partition", "offset", "timestamp"),
        ),
    )


def event_ingest(spark: SparkSession, event_feed: str) -> DataFrame:
    """Typed events with numeric defaults (missing ``uid``/``create_time`` give 0) and ``ts``."""
    ev = event_records(spark, event_feed, defaults=True, require_time=False)
    return ev.select(
        "partition",
        "offset",
        "biz_tag",
        "uid",
        "event",
        "tag",
        "create_time",
        event_time_millis(F.col("create_time")).alias("ts"),
    )


def decode_event_nullable(spark: SparkSession, event_feed: str) -> DataFrame:
    """Typed events by the declared schema: missing fields stay NULL."""
    ev = event_records(spark, event_feed, defaults=False, require_time=False)
    return ev.select("partition", "offset", "biz_tag", "uid", "event", "tag", "create_time")


def with_event_table_time(events: DataFrame, *, strict: bool = True) -> DataFrame:
    """Add the table's event time ``ts``: ``create_time div 1000`` as whole seconds."""
    return events.withColumn("ts", truncated_event_time(F.col("create_time"), strict=strict))


EVENT_TABLE_COLUMNS = ("partition", "offset", "biz_tag", "uid", "event", "tag", "create_time", "ts")


def event_table(spark: SparkSession, event_feed: str, *, with_arrival: bool = False) -> DataFrame:
    """The declared event table: decoded fields (NULL when missing) and whole-second ``ts``.

    ``with_arrival=True`` also keeps the broker ``timestamp``, which first-value queries
    over the table order by.
    """
    ev = with_event_table_time(event_records(spark, event_feed, defaults=False, require_time=True))
    cols = EVENT_TABLE_COLUMNS + (("timestamp",) if with_arrival else ())
    return ev.select(*cols)


# The declared table's watermark written in SQL: 5 seconds behind the largest ``ts``.
EVENT_TABLE_WATERMARK_SQL = "SELECT * FROM {source} WATERMARK ts DELAY OF INTERVAL 5 SECONDS"


# The same over a catalog table that a streaming job fills, read as a stream.
EVENT_STREAM_SQL = "SELECT * FROM STREAM {table} WATERMARK ts DELAY OF INTERVAL 5 SECONDS"


def watermark_by_sql(spark: SparkSession, source: str, name: str = TABLE_NAME) -> DataFrame:
    """Declare the event table's watermark with SQL over a registered (streaming) view."""
    df = spark.sql(EVENT_TABLE_WATERMARK_SQL.format(source=source))
    df.createOrReplaceTempView(name)
    return df


def register_event_table(df: DataFrame, name: str = TABLE_NAME, *, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Register the event table for SQL; a streaming table gets its watermark on ``ts``."""
    if df.isStreaming:
        df = df.withWatermark("ts", delay)
    df.createOrReplaceTempView(name)
    return df


# The rollup as Spark SQL over the registered event table, for INSERT-style jobs that
# select from the streaming view and insert into the sink table by column position.
ROLLUP_SELECT_SQL = """
SELECT min_by(biz_tag, CASE WHEN biz_tag IS NOT NULL THEN struct(timestamp, partition, offset) END) AS biz_tag,
       min_by(event, CASE WHEN event IS NOT NULL THEN struct(timestamp, partition, offset) END) AS event,
       min_by(tag, CASE WHEN tag IS NOT NULL THEN struct(timestamp, partition, offset) END) AS tag,
       min_by(create_time, CASE WHEN create_time IS NOT NULL THEN struct(timestamp, partition, offset) END) AS create_time,
       uid,
       count(event) AS num
FROM {table}
GROUP BY uid, window(ts, '1 minute')
"""


ROLLUP_SCHEMA = "biz_tag string, event string, tag string, create_time bigint, uid int, num bigint"


def insert_by_position(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rename a query's columns to the sink table's, by position (as ``INSERT INTO t SELECT``)."""
    if len(df.columns) != len(columns):
        raise ValueError(f"query has {len(df.columns)} columns, table {len(columns)}")
    return df.toDF(*columns)


def rollup_from_sql(spark: SparkSession, table: str = TABLE_NAME) -> DataFrame:
    """The rollup selected with SQL from a registered event table, in the sink's column order."""
    return insert_by_position(spark.sql(ROLLUP_SELECT_SQL.format(table=table)), ROLLUP_COLUMNS)


def rollup_aggregates(order: Sequence[str]) -> list[Column]:
    """First non-NULL attributes in ``order`` and the count of non-NULL events."""
    return [
        first_by("biz_tag", order).alias("biz_tag"),
        first_by("event", order).alias("event"),
        first_by("tag", order).alias("tag"),
        first_by("create_time", order).alias("create_time"),
        F.count("event").alias("num"),
    ]


def rollup_events(
    events: DataFrame,
    order: Sequence[str] = ARRIVAL,
    *,
    size: str = WINDOW,
    with_window: bool = False,
) -> DataFrame:
    """One row per (uid, window) over events holding ``ts``; NULL uid is its own group.

    Output columns follow the rollup table: biz_tag, event, tag, create_time, uid, num;
    ``with_window=True`` adds ``window_start`` after ``uid`` (a key for upserts).
    """
    agg = window_aggregate(events, ["uid"], "ts", size, rollup_aggregates(order))
    cols = ["biz_tag", "event", "tag", "create_time", "uid"] + (["window_start"] if with_window else []) + ["num"]
    return agg.select(*cols)


def event_minute_rollup(spark: SparkSession, event_feed: str) -> DataFrame:
    """The one-minute rollup over an event topic table, in the table's column order."""
    ev = event_records(spark, event_feed, defaults=False, require_time=True)
    return rollup_events(with_event_table_time(ev)).select(*ROLLUP_COLUMNS)


def shard_of(key: Column, num_shards: int) -> Column:
    """Stable shard number in ``[0, num_shards)`` from a 64-bit hash; NULL is one value."""
    return F.pmod(F.xxhash64(key), F.lit(num_shards)).cast("int")


def event_rollup_shards(spark: SparkSession, event_feed: str, *, num_shards: int = 4) -> DataFrame:
    """The rollup with ``shard``, routed by a hash of ``biz_tag`` (one shard per tag)."""
    rollup = event_minute_rollup(spark, event_feed)
    return rollup.select(shard_of(F.col("biz_tag"), num_shards).alias("shard"), *ROLLUP_COLUMNS)
