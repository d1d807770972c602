"""Data-quality reports over the topics.

* ``topic_health``: per topic and broker-time hour, how many rows were exported, how many
  distinct records they hold, how many rows are replayed copies, how many records repeat
  the key and payload of another record of the hour (producer retries), how many cannot be
  decoded, and how many the topic's streaming job drops as late.
* ``login_name_variants``: login names that become equal after trimming white space and
  folding case, listed per spelling with its record count, so spellings of one user can be
  reviewed before anyone decides to merge them (the jobs themselves compare names exactly).
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timefmt import event_time_millis, event_time_seconds, truncated_event_time
from eventide.operators.decode import decode_chat, decode_event, decode_login_lines
from eventide.operators.watermark import mark_late
from eventide.operators.windows import with_window_bounds
from eventide.plans import chat, events, login, replay
from eventide.plans.login import login_line_records
from eventide.schemas import ARRIVAL
from eventide.sources.tables import read_login_records
from eventide.sources.topics import read_topic

# Stands for the event time of an undecodable record, and is before any other.
_NEVER = -(2**62)


def _checked_records(raw: DataFrame, decode: Callable[..., DataFrame], event_time: Column, size: str, delay_s: int) -> DataFrame:
    """Each record once, with its number of ``rows``, a hash of key and ``payload``, and whether it is ``bad`` or ``late``.

    Payloads are shuffled and decoded once; only the few columns that the report needs go on from there.
    """
    raw = raw.repartition("partition", "offset").withColumn("payload", F.xxhash64("key", "value"))
    kept = ("topic", *ARRIVAL, "payload")
    found = decode(raw, on_error="keep", keep=kept).select(*kept, "bad", F.when(~F.col("bad"), event_time).alias("at"))
    found = found.groupBy(*found.columns).agg(F.count(F.lit(1)).alias("rows"))
    found = found.withColumn("event_us", F.coalesce(F.unix_micros("at"), F.lit(_NEVER)))
    found = with_window_bounds(found.withColumn("at", F.coalesce("at", F.timestamp_seconds(F.lit(0)))), "at", size)
    marked, _ = mark_late(found, "event_us", "window_end", ARRIVAL, delay_s * 1_000_000)
    return marked.withColumn("late", F.col("late") & ~F.col("bad"))


def topic_health(spark: SparkSession, chat_feed: str, event_feed: str, login_feed: str) -> DataFrame:
    """Per (topic, hour): rows, records, copies, repeated_payloads, undecodable, late."""
    decode_timed_event = functools.partial(decode_event, defaults=False, require_time=True)
    specs = [
        (chat_feed, "chat_msg", decode_chat, event_time_millis(F.col("send_time")), chat.WINDOW, replay.CHAT_DELAY_S),
        (event_feed, "msg_event", decode_timed_event, truncated_event_time(F.col("create_time")), events.WINDOW, replay.EVENT_DELAY_S),
        (login_feed, "user_login", decode_login_lines, event_time_seconds(F.col("epoch_s")), login.WINDOW, replay.LOGIN_DELAY_S),
    ]
    parts = []
    for path, topic, *rules in specs:
        raw = read_topic(spark, path, ("topic", "partition", "offset", "timestamp", "key", "value"))
        hours = _checked_records(raw, *rules).groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(
            F.sum("rows").alias("rows"),
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("payload").alias("payloads"),
            F.count_if("bad").alias("undecodable"),
            F.count_if("late").alias("late"),
        )
        parts.append(
            hours.select(
                F.lit(topic).alias("topic"),
                "hour",
                "rows",
                "records",
                (F.col("rows") - F.col("records")).alias("copies"),
                (F.col("records") - F.col("payloads")).alias("repeated_payloads"),
                "undecodable",
                "late",
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _normal_name(c) -> F.Column:
    return F.lower(F.btrim(c, F.lit(" \t\n\r")))


def login_name_variants(spark: SparkSession, login_feed: str, login_records: str) -> DataFrame:
    """Per source, normalized name and spelling (for names with two or more spellings)."""
    lines = login_line_records(spark, login_feed).select(F.lit("user_login").alias("source"), "name")
    recs = read_login_records(spark, login_records).select(F.lit("login_records").alias("source"), "name")
    names = lines.unionByName(recs).filter(F.col("name").isNotNull())
    per_spelling = names.groupBy("source", _normal_name(F.col("name")).alias("normalized"), F.col("name").alias("spelling")).agg(
        F.count(F.lit(1)).alias("records")
    )
    w = Window.partitionBy("source", "normalized")
    counted = per_spelling.withColumn("spellings", F.count(F.lit(1)).over(w))
    return counted.filter(F.col("spellings") >= 2).select("source", "normalized", "spelling", "records", "spellings")
