"""Users active in the past hour, minute by minute, over chat messages and business events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.plans.chat import chat_records
from eventide.plans.events import event_records

MINUTE_MS = 60_000
WINDOW_MINUTES = 60


def active_by_minute(actions: DataFrame) -> DataFrame:
    """Exact numbers of distinct users in 60-minute windows that end at every whole minute.

    ``actions`` holds ``user_id``, ``at_ms`` (epoch milliseconds) and ``kind`` (``chat`` or
    ``event``).  Rows whose user or time is NULL or 0 are left out.

    A user's actions are first reduced to the minutes that hold one.  Each such minute then
    stands for the windows that end after it and hold no later minute of the same user, so a
    user is counted once in each window without comparing users again.
    """
    known = actions.where("user_id != 0 AND at_ms != 0")
    minute = ((F.col("at_ms") - F.pmod("at_ms", F.lit(MINUTE_MS))) / MINUTE_MS).cast("bigint")
    minutes = known.select("user_id", minute.alias("minute"), F.explode(F.array("kind", F.lit("any"))).alias("kind")).distinct()
    later = F.lead("minute").over(Window.partitionBy("user_id", "kind").orderBy("minute"))
    spans = minutes.withColumn("last", F.least(F.col("minute") + WINDOW_MINUTES, later))
    ends = spans.select("kind", F.explode(F.sequence(F.col("minute") + 1, "last")).alias("end"))
    return (
        ends.groupBy("end")
        .agg(*(F.count_if(F.col("kind") == kind).alias(name) for kind, name in
               (("any", "active_users"), ("chat", "chat_users"), ("event", "event_users"))))
        .select(
            F.timestamp_seconds((F.col("end") - WINDOW_MINUTES) * 60).alias("window_start"),
            F.timestamp_seconds(F.col("end") * 60).alias("window_end"),
            "active_users",
            "chat_users",
            "event_users",
        )
    )


def active_users(spark: SparkSession, chat_feed: str, event_feed: str) -> DataFrame:
    """``active_by_minute`` over the decoded records of both topics."""
    chats = chat_records(spark, chat_feed).select("user_id", F.col("send_time").alias("at_ms"), F.lit("chat").alias("kind"))
    events = event_records(spark, event_feed, defaults=False, require_time=False)
    events = events.select(F.col("uid").alias("user_id"), F.col("create_time").alias("at_ms"), F.lit("event").alias("kind"))
    return active_by_minute(chats.unionByName(events))
