"""Chat messages with the tag that their sender carried at the time, and users who flood the chat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.running import latest, running_values
from eventide.plans.chat import chat_records
from eventide.plans.events import event_records
from eventide.schemas import ARRIVAL

MESSAGE_COLUMNS = ("partition", "offset", "user_id", "msg_type", "send_time")
BURST_MS = 10_000
BURST_MESSAGES = 5
#: A user's messages are counted in stretches of so many milliseconds, so that a busy user is split.
STRETCH_MS = 600_000


def tag_senders(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Give each message ``tag`` and ``tag_time`` of its sender's latest tagged event at or before ``send_time``.

    Among events of one ``create_time`` the last to arrive counts.  Both are NULL if there is no such
    event, and for user 0, which stands for a missing sender.
    """
    unsent = messages.where("user_id = 0 OR user_id IS NULL").select(*MESSAGE_COLUMNS)
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("tag", "string"), ("tag_time", "bigint"))]
    tagged = events.where("tag IS NOT NULL AND create_time IS NOT NULL AND uid != 0").select(
        F.col("uid").alias("user_id"), F.col("create_time").alias("at"), F.lit(0).alias("kind"), *ARRIVAL,
        F.struct("tag", F.col("create_time").alias("tag_time")).alias("carried"),
    )
    sent = messages.where("user_id != 0").select(
        "user_id", F.col("send_time").alias("at"), F.lit(1).alias("kind"), *ARRIVAL, "msg_type"
    )
    both = tagged.unionByName(sent, allowMissingColumns=True)
    found = running_values(both, ["user_id"], ["at", "kind", *ARRIVAL], {"last": latest(F.col("carried"))}).where("kind = 1")
    found = found.select("partition", "offset", "user_id", "msg_type", F.col("at").alias("send_time"), "last.tag", "last.tag_time")
    return found.unionByName(unsent.select("*", *none))


def chat_sender_tags(spark: SparkSession, chat_feed: str, event_feed: str) -> DataFrame:
    """``tag_senders`` over the decoded records of both topics."""
    return tag_senders(chat_records(spark, chat_feed), event_records(spark, event_feed, defaults=False, require_time=False))


def find_floods(messages: DataFrame, least: int = BURST_MESSAGES, *, stretch_ms: int = STRETCH_MS) -> DataFrame:
    """Stretches in which a user sends at least ``least`` messages within ten seconds.

    A burst begins at any message whose next ten seconds, itself included, hold that many of the user's
    messages.  Bursts that share messages form one flood.  Returns ``user_id, first_time, last_time,
    messages, peak``, where ``peak`` is the most messages in one burst.  Messages whose user or time is
    NULL or 0 are left out.

    Messages are handled in stretches of ten minutes per user; each stretch also sees the ten seconds
    beside it.  Only the few partial floods of a user then meet to be joined across stretches.
    """
    sent = messages.where("user_id != 0 AND send_time != 0").select("user_id", F.col("send_time").alias("t"))
    stretch = F.floor(F.col("t") / stretch_ms)
    sent = sent.select("user_id", "t", stretch.alias("own"), F.floor((F.col("t") - BURST_MS + 1) / stretch_ms).alias("earlier"))
    seen = sent.select("user_id", "t", "own", F.explode(F.array_distinct(F.array("own", "earlier"))).alias("part"))
    part = Window.partitionBy("user_id", "part").orderBy("t")
    seen = seen.withColumn("n", F.count("*").over(part.rangeBetween(0, BURST_MS - 1))).where("own = part")
    # Bursts that reach into the next stretch are shown there too.
    later = F.when(F.col("n") >= least, F.floor((F.col("t") + BURST_MS - 1) / stretch_ms))
    seen = seen.select("user_id", "t", "n", "own", F.explode(F.array_distinct(F.array("own", F.coalesce(later, "own")))).alias("part"))
    start = F.when(F.col("n") >= least, F.col("t"))
    seen = seen.withColumn("start", F.max(start).over(part.rangeBetween(Window.unboundedPreceding, 0)))
    seen = seen.withColumn("before", F.max(start).over(part.rangeBetween(Window.unboundedPreceding, -1)))
    seen = seen.where("own = part").where(F.col("t") - F.col("start") < BURST_MS)
    fresh = (F.col("t") == F.col("start")) & (F.col("before").isNull() | (F.col("t") - F.col("before") >= BURST_MS))
    seen = seen.withColumn("flood", F.max(F.when(fresh, F.col("t"))).over(part.rangeBetween(Window.unboundedPreceding, 0)))
    pieces = seen.groupBy("user_id", "part", "flood").agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count("*").alias("n"), F.max("n").alias("peak"), F.max("start").alias("start")
    )
    user = Window.partitionBy("user_id").orderBy("first")
    fresh = F.coalesce(F.col("first") - F.lag("start").over(user) >= BURST_MS, F.lit(True))
    pieces = pieces.withColumn("fresh", fresh.cast("int")).withColumn("flood", F.sum("fresh").over(user))
    return pieces.groupBy("user_id", "flood").agg(
        F.min("first").alias("first_time"), F.max("last").alias("last_time"), F.sum("n").alias("messages"), F.max("peak").alias("peak")
    ).drop("flood")


def chat_floods(spark: SparkSession, chat_feed: str, least: int = BURST_MESSAGES) -> DataFrame:
    """``find_floods`` over the decoded records of a chat topic."""
    return find_floods(chat_records(spark, chat_feed), least)
