"""Chat jobs: messages per user and per message type in 10-second event-time windows.

Flow: chat topic -> distinct records -> lenient JSON decode -> event time from
``sendTime`` (epoch ms) -> tumbling 10 s window -> count -> report line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.labels import message_type_label
from eventide.functions.render import chat_type_line, chat_user_line
from eventide.functions.timefmt import event_time_millis
from eventide.operators.decode import decode_chat
from eventide.operators.windows import window_aggregate
from eventide.sources.generators import DEFAULT_START_MS, generate_chat
from eventide.sources.topics import decoded_records, read_topic

WINDOW = "10 seconds"


def chat_records(spark: SparkSession, chat_feed: str, *, on_error: str = "drop") -> DataFrame:
    """Distinct chat records of a topic table, decoded; keeps partition, offset and broker time."""
    raw = read_topic(spark, chat_feed, ("partition", "offset", "timestamp", "value"))
    return decoded_records(raw, lambda df: decode_chat(df, on_error=on_error, keep=("partition", "offset", "timestamp")))


def decoded_chat(spark: SparkSession, chat_feed: str, *, on_error: str = "drop") -> DataFrame:
    """Typed chat messages, one row per distinct record: the decode job's table."""
    return chat_records(spark, chat_feed, on_error=on_error).drop("timestamp")


def with_chat_time(msgs: DataFrame, *, strict: bool = True) -> DataFrame:
    """Add ``event_time`` from ``send_time`` (epoch milliseconds)."""
    return msgs.withColumn("event_time", event_time_millis(F.col("send_time"), strict=strict))


def count_by_user(msgs: DataFrame, *, size: str = WINDOW, tz: str | None = None) -> DataFrame:
    """Messages per ``user_id`` per tumbling window, with the per-user report line."""
    counts = window_aggregate(
        with_chat_time(msgs), ["user_id"], "event_time", size, [F.count(F.lit(1)).alias("msg_count")]
    )
    return counts.withColumn(
        "line",
        chat_user_line(F.col("user_id"), F.col("msg_count"), F.col("window_start"), F.col("window_end"), tz),
    )


def count_by_type(
    msgs: DataFrame, *, legacy_labels: bool = False, size: str = WINDOW, tz: str | None = None
) -> DataFrame:
    """Messages per ``msg_type`` per tumbling window, with label and per-type report line.

    Unknown codes keep their row and count, with a NULL label and an empty line.
    ``legacy_labels=True`` prints ``SINGLE_CHAT`` for every defined code, as the
    legacy report does (its label switch falls through).
    """
    counts = window_aggregate(
        with_chat_time(msgs), ["msg_type"], "event_time", size, [F.count(F.lit(1)).alias("msg_count")]
    )
    labelled = counts.withColumn("label", message_type_label(F.col("msg_type"), legacy=legacy_labels))
    return labelled.select(
        "msg_type",
        "label",
        "window_start",
        "window_end",
        "msg_count",
        chat_type_line(
            F.col("label"), F.col("msg_type"), F.col("msg_count"), F.col("window_start"), F.col("window_end"), tz
        ).alias("line"),
    )


# Recipient ids from this value up are rooms; lower ids are users.
FIRST_ROOM_ID = 900000000


def count_by_room(msgs: DataFrame, *, size: str = WINDOW) -> DataFrame:
    """Messages sent to each room per window, with the number of distinct senders.

    The distinct count is exact: Spark aggregates (room, window, sender) first, map-side,
    so a busy room is reduced before its rows meet in one task.
    """
    rooms = with_chat_time(msgs).filter(F.col("to_id") >= FIRST_ROOM_ID)
    return window_aggregate(
        rooms,
        ["to_id"],
        "event_time",
        size,
        [F.count(F.lit(1)).alias("msg_count"), F.count_distinct("user_id").alias("senders")],
    ).withColumnRenamed("to_id", "room_id")


def chat_room_counts(spark: SparkSession, chat_feed: str) -> DataFrame:
    """Per-room 10 s message counts and distinct senders over a chat topic table."""
    return count_by_room(decoded_chat(spark, chat_feed))


def chat_user_counts(spark: SparkSession, chat_feed: str) -> DataFrame:
    """Per-user 10 s chat counts over a chat topic table; undecodable records are left out."""
    return count_by_user(decoded_chat(spark, chat_feed))


def chat_type_counts(spark: SparkSession, chat_feed: str, *, legacy_labels: bool = False) -> DataFrame:
    """Per-type 10 s chat counts over a chat topic table; undecodable records are left out."""
    return count_by_type(decoded_chat(spark, chat_feed), legacy_labels=legacy_labels)


def chat_type_counts_legacy(spark: SparkSession, chat_feed: str) -> DataFrame:
    """Per-type counts with the legacy label fall-through (every defined code ``SINGLE_CHAT``)."""
    return chat_type_counts(spark, chat_feed, legacy_labels=True)


def both_reports(user_counts: DataFrame, type_counts: DataFrame, *, with_line: bool = True) -> DataFrame:
    """Union of the two reports as ``report, key_value, window_start, window_end, msg_count[, line]``."""
    cols = ["window_start", "window_end", "msg_count"] + (["line"] if with_line else [])
    users = user_counts.select(F.lit("user").alias("report"), F.col("user_id").alias("key_value"), *cols)
    types = type_counts.select(F.lit("type").alias("report"), F.col("msg_type").alias("key_value"), *cols)
    return users.unionByName(types)


def generated_chat_counts(
    spark: SparkSession,
    n: int,
    *,
    start_ms: int = DEFAULT_START_MS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Both chat reports over ``n`` generated payloads (user 1, type 2, one per second)."""
    payloads = generate_chat(spark, n, start_ms=start_ms, num_partitions=num_partitions)
    msgs = decode_chat(payloads, on_error="fail", keep=("seq",))
    return both_reports(count_by_user(msgs), count_by_type(msgs), with_line=False)
