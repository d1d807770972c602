"""Jobs built from caller-supplied window functions.

They show the extension points on the real topics: a flat map that turns a chat message
into a sender row and a recipient row, caller aggregates over chat and login records, a
reduce that keeps the record shape, and a finishing step that renders report text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timefmt import event_time_millis, event_time_seconds, report_time
from eventide.operators.custom import aggregate_windows, finish_windows, flat_map, incremental_aggregate, reduce_windows
from eventide.plans import chat, events, login
from eventide.schemas import ARRIVAL
from eventide.sources.tables import read_login_records

WINDOW = "10 seconds"


def _participants(msgs: DataFrame) -> DataFrame:
    # One chat message -> a 'sender' row and a 'recipient' row.
    rows = F.array(
        F.struct(F.lit("sender").alias("role"), F.col("user_id").cast("bigint").alias("key")),
        F.struct(F.lit("recipient").alias("role"), F.col("to_id").cast("bigint").alias("key")),
    )
    return flat_map(msgs, rows, keep=("event_time",))


def activity_by_role(spark: SparkSession, chat_feed: str, event_feed: str, login_feed: str) -> DataFrame:
    """Records per (topic, role, key, 10 s window) after caller flat maps.

    Chat messages fan out to sender and recipient; an event yields a row for its user
    when it has one; a login line yields a row for its name.  Undecodable records
    yield no row.
    """
    msgs = chat.with_chat_time(chat.chat_records(spark, chat_feed))
    chat_rows = _participants(msgs).select(
        F.lit("chat_msg").alias("topic"), "role", F.col("key").cast("string").alias("key"), "event_time"
    )
    ev = events.event_records(spark, event_feed, defaults=False, require_time=True)
    ev = ev.withColumn("event_time", event_time_millis(F.col("create_time")))
    ev_rows = flat_map(
        ev,
        F.when(F.col("uid").isNotNull(), F.array(F.struct(F.col("uid").cast("string").alias("key")))),
        keep=("event_time",),
    ).select(F.lit("msg_event").alias("topic"), F.lit("user").alias("role"), "key", "event_time")
    lines = login.with_login_time(login.login_line_records(spark, login_feed))
    login_rows = flat_map(lines, F.array(F.struct(F.col("name").alias("key"))), keep=("event_time",)).select(
        F.lit("user_login").alias("topic"), F.lit("name").alias("role"), "key", "event_time"
    )
    rows = chat_rows.unionByName(ev_rows).unionByName(login_rows)
    return aggregate_windows(rows, ["topic", "role", "key"], "event_time", WINDOW, {"records": F.count(F.lit(1))})


def _activity(time_col: str):
    # Accumulator: count, first and last time; result: the count, the bounds and a rate.
    accumulators = {
        "n": F.count(F.lit(1)),
        "first_ms": F.min(time_col),
        "last_ms": F.max(time_col),
    }

    def result(acc):
        span = acc["last_ms"] - acc["first_ms"]
        return {
            "records": acc["n"],
            "first_ms": acc["first_ms"],
            "last_ms": acc["last_ms"],
            "per_second": F.when(span > 0, acc["n"] * 1000.0 / span),
        }

    return accumulators, result


def chat_and_login_aggregates(spark: SparkSession, chat_feed: str, login_records: str) -> DataFrame:
    """Caller aggregates per key and 10 s window: chat per sender, logins per name.

    Each is an incremental aggregate: an accumulator (count, first and last time) built
    with partial aggregates that are combined map-side and merged after the shuffle, so a
    busy key never gathers its rows in one place, and a result step that derives the rate.
    """
    msgs = chat.with_chat_time(chat.decoded_chat(spark, chat_feed))
    acc, result = _activity("send_time")
    chat_aggs = incremental_aggregate(msgs, ["user_id"], "event_time", WINDOW, acc, result).select(
        F.lit("chat_msg").alias("source"), F.col("user_id").cast("string").alias("key"),
        "window_start", "window_end", "records", "first_ms", "last_ms", "per_second",
    )
    recs = login.good_login_records(read_login_records(spark, login_records))
    recs = recs.withColumn("event_time", event_time_millis(F.col("login_time")))
    acc, result = _activity("login_time")
    login_aggs = incremental_aggregate(recs, ["name"], "event_time", WINDOW, acc, result).select(
        F.lit("login_records").alias("source"), F.col("name").alias("key"),
        "window_start", "window_end", "records", "first_ms", "last_ms", "per_second",
    )
    return chat_aggs.unionByName(login_aggs)


def reduced_records(spark: SparkSession, chat_feed: str, login_feed: str) -> DataFrame:
    """Caller reduces that keep the record shape.

    Login lines: per name and window, ``n`` is summed and the other fields come from the
    first line to arrive.  Chat messages: per type and window, ``msg_count`` is summed
    and the other fields come from the first message to arrive.
    """
    lines = login.with_login_time(login.login_line_records(spark, login_feed))
    reduced_lines = reduce_windows(
        lines.withColumn("n", F.col("n").cast("bigint")), ["name"], "event_time", WINDOW, {"n": "sum"}, ARRIVAL
    )
    msgs = chat.with_chat_time(chat.chat_records(spark, chat_feed))
    reduced_msgs = reduce_windows(msgs, ["msg_type"], "event_time", WINDOW, {"msg_count": "sum"}, ARRIVAL)
    a = reduced_lines.select(
        F.lit("user_login").alias("topic"),
        F.col("name").alias("key"),
        "window_start",
        "window_end",
        F.col("n").alias("value"),
        "partition",
        "offset",
    )
    b = reduced_msgs.select(
        F.lit("chat_msg").alias("topic"),
        F.col("msg_type").cast("string").alias("key"),
        "window_start",
        "window_end",
        F.col("msg_count").alias("value"),
        "partition",
        "offset",
    )
    return a.unionByName(b)


def _report_text(results: DataFrame) -> DataFrame:
    # Caller's finishing step: one report line per window result, with key and bounds.
    return results.select(
        "source",
        "key",
        "window_start",
        "window_end",
        "value",
        F.format_string(
            "%s %s: %s in [%s, %s)",
            F.col("source"),
            F.col("key"),
            F.col("value"),
            report_time(F.col("window_start")),
            report_time(F.col("window_end")),
        ).alias("text"),
    )


def finished_reports(spark: SparkSession, chat_feed: str, login_feed: str, login_records: str) -> DataFrame:
    """Window results of chat, login lines and login records, finished into report text."""
    msgs = chat.with_chat_time(chat.decoded_chat(spark, chat_feed))
    chat_counts = aggregate_windows(msgs, ["user_id"], "event_time", WINDOW, {"value": F.count(F.lit(1))})
    lines = login.login_line_records(spark, login_feed).withColumn(
        "event_time", event_time_seconds(F.col("epoch_s"))
    )
    totals = aggregate_windows(lines, ["name"], "event_time", WINDOW, {"value": F.sum(F.col("n").cast("bigint"))})
    recs = login.good_login_records(read_login_records(spark, login_records))
    recs = recs.withColumn("event_time", event_time_millis(F.col("login_time")))
    counts = aggregate_windows(recs, ["name"], "event_time", WINDOW, {"value": F.count("num")})
    results = (
        chat_counts.select(F.lit("chat_msg").alias("source"), F.col("user_id").cast("string").alias("key"), "window_start", "window_end", "value")
        .unionByName(totals.select(F.lit("user_login").alias("source"), F.col("name").alias("key"), "window_start", "window_end", "value"))
        .unionByName(counts.select(F.lit("login_records").alias("source"), F.col("name").alias("key"), "window_start", "window_end", "value"))
    )
    return finish_windows(results, _report_text)
