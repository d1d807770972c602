"""Job entry points over a folder of exported tables.

Each function takes a session and a folder holding one Parquet table per name
(``chat_feed``, ``event_feed``, ``login_feed``, ``login_records``) and returns the job's
result as a DataFrame.  Writing the result (text reports, tables, database rows) is done
by the sinks in ``eventide.sinks`` and by the streaming jobs in ``eventide.streaming``.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession

from eventide.plans import activity, chat, corrections, custom, events, login, quality, quarantine, replay, senders
from eventide.session import use_utc
from eventide.sources import generators
from eventide.sources.topics import decoded_records, read_topic, topic_text
from eventide.streaming import replays


def table(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder`` (``name.parquet``, file or folder)."""
    return os.path.join(folder, f"{name}.parquet")


def _utc(fn):
    # Jobs render and window event times in UTC whatever the session default is.
    @functools.wraps(fn)
    def run(spark: SparkSession, folder: str, *args, **kwargs):
        use_utc(spark)
        return fn(spark, folder, *args, **kwargs)

    return run


def _row_count(spark: SparkSession, folder: str, name: str) -> int:
    return spark.read.parquet(table(folder, name)).count()


# Batch jobs over topic tables


@_utc
def chat_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    return chat.chat_user_counts(spark, table(folder, "chat_feed"))


@_utc
def chat_room_counts(spark: SparkSession, folder: str) -> DataFrame:
    return chat.chat_room_counts(spark, table(folder, "chat_feed"))


@_utc
def chat_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return chat.chat_type_counts(spark, table(folder, "chat_feed"))


@_utc
def chat_type_counts_legacy(spark: SparkSession, folder: str) -> DataFrame:
    return chat.chat_type_counts_legacy(spark, table(folder, "chat_feed"))


@_utc
def decode_chat(spark: SparkSession, folder: str) -> DataFrame:
    return chat.decoded_chat(spark, table(folder, "chat_feed"))


@_utc
def event_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return events.event_ingest(spark, table(folder, "event_feed"))


@_utc
def decode_event_nullable(spark: SparkSession, folder: str) -> DataFrame:
    return events.decode_event_nullable(spark, table(folder, "event_feed"))


@_utc
def event_minute_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return events.event_minute_rollup(spark, table(folder, "event_feed"))


@_utc
def event_rollup_shards(spark: SparkSession, folder: str) -> DataFrame:
    return events.event_rollup_shards(spark, table(folder, "event_feed"))


@_utc
def event_table(spark: SparkSession, folder: str) -> DataFrame:
    """The declared event table, registered for SQL as ``msg_event`` (with arrival time)."""
    full = events.register_event_table(events.event_table(spark, table(folder, "event_feed"), with_arrival=True))
    return full.select(*events.EVENT_TABLE_COLUMNS)


@_utc
def decode_login_lines(spark: SparkSession, folder: str) -> DataFrame:
    return login.decode_login_lines(spark, table(folder, "login_feed"))


@_utc
def login_totals(spark: SparkSession, folder: str) -> DataFrame:
    return login.login_totals(spark, table(folder, "login_feed"))


@_utc
def login_counts(spark: SparkSession, folder: str) -> DataFrame:
    return login.login_counts(spark, table(folder, "login_records"))


@_utc
def quarantine_bad_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine.quarantine_bad_payloads(
        spark, table(folder, "chat_feed"), table(folder, "event_feed"), table(folder, "login_feed")
    )


@_utc
def topic_scan(spark: SparkSession, folder: str, topic_table: str = "event_feed") -> DataFrame:
    """Records of one topic table as text, once per (topic, partition, offset)."""
    raw = read_topic(spark, table(folder, topic_table))
    return decoded_records(raw, topic_text, keys=("topic", "partition", "offset"))


# Synthetic sources sized like the tables they stand in for


@_utc
def generate_chat(spark: SparkSession, folder: str) -> DataFrame:
    return generators.generate_chat(spark, _row_count(spark, folder, "chat_feed"))


@_utc
def generate_login_lines(spark: SparkSession, folder: str) -> DataFrame:
    return generators.generate_login_lines(spark, _row_count(spark, folder, "login_feed"))


@_utc
def generate_login_records(spark: SparkSession, folder: str) -> DataFrame:
    return generators.generate_login_records(spark, _row_count(spark, folder, "login_records"))


@_utc
def generated_chat_counts(spark: SparkSession, folder: str) -> DataFrame:
    return chat.generated_chat_counts(spark, _row_count(spark, folder, "chat_feed"))


@_utc
def generated_login_totals(spark: SparkSession, folder: str) -> DataFrame:
    return login.generated_login_totals(spark, _row_count(spark, folder, "login_feed"))


@_utc
def generated_login_counts(spark: SparkSession, folder: str) -> DataFrame:
    return login.generated_login_counts(spark, _row_count(spark, folder, "login_records"))


# What the streaming jobs emit: from a run of the live job, or replayed exactly in batch


@_utc
def stream_chat_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    return replays.chat_user_counts(spark, table(folder, "chat_feed"))


@_utc
def stream_chat_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return replays.chat_type_counts(spark, table(folder, "chat_feed"))


@_utc
def stream_chat_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    return replays.chat_reports(spark, table(folder, "chat_feed"))


@_utc
def stream_chat_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    return replay.stream_chat_late_rows(spark, table(folder, "chat_feed"))


@_utc
def stream_event_minute_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return replay.stream_event_minute_rollup(spark, table(folder, "event_feed"))


@_utc
def stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    return replay.stream_late_rows(spark, table(folder, "event_feed"))


@_utc
def stream_login_totals(spark: SparkSession, folder: str) -> DataFrame:
    return replays.login_totals(spark, table(folder, "login_feed"))


@_utc
def stream_login_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    return replay.stream_login_late_rows(spark, table(folder, "login_feed"))


@_utc
def stream_login_counts(spark: SparkSession, folder: str) -> DataFrame:
    return replays.login_counts(spark, table(folder, "login_records"))


@_utc
def login_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The running login total of each name: new totals replace deleted old ones."""
    return replays.login_running_totals(spark, table(folder, "login_feed"))


@_utc
def login_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Login records of a name that are at most ten seconds apart, once their session has closed."""
    return replays.login_sessions(spark, table(folder, "login_records"))


@_utc
def stream_event_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events as the ingest stream appends them: no record is dropped as late."""
    return replays.ingested_events(spark, table(folder, "event_feed"))


@_utc
def stream_json_table(spark: SparkSession, folder: str) -> DataFrame:
    """The declared event table as a live job writes it; ``msg_event`` streams it to SQL."""
    return replays.event_table(spark, table(folder, "event_feed"))


@_utc
def stream_topic_scan(
    spark: SparkSession, folder: str, topic_table: str = "event_feed", starting_offset: int = 0
) -> DataFrame:
    """Records of one topic as the scan stream appends them."""
    return replays.scanned_topic(spark, table(folder, topic_table), starting_offset)


# Jobs built from caller-supplied window functions


@_utc
def custom_flat_map(spark: SparkSession, folder: str) -> DataFrame:
    return custom.activity_by_role(spark, table(folder, "chat_feed"), table(folder, "event_feed"), table(folder, "login_feed"))


@_utc
def custom_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    return custom.chat_and_login_aggregates(spark, table(folder, "chat_feed"), table(folder, "login_records"))


@_utc
def custom_reduce(spark: SparkSession, folder: str) -> DataFrame:
    return custom.reduced_records(spark, table(folder, "chat_feed"), table(folder, "login_feed"))


@_utc
def custom_window_finish(spark: SparkSession, folder: str) -> DataFrame:
    return custom.finished_reports(
        spark, table(folder, "chat_feed"), table(folder, "login_feed"), table(folder, "login_records")
    )


# Reports across topics


@_utc
def active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users active in the past hour, for every minute."""
    return activity.active_users(spark, table(folder, "chat_feed"), table(folder, "event_feed"))


@_utc
def chat_sender_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Chat messages with the tag of the sender's latest earlier business event."""
    return senders.chat_sender_tags(spark, table(folder, "chat_feed"), table(folder, "event_feed"))


@_utc
def chat_floods(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches in which a user sends at least five messages within ten seconds."""
    return senders.chat_floods(spark, table(folder, "chat_feed"))


@_utc
def event_rollup_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Full rows of the windows from which the streaming rollup dropped late records."""
    return corrections.event_rollup_corrections(spark, table(folder, "event_feed"))


# Data-quality reports


@_utc
def topic_health(spark: SparkSession, folder: str) -> DataFrame:
    return quality.topic_health(spark, table(folder, "chat_feed"), table(folder, "event_feed"), table(folder, "login_feed"))


@_utc
def login_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.login_name_variants(spark, table(folder, "login_feed"), table(folder, "login_records"))
