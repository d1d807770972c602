"""The streaming jobs.

Each job reads a topic (Kafka, or a folder of exported topic files), decodes it with the
same operators as the batch jobs, and writes with a checkpoint so that a stopped job
resumes from its committed offsets, window state and watermark.

Windowed jobs run in two queries (see ``eventide.streaming.ontime``): the on-time stage
decides lateness record by record, then the windowed aggregate streams the on-time
records with an ordinary watermark and emits each window once, when it closes
(append mode).  Copies of a topic record are removed before it is decoded, however late they come
(see ``eventide.operators.copies``), and the on-time stage passes each record on once, so the
aggregate keeps no list of records.

Text and table outputs written from ``foreachBatch`` go to one folder per micro-batch
(``batch=<id>``), overwritten when a batch is replayed after a failure, so every line is
written once.

``trigger`` is passed to ``DataStreamWriter.trigger``: ``{"processingTime": "60
seconds"}`` commits a checkpoint every minute; ``{"availableNow": True}`` processes what
is there and stops.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.labels import message_type_label
from eventide.functions.render import chat_type_line, chat_user_line, login_line
from eventide.functions.timefmt import event_time_millis
from eventide.operators.copies import first_deliveries
from eventide.operators.decode import decode_chat, decode_event, decode_login_lines
from eventide.operators.windows import first_by, tumble
from eventide.plans import chat, events, login, quarantine
from eventide.schemas import ARRIVAL, RECORD_ORDER, ROLLUP_COLUMNS
from eventide.sinks.delivery import deliver_batch
from eventide.sinks.jdbc import JdbcTarget, write_batch_once
from eventide.sinks.shards import write_shards_to_tables
from eventide.sinks.text import (
    LOGIN_PREFIX,
    RECORD_BANNER_DASHES,
    RECORD_TRAILER_PLUSES,
    USER_BANNER_DASHES,
    banner_framed,
    prefixed_lines,
)
from eventide.sources.topics import topic_text
from eventide.streaming.ontime import OnTimeStage

DEFAULT_TRIGGER = {"processingTime": "60 seconds"}
# The database sink flushes its batches every second.
DATABASE_TRIGGER = {"processingTime": "1 second"}


@dataclass
class Job:
    """Handles of a running job: its queries, and the on-time stage (for late records)."""

    queries: list[StreamingQuery]
    stage: OnTimeStage | None = None

    def await_all(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def _settle(q: StreamingQuery, trigger: dict) -> None:
    # With availableNow the on-time stage finishes before the aggregate reads its output.
    if trigger.get("availableNow"):
        q.awaitTermination()


def start_query(df: DataFrame, checkpoint: str, trigger: dict, *, sink: Callable | None = None, **opts) -> StreamingQuery:
    """Start writing a stream, with ``sink`` (a function of each micro-batch and its id) or in a format."""
    w = df.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
    if sink is not None:
        return w.foreachBatch(sink).start()
    fmt = opts.pop("format")
    mode = opts.pop("outputMode", "append")
    return w.format(fmt).outputMode(mode).options(**opts).start()


def start_on_time(
    decoded: DataFrame,
    work: str,
    *,
    event_time: str,
    size: str,
    order,
    delay_s: int,
    trigger: dict,
) -> tuple[OnTimeStage, StreamingQuery]:
    """Start the on-time stage."""
    stage = OnTimeStage(f"{work}/on_time_stage", event_time=event_time, size=size, order=order, delay_s=delay_s)
    q = start_query(decoded, f"{work}/checkpoints/on_time", trigger, sink=stage)
    return stage, q


def spread_stream(topic: DataFrame, decode_partitions: int | None) -> DataFrame:
    """Raw topic records once each, hash-partitioned by record id before decoding when asked.

    Records delivered again, also in a later micro-batch, are removed, so that none is both
    counted and reported as late.

    A source with few partitions (one exported file, a topic with few partitions) decodes
    in few tasks; ``decode_partitions`` spreads each micro-batch over that many tasks.
    ``None`` keeps them as the removal of copies leaves them.
    """
    topic = first_deliveries(topic)
    if not decode_partitions:
        return topic
    return topic.repartition(int(decode_partitions), "partition", "offset")


def _windowed(on_time: DataFrame, size: str, event_time: str) -> DataFrame:
    return on_time.withColumn("window", tumble(event_time, size))


def _flatten(agg: DataFrame, keys: list[str]) -> DataFrame:
    rest = [c for c in agg.columns if c not in (*keys, "window")]
    return agg.select(
        *keys, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *rest
    )


# Chat -----------------------------------------------------------------------------------


def decoded_chat_stream(topic: DataFrame, decode_partitions: int | None = None) -> DataFrame:
    msgs = decode_chat(spread_stream(topic, decode_partitions), on_error="drop", keep=ARRIVAL)
    return chat.with_chat_time(msgs, strict=False)


def chat_report_frames(on_time: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-user and per-type window counts over the on-time chat records."""
    records = _windowed(on_time, chat.WINDOW, "event_time")
    users = _flatten(records.groupBy("user_id", "window").agg(F.count(F.lit(1)).alias("msg_count")), ["user_id"])
    users = users.withColumn(
        "line",
        chat_user_line(F.col("user_id"), F.col("msg_count"), F.col("window_start"), F.col("window_end")),
    )
    types = _flatten(records.groupBy("msg_type", "window").agg(F.count(F.lit(1)).alias("msg_count")), ["msg_type"])
    types = types.withColumn("label", message_type_label(F.col("msg_type"))).select(
        "msg_type",
        "label",
        "window_start",
        "window_end",
        "msg_count",
        chat_type_line(
            F.col("label"), F.col("msg_type"), F.col("msg_count"), F.col("window_start"), F.col("window_end")
        ).alias("line"),
    )
    return users, types


def start_chat_reports(
    topic: DataFrame,
    work: str,
    *,
    user_out: str,
    type_out: str,
    trigger: dict = DEFAULT_TRIGGER,
    user_table: str | None = None,
    type_table: str | None = None,
    decode_partitions: int | None = None,
) -> Job:
    """The chat job: one decoded stream feeds the per-user and per-type reports.

    The user report is written framed by banners (17 dashes and the emit time); the type
    report as plain lines.  In each text file, lines are in order of window end.  ``*_table``
    also appends the report rows to Parquet folders.
    """
    decoded = decoded_chat_stream(topic, decode_partitions)
    stage, q0 = start_on_time(
        decoded, work, event_time="event_time", size=chat.WINDOW, order=ARRIVAL, delay_s=0, trigger=trigger
    )
    _settle(q0, trigger)
    on_time = stage.on_time_stream(topic.sparkSession, decoded.schema, "0 seconds")
    users, types = chat_report_frames(on_time)

    def report(frame: Callable[[DataFrame], DataFrame], out: str, table: str | None) -> Callable[[DataFrame, int], None]:
        def write(df: DataFrame, batch_id: int) -> None:
            df = df.persist()
            frame(df.sortWithinPartitions("window_end")).write.mode("overwrite").text(f"{out}/batch={batch_id}")
            if table:
                df.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
            df.unpersist()

        return write

    framed = report(lambda df: banner_framed(df, "line", dashes=USER_BANNER_DASHES), user_out, user_table)
    q1 = start_query(users, f"{work}/checkpoints/users", trigger, sink=framed)
    q2 = start_query(types, f"{work}/checkpoints/types", trigger, sink=report(prefixed_lines, type_out, type_table))
    return Job([q0, q1, q2], stage)


# Business events ----------------------------------------------------------------------


def event_table_stream(topic: DataFrame, name: str = events.TABLE_NAME) -> DataFrame:
    """The declared event table over a topic stream, registered as ``msg_event``.

    The view carries the 5 s watermark on ``ts`` and keeps one row per record within the
    watermark, so SQL over it (``events.rollup_from_sql``) runs with Spark's own
    per-micro-batch watermark.  ``start_event_rollup`` is the job whose lateness follows
    the record-at-a-time rule.
    """
    ev = decode_event(topic, defaults=False, require_time=True, on_error="drop", keep=ARRIVAL)
    table = events.with_event_table_time(ev).withWatermark("ts", events.WATERMARK_DELAY)
    table = table.dropDuplicatesWithinWatermark(["partition", "offset"])
    table.createOrReplaceTempView(name)
    return table


def start_event_table(topic: DataFrame, work: str, *, table: str = events.TABLE_NAME, trigger: dict = DEFAULT_TRIGGER) -> Job:
    """The declared event table, written continuously to the catalog table ``table``.

    Each record is appended once, also across restarts.  The files are kept in ``work``.  SQL reads the table
    by name, as it is or as a stream (see ``events.EVENT_STREAM_SQL``), while it grows.
    """
    ev = decode_event(first_deliveries(topic), defaults=False, require_time=True, on_error="drop", keep=ARRIVAL)
    ev = events.with_event_table_time(ev, strict=False).select(*events.EVENT_TABLE_COLUMNS, "timestamp")
    writer = ev.writeStream.option("checkpointLocation", f"{work}/checkpoints/table").trigger(**trigger)
    return Job([writer.option("path", f"{work}/{table}").toTable(table, format="parquet")])


def _rolled_events(
    topic: DataFrame, work: str, trigger: dict, decode_partitions: int | None
) -> tuple[OnTimeStage, StreamingQuery, DataFrame]:
    """The on-time stage of the event rollup, its query, and the rollup with ``window_start``."""
    ev = decode_event(spread_stream(topic, decode_partitions), defaults=False, require_time=True, on_error="drop", keep=ARRIVAL)
    ev = events.with_event_table_time(ev, strict=False)
    stage, q0 = start_on_time(ev, work, event_time="ts", size=events.WINDOW, order=ARRIVAL, delay_s=5, trigger=trigger)
    _settle(q0, trigger)
    on_time = stage.on_time_stream(topic.sparkSession, ev.schema, events.WATERMARK_DELAY)
    records = _windowed(on_time, events.WINDOW, "ts")
    rolled = records.groupBy("uid", "window").agg(*events.rollup_aggregates(ARRIVAL))
    return stage, q0, rolled.withColumn("window_start", F.col("window.start"))


def start_event_delivery(
    topic: DataFrame,
    work: str,
    *,
    target: JdbcTarget,
    trigger: dict = DATABASE_TRIGGER,
    decode_partitions: int | None = None,
    deliver: Callable[[DataFrame, int, JdbcTarget], None] = deliver_batch,
) -> Job:
    """The rollup job for a database without transactions (see ``eventide.sinks.delivery``).

    Readers of ``target.table`` see one row for each user and minute, whatever writes fail or come twice.
    If a batch still fails after its retries, the job stops, and delivers it after a restart.
    """
    stage, q0, rolled = _rolled_events(topic, work, trigger, decode_partitions)

    def write(df: DataFrame, batch_id: int) -> None:
        deliver(df, batch_id, target)

    rows = rolled.select("uid", "window_start", "biz_tag", "event", "tag", "create_time", "num")
    return Job([q0, start_query(rows, f"{work}/checkpoints/delivery", trigger, sink=write)], stage)


def start_event_rollup(
    topic: DataFrame,
    work: str,
    *,
    target: JdbcTarget,
    trigger: dict = DATABASE_TRIGGER,
    shard_targets: list[JdbcTarget] | None = None,
    decode_partitions: int | None = None,
) -> Job:
    """The rollup job: per user and one-minute window, inserted into the database table.

    Rows go in by column position (biz_tag, event, tag, create_time, uid, num), in
    batches of ``target.batch_size``; each micro-batch is committed once.  With
    ``shard_targets`` rows are routed to shard ``pmod(xxhash64(biz_tag), len)``.
    """
    stage, q0, rolled = _rolled_events(topic, work, trigger, decode_partitions)
    inserted = rolled.select(*ROLLUP_COLUMNS)

    def write(df: DataFrame, batch_id: int) -> None:
        if shard_targets:
            n = len(shard_targets)
            write_shards_to_tables(df.withColumn("shard", events.shard_of(F.col("biz_tag"), n)), shard_targets, batch_id)
        else:
            write_batch_once(df, batch_id, target)

    q1 = start_query(inserted, f"{work}/checkpoints/rollup", trigger, sink=write)
    return Job([q0, q1], stage)


def _append(out: str) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


def start_event_ingest(topic: DataFrame, work: str, *, out: str, trigger: dict = DEFAULT_TRIGGER) -> Job:
    """Typed events appended to a Parquet table; each record once, also across restarts."""
    ev = decode_event(first_deliveries(topic), defaults=True, require_time=False, on_error="drop")
    ev = ev.withColumn("ts", event_time_millis(F.col("create_time"), strict=False)).withWatermark("ts", events.WATERMARK_DELAY)
    return Job([start_query(ev, f"{work}/checkpoints/ingest", trigger, sink=_append(out))])


def start_topic_scan(topic: DataFrame, work: str, *, out: str, trigger: dict = DEFAULT_TRIGGER) -> Job:
    """Topic records as text (topic, partition, offset, broker time, key, value) appended
    to a Parquet table, each record once, also across restarts and re-delivered copies."""
    text = topic_text(first_deliveries(topic))
    return Job([start_query(text, f"{work}/checkpoints/scan", trigger, sink=_append(out))])


def start_quarantine(topic: DataFrame, kind: str, work: str, *, out: str, trigger: dict = DEFAULT_TRIGGER) -> Job:
    """Append the undecodable records of a topic stream.

    ``kind`` names the decoding rules: ``chat``, ``event`` (the declared event table and
    the rollup), ``event_ingest`` (numeric defaults) or ``login``.
    """
    decoders = {
        "chat": quarantine.bad_chat,
        "event": quarantine.bad_events,
        "event_ingest": quarantine.bad_ingest_events,
        "login": quarantine.bad_login_lines,
    }
    bad = decoders[kind](first_deliveries(topic.select("topic", "partition", "offset", "timestamp", "value")))
    bad = bad.select("topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))

    return Job([start_query(bad, f"{work}/checkpoints/quarantine_{kind}", trigger, sink=_append(out))])


# Login lines and records --------------------------------------------------------------


def start_login_totals(
    topic: DataFrame,
    work: str,
    *,
    out: str,
    trigger: dict = DEFAULT_TRIGGER,
    table: str | None = None,
    decode_partitions: int | None = None,
) -> Job:
    """Login totals per name and 10 s window, as prefixed report lines (3 s delay)."""
    lines = login.with_login_time(
        decode_login_lines(spread_stream(topic, decode_partitions), on_error="drop", keep=ARRIVAL), strict=False
    )
    stage, q0 = start_on_time(lines, work, event_time="event_time", size=login.WINDOW, order=ARRIVAL, delay_s=3, trigger=trigger)
    _settle(q0, trigger)
    on_time = stage.on_time_stream(topic.sparkSession, lines.schema, login.WATERMARK_DELAY)
    records = _windowed(on_time, login.WINDOW, "event_time")
    totals = _flatten(
        records.groupBy("name", "window").agg(
            F.sum(F.col("n").cast("bigint")).alias("total"),
            first_by("epoch_s", ARRIVAL, skip_nulls=False).alias("first_epoch_s"),
        ),
        ["name"],
    )

    def write(df: DataFrame, batch_id: int) -> None:
        df = df.withColumn("line", login_line(F.col("name"), F.col("total"))).persist()
        prefixed_lines(df, prefix=LOGIN_PREFIX).write.mode("overwrite").text(f"{out}/batch={batch_id}")
        if table:
            df.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        df.unpersist()

    return Job([q0, start_query(totals, f"{work}/checkpoints/totals", trigger, sink=write)], stage)


def start_login_counts(records: DataFrame, work: str, *, out: str, trigger: dict = DEFAULT_TRIGGER, table: str | None = None) -> Job:
    """Login counts changelog per name and 10 s window (3 s delay); insertions only.

    Each record is written after a banner (21 dashes, a space and the emit time) and
    followed by 22 plus signs.
    """
    timed = login.good_login_records(records)
    timed = timed.withColumn("event_time", event_time_millis(F.col("login_time"), strict=False))
    stage, q0 = start_on_time(timed, work, event_time="event_time", size=login.WINDOW, order=RECORD_ORDER, delay_s=3, trigger=trigger)
    _settle(q0, trigger)
    on_time = stage.on_time_stream(records.sparkSession, timed.schema, login.WATERMARK_DELAY)
    # Login records have no other removal of copies.  The window carries the watermark, so state is evicted.
    windowed = _windowed(on_time, login.WINDOW, "event_time").dropDuplicates([*RECORD_ORDER, "window"])
    counts = _flatten(windowed.groupBy("name", "window").agg(F.count("num").alias("cnt")), ["name"])
    changelog = login.inserts_only(login.as_changelog(counts))

    def write(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        banner_framed(
            df, "record", dashes=RECORD_BANNER_DASHES, space=True, trailer="+" * RECORD_TRAILER_PLUSES
        ).write.mode("overwrite").text(f"{out}/batch={batch_id}")
        if table:
            df.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        df.unpersist()

    return Job([q0, start_query(changelog, f"{work}/checkpoints/counts", trigger, sink=write)], stage)
