"""Login jobs.

* Login totals: ``name:seconds:n`` lines -> sum of ``n`` per name per 10 s window, with
  the seconds field of the window's first line and the report line.
* Login counts: typed login records -> count of non-NULL ``num`` per name per 10 s
  window, as an insert-only changelog (``is_add`` true) with window bounds, row time
  (window end minus 1 ms) and the rendered record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.render import login_line, login_result_record
from eventide.functions.timefmt import event_time_millis, event_time_seconds, row_time
from eventide.operators.decode import decode_login_lines as decode_lines
from eventide.operators.windows import first_by, window_aggregate
from eventide.schemas import ARRIVAL
from eventide.sources.generators import DEFAULT_START_MS, generate_login_lines, generate_login_records
from eventide.sources.tables import read_login_records
from eventide.sources.topics import decoded_records, read_topic

WINDOW = "10 seconds"
WATERMARK_DELAY = "3 seconds"


def login_line_records(spark: SparkSession, login_feed: str, *, on_error: str = "drop") -> DataFrame:
    """Distinct decoded login lines with partition, offset and broker time."""
    raw = read_topic(spark, login_feed, ("partition", "offset", "timestamp", "value"))
    return decoded_records(raw, lambda df: decode_lines(df, on_error=on_error, keep=("partition", "offset", "timestamp")))


def decode_login_lines(spark: SparkSession, login_feed: str) -> DataFrame:
    """Typed login lines ``partition, offset, name, epoch_s, n``, one per distinct record."""
    return login_line_records(spark, login_feed).select("partition", "offset", "name", "epoch_s", "n")


def with_login_time(lines: DataFrame, *, strict: bool = True) -> DataFrame:
    """Add ``event_time`` from the seconds field."""
    return lines.withColumn("event_time", event_time_seconds(F.col("epoch_s"), strict=strict))


def total_logins(lines: DataFrame, order: Sequence[str] = ARRIVAL, *, size: str = WINDOW) -> DataFrame:
    """Sum of ``n`` per exact name per window, the first line's seconds and the report line."""
    totals = window_aggregate(
        with_login_time(lines),
        ["name"],
        "event_time",
        size,
        [
            F.sum(F.col("n").cast("bigint")).alias("total"),
            first_by("epoch_s", order, skip_nulls=False).alias("first_epoch_s"),
        ],
    )
    return totals.withColumn("line", login_line(F.col("name"), F.col("total")))


def login_totals(spark: SparkSession, login_feed: str) -> DataFrame:
    """Login totals over a login topic table; undecodable lines are left out."""
    return total_logins(login_line_records(spark, login_feed))


def good_login_records(records: DataFrame) -> DataFrame:
    """Records with an event time (NULL ``login_time`` cannot be windowed)."""
    return records.filter(F.col("login_time").isNotNull())


def register_login_table(records: DataFrame, name: str = "login_records", *, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Expose login records as a table with ``event_time`` (from ``login_time``) as its
    time attribute; a streaming table gets its watermark."""
    timed = good_login_records(records)
    timed = timed.withColumn("event_time", event_time_millis(F.col("login_time"), strict=not timed.isStreaming))
    if timed.isStreaming:
        timed = timed.withWatermark("event_time", delay)
    timed.createOrReplaceTempView(name)
    return timed


def count_logins(records: DataFrame, *, size: str = WINDOW, tz: str | None = None) -> DataFrame:
    """Changelog rows ``is_add, name, cnt, window_start, window_end, row_time, record``."""
    timed = records.withColumn("event_time", event_time_millis(F.col("login_time")))
    counts = window_aggregate(timed, ["name"], "event_time", size, [F.count("num").alias("cnt")])
    return as_changelog(counts, tz=tz)


def as_changelog(counts: DataFrame, *, tz: str | None = None) -> DataFrame:
    """Closed windows never retract, so every row is an insertion (``is_add`` true)."""
    out = counts.select(
        F.lit(True).alias("is_add"),
        "name",
        "cnt",
        "window_start",
        "window_end",
        row_time(F.col("window_end")).alias("row_time"),
    )
    return out.withColumn(
        "record",
        login_result_record(
            F.col("is_add"),
            F.col("name"),
            F.col("cnt"),
            F.col("window_start"),
            F.col("window_end"),
            F.col("row_time"),
            tz,
        ),
    )


def inserts_only(changelog: DataFrame) -> DataFrame:
    """Drop deletions from a changelog before writing."""
    return changelog.filter(F.col("is_add"))


def login_counts(spark: SparkSession, login_records: str) -> DataFrame:
    """Login counts changelog over a login-record table."""
    return count_logins(good_login_records(read_login_records(spark, login_records)))


def generated_login_totals(
    spark: SparkSession,
    n: int,
    *,
    start_s: int = DEFAULT_START_MS // 1000,
    num_partitions: int | None = None,
) -> DataFrame:
    """Login totals over ``n`` generated lines ``hw:<seconds>:1``, one per second."""
    lines = generate_login_lines(spark, n, start_s=start_s, num_partitions=num_partitions)
    decoded = decode_lines(lines, on_error="fail", keep=("seq",))
    return total_logins(decoded, order=("seq",))


def generated_login_counts(
    spark: SparkSession,
    n: int,
    *,
    start_ms: int = DEFAULT_START_MS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Login counts over ``n`` generated records alternating ``hw`` and ``hr`` every 100 ms."""
    return count_logins(generate_login_records(spark, n, start_ms=start_ms, num_partitions=num_partitions))
