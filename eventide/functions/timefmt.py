"""Event-time conversions and report time formats.

Times are UTC (the session time zone must be UTC); formatters take an optional ``tz``
to render wall-clock time in another zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report time format of the chat reports: year, month, day, hour, minute, second.
REPORT_TIME_PATTERN = "yyyy年MM月dd日 HH时mm分ss秒"
# Record time format before trailing zeros of the fraction are cut.
RECORD_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"


# Largest epoch seconds whose microseconds fit a timestamp (a signed 64-bit count).
MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000


def _in_range(epoch: Column, most: int, time: Column, strict: bool) -> Column:
    """The time; where a timestamp cannot hold it, an error that names the value, or NULL if not ``strict``."""
    if not strict:
        return F.when(epoch.between(-most, most), time)
    error = F.raise_error(F.concat(F.lit("event time beyond the range of timestamps: "), epoch.cast("string")))
    return F.when(epoch.isNull() | epoch.between(-most, most), time).otherwise(error)


def event_time_millis(ms: Column, *, strict: bool = True) -> Column:
    """Epoch milliseconds to a timestamp (millisecond precision kept)."""
    return _in_range(ms, MAX_EPOCH_SECONDS * 1000, F.timestamp_millis(ms), strict)


def event_time_seconds(seconds: Column, *, strict: bool = True) -> Column:
    """Epoch seconds to a timestamp."""
    return _in_range(seconds, MAX_EPOCH_SECONDS, F.timestamp_seconds(seconds), strict)


def truncated_event_time(ms: Column, *, strict: bool = True) -> Column:
    """Epoch milliseconds cut to a whole second: ``ms div 1000`` seconds (integer division)."""
    return event_time_seconds(F.call_function("div", ms, F.lit(1000)), strict=strict)


def row_time(window_end: Column) -> Column:
    """Row time of a window: its end minus one millisecond."""
    return window_end - F.expr("INTERVAL 1 MILLISECOND")


def _zoned(ts: Column, tz: str | None) -> Column:
    return ts if tz in (None, "UTC") else F.from_utc_timestamp(ts, tz)


def report_time(ts: Column, tz: str | None = None) -> Column:
    """Format as ``yyyy年MM月dd日 HH时mm分ss秒``."""
    return F.date_format(_zoned(ts, tz), REPORT_TIME_PATTERN)


def timestamp_text(ts: Column, tz: str | None = None) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.f`` with trailing fraction zeros cut (``00.0``, ``09.999``)."""
    return F.regexp_replace(F.date_format(_zoned(ts, tz), RECORD_TIME_PATTERN), "0{1,2}$", "")
