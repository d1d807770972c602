"""Tumbling event-time windows and the aggregates the jobs run in them.

Windows are half-open ``[start, end)`` and aligned to the epoch (``window(ts, size)``),
in batch and in streaming alike.  Aggregates are built-in ones, so Spark plans a partial
aggregate before the shuffle and a hot key is reduced map-side.

"First" always means first in an explicit arrival order (never ``first()``, which is not
deterministic after a shuffle): ``first_by`` is ``min_by`` over the order columns,
restricted to non-NULL values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tumble(ts: str | Column, size: str) -> Column:
    """Tumbling window struct ``<start, end>`` of ``size`` (e.g. ``"10 seconds"``)."""
    return F.window(ts, size)


def arrival(order: Sequence[str]) -> Column:
    """One sortable value for an arrival order given as columns (major to minor)."""
    if len(order) == 1:
        return F.col(order[0])
    return F.struct(*[F.col(c) for c in order])


def first_by(value: str | Column, order: Sequence[str], *, skip_nulls: bool = True) -> Column:
    """The value of the first row in ``order``; with ``skip_nulls`` the first non-NULL value."""
    v = F.col(value) if isinstance(value, str) else value
    key = arrival(order)
    if skip_nulls:
        key = F.when(v.isNotNull(), key)
    return F.min_by(v, key)


def window_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    event_time: str,
    size: str,
    aggs: Sequence[Column],
) -> DataFrame:
    """Group by ``keys`` and a tumbling window of ``event_time``; run ``aggs``.

    Output: ``*keys, window_start, window_end, *aggs``.  A streaming input must carry a
    watermark on ``event_time`` for append output.
    """
    grouped = df.groupBy(*[F.col(k) for k in keys], tumble(event_time, size).alias("window"))
    out = grouped.agg(*aggs)
    agg_names = [c for c in out.columns if c not in (*keys, "window")]
    return out.select(
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *agg_names,
    )


def with_window_bounds(df: DataFrame, event_time: str, size: str) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window holding each row."""
    w = tumble(event_time, size)
    return df.withColumn("_w", w).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    ).drop("_w")
