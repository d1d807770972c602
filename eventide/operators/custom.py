"""Caller-supplied window functions, expressed with Spark's own operators.

* ``flat_map``: each record becomes zero or more typed rows; the caller gives an
  ``array<struct>`` Column built from the record's columns (``inline`` expands it).
* ``aggregate_windows``: an incremental aggregate per key and window.  A Spark aggregate
  Column already is create/add/merge/result (partial aggregates are merged after the
  shuffle), so the caller passes aggregate Columns and gets map-side combining for free;
  ``incremental_aggregate`` adds a result step over an accumulator of such fields.
* ``reduce_windows``: combine the records of a key and window into one record of the
  same shape, with one rule per column (sum, min, max, or first/last in arrival order).
* ``finish_windows``: a finishing step over each window result with its key and bounds
  (a ``DataFrame -> DataFrame`` function, run after the aggregate).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.windows import arrival, first_by, window_aggregate

REDUCE_RULES = ("sum", "min", "max", "first", "last")


def flat_map(df: DataFrame, rows: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Expand ``rows`` (an ``array<struct>`` per record; NULL or empty gives no row)."""
    return df.select(*keep, F.inline(rows))


def aggregate_windows(
    df: DataFrame,
    keys: Sequence[str],
    event_time: str,
    size: str,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Run the caller's aggregate Columns per key and tumbling window."""
    return window_aggregate(df, keys, event_time, size, [c.alias(n) for n, c in aggregates.items()])


def incremental_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    event_time: str,
    size: str,
    accumulators: Mapping[str, Column],
    result: Callable[[Mapping[str, Column]], Mapping[str, Column]],
) -> DataFrame:
    """An incremental aggregate given as an accumulator and a result function.

    ``accumulators`` names the fields of the accumulator, each a built-in aggregate
    (``F.count``, ``F.sum``, ``F.max``, ``F.min_by`` ...): Spark creates each field's zero,
    adds rows to it, and merges partial accumulators after the shuffle.  ``result`` maps
    the finished fields (as Columns) to the output Columns, like a ``getResult`` step.
    Output: keys, window bounds and the result columns.
    """
    acc = aggregate_windows(df, keys, event_time, size, accumulators)
    fields = {name: F.col(name) for name in accumulators}
    outputs = result(fields)
    return acc.select(*keys, "window_start", "window_end", *[c.alias(n) for n, c in outputs.items()])


def _last_by(value: str, order: Sequence[str]) -> Column:
    return F.max_by(F.col(value), arrival(order))


def reduce_windows(
    df: DataFrame,
    keys: Sequence[str],
    event_time: str,
    size: str,
    rules: Mapping[str, str | Callable[[str], Column]],
    order: Sequence[str],
) -> DataFrame:
    """Reduce each key and window to one record with the input's columns.

    ``rules`` maps each non-key column to ``"sum"``, ``"min"``, ``"max"``, ``"first"``
    or ``"last"`` (in ``order``), or to a function of the column name returning an
    aggregate Column.  Columns without a rule keep their first value in ``order``.
    """
    aggs = []
    for c in df.columns:
        if c in keys or c == event_time:
            continue
        rule = rules.get(c, "first")
        if callable(rule):
            agg = rule(c)
        elif rule == "sum":
            agg = F.sum(c)
        elif rule == "min":
            agg = F.min(c)
        elif rule == "max":
            agg = F.max(c)
        elif rule == "first":
            agg = first_by(c, order, skip_nulls=False)
        elif rule == "last":
            agg = _last_by(c, order)
        else:
            raise ValueError(f"unknown rule {rule!r} for {c}; use one of {REDUCE_RULES}")
        aggs.append(agg.alias(c))
    reduced = window_aggregate(df, keys, event_time, size, aggs)
    out_cols = [c for c in df.columns if c != event_time] + ["window_start", "window_end"]
    return reduced.select(*out_cols)


def finish_windows(results: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply the caller's finishing step to window results (keys, bounds, aggregates)."""
    return results.transform(finish)
