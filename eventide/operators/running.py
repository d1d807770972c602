"""Running values per key that split a busy key over many tasks.

A plain window function brings all rows of a key into one task.  Here the rows are first cut into
slices of similar size by key and order, so a busy key fills several slices.  Each slice computes its
own running values, and each also takes over the value that the slice before it ended with, if both
share that key.  At most one key goes on from a slice to the next, so what is passed on is one row per
slice, however many keys and rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.watermark import default_slices
from eventide.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class Running:
    """A running value: ``of`` each row, folded by ``fold``; ``join`` puts an earlier and a later part together."""

    of: Column
    fold: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]


def running_sum(of: Column) -> Running:
    """The sum so far, this row included."""
    return Running(of, F.sum, lambda earlier, later: F.coalesce(earlier, F.lit(0)) + later)


def latest(of: Column) -> Running:
    """The last value so far that is not NULL, this row included."""
    return Running(of, lambda c: F.last(c, ignorenulls=True), lambda earlier, later: F.coalesce(later, earlier))


def running_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Running],
    *,
    num_slices: int | None = None,
) -> DataFrame:
    """Add each of ``values`` per ``keys`` in ``order``, which must be total; NULL is a key like any other."""
    ensure_checkpoint_dir(df.sparkSession)
    names = list(values)
    sliced = df.select("*", *(v.of.alias(name) for name, v in values.items()))
    # Cutting by range reads the rows twice, so what they are computed from is not read again.
    kept = sliced.persist(StorageLevel.DISK_ONLY)
    sliced = kept.repartitionByRange(num_slices or default_slices(df), *keys, *order)
    # Slice numbers must stay the same for both uses below, also when a task is run again.
    sliced = sliced.withColumn("_slice", F.spark_partition_id()).checkpoint()
    kept.unpersist()
    here = Window.partitionBy("_slice", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = sliced.withColumns({name: v.fold(F.col(name)).over(here) for name, v in values.items()})
    ends = local.groupBy("_slice").agg(F.max_by(F.struct(*keys, *names), F.struct(*keys, *order)).alias("_end")).select("_slice", "_end.*")
    upto = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, 0)
    ends = ends.select(
        F.lead("_slice").over(Window.orderBy("_slice")).alias("_next"),
        *(F.col(key).alias(f"_key_{i}") for i, key in enumerate(keys)),
        *(v.fold(F.col(name)).over(upto).alias(f"_before_{name}") for name, v in values.items()),
    )
    same = F.col("_slice") == F.col("_next")
    for i, key in enumerate(keys):
        same &= F.col(key).eqNullSafe(F.col(f"_key_{i}"))
    joined = local.join(F.broadcast(ends), same, "left")
    whole = {name: v.join(F.col(f"_before_{name}"), F.col(name)) for name, v in values.items()}
    return joined.withColumns(whole).select(*df.columns, *names)
