"""Record-at-a-time watermark replay.

A streaming job with a bounded-out-of-orderness watermark decides, record by record,
whether a record is late: the watermark before a record is the largest event time among
earlier records (in arrival order) minus the delay, and a record is late when its window
ends at or before that watermark.  ``replay_watermark`` computes that watermark for
every record of a table as a distributed prefix maximum, so the exact result of the
streaming job (and the list of records it drops) can be produced and audited in batch.

Plan, for N records and P slices:

1. ``repartitionByRange(P, *order)`` cuts the arrival order into P contiguous slices of
   similar size (Spark samples the keys), so no slice is bigger than about N/P rows even
   when one key or one instant holds a large share of the records.
2. Within each slice, rows are sorted by arrival and a vectorized pandas scan computes
   the running maximum of the earlier rows of the slice.
   The scan runs on Arrow batches (``mapInArrow``): only the event-time column is read
   into numpy, every other column passes through untouched.
3. The scanned rows are checkpointed to the session's checkpoint folder: slice numbers
   must stay the same for both uses below, also when a task is re-run.
4. The maximum of each slice (P rows, gathered on the driver) gets an exclusive prefix
   maximum over slices; that table is at most P rows, so it is broadcast to finish every
   row's watermark.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import ensure_checkpoint_dir

_LONG_MIN = np.iinfo(np.int64).min


def _scan(event_col: str, names: list[str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        slice_id = TaskContext.get().partitionId()
        running = _LONG_MIN
        for rb in batches:
            ev = rb.column(event_col).to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
            cm = np.maximum.accumulate(np.concatenate(([running], ev)))
            prev = cm[:-1]
            running = int(cm[-1])
            cols = [*rb.columns, pa.array(np.full(len(ev), slice_id, dtype=np.int32)), pa.array(prev, mask=prev == _LONG_MIN)]
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return scan


def default_slices(df: DataFrame) -> int:
    """Slices for a replay: the session's shuffle partitions, which are set by the size of the data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def replay_watermark(
    df: DataFrame,
    event_micros: str,
    order: Sequence[str],
    *,
    num_slices: int | None = None,
) -> tuple[DataFrame, int | None]:
    """Add ``max_before``: the largest ``event_micros`` among rows earlier in ``order``.

    ``event_micros`` is a non-NULL bigint column (event time in microseconds); ``order``
    is a total arrival order.  ``max_before`` is NULL for the first row.  The caller
    subtracts its delay to get the watermark before each row.  Also returns the largest
    event time overall (NULL for no rows), read from the per-slice maxima.
    """
    spark = df.sparkSession
    if num_slices is None:
        num_slices = default_slices(df)
    ensure_checkpoint_dir(spark)

    # Cutting by range reads the rows twice, so what they are computed from is not read again.
    kept = df.persist(StorageLevel.DISK_ONLY)
    ranged = kept.repartitionByRange(num_slices, *[F.col(c) for c in order]).sortWithinPartitions(*order)
    schema = T.StructType(
        list(df.schema.fields)
        + [T.StructField("_slice", T.IntegerType()), T.StructField("_prev_local", T.LongType())]
    )
    scanned = ranged.mapInArrow(_scan(event_micros, schema.fieldNames()), schema).checkpoint(eager=True)
    kept.unpersist()

    # At most ``num_slices`` rows: the exclusive prefix maximum over slices.
    maxima = sorted(
        (r[0], r[1]) for r in scanned.groupBy("_slice").agg(F.max(event_micros)).collect() if r[1] is not None
    )
    prefix_rows, best = [], None
    for slice_id, slice_max in maxima:
        prefix_rows.append((slice_id, best))
        best = slice_max if best is None else max(best, slice_max)
    overall = best
    prefix = spark.createDataFrame(prefix_rows, "_slice int, _prev_slices long")
    joined = scanned.join(F.broadcast(prefix), "_slice", "left")
    out = joined.withColumn(
        "max_before", F.greatest(F.col("_prev_slices"), F.col("_prev_local"))
    ).drop("_slice", "_prev_local", "_prev_slices")
    return out, overall


def closed_windows_cutoff(overall_max_micros: int | None, delay_micros: int):
    """The final watermark (largest event time minus the delay) as a timestamp literal."""
    if overall_max_micros is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(overall_max_micros - delay_micros))


def mark_late(
    df: DataFrame,
    event_micros: str,
    window_end: str,
    order: Sequence[str],
    delay_micros: int,
    *,
    num_slices: int | None = None,
) -> tuple[DataFrame, object]:
    """Add ``watermark`` (before each row; NULL before the first) and ``late``.

    Also returns the final watermark as a Column literal: windows ending at or before
    it have closed by the end of the input.
    """
    replayed, overall = replay_watermark(df, event_micros, order, num_slices=num_slices)
    wm = F.timestamp_micros(F.col("max_before") - F.lit(delay_micros))
    marked = replayed.withColumn("watermark", wm).withColumn(
        "late", F.coalesce(F.col(window_end) <= F.col("watermark"), F.lit(False))
    ).drop("max_before")
    return marked, closed_windows_cutoff(overall, delay_micros)
