"""Shared tools: Arrow batches in pieces of bounded size, texts as arrays, folds, saved tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import ensure_checkpoint_dir

PIECE_BYTES = 1_000_000
# For work on single characters, whose arrays are many times as large as the text.
CHARACTER_PIECE_BYTES = 250_000


def pieces(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``limit`` bytes of text, and at least one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; NULL counts as the empty text."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def code_points(texts: list[str]) -> np.ndarray:
    """The code points of all texts, one after the other."""
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)


def lengths_of(texts: list) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64, len(texts))


def with_columns(
    df: DataFrame,
    new: dict[str, T.DataType],
    compute: Callable[[pa.RecordBatch], list],
    text: str = "text",
    limit: int = PIECE_BYTES,
) -> DataFrame:
    """Append columns computed batch by batch; they replace input columns of the same name."""
    names = {name.lower() for name in new}
    kept = [f for f in df.schema.fields if f.name.lower() not in names]
    schema = T.StructType(kept + [T.StructField(name, kind) for name, kind in new.items()])
    positions = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in names]
    labels = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text, limit):
            columns = [piece.column(i) for i in positions]
            columns += [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(piece)]
            yield pa.RecordBatch.from_arrays(columns, names=labels)

    return df.mapInArrow(run, schema)


def fold(key: str, folds: int) -> Column:
    """A stable fold number of each row: CRC-32 of the key's text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(-1))


def saved(df: DataFrame) -> DataFrame:
    """Write a result to the session's shared checkpoint folder and go on from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def hinted(df: DataFrame, most: int = 200_000) -> DataFrame:
    """Save a result and mark it for broadcasting if it has at most ``most`` rows.

    A larger one comes back without the mark, and Spark joins it by a shuffle.
    """
    df = saved(df)
    return F.broadcast(df) if df.count() <= most else df
