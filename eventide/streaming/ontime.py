"""Record-at-a-time lateness inside a Structured Streaming job.

Spark advances its watermark once per micro-batch, so records of one micro-batch do not
see each other's event times.  A job whose lateness must follow the record-at-a-time
rule (each record is late when its window ends at or before the largest earlier event
time minus the delay) runs in two stages:

* ``OnTimeStage`` (a ``foreachBatch`` function) replays the watermark inside each
  micro-batch with the distributed prefix maximum, starting from the largest event time
  of the earlier micro-batches, and appends the on-time records (and, separately, the
  late ones with the watermark that excluded them) to folders keyed by batch id;
* the windowed aggregate then streams the on-time records with an ordinary watermark of
  the same delay.  No on-time record is behind Spark's (lagging) watermark, so Spark
  drops nothing more, and a window is emitted once the watermark passes its end.

A record whose time no timestamp can hold has a NULL event time here.  It is neither on time nor late,
and goes to a folder of its own, so that it can't stop the job.

A micro-batch's on-time records appear all at once, by one rename, after everything else
is written.  A batch that has appeared is never touched again: when it is replayed after a
failure, the stage skips it, because the aggregate may have read it already.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.watermark import replay_watermark
from eventide.operators.windows import with_window_bounds
from eventide.session import file_system
from eventide.streaming.kept import KeptTable

# Stands for a missing event time, and is before any other.
_NEVER = -(2**62)


class OnTimeStage:
    """``foreachBatch`` function splitting each micro-batch into on-time and late records."""

    def __init__(
        self,
        path: str,
        *,
        event_time: str,
        size: str,
        order: Sequence[str],
        delay_s: int,
        num_slices: int | None = None,
    ):
        self.path = path.rstrip("/")
        self.event_time = event_time
        self.size = size
        self.order = tuple(order)
        self.delay_us = int(delay_s) * 1_000_000
        self.num_slices = num_slices
        self._maxima = KeptTable(self.maxima_path)

    @property
    def on_time_path(self) -> str:
        return f"{self.path}/on_time"

    @property
    def late_path(self) -> str:
        return f"{self.path}/late"

    @property
    def maxima_path(self) -> str:
        return f"{self.path}/maxima"

    @property
    def untimed_path(self) -> str:
        return f"{self.path}/untimed"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fs, published = file_system(spark, f"{self.on_time_path}/batch={batch_id}")
        if fs.exists(published):
            return
        earlier = self._maxima.before(spark, batch_id)
        prev = earlier.first()["max_us"] if earlier else None
        at = F.col(self.event_time)
        timed = batch.dropDuplicates().withColumn("_at", F.coalesce(at, F.timestamp_seconds(F.lit(0))))
        windowed = with_window_bounds(timed, "_at", self.size).withColumn("_event_us", F.coalesce(F.unix_micros(at), F.lit(_NEVER)))
        replayed, batch_max = replay_watermark(windowed, "_event_us", self.order, num_slices=self.num_slices)
        if batch_max is None:
            return
        before = F.col("max_before") if prev is None else F.greatest(F.col("max_before"), F.lit(prev))
        marked = replayed.withColumn("watermark", F.timestamp_micros(before - F.lit(self.delay_us))).withColumn(
            "late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False))
        )
        marked = marked.drop("_at", "_event_us", "max_before")
        untimed = marked.filter(at.isNull()).drop("late", "watermark", "window_start", "window_end")
        if not untimed.isEmpty():
            untimed.write.mode("overwrite").parquet(f"{self.untimed_path}/batch={batch_id}")
        marked = marked.filter(at.isNotNull())
        on_time = marked.filter(~F.col("late")).drop("late", "watermark", "window_start", "window_end")
        marked.filter(F.col("late")).drop("late").write.mode("overwrite").parquet(f"{self.late_path}/batch={batch_id}")
        overall = batch_max if prev is None else max(prev, batch_max)
        self._maxima.write(spark.createDataFrame([(overall,)], "max_us long"), batch_id)
        aside = f"{self.path}/unpublished/batch={batch_id}"
        on_time.write.mode("overwrite").parquet(aside)
        fs.mkdirs(published.getParent())
        if not fs.rename(file_system(spark, aside)[1], published):
            raise OSError(f"cannot publish {published}")

    def on_time_stream(self, spark: SparkSession, schema: T.StructType, delay: str) -> DataFrame:
        """The on-time records as a stream, watermarked on the event time."""
        fs, folder = file_system(spark, self.on_time_path)
        fs.mkdirs(folder)
        full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
        stream = spark.readStream.schema(full).option("basePath", self.on_time_path).parquet(self.on_time_path)
        return stream.drop("batch").withWatermark(self.event_time, delay)

    def late_records(self, spark: SparkSession) -> DataFrame:
        """Records dropped as late so far, with the watermark that excluded each."""
        return spark.read.option("basePath", self.late_path).parquet(self.late_path).drop("batch")
