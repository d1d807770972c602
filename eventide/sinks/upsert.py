"""The event rollup as a table keyed by (uid, window_start), merged run after run.

Runs may deliver overlapping records; a record counts once however often it arrives,
and a run that touches a window merges with what earlier runs brought to that window.

Layout under the table folder (all data written by Spark's executors):

* ``records/run=<batch_id>/window_day=<day>/``: the distinct decoded records each run
  brought, by window day;
* ``versions/v=<batch_id>/window_day=<day>/``: the table rows of the days that run
  touched, rewritten whole for those days only;
* ``_log/<n>``: commit markers; each holds the manifest (for every day, the version that
  holds it) and the batch ids so far, and the highest ``n`` is the published table.

A run stages its records and writes the new rows of its days, then publishes with one
small marker file, so readers see either the old or the new table.  The marker is written
aside and renamed, so it is never seen half written, and only one of two writers that
publish under one number succeeds.  A batch id already in
the log changes nothing.  A run reads and rewrites only the days it touched: their staged
records (day partitions prune the scan) and their previous rows.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.events import rollup_events
from eventide.schemas import ARRIVAL
from eventide.session import file_system

KEYS = ("uid", "window_start")
COLUMNS = ("uid", "window_start", "biz_tag", "event", "tag", "create_time", "num")
SCHEMA = "uid int, window_start timestamp, biz_tag string, event string, tag string, create_time bigint, num bigint"
_MARK = re.compile(r"^\d{10}$")
_EMPTY = {"days": {}, "batches": []}


class RollupUpsertTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # Commit log -------------------------------------------------------------------------

    def _fs(self, path: str):
        return file_system(self.spark, path)

    def _marks(self) -> list[str]:
        fs, p = self._fs(f"{self.path}/_log")
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if _MARK.match(s.getPath().getName()))

    def _published(self) -> tuple[int, dict]:
        """The number of the next marker, and what the last one holds."""
        marks = self._marks()
        if not marks:
            return 0, _EMPTY
        fs, p = self._fs(f"{self.path}/_log/{marks[-1]}")
        stream = fs.open(p)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(marks[-1]) + 1, json.loads(text)

    def committed_batches(self) -> list[int]:
        return self._published()[1]["batches"]

    def manifest(self) -> dict[str, int]:
        """Day -> batch id of the version holding that day's rows (published table)."""
        return self._published()[1]["days"]

    def _publish(self, number: int, content: dict) -> None:
        """Write a marker aside and rename it; raise an error if its number is taken."""
        jvm = self.spark.sparkContext._jvm
        fs, aside = self._fs(f"{self.path}/_log/.{number:010d}-{uuid.uuid4().hex}")
        out = fs.create(aside, False)
        out.write(bytearray(json.dumps(content, sort_keys=True) + "\n", "utf-8"))
        out.close()
        _, final = self._fs(f"{self.path}/_log/{number:010d}")
        options = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration()
        )
        context.rename(fs.makeQualified(aside), fs.makeQualified(final), options)

    # Reading ----------------------------------------------------------------------------

    def _day_paths(self, days: dict[str, int]) -> list[str]:
        return [f"{self.path}/versions/v={b}/window_day={d}" for d, b in sorted(days.items())]

    def _read_days(self, days: dict[str, int]) -> DataFrame:
        paths = self._day_paths(days)
        if not paths:
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(*paths).select(*COLUMNS)

    def read(self) -> DataFrame:
        """The published table (empty before the first run)."""
        return self._read_days(self.manifest())

    # Merging ----------------------------------------------------------------------------

    def merge(self, records: DataFrame, batch_id: int) -> bool:
        """Merge one run of decoded event records (with arrival columns and ``ts``).

        Returns False when ``batch_id`` was already published.
        """
        number, published = self._published()
        if batch_id in published["batches"]:
            return False
        windowed = records.withColumn("window_start", F.window("ts", "1 minute").getField("start")).withColumn(
            "window_day", F.date_format("window_start", "yyyy-MM-dd")
        )
        stage = f"{self.path}/records/run={batch_id}"
        windowed.write.mode("overwrite").partitionBy("window_day").parquet(stage)

        staged = self.spark.read.option("basePath", stage).parquet(stage)
        touched = staged.select("uid", "window_start", "window_day").dropDuplicates()
        # The days of one run: a small list (one entry per calendar day it touches).
        days = sorted(str(r[0]) for r in touched.select("window_day").distinct().collect())

        runs = [*published["batches"], batch_id]
        all_records = (
            self.spark.read.option("basePath", f"{self.path}/records")
            .parquet(f"{self.path}/records")
            .filter(F.col("run").isin(runs) & F.col("window_day").isin(days))
            .drop("run")
            .dropDuplicates()
        )
        on = (
            all_records["uid"].eqNullSafe(touched["uid"])
            & (all_records["window_start"] == touched["window_start"])
            & (all_records["window_day"] == touched["window_day"])
        )
        affected = all_records.join(touched, on, "left_semi").drop("window_start", "window_day")
        fresh = rollup_events(affected, ARRIVAL, with_window=True).select(*COLUMNS)

        previous = self._read_days({d: b for d, b in published["days"].items() if d in days})
        keys = touched.select("uid", "window_start")
        kept = previous.join(
            keys, previous["uid"].eqNullSafe(keys["uid"]) & (previous["window_start"] == keys["window_start"]), "left_anti"
        )
        rows = kept.unionByName(fresh).withColumn("window_day", F.date_format("window_start", "yyyy-MM-dd"))
        rows.write.mode("overwrite").partitionBy("window_day").parquet(f"{self.path}/versions/v={batch_id}")
        self._publish(number, {"days": {**published["days"], **dict.fromkeys(days, batch_id)}, "batches": runs})
        return True
