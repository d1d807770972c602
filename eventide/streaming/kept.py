"""A table that each micro-batch derives from the one before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import file_system


class KeptTable:
    """One version of the table per micro-batch, so that a batch run again finds what it found before."""

    def __init__(self, path: str):
        self.path, self._written = path.rstrip("/"), []

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """What the latest batch before ``batch_id`` left; None if there was none."""
        fs, root = file_system(spark, self.path)
        names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
        ids = [int(name[6:]) for name in names if name.startswith("batch=") and int(name[6:]) < batch_id]
        done = [i for i in ids if fs.exists(file_system(spark, f"{self.path}/batch={i}/_SUCCESS")[1])]
        return spark.read.parquet(f"{self.path}/batch={max(done)}") if done else None

    def write(self, table: DataFrame, batch_id: int) -> None:
        """Keep the table as of ``batch_id``.  Only the last batch can run again, so two versions are enough."""
        table.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        self._written.append(batch_id)
        for old in self._written[:-2]:
            fs, path = file_system(table.sparkSession, f"{self.path}/batch={old}")
            fs.delete(path, True)
        self._written = self._written[-2:]
