"""Typed record tables (login records as a source emits them)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventide.schemas import LOGIN_RECORD


def read_login_records(spark: SparkSession, path: str) -> DataFrame:
    """Login records ``(seq, name, login_time, num)``; ``seq`` is arrival order."""
    return spark.read.parquet(path)


def read_login_records_stream(
    spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream login records from Parquet files (one file, or a folder of files)."""
    reader = spark.readStream.schema(LOGIN_RECORD).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not os.path.isdir(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)
