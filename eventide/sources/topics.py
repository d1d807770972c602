"""Message-topic sources.

A topic record has the columns of Spark's Kafka source.  In batch it is read from a table
holding exported records; as a stream it is read from Kafka (``read_kafka_stream``) or
from a folder of exported files (``read_topic_stream``).  Exports can repeat a record:
rows equal in (topic, partition, offset) are copies of one record.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.schemas import TOPIC


def read_topic(spark: SparkSession, path: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read exported topic records (Parquet with the Kafka columns) as a batch DataFrame.

    ``columns`` prunes the scan.
    """
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def decoded_records(
    raw: DataFrame, decode: Callable[[DataFrame], DataFrame], keys: tuple[str, ...] = ("partition", "offset")
) -> DataFrame:
    """Decode topic records and keep one row per record (copies are identical rows).

    One shuffle keyed by the record id serves both: it spreads the records evenly, however
    the source is split, so decoding uses every core, and the de-duplicating aggregate that
    follows needs no shuffle of its own.
    """
    return decode(raw.repartition(*keys)).dropDuplicates()


def read_topic_stream(
    spark: SparkSession,
    path: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream exported topic records from Parquet files.

    ``path`` is a folder of exported files or one file; a single file is streamed by
    watching its folder with a glob filter, since a file stream needs a folder.
    """
    reader = spark.readStream.schema(TOPIC).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not os.path.isdir(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    *,
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic by name; connection settings are arguments, never defaults."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def utf8(col: str | Column) -> Column:
    """Bytes decoded as UTF-8 text; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def distinct_records(df: DataFrame, *, keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Keep one row per record.

    Copies of a record are identical rows, so a batch DataFrame is de-duplicated on all
    of its (already narrowed) columns: that plans as a hash aggregate, where a keyed
    ``dropDuplicates`` would need ``first()`` over every other column.  A streaming
    DataFrame keeps one row per ``keys`` within the watermark, which bounds the state.
    """
    if df.isStreaming:
        return df.dropDuplicatesWithinWatermark(list(keys))
    return df.dropDuplicates()


def topic_text(df: DataFrame) -> DataFrame:
    """Records as text: topic, partition, offset, broker timestamp, key and value."""
    return df.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        utf8("key").alias("key"),
        utf8("value").alias("value"),
    )
