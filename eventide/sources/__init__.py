"""Sources: topic tables and streams, typed record tables and synthetic generators."""
from eventide.sources.topics import (
    distinct_records,
    read_kafka_stream,
    read_topic,
    read_topic_stream,
    topic_text,
)
from eventide.sources.tables import read_login_records, read_login_records_stream

__all__ = [
    "distinct_records",
    "read_kafka_stream",
    "read_login_records",
    "read_login_records_stream",
    "read_topic",
    "read_topic_stream",
    "topic_text",
]
