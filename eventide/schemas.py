"""Schemas of the topic records, the typed records and the job outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a topic read (the shape of Spark's Kafka source).
TOPIC = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Arrival order of topic records: broker time, then partition, then offset.
ARRIVAL = ("timestamp", "partition", "offset")

# Arrival order of login records: ``seq``, with the record's fields as tie-breakers so the
# order is total even if a source repeats a sequence number.
RECORD_ORDER = ("seq", "login_time", "name", "num")

# Typed login records as a source emits them.
LOGIN_RECORD = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("login_time", T.LongType()),
        T.StructField("num", T.IntegerType()),
    ]
)

# JSON field names of a chat payload, and the typed columns they become.
CHAT_FIELDS = {"userId": "user_id", "msgType": "msg_type", "to": "to_id", "sendTime": "send_time"}

# JSON field names of a business event payload.
EVENT_FIELDS = ("biz_tag", "uid", "event", "tag", "create_time")

# Column order of the event rollup table (the database sink table).
ROLLUP_COLUMNS = ("biz_tag", "event", "tag", "create_time", "uid", "num")
