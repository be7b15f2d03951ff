"""Declared schemas of every input; nothing is inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

# Kafka's record layout, as Spark's topic source delivers it.
TOPIC_RECORD = T.StructType(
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

# A binary file listing, as Spark's binaryFile source delivers it.
LANDED_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Rows queued for publishing by the producer.
OUTBOX = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("key", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("queued_at", T.TimestampType()),
    ]
)

# Log of committed consumer positions.
OFFSET_COMMIT = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

# When each copy of a record reached the reading job, and in which micro-batch.
READ_LOG = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("batch_at", T.TimestampType()),
    ]
)

# Job launch requests with their raw positional arguments.
LAUNCH_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("args", T.ArrayType(T.StringType())),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "topic_records": TOPIC_RECORD,
    "read_log": READ_LOG,
    "landed_files": LANDED_FILE,
    "outbox": OUTBOX,
    "offset_commits": OFFSET_COMMIT,
    "launch_requests": LAUNCH_REQUEST,
}
