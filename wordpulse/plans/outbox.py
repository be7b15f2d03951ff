"""The producer side: publishing the outbox table and what readers then see.

Outbox rows are (batch_id, key long, value text, topic, queued_at). Published
records carry the key as 8 big-endian bytes and the value as UTF-8 bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordpulse.functions.text import decode_utf8, key_value_line
from wordpulse.functions.wire import long_to_bytes, text_to_bytes
from wordpulse.operators.aggregates import word_count
from wordpulse.operators.records import to_words
from wordpulse.session import run_dir
from wordpulse.sources.tables import read_table
from wordpulse.sources.topics import MARK, TopicSink
from wordpulse.streaming.tables import finish_run, last_run, table_exists

OUTBOX_COLUMNS = ["batch_id", "key", "value", "topic", "queued_at"]


def outbox_messages(outbox: DataFrame) -> DataFrame:
    """Distinct outbox rows with a topic, encoded as topic records."""
    rows = outbox.select(*OUTBOX_COLUMNS).distinct().filter(F.col("topic").isNotNull())
    return rows.select(
        "topic",
        long_to_bytes("key").alias("key"),
        text_to_bytes("value").alias("value"),
        "batch_id",
        "queued_at",
    )


def outbox_rejects(outbox: DataFrame) -> DataFrame:
    """Distinct outbox rows that cannot be published, with the reason."""
    rows = outbox.select(*OUTBOX_COLUMNS).distinct()
    return rows.filter(F.col("topic").isNull()).withColumn("reason", F.lit("no target topic"))


def publish_outbox(outbox: DataFrame, sink: TopicSink, work: str) -> DataFrame:
    """Publish every distinct outbox row to its own topic once; set rejects aside.

    A bounded run. `work` lists what earlier runs published, and a rerun leaves
    those rows out. Each message carries a mark of its row. A run repeated after
    a failure reads back what its topics got since its first attempt, and leaves
    out the rows whose marks are there. Returns all messages published so far.
    """
    spark = outbox.sparkSession
    run = last_run(spark, work) + 1
    messages = outbox_messages(outbox)
    if run:
        messages = messages.subtract(spark.read.parquet(f"{work}/sent").filter(F.col("run") < run).drop("run"))
    started, sent = f"{work}/started/run={run}", f"{work}/sent/run={run}"
    is_repeated = table_exists(spark, started)
    if not is_repeated:  # what the first attempt was to send stays as it was
        messages.write.mode("overwrite").parquet(sent)
        spark.range(1).select(F.unix_millis(F.current_timestamp()).alias("ms")).write.mode("overwrite").parquet(started)
    outbox_rejects(outbox).write.mode("overwrite").parquet(f"{work}/rejects")

    rows = spark.read.parquet(sent)
    mark = F.unhex(F.sha2(F.to_json(F.struct(*rows.columns)), 256))
    rows = rows.withColumn("mark", mark)
    if is_repeated:
        topics = [r.topic for r in rows.select("topic").distinct().collect()]
        rows = rows.join(sink.marks_since(spark, topics, spark.read.parquet(started).first().ms), "mark", "left_anti")
    headers = F.array(F.struct(F.lit(MARK).alias("key"), F.col("mark").alias("value"))).alias("headers")
    sink.publish(rows.select("topic", "key", "value", headers), run)
    finish_run(spark.range(1), work, run)
    return spark.read.parquet(f"{work}/sent").drop("run")


def outbox_publish_job(spark: SparkSession, root: str, sink: TopicSink | None = None, work: str | None = None) -> DataFrame:
    """Publish the outbox table; without a sink, to a folder. Pass the `work` of an earlier run to go on from it."""
    work = work or run_dir(spark, "outbox_publish")
    published = publish_outbox(read_table(spark, root, "outbox"), sink or TopicSink(folder=f"{work}/published"), work)
    return published.select("topic", "key", "value", "batch_id", "queued_at")


def roundtrip_word_count(outbox: DataFrame, topic: str = "seed-lines") -> DataFrame:
    """Word counts of the outbox rows of `topic` as a reader of that topic sees them.

    The reader decodes the 8-byte key as UTF-8, so key 65 reads as 'A' and
    small keys read as control characters, which hold no word.
    """
    rows = outbox.select(*OUTBOX_COLUMNS).distinct().filter(F.col("topic") == F.lit(topic))
    lines = rows.select(key_value_line(decode_utf8(long_to_bytes("key")), F.col("value")).alias("line"))
    return word_count(to_words(lines))


def outbox_roundtrip_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of the producer topic's outbox rows, keys included."""
    return roundtrip_word_count(read_table(spark, root, "outbox"))


# ------------------------------------------------------------ reference SQL

OUTBOX_PUBLISH_SQL = """
SELECT topic, CASE WHEN key IS NOT NULL THEN from_hex(lpad(hex(key), 16, '0')) END AS key,
       encode(value) AS value, batch_id, queued_at
FROM (SELECT DISTINCT batch_id, key, value, topic, queued_at FROM outbox) WHERE topic IS NOT NULL"""

OUTBOX_ROUNDTRIP_WORD_COUNT_SQL = r"""
WITH r AS (SELECT DISTINCT batch_id, key, value, topic, queued_at FROM outbox WHERE topic = 'seed-lines'),
l AS (
  SELECT coalesce(regexp_replace(from_hex(lpad(hex(key), 16, '0'))::VARCHAR, '\\x[0-9A-F]{2}', ' ', 'g'), '')
         || ' ' || coalesce(value, '') AS line FROM r),
w AS (SELECT unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word FROM l)
SELECT word, count(*) AS count FROM w GROUP BY word"""
