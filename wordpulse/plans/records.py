"""Record-level queries over raw topic records: scans, lines, tokens, quality.

Queries that must keep their result (the words table, the quarantine, the
late-record side table) write it under an output folder and return the
written table, so later jobs read it instead of recomputing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordpulse.functions.text import WORD_PATTERN, decode_utf8, is_valid_utf8, key_value_line
from wordpulse.functions.wire import bytes_to_long
from wordpulse.operators.records import decode_records, distinct_records, record_lines, record_words
from wordpulse.operators.windows import window_start
from wordpulse.session import run_dir
from wordpulse.sources.schemas import TOPIC_RECORD
from wordpulse.sources.tables import read_table, stream_table
from wordpulse.sources.topics import between, committed
from wordpulse.streaming.jobs import await_end, positions_read, read_once_job
from wordpulse.streaming.tables import table_exists

TOPIC = "chat-lines"


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def decoded_topic(records: DataFrame, topic: str | None) -> DataFrame:
    """Distinct records of a topic with key and value decoded as text."""
    base = distinct_records(records, topic, ["key", "value", "timestamp", "timestampType"])
    return decode_records(base).select("partition", "offset", "key", "value", "ts", "timestamp_type")


def topic_scan(spark: SparkSession, root: str, topic: str = TOPIC, work: str | None = None) -> DataFrame:
    """Subscribe to `topic` and read it from the earliest offset: one row per record, key and value decoded.

    Pass the `work` of an earlier run to read on from the positions it reached;
    the result then holds the records of all runs.
    """
    work = work or run_dir(spark, "topic_scan")
    starts = committed(positions_read(spark, f"{work}/checkpoint"), topic)
    records = between(stream_table(spark, root, "topic_records"), starts)
    await_end(read_once_job(records, f"{work}/records", f"{work}/checkpoint", topic, available_now=True))
    landed = f"{work}/records"
    once = spark.read.schema(TOPIC_RECORD).parquet(landed) if table_exists(spark, landed) else spark.createDataFrame([], TOPIC_RECORD)
    return decode_records(once).select("partition", "offset", "key", "value", "ts", "timestamp_type")


def seed_records_scan(spark: SparkSession, root: str, topic: str = "seed-lines") -> DataFrame:
    """The producer topic with 8-byte keys read as big-endian longs."""
    base = distinct_records(_records(spark, root), topic, ["key", "value", "timestamp"])
    return base.select(
        "partition",
        "offset",
        bytes_to_long("key").alias("key_long"),
        (F.col("key").isNull() | (F.octet_length("key") == 8)).alias("key_ok"),
        decode_utf8("value").alias("value"),
        F.col("timestamp").alias("ts"),
    )


def lines_key_value(spark: SparkSession, root: str) -> DataFrame:
    """Each record as the line key + ' ' + value."""
    return record_lines(_records(spark, root), TOPIC, True, carry=["partition", "offset"])


def lines_value_only(spark: SparkSession, root: str) -> DataFrame:
    """Each record as the line of its value alone."""
    return record_lines(_records(spark, root), TOPIC, False, carry=["partition", "offset"])


def words_table(records: DataFrame, topic: str = TOPIC) -> DataFrame:
    """(partition, offset, position, word, ts): one row per word occurrence."""
    words = record_words(records, topic, True, carry=["partition", "offset", "ts"], with_position=True)
    return words.select("partition", "offset", F.col("position").cast("int"), "word", "ts")


def tokenize(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the words table of the topic and return it as written."""
    target = output or f"{run_dir(spark, 'words')}/words"
    words_table(_records(spark, root)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def topic_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Records carried by two or more rows, with their number of copies."""
    ident = _records(spark, root).select("topic", "partition", "offset")
    copies = ident.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
    return copies.filter(F.col("copies") >= 2)


def record_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: rows, distinct records and counts of problem records, plus time range.

    Each row is reduced to flags before copies are counted, so the shuffle that
    brings copies together carries no text. A second aggregation, per topic,
    counts the records with each flag.
    """
    key, value = F.col("key"), F.col("value")
    problems = {
        "null_keys": key.isNull(),
        "empty_keys": F.octet_length(key) == 0,
        "null_values": value.isNull(),
        "empty_values": F.octet_length(value) == 0,
        "invalid_keys": ~is_valid_utf8(key),
        "invalid_values": ~is_valid_utf8(value),
        "wordless": ~key_value_line(key, value).rlike(WORD_PATTERN),
    }
    identity = ["topic", "partition", "offset", "timestamp"]
    flagged = _records(spark, root).select(*identity, *[found.alias(name) for name, found in problems.items()])
    per_record = flagged.groupBy(*identity, *problems).agg(F.count(F.lit(1)).alias("copies"))
    return per_record.groupBy("topic").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(name).alias(name) for name in problems],
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
    )


def quarantined(records: DataFrame) -> DataFrame:
    """Distinct records whose non-null key or value is not valid UTF-8, raw bytes kept."""
    base = distinct_records(records, None, ["key", "value"])
    key_ok = F.coalesce(is_valid_utf8("key"), F.lit(True))
    value_ok = F.coalesce(is_valid_utf8("value"), F.lit(True))
    return base.select(
        "topic", "partition", "offset", key_ok.alias("key_valid"), value_ok.alias("value_valid"), "key", "value"
    ).filter(~F.col("key_valid") | ~F.col("value_valid"))


def malformed_record_quarantine(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write records that are not valid UTF-8 to a quarantine table and return it."""
    target = output or f"{run_dir(spark, 'quarantine')}/quarantine"
    quarantined(_records(spark, root)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Offsets per block in the two-level running maximum of `late_by_arrival`.
OFFSET_BLOCK = 1 << 20


def late_by_arrival(records: DataFrame, topic: str = TOPIC, seconds: int = 5, offset_block: int = OFFSET_BLOCK) -> DataFrame:
    """Records whose window had closed when they arrived, judged per partition.

    A record's watermark is the largest time among earlier offsets of its
    partition (zero delay); it is late when that reaches its window end.
    The running maximum is computed in two levels so no task holds a whole
    partition: a per-block maximum, a prefix over blocks, and a running
    maximum inside each block of at most `offset_block` offsets.
    """
    recs = distinct_records(records, topic, ["timestamp"]).select(
        "partition", "offset", F.col("timestamp").alias("ts"), F.floor(F.col("offset") / offset_block).alias("block")
    )
    block_max = recs.groupBy("partition", "block").agg(F.max("ts").alias("block_max"))
    earlier_blocks = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("partition", "block", F.max("block_max").over(earlier_blocks).alias("before_block"))
    earlier_rows = Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    inside = recs.withColumn("in_block", F.max("ts").over(earlier_rows))
    marked = inside.join(prefix, ["partition", "block"]).select(
        "partition",
        "offset",
        "ts",
        window_start("ts", seconds).alias("window_start"),
        F.greatest("in_block", "before_block").alias("watermark"),
    )
    end = F.col("window_start") + F.make_interval(secs=F.lit(seconds))
    return marked.filter(F.col("watermark") >= end)


def late_records(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write late records to a side table and return it."""
    target = output or f"{run_dir(spark, 'late_records')}/late"
    late_by_arrival(_records(spark, root)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the input tables; see plans.words for the escape
# rule that recovers word characters from undecodable bytes.

TOPIC_REDELIVERIES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM topic_records GROUP BY ALL HAVING count(*) >= 2"""

RECORD_QUALITY_REPORT_SQL = r"""
WITH d AS (
  SELECT topic, "partition", "offset", key, value, "timestamp" AS ts, count(*) AS copies
  FROM topic_records GROUP BY ALL)
SELECT topic, sum(copies)::BIGINT AS rows, count(*) AS records,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE octet_length(key) = 0) AS empty_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values,
       count(*) FILTER (WHERE key IS NOT NULL AND try(decode(key)) IS NULL) AS invalid_keys,
       count(*) FILTER (WHERE value IS NOT NULL AND try(decode(value)) IS NULL) AS invalid_values,
       count(*) FILTER (WHERE NOT regexp_matches(
           coalesce(regexp_replace(key::VARCHAR, '\\x[0-9A-F]{2}', ' ', 'g'), '') || ' ' ||
           coalesce(regexp_replace(value::VARCHAR, '\\x[0-9A-F]{2}', ' ', 'g'), ''), '[A-Za-z0-9_]')) AS wordless,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM d GROUP BY topic"""

MALFORMED_RECORD_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM topic_records),
v AS (
  SELECT *, key IS NULL OR try(decode(key)) IS NOT NULL AS key_valid,
         value IS NULL OR try(decode(value)) IS NOT NULL AS value_valid FROM d)
SELECT topic, "partition", "offset", key_valid, value_valid, key, value FROM v WHERE NOT (key_valid AND value_valid)"""

LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp" AS ts FROM topic_records WHERE topic = 'chat-lines'),
m AS (
  SELECT "partition", "offset", ts, to_timestamp(floor(epoch(ts) / 5) * 5) AS window_start,
         max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM r)
SELECT * FROM m WHERE watermark >= window_start + INTERVAL 5 SECOND"""

SEED_RECORDS_KEYS_SQL = """
SELECT DISTINCT "partition", "offset",
       CASE WHEN octet_length(key) = 8 THEN (('0x' || hex(key))::UBIGINT::HUGEINT
            - CASE WHEN hex(key) >= '8' THEN 18446744073709551616 ELSE 0 END)::BIGINT END AS key_long,
       key IS NULL OR octet_length(key) = 8 AS key_ok
FROM topic_records WHERE topic = 'seed-lines'"""
