"""The streaming jobs run over a folder of tables, read as a stream.

Each function streams the given table into a job, runs it until all input
is processed, and returns what the job published or wrote. New sink and
checkpoint folders are taken under the shared checkpoint folder for every
run; pass `work` to resume an earlier run from its checkpoint instead.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wordpulse.operators import aggregates as agg
from wordpulse.operators.records import to_lines, to_words
from wordpulse.operators.topk import rank_top_k
from wordpulse.operators.windows import window_start
from wordpulse.plans import consumers, words
from wordpulse.plans.consumers import unconsumed
from wordpulse.session import run_dir
from wordpulse.sources.schemas import TOPIC_RECORD
from wordpulse.sources.tables import read_table, stream_table
from wordpulse.sources.topics import TopicSink, read_once_stream, read_published
from wordpulse.streaming import changes, jobs
from wordpulse.streaming.jobs import await_end
from wordpulse.streaming.tables import finish_run, last_run, table_exists

TOPIC = "chat-lines"


def _stop_between_batches(query, timeout_s: float = 60.0) -> None:
    """Stop a query while no micro-batch is running, so no publish is cut short."""
    deadline = time.time() + timeout_s
    while query.isActive and query.status.get("isTriggerActive") and time.time() < deadline:
        time.sleep(0.1)
    query.stop()


def latest_published(published: DataFrame) -> DataFrame:
    """The rows of the latest micro-batch a running job published.

    Only result rows pass through here: one per batch that brought words.
    """
    last = Window.orderBy(F.col("batch_id").desc())
    return published.withColumn("_r", F.dense_rank().over(last)).filter(F.col("_r") == 1).drop("_r", "batch_id")


def longest_word_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the topic through the running longest-word job; the final published result."""
    work = work or run_dir(spark, "longest_word_job")
    sink = TopicSink(topic="maxWordLength", folder=f"{work}/published")
    records = stream_table(spark, root, "topic_records")
    await_end(jobs.longest_word_job(records, sink, f"{work}/checkpoint", topic=TOPIC, available_now=True))
    return _final(spark, sink, ["key", "value", "word", "length"])


def _final(spark: SparkSession, sink: TopicSink, columns: list[str]) -> DataFrame:
    try:
        published = read_published(spark, sink.folder)
    except AnalysisException:
        return spark.createDataFrame([], _empty_schema(columns))
    return latest_published(published).select(*columns)


def _empty_schema(columns: list[str]) -> str:
    types = {
        "key": "binary", "value": "binary", "word": "string", "length": "int",
        "avg_length": "double", "word_count": "bigint", "sum_length": "bigint",
    }
    return ", ".join(f"{c} {types[c]}" for c in columns)


def _avg_job(spark: SparkSession, root: str, without_defaults: bool, work: str | None) -> tuple[TopicSink, str]:
    name = "avg_word_length_without_defaults_job" if without_defaults else "avg_word_length_job"
    work = work or run_dir(spark, name)
    sink = TopicSink(topic="averageWordLength", folder=f"{work}/published")
    checkpoint = f"{work}/checkpoint"
    records = stream_table(spark, root, "topic_records")
    query = jobs.avg_word_length_job(records, sink, checkpoint, without_defaults, topic=TOPIC, available_now=True)
    await_end(query)
    jobs.finish_avg_word_length(spark, sink, checkpoint, without_defaults)
    return sink, checkpoint


def avg_word_length_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the topic through the running mean-length job; the final published result."""
    sink, _ = _avg_job(spark, root, False, work)
    return _final(spark, sink, ["key", "value", "avg_length", "word_count", "sum_length"])


def avg_word_length_without_defaults_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The mean-length job with --withoutDefaults: nothing is published until a word is seen."""
    sink, _ = _avg_job(spark, root, True, work)
    return _final(spark, sink, ["key", "value", "avg_length", "word_count"])


def running_word_count_table(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the topic into the all-time word count table; the table as left."""
    work = work or run_dir(spark, "running_word_count_table")
    table = f"{work}/word_counts"
    records = stream_table(spark, root, "topic_records")
    await_end(jobs.running_word_count_table(records, table, f"{work}/checkpoint", topic=TOPIC, available_now=True))
    return changes.counts(spark, table)


def latest_messages_word_count_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the topic as a table of each sender's latest message; the word counts of those messages as left."""
    work = work or run_dir(spark, "latest_messages_word_count_job")
    records = stream_table(spark, root, "topic_records")
    await_end(jobs.latest_message_counts_job(records, f"{work}/latest", f"{work}/checkpoint", topic=TOPIC, available_now=True))
    return changes.counts(spark, f"{work}/latest/counts")


def sender_sessions_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the topic into the table of each sender's sessions, 30 minutes or more apart; the table as left."""
    work = work or run_dir(spark, "sender_sessions_job")
    records = stream_table(spark, root, "topic_records")
    await_end(jobs.sender_sessions_job(records, f"{work}/sessions", f"{work}/checkpoint", topic=TOPIC, available_now=True))
    return jobs.sender_sessions(spark, f"{work}/sessions")


def once(spark: SparkSession, root: str, work: str) -> DataFrame:
    """The message topic as a stream that holds each record once; records of earlier runs in `work` are not read again."""
    await_end(jobs.read_once_job(stream_table(spark, root, "topic_records"), f"{work}/records", f"{work}/read", TOPIC, available_now=True))
    return read_once_stream(spark, f"{work}/records")


def topic_ingest_table(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream all topics into the ingest table keyed by record identity; the table as left."""
    work = work or run_dir(spark, "topic_ingest_table")
    table = f"{work}/records"
    records = stream_table(spark, root, "topic_records")
    await_end(jobs.topic_ingest_job(records, table, f"{work}/checkpoint", available_now=True))
    landed = spark.read.parquet(table) if table_exists(spark, table) else jobs.ingest_rows(spark.createDataFrame([], TOPIC_RECORD))
    return landed.select(
        "topic", "partition", "offset", "key_bytes", "value_bytes", "key", "value", "ts", "timestamp_type", "valid_utf8"
    )


def resume_top_k(records: DataFrame, commits: DataFrame, work: str, group: str, topic: str = TOPIC, k: int = 5, seconds: int = 5) -> DataFrame:
    """Top-k words per window over what `group` has not consumed, added to what earlier runs in `work` counted.

    The end positions are fixed first and bound the records that count, so
    records that land meanwhile wait for the next run. Counts are written
    before the positions are committed, and the next run starts there. With
    brokers, the positions go to the Kafka source as offsets to start and end at.
    """
    spark = records.sparkSession
    run = last_run(spark, work) + 1
    if run:
        own = spark.read.parquet(f"{work}/commits").filter(F.col("run") < run)
        commits = commits.unionByName(own.drop("run"))
    topic_records = records.filter(F.col("topic") == topic)
    topic_records.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset")).select(
        F.lit(group).alias("group_id"), F.lit(topic).alias("topic"), "partition", "next_offset",
        F.current_timestamp().alias("committed_at"), F.lit(None).cast("string").alias("metadata"),
    ).write.mode("overwrite").parquet(f"{work}/commits/run={run}")
    ends = spark.read.parquet(f"{work}/commits/run={run}").select("partition", F.col("next_offset").alias("end_offset"))

    pending = unconsumed(records, commits, group, topic).join(ends, "partition").filter(F.col("offset") < F.col("end_offset"))
    new = to_words(to_lines(pending, keep=["ts"]), ["ts"])
    counts = agg.word_count(new.select(window_start("ts", seconds).alias("window_start"), "word"), ["window_start"])
    counts.write.mode("overwrite").parquet(f"{work}/counts/run={run}")
    finish_run(spark.range(1), work, run)
    totals = spark.read.parquet(f"{work}/counts").groupBy("window_start", "word").agg(F.sum("count").alias("count"))
    return rank_top_k(totals, k, ["window_start"])


def top_k_words_resume_job(spark: SparkSession, root: str, group: str = "wordtop-5s", work: str | None = None) -> DataFrame:
    """Restart top-k words from the group's committed positions and commit the new ones.

    Pass the `work` of an earlier run to go on from its commits.
    """
    work = work or run_dir(spark, "top_k_words_resume_job")
    return resume_top_k(read_table(spark, root, "topic_records"), read_table(spark, root, "offset_commits"), work, group)


def sender_running_stats_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the topic through the job for each sender's longest word and mean word length; the last result of each key."""
    work = work or run_dir(spark, "sender_running_stats_job")
    sink = TopicSink(topic="senderStats", folder=f"{work}/published")
    await_end(jobs.sender_stats_job(once(spark, root, work), sink, f"{work}/checkpoint", topic=TOPIC, available_now=True))
    try:
        published = read_published(spark, sink.folder)
    except AnalysisException:
        return spark.createDataFrame([], "key string, longest_word string, avg_length double")
    last = published.groupBy("key").agg(F.max_by(F.struct("longest_word", "avg_length"), "batch_id").alias("last"))
    return last.select(F.col("key").cast("string").alias("key"), "last.*")


def landed_lines_publish_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the landed files' lines to a topic; all messages published."""
    work = work or run_dir(spark, "landed_lines_publish_job")
    sink = TopicSink(topic="landedLines", folder=f"{work}/published")
    await_end(jobs.landed_lines_job(stream_table(spark, root, "landed_files"), sink, f"{work}/checkpoint", available_now=True))
    try:
        return read_published(spark, sink.folder).select("path", "line_no", "key", "value")
    except AnalysisException:
        return spark.createDataFrame([], "path string, line_no bigint, key binary, value binary")


def _end_of(progress) -> dt.datetime:
    """When a micro-batch was over."""
    start = dt.datetime.fromisoformat(progress["timestamp"].replace("Z", "+00:00"))
    return start + dt.timedelta(milliseconds=progress["durationMs"].get("triggerExecution", 0))


def top_k_words_processing_time(spark: SparkSession, root: str, k: int = 5, seconds: int = 5, work: str | None = None) -> DataFrame:
    """The top-k job with windows from the time each record is read.

    A `rate` source stamped with the clock keeps the watermark moving while
    the topic is idle, so windows close on time as with a live reader. The
    first micro-batch reads the whole table; the run ends after the one whose
    watermark has passed the windows of that batch.
    """
    work = work or run_dir(spark, "top_k_words_processing_time")
    sink = TopicSink(topic="topK", folder=f"{work}/published")
    records = once(spark, root, work)
    heartbeat = spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.col("timestamp").alias("ts"))
    query = jobs.top_k_words_job(
        records, sink, f"{work}/checkpoint", k, seconds, topic=TOPIC, time_basis="processing",
        heartbeat=heartbeat, processing_time="1 second",
    )
    closed_at = None
    try:
        while True:
            if query.exception() is not None or not query.isActive:
                raise RuntimeError(f"streaming query ended early: {query.exception()}")
            for p in query.recentProgress:
                if closed_at is None and p["sources"][0]["endOffset"] not in (None, "null"):
                    closed_at = _end_of(p) + dt.timedelta(seconds=seconds)
            last = query.lastProgress
            mark = last and last["eventTime"].get("watermark")
            if closed_at and mark and dt.datetime.fromisoformat(mark.replace("Z", "+00:00")) >= closed_at:
                break
            time.sleep(0.5)
    finally:
        _stop_between_batches(query)
    try:
        published = read_published(spark, sink.folder)
    except AnalysisException:
        return spark.createDataFrame([], "window_start timestamp, rank int, word string, count bigint")
    return published.select("window_start", "rank", "word", "count")


# ------------------------------------------------------------ reference SQL
# Final results of the jobs over the whole table; see plans.words.

LONGEST_WORD_JOB_SQL = f"""WITH {words.CHAT_WORDS_CTE}
SELECT ''::BLOB AS key, encode(word) AS value, word, length(word)::INT AS length
FROM words ORDER BY length(word) DESC, word LIMIT 1"""

AVG_WORD_LENGTH_JOB_SQL = f"""WITH {words.CHAT_WORDS_CTE},
s AS (SELECT coalesce(sum(length(word)), 0)::BIGINT AS sum_length, count(*)::BIGINT AS word_count FROM words),
a AS (SELECT *, CASE WHEN word_count > 0 THEN sum_length / word_count ELSE 'NaN'::DOUBLE END AS avg_length FROM s)
SELECT ''::BLOB AS key, from_hex(lpad(hex(avg_length::BIT::BIGINT), 16, '0')) AS value, avg_length, word_count, sum_length
FROM a"""

AVG_WORD_LENGTH_WITHOUT_DEFAULTS_JOB_SQL = f"""WITH {words.CHAT_WORDS_CTE},
a AS (SELECT count(*)::BIGINT AS word_count, avg(length(word)) AS avg_length FROM words HAVING count(*) > 0)
SELECT ''::BLOB AS key, from_hex(lpad(hex(avg_length::BIT::BIGINT), 16, '0')) AS value, avg_length, word_count FROM a"""

RUNNING_WORD_COUNT_TABLE_SQL = words.WORD_COUNT_SQL

LATEST_MESSAGES_WORD_COUNT_SQL = r"""WITH l AS (
  SELECT key, arg_max(struct_pack(v := value), ("timestamp", "partition", "offset")).v AS value
  FROM topic_records WHERE topic = 'chat-lines' AND key IS NOT NULL GROUP BY key),
w AS (
  SELECT unnest(regexp_extract_all(
           regexp_replace(key::VARCHAR, '\\x[0-9A-F]{2}', ' ', 'g') || ' ' || regexp_replace(value::VARCHAR, '\\x[0-9A-F]{2}', ' ', 'g'), '[A-Za-z0-9_]+')) AS word
  FROM l WHERE value IS NOT NULL)
SELECT word, count(*) AS count FROM w GROUP BY word"""

SENDER_SESSIONS_SQL = r"""WITH r AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" AS ts
  FROM topic_records WHERE topic = 'chat-lines' AND key IS NOT NULL AND "timestamp" IS NOT NULL),
p AS (SELECT *, lag(ts) OVER (PARTITION BY key ORDER BY ts) AS before FROM r),
s AS (
  SELECT *, sum(CASE WHEN before IS NULL OR ts - before >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY key ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session
  FROM p)
SELECT key, min(ts) AS session_start, max(ts) AS session_end, count(*) AS records,
       sum(coalesce(len(regexp_extract_all(regexp_replace(value::VARCHAR, '\\x[0-9A-F]{2}', ' ', 'g'), '[A-Za-z0-9_]+')), 0))::BIGINT AS words
FROM s GROUP BY key, session"""

TOP_K_WORDS_RESUME_JOB_SQL = f"""WITH {consumers.LATEST_COMMIT_CTE},
g AS (SELECT "partition", next_offset FROM pos WHERE group_id = 'wordtop-5s' AND topic = 'chat-lines'),
r AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" AS ts
  FROM topic_records LEFT JOIN g USING ("partition")
  WHERE topic = 'chat-lines' AND (g.next_offset IS NULL OR "offset" >= g.next_offset)),
w AS (
  SELECT to_timestamp(floor(epoch(ts) / 5) * 5) AS window_start,
         unnest(regexp_extract_all(
           coalesce(regexp_replace(key::VARCHAR, '\\\\x[0-9A-F]{{2}}', ' ', 'g'), '') || ' ' ||
           coalesce(regexp_replace(value::VARCHAR, '\\\\x[0-9A-F]{{2}}', ' ', 'g'), ''), '[A-Za-z0-9_]+')) AS word
  FROM r),
counts AS (SELECT window_start, word, count(*) AS count FROM w GROUP BY ALL)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word)::INT AS rank, word, count
FROM counts QUALIFY rank <= 5"""

SENDER_RUNNING_STATS_SQL = f"""WITH {words.VALUE_WORDS_CTE}
SELECT key, arg_min(word, (-length(word), word)) AS longest_word, avg(length(word)) AS avg_length FROM vwords GROUP BY key"""
