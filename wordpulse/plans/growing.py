"""Tables that grow with the micro-batches of the word job: digests of closed hours, word counts, a dictionary, running results.

Each job goes through the batches that the log of reading has beyond its last run in
`work`, and appends what they bring. What earlier runs wrote is never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordpulse.functions.text import longest_word_of, word_array, word_chars_of, word_count_of
from wordpulse.functions.wire import double_to_bytes, text_to_bytes
from wordpulse.operators.aggregates import mean_length
from wordpulse.operators.records import distinct_records, line_column
from wordpulse.operators.windows import hour_start
from wordpulse.plans.launch import resolve_requests
from wordpulse.plans.reading import FIRST_READS_CTE, TOPIC, first_reads
from wordpulse.plans.words import CHAT_WORDS_CTE
from wordpulse.session import run_dir
from wordpulse.sources.tables import read_table
from wordpulse.streaming.tables import finish_run, last_run

# Offsets whose words look up their numbers together.
LOOKUP_BITS = 16


def newly_read(spark: SparkSession, root: str, work: str) -> tuple[int, DataFrame, DataFrame]:
    """Number of this run, the records that batches since the last run read first (with read_at), and when those batches were."""
    run = last_run(spark, work) + 1
    reads = first_reads(read_table(spark, root, "read_log"), TOPIC)
    done = spark.read.parquet(f"{work}/runs").agg(F.max("until")).first()[0] if run else None
    if done is not None:
        reads = reads.filter(F.col("read_at") > F.lit(done))
    return run, distinct_records(read_table(spark, root, "topic_records"), TOPIC).join(reads, ["partition", "offset"]), reads


def written(rows: DataFrame, work: str, name: str, run: int) -> DataFrame:
    """Write `rows` as this run's part of a table, and read the parts of all runs so far."""
    rows.write.mode("overwrite").parquet(f"{work}/{name}/run={run}")
    return rows.sparkSession.read.parquet(f"{work}/{name}").filter(F.col("run") <= run)


# ------------------------------------------------------------- closed hours


def hourly_digest_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Word statistics of each hour, published once when every partition has passed the hour.

    Each partition has a watermark: the latest time it has brought, not counting
    records stamped later than their own batch. The smallest one closes hours, so
    records of a slow partition count although others are far ahead. Records of closed
    hours go to the table `late` in `work`.
    """
    work = work or run_dir(spark, "hourly_digest_job")
    run, new, reads = newly_read(spark, root, work)
    words = word_array(line_column())
    rows = new.select("partition", "offset", "timestamp", "read_at", hour_start("timestamp").alias("hour_start"), words.alias("words"))
    # One row for each hour and batch: batches that come before the hour closes are added up then.
    parts = written(
        rows.groupBy("hour_start", "read_at").agg(
            F.count(F.lit(1)).alias("records"), F.sum(word_count_of("words")).alias("words"), F.sum(word_chars_of("words")).alias("chars"), F.min(longest_word_of("words")).alias("longest")
        ), work, "parts", run)
    latest = F.max(F.when(F.col("timestamp") <= F.col("read_at"), F.col("timestamp"))).alias("latest")
    marks = written(rows.groupBy("partition", "read_at").agg(latest), work, "marks", run)

    # From here on tables have a row for each open hour, each partition or each batch of this run only.
    so_far = Window.partitionBy("partition").orderBy("read_at")
    batches = marks.select("partition").distinct().join(reads.select("read_at").distinct())
    before = marks.filter(F.col("run") < run).groupBy("partition").agg(F.max("latest").alias("before"))
    latest = batches.join(marks, ["partition", "read_at"], "left").join(before, "partition", "left")
    passed = latest.withColumn("mark", F.greatest("before", F.max("latest").over(so_far))).groupBy("read_at").agg(
        F.when(F.count("mark") == F.count(F.lit(1)), F.min("mark")).alias("mark"))
    hours, end = parts.select("hour_start").distinct(), F.col("hour_start") + F.expr("interval 1 hour")
    published = spark.read.parquet(f"{work}/digests").filter(F.col("run") < run).select("hour_start", "completed_at") if run else None
    open_hours = hours.join(published, "hour_start", "left_anti") if run else hours
    is_new = open_hours.join(passed, F.col("mark") >= end).groupBy("hour_start").agg(F.min("read_at").alias("completed_at"))
    closed = published.unionByName(is_new) if run else is_new
    digests = parts.join(is_new, "hour_start").filter("read_at <= completed_at").groupBy("hour_start", "completed_at").agg(
        F.sum("records").alias("records"), F.sum("words").alias("words"), F.sum("chars").alias("chars"), F.min("longest").alias("longest"))
    digests = digests.select("hour_start", "completed_at", "records", "words", mean_length("chars", "words").alias("avg_length"), F.col("longest.word").alias("longest_word"))
    rows.join(closed, "hour_start").filter("read_at > completed_at").drop("words").write.mode("overwrite").parquet(f"{work}/late/run={run}")
    published = written(digests, work, "digests", run)
    finish_run(reads.agg(F.max("read_at").alias("until")), work, run)
    return published.drop("run")


# ----------------------------------------------------------- changed counts


def word_count_changes_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The all-time count of each word after every batch that brought it."""
    work = work or run_dir(spark, "word_count_changes_job")
    run, new, reads = newly_read(spark, root, work)
    words = new.select(F.col("read_at").alias("batch_at"), F.explode(word_array(line_column())).alias("word"))
    brought = words.groupBy("batch_at", "word").agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("word").orderBy("batch_at"))  # one row a batch
    totals = brought.select("batch_at", "word", so_far.alias("count"))
    if run:
        known = spark.read.parquet(f"{work}/counts").filter(F.col("run") < run).groupBy("word").agg(F.max("count").alias("known"))
        totals = totals.join(known, "word", "left").select("batch_at", "word", (F.col("count") + F.coalesce("known", F.lit(0))).alias("count"))
    counts = written(totals, work, "counts", run)
    finish_run(reads.agg(F.max("read_at").alias("until")), work, run)
    return counts.drop("run")


# --------------------------------------------------------------- dictionary


def word_dictionary_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Number every word: those of earlier batches first, those of one batch by code point.

    The table `tokens` in `work` holds the word occurrences with numbers in place of words.
    """
    work = work or run_dir(spark, "word_dictionary_job")
    run, new, reads = newly_read(spark, root, work)
    words = new.select("partition", "offset", "read_at", F.posexplode(word_array(line_column())).alias("position", "word"))
    first = words.groupBy("word").agg(F.min("read_at").alias("first_batch_at"))
    size = 0
    if run:
        known = spark.read.parquet(f"{work}/dictionary").filter(F.col("run") < run)
        size = known.count()
        first = first.join(known, "word", "left_anti")

    # Sorted ranges of words are numbered by themselves, then moved behind all ranges before.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = first.repartitionByRange(tasks, "first_batch_at", "word").sortWithinPartitions("first_batch_at", "word")
    at = F.monotonically_increasing_id()
    ordered.select("*", at.alias("at")).write.mode("overwrite").parquet(f"{work}/ordered/run={run}")
    ordered = spark.read.parquet(f"{work}/ordered/run={run}").select("*", F.shiftright("at", 33).alias("part"))
    parts = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("many"), F.min("at").alias("start"))
    before = F.sum("many").over(Window.orderBy("part")) - F.col("many")  # one row a range
    numbered = ordered.join(parts.select("part", "start", before.alias("before")), "part")
    number = (F.col("before") + F.col("at") - F.col("start") + 1 + size).alias("word_id")
    dictionary = written(numbered.select("word", number, "first_batch_at"), work, "dictionary", run).drop("run")

    # A frequent word looks its number up once for each block of offsets, so no task holds all its occurrences.
    block = [F.col("partition"), F.shiftright("offset", LOOKUP_BITS).alias("block")]
    found = words.select(*block, "word").distinct().join(dictionary.select("word", "word_id"), "word")
    tokens = words.select("*", block[1]).join(found, ["partition", "block", "word"]).select("partition", "offset", "position", "word_id")
    tokens.write.mode("overwrite").parquet(f"{work}/tokens/run={run}")
    finish_run(reads.agg(F.max("read_at").alias("until")), work, run)
    return dictionary


# ------------------------------------------------------- requested running jobs


def launched_running_jobs(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """What the running longest-word and mean-length jobs of all valid requests publish after each batch that brought words.

    The words of each requested topic are added up once, for all requests that read
    it. Messages name the request's own broker and output topic. Refused requests
    are written with their reason to `refused` in `work`.
    """
    work = work or run_dir(spark, "launched_running_jobs")
    run = last_run(spark, work) + 1
    resolved = resolve_requests(read_table(spark, root, "launch_requests")).filter(F.col("job").isin("longest_word", "avg_word_length") | ~F.col("valid"))
    resolved.filter(~F.col("valid")).write.mode("overwrite").parquet(f"{work}/refused")
    requests = resolved.filter("valid").select("request_id", "job", "broker", "output_topic", F.col("input_topic").alias("topic"))

    record = ["topic", "partition", "offset"]
    wanted = requests.select("topic").distinct()
    reads = read_table(spark, root, "read_log").groupBy(*record).agg(F.min("batch_at").alias("batch_at"))
    done = spark.read.parquet(f"{work}/runs").agg(F.max("until")).first()[0] if run else None
    if done is not None:
        reads = reads.filter(F.col("batch_at") > F.lit(done))
    new = distinct_records(read_table(spark, root, "topic_records")).join(wanted, "topic", "left_semi").join(reads, record)
    words = new.select("topic", "batch_at", word_array(line_column()).alias("words")).filter(F.size("words") > 0)
    brought = words.groupBy("topic", "batch_at").agg(F.sum(word_count_of("words")).alias("n"), F.sum(word_chars_of("words")).alias("chars"), F.min(longest_word_of("words")).alias("longest"))
    parts = written(brought, work, "parts", run)  # one row a topic and batch

    so_far = Window.partitionBy("topic").orderBy("batch_at")
    totals = parts.select("topic", "batch_at", "run", F.sum("n").over(so_far).alias("n"), F.sum("chars").over(so_far).alias("chars"), F.min("longest").over(so_far).alias("longest"))
    value = F.when(F.col("job") == "longest_word", text_to_bytes("longest.word")).otherwise(double_to_bytes(mean_length("chars", "n")))
    messages = requests.join(totals.filter(F.col("run") == run), "topic").select(
        "request_id", "broker", "output_topic", "batch_at", F.encode(F.lit(""), "UTF-8").alias("key"), value.alias("value"))
    published = written(messages, work, "published", run)
    finish_run(reads.agg(F.max("batch_at").alias("until")), work, run)
    return published.drop("run")


# ------------------------------------------------------------ reference SQL

HOURLY_DIGEST_SQL = f"""WITH {CHAT_WORDS_CTE}, {FIRST_READS_CTE},
r AS (SELECT recs.*, read_at, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start FROM recs JOIN reads USING ("partition", "offset")),
b AS (SELECT DISTINCT read_at AS batch_at FROM r),
p AS (SELECT batch_at, "partition", max(ts) FILTER (read_at <= batch_at AND ts <= read_at) AS mark FROM r CROSS JOIN b GROUP BY ALL),
m AS (SELECT batch_at, min(mark) AS mark FROM p GROUP BY batch_at HAVING count(mark) = count(*)),
c AS (
  SELECT hour_start, min(batch_at) AS completed_at FROM (SELECT DISTINCT hour_start FROM r) JOIN m ON mark >= hour_start + INTERVAL 1 HOUR
  GROUP BY hour_start),
k AS (SELECT * FROM r JOIN c USING (hour_start) WHERE read_at <= completed_at),
w AS (
  SELECT hour_start, count(*) AS words, avg(length(word)) AS avg_length, arg_min(word, (-length(word), word)) AS longest_word
  FROM words JOIN k USING ("partition", "offset") GROUP BY hour_start)
SELECT hour_start, completed_at, count(*) AS records, coalesce(any_value(words), 0)::BIGINT AS words,
       coalesce(any_value(avg_length), 'NaN'::DOUBLE) AS avg_length, any_value(longest_word) AS longest_word
FROM k LEFT JOIN w USING (hour_start) GROUP BY hour_start, completed_at"""

WORD_COUNT_CHANGES_SQL = f"""WITH {CHAT_WORDS_CTE}, {FIRST_READS_CTE},
n AS (SELECT read_at AS batch_at, word, count(*) AS n FROM words JOIN reads USING ("partition", "offset") GROUP BY ALL)
SELECT batch_at, word, (sum(n) OVER (PARTITION BY word ORDER BY batch_at))::BIGINT AS count FROM n"""

WORD_DICTIONARY_SQL = f"""WITH {CHAT_WORDS_CTE}, {FIRST_READS_CTE},
f AS (SELECT word, min(read_at) AS first_batch_at FROM words JOIN reads USING ("partition", "offset") GROUP BY word)
SELECT word, row_number() OVER (ORDER BY first_batch_at, word) AS word_id, first_batch_at FROM f"""

LAUNCHED_RUNNING_JOBS_SQL = r"""WITH q AS (
  SELECT request_id, job, args[1] AS broker, args[2] AS topic, args[3] AS output_topic FROM launch_requests
  WHERE job IN ('longest_word', 'avg_word_length') AND args[1] <> '' AND args[2] <> '' AND args[3] <> ''),
f AS (SELECT topic, "partition", "offset", min(batch_at) AS batch_at FROM read_log GROUP BY ALL),
r AS (SELECT DISTINCT topic, "partition", "offset", key, value, batch_at FROM topic_records JOIN f USING (topic, "partition", "offset")),
w AS (
  SELECT topic, batch_at, unnest(regexp_extract_all(
           coalesce(regexp_replace(key::VARCHAR, '\\x[0-9A-F]{2}', ' ', 'g'), '') || ' ' ||
           coalesce(regexp_replace(value::VARCHAR, '\\x[0-9A-F]{2}', ' ', 'g'), ''), '[A-Za-z0-9_]+')) AS word
  FROM r),
b AS (SELECT topic, batch_at, count(*) AS n, sum(length(word)) AS chars, min((-length(word), word)) AS longest FROM w GROUP BY ALL),
t AS (
  SELECT topic, batch_at, sum(chars) OVER o / sum(n) OVER o AS average, (min(longest) OVER o)[2] AS longest
  FROM b WINDOW o AS (PARTITION BY topic ORDER BY batch_at))
SELECT request_id, broker, output_topic, batch_at, ''::BLOB AS key,
       CASE WHEN job = 'longest_word' THEN encode(longest) ELSE from_hex(lpad(hex(average::DOUBLE::BIT::BIGINT), 16, '0')) END AS value
FROM q JOIN t USING (topic)"""
