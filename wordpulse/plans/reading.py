"""Jobs over the log of reading: which micro-batch read a record first.

A record can reach the word job in a later batch than its neighbours, or
twice. From the log follow the position to commit after each batch, and the
top-k lists that late records made wrong. Batches are few (one row each),
so running values over batches are taken after grouping the records by batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordpulse.functions.text import word_array
from wordpulse.operators.aggregates import word_count
from wordpulse.operators.ranges import NUMBERED, outside
from wordpulse.operators.records import distinct_records, line_column
from wordpulse.operators.topk import rank_top_k
from wordpulse.operators.windows import tumbling_window, window_start
from wordpulse.plans.words import CHAT_WORDS_CTE
from wordpulse.session import run_dir
from wordpulse.sources.tables import read_table
from wordpulse.streaming.tables import finish_run, last_run

TOPIC = "chat-lines"


def first_reads(read_log: DataFrame, topic: str = TOPIC) -> DataFrame:
    """(partition, offset, read_at): the first batch that read each record of `topic`."""
    return read_log.filter(F.col("topic") == topic).groupBy("partition", "offset").agg(F.min("batch_at").alias("read_at"))


def positions_after_batches(records: DataFrame, read_log: DataFrame, topic: str = TOPIC) -> DataFrame:
    """(partition, next_offset, committed_at) for each batch that moved a partition's position.

    The position is the smallest offset not read by then, or the end of the
    partition when all are read. It follows from the smallest offset of each
    batch: the position after a batch is the least of those of later ones.
    """
    offsets = records.filter(F.col("topic") == topic).select("partition", "offset").distinct()
    batches = (
        offsets.join(first_reads(read_log, topic), ["partition", "offset"], "left")
        .groupBy("partition", "read_at")
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    )
    # Records that no batch has read come last.
    order = Window.partitionBy("partition").orderBy(F.col("read_at").asc_nulls_last())
    later = order.rowsBetween(1, Window.unboundedFollowing)
    everything = Window.partitionBy("partition")
    after = F.coalesce(F.min("first").over(later), F.max("last").over(everything) + 1)
    before = F.min("first").over(order.rowsBetween(0, Window.unboundedFollowing))
    moved = batches.select("partition", "read_at", after.alias("next_offset"), before.alias("before"))
    return moved.filter(F.col("read_at").isNotNull() & (F.col("next_offset") > F.col("before"))).select(
        "partition", "next_offset", F.col("read_at").alias("committed_at")
    )


def commit_positions(records: DataFrame, read_log: DataFrame, work: str, group: str = "wordtop-5s", topic: str = TOPIC, seconds: int = 5) -> None:
    """Count the words of the batches since the last run and commit the positions after them.

    `work` holds, per run, the word counts by window and the commits. A run
    starts behind the last batch of the runs before it, so a record read ahead
    of the position is counted once.
    """
    spark = records.sparkSession
    run = last_run(spark, work) + 1
    done = spark.read.parquet(f"{work}/runs").agg(F.max("until")).first()[0] if run else None
    is_new = F.lit(True) if done is None else F.col("read_at") > F.lit(done)

    reads = first_reads(read_log, topic).filter(is_new)
    new = distinct_records(records, topic).join(reads, ["partition", "offset"], "left_semi")
    words = new.select(window_start("timestamp", seconds).alias("window_start"), F.explode(word_array(line_column())).alias("word"))
    word_count(words, ["window_start"]).write.mode("overwrite").parquet(f"{work}/counts/run={run}")

    moved = positions_after_batches(records, read_log, topic).withColumnRenamed("committed_at", "read_at").filter(is_new)
    moved.select(
        F.lit(group).alias("group_id"), F.lit(topic).alias("topic"), "partition", "next_offset", F.col("read_at").alias("committed_at")
    ).write.mode("overwrite").parquet(f"{work}/commits/run={run}")
    finish_run(reads.agg(F.max("read_at").alias("until")), work, run)


def position_commit_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The commit log of the word job: its position in each partition after every batch that moved it."""
    work = work or run_dir(spark, "position_commit_job")
    commit_positions(read_table(spark, root, "topic_records"), read_table(spark, root, "read_log"), work)
    return spark.read.parquet(f"{work}/commits").drop("run")


def marked_late(records: DataFrame, read_log: DataFrame, topic: str = TOPIC, seconds: int = 5) -> DataFrame:
    """(window_start, line, late) of every record read: late when an earlier batch had passed its window's end.

    A record stamped later than its own batch has a wrong clock and makes nothing late.
    """
    read = distinct_records(records, topic).join(first_reads(read_log, topic), ["partition", "offset"])
    sane = F.when(F.col("timestamp") <= F.col("read_at"), F.col("timestamp"))
    seen = (
        records.filter(F.col("topic") == topic).select("partition", "offset", "timestamp")
        .join(first_reads(read_log, topic), ["partition", "offset"])
        .groupBy("read_at").agg(F.max(sane).alias("latest"))
    )
    earlier = Window.orderBy("read_at").rowsBetween(Window.unboundedPreceding, -1)  # one row a batch
    passed = seen.select("read_at", F.max("latest").over(earlier).alias("passed"))
    window = tumbling_window("timestamp", seconds)
    return read.withColumn("window", window).join(passed, "read_at").select(
        F.col("window.start").alias("window_start"),
        line_column().alias("line"),
        F.coalesce(F.col("passed") >= F.col("window.end"), F.lit(False)).alias("late"),
    )


def top_k_corrections_job(spark: SparkSession, root: str, k: int = 5, seconds: int = 5, work: str | None = None) -> DataFrame:
    """The right top-k list of every window whose published one lacks late records that matter."""
    work = work or run_dir(spark, "top_k_corrections_job")
    marked = marked_late(read_table(spark, root, "topic_records"), read_table(spark, root, "read_log"), seconds=seconds)
    words = marked.select("window_start", "late", F.explode(word_array("line")).alias("word"))
    words.groupBy("window_start", "word").agg(
        F.count(F.lit(1)).alias("count"), F.count_if(~F.col("late")).alias("on_time")
    ).write.mode("overwrite").parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    right = rank_top_k(counts, k, ["window_start"])
    on_time = counts.filter("on_time > 0").select("window_start", "word", F.col("on_time").alias("count"))
    published = rank_top_k(on_time, k, ["window_start"])
    # The right list is never shorter, so the lists differ exactly if it has a row that was not published.
    wrong = right.join(published, ["window_start", "rank", "word", "count"], "left_anti").select("window_start").distinct()
    right.join(wrong, "window_start", "left_semi").write.mode("overwrite").parquet(f"{work}/published")
    return spark.read.parquet(f"{work}/published").select("window_start", "rank", "word", "count")


def before() -> Column:
    """A time that stands for records read by an earlier run."""
    return F.lit("0001-01-01").cast("timestamp")


def never() -> Column:
    """A time that stands for records not read yet."""
    return F.lit("9999-12-31").cast("timestamp")


def with_neighbours(reads: DataFrame) -> DataFrame:
    """Add to (partition, offset, read_at): n, the record's number in its partition, and when the records beside it were read.

    Numbers and neighbours are found in blocks of offsets, then carried from block to block.
    """
    rows = reads.withColumn("block", F.shiftright("offset", NUMBERED))
    ends = rows.groupBy("partition", "block").agg(
        F.count(F.lit(1)).alias("many"), F.min_by("read_at", "offset").alias("first_read"), F.max_by("read_at", "offset").alias("last_read")
    )
    blocks = Window.partitionBy("partition").orderBy("block")
    carried = ends.select(
        "partition", "block", (F.sum("many").over(blocks) - F.col("many")).alias("before"),
        F.lag("last_read").over(blocks).alias("block_before"), F.lead("first_read").over(blocks).alias("block_after"),
    )
    inside = Window.partitionBy("partition", "block").orderBy("offset")
    placed = rows.select(
        "*", F.row_number().over(inside).alias("i"), F.lag("read_at").over(inside).alias("previous"), F.lead("read_at").over(inside).alias("following")
    )
    return placed.join(carried, ["partition", "block"]).select(
        "partition", "offset", "read_at", (F.col("before") + F.col("i")).alias("n"),
        F.coalesce("previous", "block_before", never()).alias("previous"), F.coalesce("following", "block_after", never()).alias("following"),
    )


def keep_read_ranges(records: DataFrame, read_log: DataFrame, work: str, topic: str = TOPIC) -> None:
    """Write the ranges of records read after each batch since the last run in `work`.

    A record opens a range after every batch that had read it but not the one before
    it, and closes one likewise. So the work is in proportion to the ranges, not to
    batches times records. Records in the stored ranges of earlier runs count as read.
    """
    spark = records.sparkSession
    run = last_run(spark, work) + 1
    every = records.filter(F.col("topic") == topic).select("topic", "partition", "offset").distinct()
    reads = first_reads(read_log, topic)
    fresh = every
    if run:
        done = spark.read.parquet(f"{work}/runs").agg(F.max("until")).first()[0]
        reads = reads.filter(F.col("read_at") > F.lit(done))
        stored = spark.read.parquet(f"{work}/ranges")
        latest = stored.groupBy("partition").agg(F.max("batch_at").alias("batch_at"))
        fresh = outside(every, stored.join(latest, ["partition", "batch_at"]).select(F.lit(topic).alias("topic"), "partition", "first_offset", "last_offset"))
    new = fresh.join(reads, ["partition", "offset"], "left").select("partition", "offset", F.coalesce("read_at", never()).alias("new_at"))
    known = every.join(new, ["partition", "offset"], "left").select("partition", "offset", F.coalesce("new_at", before()).alias("read_at"))

    placed = with_neighbours(known).filter(F.col("read_at") < never())
    batches = new.filter(F.col("new_at") < never()).select("partition", F.col("new_at").alias("batch_at")).distinct()

    def edges(neighbour: str, name: str) -> DataFrame:
        open_in = (F.col("batch_at") >= F.col("read_at")) & (F.col("batch_at") < F.col(neighbour))
        rows = placed.filter(F.col("read_at") < F.col(neighbour)).join(batches, "partition").filter(open_in)
        order = Window.partitionBy("partition", "batch_at").orderBy("n")
        return rows.select("partition", "batch_at", F.row_number().over(order).alias("range"), F.col("offset").alias(f"{name}_offset"), F.col("n").alias(f"{name}_n"))

    found = edges("previous", "first").join(edges("following", "last"), ["partition", "batch_at", "range"])
    found.select(
        "batch_at", "partition", "first_offset", "last_offset", (F.col("last_n") - F.col("first_n") + 1).alias("records")
    ).write.mode("overwrite").parquet(f"{work}/ranges/run={run}")
    finish_run(reads.agg(F.max("read_at").alias("until")), work, run)


def read_ranges_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The ranges of records that the word job had read in each partition, after every batch that read new ones."""
    work = work or run_dir(spark, "read_ranges_job")
    keep_read_ranges(read_table(spark, root, "topic_records"), read_table(spark, root, "read_log"), work)
    return spark.read.parquet(f"{work}/ranges").drop("run")


# ------------------------------------------------------------ reference SQL

FIRST_READS_CTE = """
reads AS (
  SELECT "partition", "offset", min(batch_at) AS read_at FROM read_log WHERE topic = 'chat-lines' GROUP BY ALL)"""

POSITION_COMMITS_SQL = f"""WITH {FIRST_READS_CTE},
r AS (
  SELECT DISTINCT t."partition", t."offset", read_at FROM topic_records t LEFT JOIN reads USING ("partition", "offset")
  WHERE topic = 'chat-lines'),
b AS (SELECT DISTINCT read_at FROM r WHERE read_at IS NOT NULL),
p AS (
  SELECT "partition", b.read_at AS committed_at,
         coalesce(min("offset") FILTER (r.read_at IS NULL OR r.read_at > b.read_at), max("offset") + 1) AS next_offset,
         min("offset") AS first
  FROM r CROSS JOIN b GROUP BY ALL),
m AS (SELECT *, lag(next_offset, 1, first) OVER (PARTITION BY "partition" ORDER BY committed_at) AS before FROM p)
SELECT 'wordtop-5s' AS group_id, 'chat-lines' AS topic, "partition", next_offset, committed_at
FROM m WHERE next_offset <> before"""

TOP_K_CORRECTIONS_SQL = f"""WITH {CHAT_WORDS_CTE}, {FIRST_READS_CTE},
b AS (
  SELECT read_at, max(ts) FILTER (ts <= read_at) AS latest FROM recs JOIN reads USING ("partition", "offset") GROUP BY ALL),
p AS (SELECT read_at, max(latest) OVER (ORDER BY read_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS passed FROM b),
w AS (
  SELECT to_timestamp(floor(epoch(ts) / 5) * 5) AS window_start, word,
         coalesce(passed >= to_timestamp(floor(epoch(ts) / 5) * 5 + 5), false) AS late
  FROM words JOIN reads USING ("partition", "offset") JOIN p USING (read_at)),
c AS (SELECT window_start, word, count(*) AS count, count(*) FILTER (NOT late) AS on_time FROM w GROUP BY ALL),
a AS (
  SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word)::INT AS rank, word, count
  FROM c QUALIFY rank <= 5),
o AS (
  SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY on_time DESC, word)::INT AS rank, word, on_time AS count
  FROM c WHERE on_time > 0 QUALIFY rank <= 5)
SELECT * FROM a WHERE window_start IN (SELECT window_start FROM (FROM a EXCEPT FROM o))"""

READ_RANGES_SQL = f"""WITH {FIRST_READS_CTE},
r AS (
  SELECT DISTINCT t."partition", t."offset", read_at FROM topic_records t LEFT JOIN reads USING ("partition", "offset")
  WHERE topic = 'chat-lines'),
b AS (SELECT DISTINCT "partition", read_at AS batch_at FROM r WHERE read_at IS NOT NULL),
m AS (
  SELECT "partition", batch_at, "offset", coalesce(read_at <= batch_at, false) AS is_read,
         row_number() OVER (PARTITION BY "partition", batch_at ORDER BY "offset") AS n
  FROM r JOIN b USING ("partition")),
g AS (SELECT *, n - row_number() OVER (PARTITION BY "partition", batch_at ORDER BY "offset") AS run FROM m WHERE is_read)
SELECT batch_at, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records
FROM g GROUP BY "partition", batch_at, run"""
