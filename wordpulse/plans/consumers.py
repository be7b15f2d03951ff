"""Consumer positions, lag, rewinds and restart input from the commit log.

A group's position in a partition is the next_offset of its latest commit
(ties to the larger offset); a later commit wins even when it moves back.
Positions have one row per (group, topic, partition), a number fixed by the
topics' partition counts rather than by traffic; adaptive execution chooses how
to join them to records from their real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordpulse.operators.records import select_topic
from wordpulse.plans.records import decoded_topic
from wordpulse.sources.tables import read_table

POSITION_KEYS = ["group_id", "topic", "partition"]


def positions_of(commits: DataFrame) -> DataFrame:
    """(group_id, topic, partition, next_offset, committed_at) of each latest commit."""
    latest = commits.groupBy(*POSITION_KEYS).agg(
        F.max(F.struct("committed_at", "next_offset")).alias("latest")
    )
    return latest.select(*POSITION_KEYS, F.col("latest.next_offset").alias("next_offset"), F.col("latest.committed_at").alias("committed_at"))


def consumer_positions(spark: SparkSession, root: str) -> DataFrame:
    """Current position of every group in every partition it committed."""
    return positions_of(read_table(spark, root, "offset_commits"))


# Length of the blocks of time in the two-level running maximum of `rewinds_of`.
COMMIT_BLOCK_SECONDS = 3600


def rewinds_of(commits: DataFrame, block_seconds: int = COMMIT_BLOCK_SECONDS) -> DataFrame:
    """Commits whose offset is below the largest offset committed strictly earlier.

    The largest earlier offset is found in two levels, so that no task holds a
    partition's whole history: a prefix over blocks of `block_seconds`, and a
    running maximum inside each block.
    """
    at = F.unix_micros("committed_at")
    distinct = commits.select(*POSITION_KEYS, "next_offset", "committed_at").distinct()
    distinct = distinct.withColumn("block", F.floor(at / (block_seconds * 1_000_000)))
    block_max = distinct.groupBy(*POSITION_KEYS, "block").agg(F.max("next_offset").alias("block_max"))
    earlier_blocks = Window.partitionBy(*POSITION_KEYS).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select(*POSITION_KEYS, "block", F.max("block_max").over(earlier_blocks).alias("before_block"))
    earlier = Window.partitionBy(*POSITION_KEYS, "block").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    marked = distinct.withColumn("in_block", F.max("next_offset").over(earlier)).join(prefix, [*POSITION_KEYS, "block"])
    marked = marked.select(
        *POSITION_KEYS, "next_offset", "committed_at", F.greatest("in_block", "before_block").alias("prior_max_offset")
    )
    return marked.filter(F.col("next_offset") < F.col("prior_max_offset"))


def commit_rewinds(spark: SparkSession, root: str) -> DataFrame:
    """Commits that moved a group's position backwards."""
    return rewinds_of(read_table(spark, root, "offset_commits"))


def record_identities(records: DataFrame) -> DataFrame:
    """Distinct (topic, partition, offset) of the records."""
    return records.select("topic", "partition", "offset").distinct()


# Offsets in a block whose records `lag_of` counts at once.
OFFSET_BLOCK = 1 << 16


def lag_of(commits: DataFrame, records: DataFrame, block_size: int = OFFSET_BLOCK) -> DataFrame:
    """Per position: records at or after it, and the partition's end offset.

    Records are counted once for each block of offsets. A position adds up the
    blocks behind its own, and only meets single records within its own.
    """
    positions = positions_of(commits)
    small = positions.select(*POSITION_KEYS, "next_offset", F.floor(F.col("next_offset") / block_size).alias("block"))
    idents = record_identities(records).withColumn("block", F.floor(F.col("offset") / block_size))
    blocks = idents.groupBy("topic", "partition", "block").agg(F.count(F.lit(1)).alias("n"), (F.max("offset") + 1).alias("end"))
    ends = blocks.groupBy("topic", "partition").agg(F.max("end").alias("end_offset"))
    later = blocks.withColumnRenamed("block", "later").join(small, ["topic", "partition"]).filter("later > block").select(*POSITION_KEYS, "n")
    near = idents.join(small, ["topic", "partition", "block"]).filter("offset >= next_offset").groupBy(*POSITION_KEYS).agg(F.count(F.lit(1)).alias("n"))
    pending = later.union(near).groupBy(*POSITION_KEYS).agg(F.sum("n").alias("lag"))
    return (
        positions.join(ends, ["topic", "partition"], "left")
        .join(pending, POSITION_KEYS, "left")
        .select(*POSITION_KEYS, "next_offset", "end_offset", F.coalesce("lag", F.lit(0)).cast("long").alias("lag"))
    )


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """How many records each group still has to read in each partition."""
    return lag_of(read_table(spark, root, "offset_commits"), read_table(spark, root, "topic_records"))


def unconsumed(records: DataFrame, commits: DataFrame, group: str, topic: str) -> DataFrame:
    """Distinct, decoded records of `topic` at or after `group`'s positions.

    Partitions without a commit by the group are read from the start.
    """
    mine = positions_of(commits.filter((F.col("group_id") == group) & (F.col("topic") == topic)))
    starts = mine.select("partition", F.col("next_offset").alias("start_offset"))
    joined = select_topic(records, topic).join(starts, "partition", "left")
    keep = F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    return decoded_topic(joined.filter(keep), topic).select("partition", "offset", "key", "value", "ts")


def unconsumed_records(spark: SparkSession, root: str, group: str = "wordmax", topic: str = "chat-lines") -> DataFrame:
    """The records `group` reads when it restarts."""
    return unconsumed(read_table(spark, root, "topic_records"), read_table(spark, root, "offset_commits"), group, topic)


# ------------------------------------------------------------ reference SQL

LATEST_COMMIT_CTE = """
pos AS (
  SELECT group_id, topic, "partition", next_offset, committed_at FROM offset_commits
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at DESC, next_offset DESC) = 1)
"""

CONSUMER_POSITIONS_SQL = f"WITH {LATEST_COMMIT_CTE} SELECT * FROM pos"

CONSUMER_LAG_SQL = f"""WITH {LATEST_COMMIT_CTE},
ids AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM ids GROUP BY ALL),
pending AS (
  SELECT p.group_id, p.topic, p."partition", count(*) AS lag
  FROM pos p JOIN ids i ON i.topic = p.topic AND i."partition" = p."partition" AND i."offset" >= p.next_offset
  GROUP BY ALL)
SELECT p.group_id, p.topic, p."partition", p.next_offset, e.end_offset, coalesce(q.lag, 0)::BIGINT AS lag
FROM pos p LEFT JOIN ends e USING (topic, "partition") LEFT JOIN pending q USING (group_id, topic, "partition")"""

COMMIT_REWINDS_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", next_offset, committed_at FROM offset_commits),
m AS (
  SELECT c.*, (SELECT max(e.next_offset) FROM c e
               WHERE e.group_id = c.group_id AND e.topic = c.topic AND e."partition" = c."partition"
                 AND e.committed_at < c.committed_at) AS prior_max_offset
  FROM c)
SELECT * FROM m WHERE next_offset < prior_max_offset"""

UNCONSUMED_RECORD_IDS_SQL = f"""WITH {LATEST_COMMIT_CTE},
r AS (SELECT DISTINCT "partition", "offset", "timestamp" AS ts FROM topic_records WHERE topic = 'chat-lines'),
g AS (SELECT "partition", next_offset FROM pos WHERE group_id = 'wordmax' AND topic = 'chat-lines')
SELECT r."partition", r."offset", r.ts FROM r LEFT JOIN g USING ("partition")
WHERE g.next_offset IS NULL OR r."offset" >= g.next_offset"""
