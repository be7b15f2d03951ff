"""Ranges of offsets: which records of each topic partition were read.

A table of ranges has the columns topic, partition, first_offset and last_offset.
Ranges of one partition are disjoint, and neighbouring offsets share a range, so a
topic read in order takes one row a partition, however many records it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]
RANGE = "topic string, partition int, first_offset bigint, last_offset bigint"

# Offsets are compared and numbered in blocks, so that no task holds a whole partition.
COMPARED = 12
NUMBERED = 20


def merged(ranges: DataFrame) -> DataFrame:
    """The same offsets in disjoint ranges: those that overlap or touch become one."""
    order = Window.partitionBy(*PARTITION).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = ranges.withColumn("opens", F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int"))
    numbered = opened.withColumn("run", F.sum("opens").over(order))
    return numbered.groupBy(*PARTITION, "run").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).drop("run")


def ranges_of(records: DataFrame) -> DataFrame:
    """The ranges that hold exactly the offsets in `records`."""
    offsets = records.select(*PARTITION, "offset", F.shiftright("offset", NUMBERED).alias("block"))
    in_block = Window.partitionBy(*PARTITION, "block").orderBy("offset")
    runs = offsets.withColumn("run", F.col("offset") - F.dense_rank().over(in_block))
    return merged(runs.groupBy(*PARTITION, "block", "run").agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")).select(*PARTITION, "first_offset", "last_offset"))


def outside(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The rows of `records` whose offset no range holds.

    Only ranges near a record's block of offsets are compared with it.
    """
    rows = records.withColumn("_block", F.shiftright("offset", COMPARED))
    touched = rows.select(*PARTITION, "_block").distinct()
    start = F.shiftleft("_block", COMPARED)
    near = touched.join(ranges, PARTITION).where((F.col("first_offset") < start + (1 << COMPARED)) & (F.col("last_offset") >= start)).alias("near")
    held = [F.col(f"rows.{c}") == F.col(f"near.{c}") for c in (*PARTITION, "_block")] + [F.col("rows.offset").between(F.col("near.first_offset"), F.col("near.last_offset"))]
    return rows.alias("rows").join(near, held, "left_anti").drop("_block")


def positions(ranges: DataFrame) -> DataFrame:
    """(topic, partition, next_offset): where a reader may start again and miss nothing.

    Everything before it was read, provided that reading began with the first range.
    """
    return ranges.groupBy(*PARTITION).agg((F.min_by("last_offset", "first_offset") + 1).alias("next_offset"))
