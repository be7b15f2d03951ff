"""Keyed tables that only grow: each micro-batch appends its own changes.

What a batch writes is in proportion to what it brings, not to the table. Readers fold
the changes, such as counts into sums. Now and then a batch also writes the fold of all
changes so far, so that readers need only that and the few batches after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordpulse.streaming.tables import table_exists

FOLD_EVERY = 32
COUNTS = "word string, count bigint"


def append(changes: DataFrame, table: str, batch_id: int, fold: Callable[[DataFrame], DataFrame], fold_every: int = FOLD_EVERY) -> None:
    """Append the changes of a batch; a repeated batch replaces its own. `fold` keeps the columns."""
    changes.write.mode("overwrite").parquet(f"{table}/changes/batch={batch_id}")
    if (batch_id + 1) % fold_every == 0:
        whole = folded(changes.sparkSession, table, _ddl(changes), fold, batch_id)
        whole.write.mode("overwrite").parquet(f"{table}/sums/until={batch_id}")


def folded(spark: SparkSession, table: str, schema: str, fold: Callable[[DataFrame], DataFrame], until: int | None = None) -> DataFrame:
    """The fold of all changes, or of those up to batch `until`."""
    changes, sums = _read(spark, f"{table}/changes", f"{schema}, batch int"), _read(spark, f"{table}/sums", f"{schema}, until int")
    if until is not None:
        changes, sums = changes.filter(F.col("batch") <= until), sums.filter(F.col("until") < until)
    last = sums.agg(F.max("until")).first()[0]  # from the folders' names
    if last is not None:
        changes = changes.filter(F.col("batch") > last).drop("batch").unionByName(sums.filter(F.col("until") == last).drop("until"))
    return fold(changes.drop("batch"))


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(folder) if table_exists(spark, folder) else spark.createDataFrame([], schema)


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("word").agg(F.sum("count").alias("count")).filter("count <> 0")


def append_counts(changes: DataFrame, table: str, batch_id: int, fold_every: int = FOLD_EVERY) -> None:
    """Append (word, count) changes; words may have several rows, and counts may be negative."""
    append(changes.select("word", F.col("count").cast("long").alias("count")), table, batch_id, _summed, fold_every)


def counts(spark: SparkSession, table: str, until: int | None = None) -> DataFrame:
    """(word, count) after all batches, or after batch `until`; words whose changes add up to 0 are absent."""
    return folded(spark, table, COUNTS, _summed, until)
