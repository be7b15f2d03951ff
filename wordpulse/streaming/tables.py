"""Keyed Parquet tables updated batch by batch.

A table is partitioned by columns derived from its key, so each micro-batch
reads and appends to only the folders its keys touch. A retried batch leaves
the table as one successful attempt would. Jobs that run again and again keep
what each run wrote in a folder `run=N` of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

def table_exists(spark: SparkSession, path: str) -> bool:
    """True when Parquet data can be read at `path`."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def last_run(spark: SparkSession, work: str) -> int:
    """Number of the last finished run of the job that keeps its tables in `work`; -1 before the first."""
    if not table_exists(spark, f"{work}/runs"):
        return -1
    return spark.read.parquet(f"{work}/runs").agg(F.max("run")).first()[0]


def finish_run(state: DataFrame, work: str, run: int) -> None:
    """Mark run number `run` as finished, with one row of `state` for the next one.

    A run that fails before this point is repeated under the same number and
    overwrites what it wrote.
    """
    state.write.mode("overwrite").parquet(f"{work}/runs/run={run}")


def insert_new(rows: DataFrame, path: str, keys: list[str], partition_cols: list[str]) -> None:
    """Append the rows whose keys the table at `path` does not hold yet.

    The join on the partition columns lets Spark skip, while it runs, the
    folders that no new row falls into.
    """
    spark = rows.sparkSession
    incoming = rows.dropDuplicates(keys).persist()
    try:
        fresh = incoming
        if table_exists(spark, path):
            touched = incoming.select(*partition_cols).distinct()
            current = spark.read.parquet(path).join(touched, partition_cols, "left_semi").select(*keys)
            fresh = incoming.join(current, keys, "left_anti")
        fresh.write.mode("append").partitionBy(*partition_cols).parquet(path)
    finally:
        incoming.unpersist()
