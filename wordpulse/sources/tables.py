"""Reading the input tables from a folder of Parquet files.

Each table is read with its declared schema, so a drifting file fails loudly
instead of changing types. Column pruning and filters still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordpulse.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table `name` under `root`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table under `root` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table under `root`: each new file is new input.

    The table may be one file or a folder of them. The pattern, which only its own
    name fits, lets the file source accept either.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(root, name)[:-1] + "[t]")
