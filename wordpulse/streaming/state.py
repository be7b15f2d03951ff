"""What a running job remembers between micro-batches, in the shared folder.

Each batch writes its own folder and reads that of the batch before, so a batch that is
repeated after a failure starts from the same state and replaces what it wrote.
Folders older than the last two are no longer read and may be deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordpulse.operators.ranges import merged, outside, ranges_of


class BatchState:
    """Small tables under `folder`, one version for each micro-batch."""

    def __init__(self, folder: str) -> None:
        self.folder = folder.rstrip("/")

    def path(self, name: str, batch_id: int) -> str:
        """Where table `name` lies as it was after a batch."""
        return f"{self.folder}/{name}/batch={batch_id}"

    def before(self, spark: SparkSession, name: str, batch_id: int) -> DataFrame | None:
        """Table `name` as it was before a batch; none before the first."""
        return spark.read.parquet(self.path(name, batch_id - 1)) if batch_id else None

    def keep(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Write table `name` as it is after a batch, in one file, and read it back."""
        rows.coalesce(1).write.mode("overwrite").parquet(self.path(name, batch_id))
        return rows.sparkSession.read.schema(rows.schema).parquet(self.path(name, batch_id))

    def unread(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The distinct rows of a micro-batch whose records no earlier batch has read.

        `batch` has the columns topic, partition and offset; copies of a record are equal.
        """
        known = self.before(batch.sparkSession, "ranges", batch_id)
        return batch.distinct() if known is None else outside(batch.distinct(), known)

    def remember(self, batch: DataFrame, batch_id: int) -> None:
        """Add the records of a micro-batch to the ranges of offsets read so far."""
        ranges, known = ranges_of(batch), self.before(batch.sparkSession, "ranges", batch_id)
        self.keep(ranges if known is None else merged(ranges.unionByName(known)), "ranges", batch_id)
