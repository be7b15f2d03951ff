"""Event-time windows that close: rows wait in the shared folder until their window is over.

The watermark is the latest time read so far, less a delay. After each micro-batch the
windows that it has passed are handed on, as one table, and only rows of windows that
are still open are kept. A row whose window was over before its batch is late and dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordpulse.streaming.state import BatchState


def closing_windows(
    folder: str, seconds: int, delay: str, deduplicate: bool, publish: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function that gives `publish` all rows of each window once, after it closes.

    Rows have their time in `ts`; `folder` keeps what is open between batches. With
    `deduplicate`, equal rows count once.
    """
    state = BatchState(folder)
    micros, length = F.unix_micros("ts"), F.lit(seconds * 1_000_000)
    end = micros - F.pmod(micros, length) + length

    def add(batch: DataFrame, batch_id: int) -> None:
        known, waiting = (state.before(batch.sparkSession, name, batch_id) for name in ("watermark", "waiting"))
        before = None if known is None else known.first()[0]
        latest = batch.agg(F.unix_micros(F.max("ts") - F.expr(f"interval '{delay}'"))).first()[0]
        watermark = max((t for t in (before, latest) if t is not None), default=None)
        rows = batch if before is None else batch.filter(end > before)
        rows = rows if waiting is None else rows.unionByName(waiting)

        def those(condition) -> DataFrame:
            return rows.filter(condition).distinct() if deduplicate else rows.filter(condition)

        over = F.lit(False) if watermark is None else end <= watermark
        publish(those(over), batch_id)
        those(~over).write.mode("overwrite").parquet(state.path("waiting", batch_id))
        state.keep(batch.sparkSession.createDataFrame([(watermark,)], "watermark bigint"), "watermark", batch_id)

    return add
