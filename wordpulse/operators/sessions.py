"""Sessions of activity: stretches of a sender's records without a long pause.

Sessions are summaries that can be merged: those of two sets of records, put
together, give the sessions of all their records, however the records were split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordpulse.functions.text import value_line, word_array, word_count_of

SESSION = "key binary, session_start timestamp, session_end timestamp, records bigint, words bigint"


def _together(rows: DataFrame, by: list) -> DataFrame:
    return rows.groupBy(*by).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("records").alias("records"),
        F.sum("words").alias("words"),
    )


def record_sessions(records: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of distinct records (key, value, timestamp); records without a key or a time have none.

    Records in one interval as long as the gap are less than the gap apart. They are
    added up before any sorting, so that what a busy sender sorts depends on the time
    it was active, not on the number of its records.
    """
    gap = gap_seconds * 1_000_000
    micros = F.unix_micros("timestamp")
    rows = records.filter(F.col("key").isNotNull() & F.col("timestamp").isNotNull()).select(
        "key",
        (micros - F.pmod(micros, F.lit(gap))).alias("interval"),
        F.col("timestamp").alias("session_start"),
        F.col("timestamp").alias("session_end"),
        F.lit(1).cast("long").alias("records"),
        word_count_of(word_array(value_line("value"))).cast("long").alias("words"),
    )
    return merged_sessions(_together(rows, ["key", "interval"]).drop("interval"), gap_seconds)


def merged_sessions(sessions: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions with those of a key put together that lie less than the gap apart or overlap."""
    in_order = Window.partitionBy("key").orderBy("session_start", "session_end")
    end_so_far = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("session_start") - F.unix_micros(end_so_far)
    starts = sessions.withColumn("starts", F.coalesce(pause >= gap_seconds * 1_000_000, F.lit(True)).cast("long"))
    return _together(starts.withColumn("session", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0))), ["key", "session"]).drop("session")
