"""Streaming inputs: records in the topic layout turned into timed words.

The same column expressions as the batch queries are used, so a stream and
a batch over the same records produce the same words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordpulse.functions.text import word_array
from wordpulse.operators.records import line_column
from wordpulse.operators.windows import seconds_interval

IDENTITY = ["topic", "partition", "offset"]


def timed_records(
    records: DataFrame,
    topic: str | None = None,
    time_basis: str = "event",
    watermark_delay: str | None = None,
    deduplicate: bool = True,
    window_seconds: int | None = None,
) -> DataFrame:
    """(topic, partition, offset, key, value, ts) rows of a record stream.

    With `window_seconds`, a column `window` is added, and later steps count by it.

    time_basis: "event" takes the record timestamp, so replays give the same
    windows; "processing" stamps each record with the time its micro-batch
    runs, as a reader that assigns arrival time does.

    With a watermark, redelivered copies are dropped until their window closes
    (copies share their record time, so a copy arriving later is late itself).
    A record of an open window counts, however old it is. Without one, copies stay:
    jobs that run for ever tell them by the ranges of offsets they have read.
    """
    if time_basis not in ("event", "processing"):
        raise ValueError("time_basis is 'event' or 'processing'")
    recs = records if topic is None else records.filter(F.col("topic") == F.lit(topic))
    ts = F.col("timestamp") if time_basis == "event" else F.current_timestamp()
    recs = recs.select(*IDENTITY, "key", "value", ts.alias("ts"))
    if watermark_delay is not None:
        recs = recs.withWatermark("ts", watermark_delay)
        if window_seconds:
            recs = recs.withColumn("window", F.window("ts", seconds_interval(window_seconds)))
        if deduplicate:
            if time_basis == "event":
                recs = recs.dropDuplicates([*IDENTITY, "window" if window_seconds else "ts"])
            else:
                recs = recs.dropDuplicatesWithinWatermark(IDENTITY)
    return recs


def _window(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c == "window"]


def timed_lines(records: DataFrame, include_key: bool = True) -> DataFrame:
    """(ts, line) of timed records, and their window if they have one."""
    return records.select("ts", *_window(records), line_column(include_key).alias("line"))


def timed_words(lines: DataFrame) -> DataFrame:
    """(ts, word) for every word of every line, and its window if it has one."""
    return lines.select("ts", *_window(lines), F.explode(word_array("line")).alias("word"))
