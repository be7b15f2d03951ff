"""Event-time windows.

Tumbling windows are epoch-aligned half-open intervals [start, start + length).
`F.window` is used rather than arithmetic so the same expression drives
watermark-based state eviction in streaming queries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordpulse.functions.columns import as_column


def seconds_interval(seconds: int) -> str:
    """Interval text for a window length in whole seconds."""
    if seconds < 1:
        raise ValueError("window length must be at least one second")
    return f"{int(seconds)} seconds"


def tumbling_window(ts: Column | str, seconds: int = 5) -> Column:
    """struct<start, end> of the tumbling window holding `ts`."""
    return F.window(as_column(ts), seconds_interval(seconds))


def window_start(ts: Column | str, seconds: int = 5) -> Column:
    """Start of the tumbling window holding `ts`."""
    return tumbling_window(ts, seconds)["start"]


def hour_start(ts: Column | str) -> Column:
    """Start of the epoch-aligned hour holding `ts`, whatever the session time zone."""
    return F.window(as_column(ts), "1 hour")["start"]
