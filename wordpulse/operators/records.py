"""From raw topic records to distinct records, lines and word occurrences.

Redelivered copies of a record carry the same identity (topic, partition,
offset) and the same key, value and time, so de-duplicating over the
identity plus the payload columns is the same as keeping one copy per
identity. Written as `distinct()` it plans as a hash aggregate with a
map-side partial step; `dropDuplicates` on the identity alone would plan as a
sort-based aggregate because it carries the binary payload through `first()`.
The shuffle it causes also spreads tokenizing over all shuffle partitions
when the input arrives in few large files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordpulse.functions.text import decode_utf8, key_value_line, value_line, word_array

IDENTITY = ["topic", "partition", "offset"]


def select_topic(records: DataFrame, topic: str | None) -> DataFrame:
    """Rows of one topic, matched exactly; all rows when `topic` is None."""
    return records if topic is None else records.filter(F.col("topic") == F.lit(topic))


def distinct_records(records: DataFrame, topic: str | None = None, columns: list[str] | None = None) -> DataFrame:
    """One row per record identity, keeping `columns` besides the identity.

    `columns` defaults to key, value and timestamp. Only the named columns
    are read from storage and shuffled.
    """
    payload = ["key", "value", "timestamp"] if columns is None else columns
    keep = IDENTITY + [c for c in payload if c not in IDENTITY]
    return select_topic(records, topic).select(*keep).distinct()


# Bytes of keys and values that a task gets from `in_small_tasks`.
TASK_BYTES = 4 << 20


def in_small_tasks(records: DataFrame) -> DataFrame:
    """`records`, dealt by identity over so many tasks that each gets about `TASK_BYTES` of text.

    For steps that make many rows of each word: what a task then holds does not grow
    with the input. Copies of a record stay together.
    """
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    total = records.agg(F.sum(size.cast("long"))).first()[0] or 0
    tasks = max(records.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    return records.repartition(tasks, *IDENTITY)


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value decoded as UTF-8 text (ill-formed bytes become U+FFFD)."""
    cols = []
    for name in records.columns:
        if name in ("key", "value"):
            cols.append(decode_utf8(name).alias(name))
        elif name == "timestamp":
            cols.append(F.col(name).alias("ts"))
        elif name == "timestampType":
            cols.append(F.col(name).alias("timestamp_type"))
        else:
            cols.append(F.col(name))
    return records.select(*cols)


def line_column(include_key: bool = True) -> Column:
    """The line of a record: key, space, value; or the value alone."""
    if include_key:
        return key_value_line("key", "value")
    return value_line("value")


def to_lines(records: DataFrame, include_key: bool = True, keep: list[str] | None = None) -> DataFrame:
    """One text line per record, with the columns in `keep` carried along."""
    carried = [c for c in (keep or []) if c in records.columns]
    return records.select(*carried, line_column(include_key).alias("line"))


def to_words(lines: DataFrame, keep: list[str] | None = None, with_position: bool = False) -> DataFrame:
    """One row per word occurrence of column `line`, in line order.

    With `with_position`, `position` numbers the words of a line from 0.
    Lines without words give no rows.
    """
    carried = [c for c in (keep or []) if c in lines.columns]
    words = word_array("line")
    if with_position:
        return lines.select(*carried, F.posexplode(words).alias("position", "word"))
    return lines.select(*carried, F.explode(words).alias("word"))


_CARRY_SOURCES = {"ts": "timestamp", "timestamp_type": "timestampType"}


def record_lines(
    records: DataFrame,
    topic: str | None = "chat-lines",
    include_key: bool = True,
    carry: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """Distinct records of a topic as (carried columns..., line).

    `carry` may name `topic`, `partition`, `offset`, `ts` (the record time),
    `timestamp_type` or `key` (the key decoded as text).
    """
    payload = ["key", "value"] if include_key else ["value"]
    needed = [_CARRY_SOURCES.get(c, c) for c in carry]
    base = distinct_records(records, topic, payload + [c for c in needed if c not in payload])
    out = []
    for name in carry:
        if name == "key":
            out.append(decode_utf8("key").alias("key"))
        else:
            out.append(F.col(_CARRY_SOURCES.get(name, name)).alias(name))
    return base.select(*out, line_column(include_key).alias("line"))


def record_words(
    records: DataFrame,
    topic: str | None = "chat-lines",
    include_key: bool = True,
    carry: tuple[str, ...] | list[str] = (),
    with_position: bool = False,
) -> DataFrame:
    """Word occurrences of the distinct records of a topic, with `carry` columns."""
    lines = record_lines(records, topic, include_key, carry)
    return to_words(lines, list(carry), with_position)
