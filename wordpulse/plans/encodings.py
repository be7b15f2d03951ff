"""What the topic sinks receive: results and records in their wire encodings.

Each query shapes a result into (key, value) bytes as a topic sink publishes
them, so the encodings can be checked without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordpulse.functions.text import decode_utf8, word_array, word_chars_of, word_count_of
from wordpulse.functions.wire import double_to_bytes, long_to_bytes, text_to_bytes
from wordpulse.operators import aggregates as agg
from wordpulse.operators.records import distinct_records, record_lines, record_words
from wordpulse.operators.topk import flatten_ranked_list
from wordpulse.operators.windows import tumbling_window
from wordpulse.plans import words as words_sql
from wordpulse.plans.words import top_k_list
from wordpulse.sources.tables import read_table
from wordpulse.streaming.jobs import empty_key

TOPIC = "chat-lines"


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def topic_sink_string(spark: SparkSession, root: str) -> DataFrame:
    """Each record republished as text: decoded key and value as UTF-8 bytes."""
    recs = distinct_records(_records(spark, root), TOPIC, ["key", "value"])
    return recs.select(
        "partition",
        "offset",
        text_to_bytes(decode_utf8("key")).alias("key"),
        text_to_bytes(decode_utf8("value")).alias("value"),
    )


def topic_sink_long(spark: SparkSession, root: str) -> DataFrame:
    """Word counts as published: the word's bytes, the count as an 8-byte long."""
    counts = agg.word_count(record_words(_records(spark, root), TOPIC))
    return counts.select(text_to_bytes("word").alias("key"), long_to_bytes("count").alias("value"))


def topic_sink_double(spark: SparkSession, root: str) -> DataFrame:
    """Mean word length of each record with words, as an 8-byte double."""
    lines = record_lines(_records(spark, root), TOPIC, carry=["partition", "offset"])
    arrays = lines.select("partition", "offset", word_array("line").alias("words")).filter(word_count_of("words") > 0)
    mean = agg.mean_length(word_chars_of("words"), word_count_of("words"))
    return arrays.select("partition", "offset", double_to_bytes(mean).alias("value"))


def constant_key(spark: SparkSession, root: str) -> DataFrame:
    """Every line under the empty key, as the running-result sinks key their rows."""
    lines = record_lines(_records(spark, root), TOPIC, carry=["partition", "offset"])
    return lines.select("partition", "offset", empty_key().alias("key"), text_to_bytes("line").alias("value"))


def tumbling_windows(spark: SparkSession, root: str, seconds: int = 5) -> DataFrame:
    """The 5-second window of every record."""
    recs = distinct_records(_records(spark, root), TOPIC, ["timestamp"])
    window = tumbling_window("timestamp", seconds)
    return recs.select("partition", "offset", window["start"].alias("window_start"), window["end"].alias("window_end"))


def top_k_flatten(spark: SparkSession, root: str) -> DataFrame:
    """The per-window top-k lists unnested into one row per rank."""
    return flatten_ranked_list(top_k_list(spark, root), ["window_start"])


# ------------------------------------------------------------ reference SQL

# See plans.words for the escape rule behind the shared word views.

TOPIC_SINK_LONG_SQL = f"""WITH {words_sql.CHAT_WORDS_CTE}
SELECT encode(word) AS key, from_hex(lpad(hex(count(*)), 16, '0')) AS value FROM words GROUP BY word"""

TOPIC_SINK_DOUBLE_SQL = f"""WITH {words_sql.CHAT_WORDS_CTE}
SELECT "partition", "offset", from_hex(lpad(hex((sum(length(word))::DOUBLE / count(*))::BIT::BIGINT), 16, '0')) AS value
FROM words GROUP BY ALL"""

TUMBLING_WINDOWS_SQL = """
SELECT DISTINCT "partition", "offset", to_timestamp(floor(epoch("timestamp") / 5) * 5) AS window_start,
       to_timestamp(floor(epoch("timestamp") / 5) * 5) + INTERVAL 5 SECOND AS window_end
FROM topic_records WHERE topic = 'chat-lines'"""

TOP_K_FLATTEN_SQL = words_sql.TOP_K_WORDS_PER_WINDOW_SQL
