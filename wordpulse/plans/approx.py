"""Bounded-memory estimates: distinct counts, heavy hitters and quantiles.

Each estimate is a mergeable sketch aggregated like any other column, so
Spark builds a sketch per task, shuffles only sketches and merges them.
Memory per group is fixed by the sketch parameters, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordpulse.functions.text import decode_utf8
from wordpulse.operators.records import distinct_records, record_words
from wordpulse.operators.windows import hour_start, window_start
from wordpulse.sources.tables import read_table

TOPIC = "chat-lines"

# HLL sketch size: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# Items tracked by the heavy-hitter sketch; error per count is a few N / this.
TOP_K_TRACKED = 100_000
# Accuracy of the quantile summary: rank error about 1 / this.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct(col: str):
    """Distinct count estimate of `col` from an HLL sketch; nulls are ignored."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K)), F.lit(0)).cast("long")


def approx_distinct_words_per_window(spark: SparkSession, root: str, seconds: int = 5) -> DataFrame:
    """Estimated distinct words per tumbling window."""
    words = record_words(read_table(spark, root, "topic_records"), TOPIC, carry=["ts"])
    return words.groupBy(window_start("ts", seconds).alias("window_start")).agg(approx_distinct("word").alias("distinct_words"))


def approx_distinct_keys_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct (non-null) message keys per hour with records."""
    recs = distinct_records(read_table(spark, root, "topic_records"), TOPIC, ["key", "timestamp"])
    keyed = recs.select(hour_start("timestamp").alias("hour_start"), F.concat(F.lit("k"), decode_utf8("key")).alias("key"))  # the sketch ignores empty text
    return keyed.groupBy("hour_start").agg(approx_distinct("key").alias("distinct_keys"))


def approx_top_k_words(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Estimated k most frequent words from a frequent-items sketch."""
    words = record_words(read_table(spark, root, "topic_records"), TOPIC)
    sketch = words.agg(F.call_function("approx_top_k", F.col("word"), F.lit(k), F.lit(TOP_K_TRACKED)).alias("top"))
    items = sketch.select(F.explode("top").alias("t")).select(F.col("t.item").alias("word"), F.col("t.count").cast("long").alias("count"))
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return items.select(rank.cast("int").alias("rank"), "word", "count")


def approx_word_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile word length over all occurrences."""
    words = record_words(read_table(spark, root, "topic_records"), TOPIC)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    summary = words.agg(
        F.percentile_approx(F.length("word"), qs, QUANTILE_ACCURACY).alias("lengths"),
        F.count(F.lit(1)).alias("n"),
    ).filter(F.col("n") > 0)
    return summary.select(F.posexplode("lengths").alias("i", "length")).select(
        F.element_at(qs, F.col("i") + 1).alias("q"), F.col("length").cast("int")
    )
