"""Word statistics over word-occurrence rows: counts, lengths, longest word.

Every aggregate here takes optional grouping columns (a window, an hour, a
topic, a key) and leaves the empty grouping for whole-input results. Counts
and sums are decomposable, so Spark computes them as a map-side partial
aggregate, one shuffle of partial rows and a final aggregate: a hot group is
pre-aggregated on every task before it reaches the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAN = float("nan")


def word_count(words: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences of each distinct word (exact characters) per group."""
    return words.groupBy(*(by or []), "word").agg(F.count(F.lit(1)).alias("count"))


def merge_length_stats(stats: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Combine (sum_length, word_count) summaries: sums of sums, never averages.

    The mean is NaN when no word was counted, as 0 / 0.0 is.
    """
    merged = stats.groupBy(*(by or [])).agg(
        F.coalesce(F.sum("sum_length"), F.lit(0)).cast("long").alias("sum_length"),
        F.coalesce(F.sum("word_count"), F.lit(0)).cast("long").alias("word_count"),
    )
    return merged.withColumn("avg_length", mean_length("sum_length", "word_count"))


def mean_length(sum_length: str | Column, word_count: str | Column, empty: float | None = NAN) -> Column:
    """sum_length / word_count as a double; `empty` when word_count is 0."""
    s = F.col(sum_length) if isinstance(sum_length, str) else sum_length
    n = F.col(word_count) if isinstance(word_count, str) else word_count
    fallback = F.lit(empty).cast("double")
    return F.when(n > 0, s.cast("double") / n.cast("double")).otherwise(fallback)


def longest_word(words: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Longest word per group; among equally long words the smallest by code point.

    min(struct(-length, word)) is an arg-max with a deterministic tie-break
    that needs only constant state per group. It plans as a sort-based
    aggregate whose partial step sorts only each task's own input and ships
    one row per group. Groups without words give no row.
    """
    best = F.min(F.struct((-F.length("word")).alias("neg_length"), F.col("word").alias("word")))
    return (
        words.groupBy(*(by or []))
        .agg(best.alias("best"))
        .filter("best is not null")
        .select(*(by or []), F.col("best.word").alias("word"), (-F.col("best.neg_length")).alias("length"))
    )


def length_histogram(words: DataFrame) -> DataFrame:
    """Occurrences and distinct words per word length.

    Distinct words are counted after a (length, word) pre-aggregation, so no
    single task ever holds a whole vocabulary.
    """
    per_word = words.groupBy(F.length("word").alias("length"), "word").agg(F.count(F.lit(1)).alias("n"))
    return per_word.groupBy("length").agg(
        F.sum("n").cast("long").alias("occurrences"),
        F.count(F.lit(1)).alias("distinct_words"),
    )
