"""Top-k selection per group, with a deterministic rank.

Rank orders by count descending, then word ascending by code point (Spark
compares strings by their UTF-8 bytes, which is code-point order). The
`row_number() <= k` filter lets Spark plan a WindowGroupLimit on both sides
of the shuffle: each task keeps only its k best rows per group before
anything moves, so a hot group sends k rows per task, not its vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_top_k(counts: DataFrame, k: int, by: list[str] | None = None, count_col: str = "count", keep: list[str] | None = None) -> DataFrame:
    """Keep the k best (word, count) rows of each group, with the columns `keep`, and number them 1..k."""
    if k < 1:
        raise ValueError("k must be at least 1")
    order = [F.col(count_col).desc(), F.col("word").asc()]
    window = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    ranked = counts.withColumn("rank", F.row_number().over(window))
    return ranked.filter(F.col("rank") <= k).select(*(by or []), F.col("rank").cast("int"), "word", count_col, *(keep or []))


def top_k_global(counts: DataFrame, k: int, count_col: str = "count") -> DataFrame:
    """The k best words of the whole input, ranked 1..k.

    A global ordering is taken as a top-k sort (TakeOrderedAndProject):
    every task keeps its k best rows and one task merges them.
    """
    best = counts.orderBy(F.col(count_col).desc(), F.col("word").asc()).limit(k)
    window = Window.orderBy(F.col(count_col).desc(), F.col("word").asc())
    return best.select(F.row_number().over(window).cast("int").alias("rank"), "word", count_col)


def as_ranked_list(ranked: DataFrame, by: list[str], list_col: str = "top_words", count_col: str = "count") -> DataFrame:
    """One row per group with its ranked rows as array<struct<word, count>>.

    Groups hold at most k rows here, so the collected list is bounded by k.
    """
    pairs = F.struct(F.col("rank"), F.col("word"), F.col(count_col).alias("count"))
    return ranked.groupBy(*by).agg(
        F.transform(F.array_sort(F.collect_list(pairs)), lambda p: F.struct(p["word"].alias("word"), p["count"].alias("count"))).alias(
            list_col
        )
    )


def flatten_ranked_list(lists: DataFrame, by: list[str], list_col: str = "top_words") -> DataFrame:
    """Inverse of `as_ranked_list`: one row per list element, rank from its position."""
    return lists.select(*by, F.posexplode(list_col).alias("pos", "pair")).select(
        *by,
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("pair.word").alias("word"),
        F.col("pair.count").alias("count"),
    )
