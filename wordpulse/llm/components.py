"""Connected components of links between numbered rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordpulse.llm.tables import saved


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same rows as (a, b), at most one for each row."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[left], least[right])
        new = least.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, least[left], low)
        np.minimum.at(new, least[right], low)
        new = new[new]
        if (new == least).all():
            break
        least = new
    other = np.flatnonzero(least != np.arange(len(nodes)))
    return nodes[other], nodes[least[other]]


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable number of each linked row: columns id, component.

    `links` has two long columns, a and b, in any order and with repeats. Each
    step hangs every row's neighbours under the smallest of them, first those
    above the row, then those below (large and small stars), so that the depth
    of a component halves. Rows without a link to another are left out.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = saved(small.select("e.*").where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            rows = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            return rows.union(edges.select("b", "b").distinct())
        before = now
