"""Exact top-k search by inner product, reading sorted lists in order only.

Every block of vectors has one list for each dimension, sorted by that component.
A query reads its lists from the end that scores highest, a stretch of each at a
time, and never looks a vector up. What a vector's unseen components can add lies
between the worst and the next value of their lists, which bounds its score from
below and above. Reading stops when no vector outside a small set can pass the k-th
best lower bound; only then are the scores of that set resolved. Each stretch is half
of what is left of the lists, as bounds close fastest near their ends.

Queries and vectors travel in blocks of fixed size. Each block of queries meets each
block of vectors in a task, which returns k rows for each query at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordpulse.llm.tables import read, saved

# Vectors and queries in a block.
VECTORS, QUERIES = 4096, 256
# A query stops reading when one in so many vectors of a block, or k of them, can still be among its best.
FEW = 16


class Lists:
    """The sorted lists of one block of integer vectors (rows by dimensions).

    Scores are sums of products in double precision, which holds whole numbers
    up to 2 ** 53 exactly.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors.astype(np.float64)
        self.n = len(vectors)
        order = vectors.argsort(0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, order, 0)
        self.place = np.empty_like(order)
        np.put_along_axis(self.place, order, np.arange(self.n)[:, None], 0)

    def bounds(self, queries: np.ndarray, read: int) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest score that each vector can have after `read` entries of each list.

        A list is read from its top for a positive component of the query, else from
        its bottom. What was read counts as it is, the rest as the worst value of
        the list below, and as the next one to be read above.
        """
        lower = upper = 0
        for part, seen, worst, ahead in (
            (np.maximum(queries, 0), self.place >= self.n - read, self.sorted[0], self.sorted[self.n - 1 - read]),
            (np.minimum(queries, 0), self.place < read, self.sorted[-1], self.sorted[read]),
        ):
            lower = lower + part @ np.where(seen, self.vectors, worst).T
            upper = upper + part @ np.where(seen, self.vectors, ahead).T
        return lower, upper

    def best(self, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, rows and scores that hold its k highest scores and all ties of the last one."""
        found: list = [None] * len(queries)
        left = np.arange(len(queries))
        k = min(k, self.n)
        unread = self.n
        while len(left):
            # With one entry of a list unread, every vector but one is known, and that one is the next.
            unread = max(1, unread // 2)
            lower, upper = self.bounds(queries[left], self.n - unread)
            bar = np.partition(lower, self.n - k, 1)[:, self.n - k]
            can = upper >= bar[:, None]
            done = (can.sum(1) <= max(k, self.n // FEW)) | (unread == 1)
            for i, rows in zip(left[done], can[done], strict=True):
                rows = np.flatnonzero(rows)
                found[i] = rows, self.vectors[rows] @ queries[i]
            left = left[~done]
        return found


def highest(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def blocks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Rows of (vec_id, v) in blocks of at most `size`: columns <name>_ids and <name>_rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = [], []
        for batch in batches:
            ids += batch.column("vec_id").to_pylist()
            rows += batch.column("v").to_pylist()
            while len(ids) >= size:
                yield block(ids[:size], rows[:size])
                del ids[:size], rows[:size]
        if ids:
            yield block(ids, rows)

    def block(ids: list[int], rows: list[list[int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([np.array(ids, np.int64).tobytes()]), pa.array([np.array(rows, np.int64).tobytes()])], [f"{name}_ids", f"{name}_rows"])

    return vectors.mapInArrow(pack, f"{name}_ids binary, {name}_rows binary")


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score: each query's k highest inner products with other rows.

    Both tables have vec_id and v, an array of whole numbers, null for rows that take
    no part; all arrays are of one length. Nor do rows with a null vec_id take part. A query is never its own result. Ties go
    to the smaller vec_id. Fewer than k candidates are all returned. Queries that share a
    vec_id count as one, with the least of their arrays; repeated rows of `vectors` are
    results each.
    """
    asked = queries.where("v is not null and vec_id is not null").groupBy("vec_id").agg(F.min("v").alias("v"))
    asked = blocks(asked, QUERIES, "query")
    held = blocks(vectors.where("v is not null and vec_id is not null"), VECTORS, "vector")
    names = ["query_id", "vec_id", "score"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, lists = b"", None
        for batch in batches:
            for query_ids, query_rows, vector_ids, vector_rows in zip(*(batch.column(c).to_pylist() for c in ("query_ids", "query_rows", "vector_ids", "vector_rows")), strict=True):
                ids = np.frombuffer(vector_ids, np.int64)
                rows = np.frombuffer(vector_rows, np.int64).reshape(len(ids), -1)
                if vector_ids != last:
                    last, lists = vector_ids, Lists(rows)
                asked_ids = np.frombuffer(query_ids, np.int64)
                queries = np.frombuffer(query_rows, np.int64).reshape(len(asked_ids), -1).astype(np.float64)
                out = []
                for query_id, (found, scores) in zip(asked_ids, lists.best(queries, k + 1), strict=True):
                    other = ids[found] != query_id
                    found, scores = ids[found[other]], scores[other]
                    best = highest(found, scores, k)
                    out.append((np.full(len(best), query_id), found[best], scores[best].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*out, strict=True)], names)

    # Every block of queries is wanted with every block of vectors: the set of
    # queries is given, and a pair of blocks is one row.
    pairs = saved(held, "vector-blocks").join(saved(asked, "query-blocks"), how="cross")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 highest scores of every hundredth embedding against all others, on 1/1024 steps."""
    sound = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    v = F.when(F.expr(sound), F.expr("transform(embedding, x -> floor(1024 * cast(x as double)))"))
    vectors = read(spark, tables, "embeddings").select("vec_id", v.alias("v"))
    return top_k(vectors.where("vec_id % 100 = 0"), vectors)
