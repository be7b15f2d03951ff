"""Near-duplicate vectors by an exact comparison of blocks of them.

Vectors scaled to length 1 have a cosine of at least c when their squared distance
is at most 2 - 2c. They are rotated, so that their length spreads evenly, and a
quarter of the rotated dimensions is compared first: vectors that lie further apart
there than the whole distance allows are not close. The pairs left over are checked on
the whole vectors, in double precision.

Equal vectors are compared once. Each different vector is written once, to a block in
the shared folder, and blocks are gathered on shelves of about equal size. A task reads
the two shelves that it compares, so no vector is copied for each task that needs it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordpulse.llm.components import connected_components, forest
from wordpulse.llm.files import created, opened
from wordpulse.llm.tables import read, saved
from wordpulse.session import run_dir

# Most vectors in a block; a shelf holds up to twice as many.
BLOCK = 8192
# Rows of a shelf that are compared with all of another at once, and pairs checked at once.
ROWS = 128
PAIRS = 1 << 15
# Most tasks that share the pairs of shelves.
TASKS = 4096


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of `size` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(7).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def write_blocks(vectors: DataFrame, folder: str, kind: np.dtype) -> DataFrame:
    """Write rows of (id, copies, v) to files of up to `BLOCK` vectors of one length: columns width, file and n."""

    def block(width: int, rows: list[tuple]) -> tuple[int, str, int]:
        ids, copies, values = zip(*rows, strict=True)
        address, file = created(folder, ".vectors")
        with file:
            file.write(np.array([ids, copies], np.int64).tobytes() + np.array(values, kind).tobytes())
        return width, address, len(rows)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple]] = {}
        done = []
        for batch in batches:
            for i, copies, v in zip(*(batch.column(c).to_pylist() for c in ("id", "copies", "v")), strict=True):
                rows = held.setdefault(len(v), [])
                rows.append((i, copies, np.array(v, kind)))
                if len(rows) == BLOCK:
                    done.append(block(len(v), rows))
                    rows.clear()
        done += [block(width, rows) for width, rows in held.items() if rows]
        if done:
            kinds = [pa.int32(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*done, strict=True), kinds, strict=True)], ["width", "file", "n"])

    return vectors.mapInArrow(write, "width int, file string, n long")


def read_shelf(files: list[str], width: int, kind: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, numbers of copies and vectors in some blocks; the vectors have length 1 and are rotated."""
    heads, rows = [], []
    for address in files:
        with opened(address) as file:
            data = file.read()
        n = len(data) // (16 + kind.itemsize * width)
        heads.append(np.frombuffer(data, np.int64, 2 * n).reshape(2, n))
        rows.append(np.frombuffer(data, kind, n * width, 16 * n).reshape(n, width))
    ids, copies = np.concatenate(heads, 1)
    v = np.concatenate(rows).astype(np.float64)
    v /= np.abs(v).max(1)[:, None]
    v /= np.sqrt((v * v).sum(1))[:, None]
    return ids, copies, v @ rotation(width).T


def close_pairs(x: np.ndarray, y: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in `x` and `y`, rotated vectors of length 1, of all pairs whose cosine is high enough."""
    first = -(-x.shape[1] // 4)
    u, v = x[:, :first], y[:, :first]
    # Squared distance as one product: |u|^2 * 1 + 1 * |v|^2 - 2 u v.
    u = np.column_stack([u, (u * u).sum(1), np.ones(len(u))]).astype(np.float32)
    v = np.column_stack([-2 * v, np.ones(len(v)), (v * v).sum(1)]).astype(np.float32).T.copy()
    most = np.float32(2 - 2 * cosine + 1e-5)
    for start in range(0, len(x), ROWS):
        near = np.flatnonzero(u[start : start + ROWS] @ v <= most)
        for at in range(0, len(near), PAIRS):
            i, j = np.divmod(near[at : at + PAIRS], len(y))
            i += start
            high = np.einsum("ij,ij->i", x[i], y[j]) >= cosine - 1e-15
            yield i[high], j[high]


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """vec_id, n_links and component_id for each row of `vectors` (vec_id, embedding).

    n_links counts the other vectors with a cosine of at least `cosine`, and
    component_id is the smallest vec_id reachable by such links, itself included.
    A vector that is null, empty, zero, or holds a null or non-finite number links
    with nothing. Vectors of different lengths do not link.
    """
    spark = vectors.sparkSession
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    kind = np.dtype(np.float32 if single else np.float64)
    rows = vectors.select("vec_id", (F.col("embedding") if single else F.col("embedding").cast("array<double>")).alias("v"))
    sound = F.expr("exists(v, x -> x <> 0) and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    text = F.to_json(F.struct(F.expr("transform(v, x -> x + 0D)").alias("v")))
    keyed = rows.select("vec_id", F.when(sound, F.unhex(F.sha2(text.cast("binary"), 256))).alias("same"), "v")
    distinct = keyed.where("same is not null").groupBy("same").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.min("v").alias("v"))
    placed = saved(write_blocks(distinct.where("id is not null").select("id", "copies", "v"), run_dir(spark, "vector-blocks"), kind), "vector-block-names")

    # One row for each block from here to the comparison.
    before = F.sum("n").over(Window.partitionBy("width").orderBy("file")) - F.col("n")
    shelves = placed.withColumn("shelf", F.floor(before / BLOCK)).groupBy("width", "shelf").agg(F.sort_array(F.collect_list("file")).alias("files"))
    shelves = saved(shelves, "shelves")
    other = shelves.select("width", F.col("shelf").alias("next"), F.col("files").alias("others"))
    tasks = saved(shelves.join(other, "width").where("shelf <= next"), "shelf-pairs")
    tasks = tasks.repartitionByRange(min(max(1, tasks.count()), TASKS), "width", "shelf", "next")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task in batch.to_pylist():
                ids, copies, x = read_shelf(task["files"], task["width"], kind)
                alone = task["shelf"] == task["next"]
                other_ids, other_copies, y = (ids, copies, x) if alone else read_shelf(task["others"], task["width"], kind)
                links, other_links = np.zeros(len(ids), np.int64), np.zeros(len(other_ids), np.int64)
                a = b = np.empty(0, np.int64)
                for i, j in close_pairs(x, y, cosine):
                    if alone:
                        i, j = i[i < j], j[i < j]
                    np.add.at(links, i, other_copies[j])
                    np.add.at(other_links, j, copies[i])
                    if len(i):
                        a, b = forest(np.concatenate([a, ids[i]]), np.concatenate([b, other_ids[j]]))
                some, others = np.flatnonzero(links), np.flatnonzero(other_links)
                columns = [
                    pa.array(np.concatenate([ids[some], other_ids[others], a])),
                    pa.array(np.concatenate([links[some], other_links[others], np.zeros(len(a), np.int64)])),
                    pa.array([None] * (len(some) + len(others)) + b.tolist(), pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "links", "other"])

    found = saved(tasks.mapInArrow(compare, "id long, links long, other long"), "vector-links")
    linked = connected_components(found.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    keys = saved(keyed.select("vec_id", "same"), "vector-keys")
    named = keys.where("same is not null").groupBy("same").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).join(links, F.col("first") == links["id"], "left").drop("id")
    named = named.join(linked, F.col("first") == linked["id"], "left").select("same", "copies", "links", F.coalesce("component", "first").alias("component"))
    result = keys.join(named, "same", "left")
    return result.select("vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))


def vector_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate classes of all embeddings at a cosine of 0.95; one vector of each is kept."""
    found = near_vectors(read(spark, tables, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
