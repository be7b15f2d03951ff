"""Text quality from raw bytes, by a small convolutional network in numpy.

A byte is a short learned vector, and a learned filter weighs the vectors of `WIDTH`
consecutive bytes. The text is cut into chunks that overlap by one byte less than
that, so that every place of the whole text is seen once. Each chunk keeps the
largest value of each filter. The largest and the mean of these over all chunks are
combined into one probability. Filters, byte vectors and weights are trained
together on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordpulse.llm.files import text_slices
from wordpulse.llm.hashing import texts
from wordpulse.llm.tables import read

WIDTH, FILTERS, SIZE, CHUNK = 8, 12, 8, 512
KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " \t", "\r\n", ".,;:'\"-()?!")


@dataclass
class Network:
    """The trained numbers. `letters`: a vector for each byte; `filters`: place, vector, filter."""

    letters: np.ndarray
    filters: np.ndarray
    weights: np.ndarray
    constant: np.ndarray
    scale: np.ndarray

    @classmethod
    def start(cls, seed: int = 3) -> Network:
        """An untrained network; byte vectors begin with the kind of character."""
        random = np.random.default_rng(seed)
        letters = random.normal(0, 0.1, (256, SIZE))
        for i, kind in enumerate(KINDS):
            letters[list(kind.encode()), i] += 1
        letters[128:, len(KINDS)] += 1
        return cls(letters, random.normal(0, 0.5, (WIDTH, SIZE, FILTERS)), np.zeros(2 * FILTERS), np.zeros(1), np.ones(2 * FILTERS))

    def tables(self) -> np.ndarray:
        """What each byte adds to each filter at each place."""
        return (self.letters @ self.filters).astype(np.float32)

    def pair_tables(self) -> np.ndarray:
        """What each two bytes add to each filter at each even place."""
        single = self.tables()
        return (single[::2, :, None] + single[1::2, None]).reshape(WIDTH // 2, 1 << 16, FILTERS)

    def peaks(self, text: bytes, tables: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """The largest value of each filter in each chunk and, if asked for, where it lies.

        `tables` are those for single bytes or for pairs, which give the same sums.
        """
        text = np.frombuffer(text + b" " * max(0, WIDTH - len(text)), np.uint8)
        n = len(text) - WIDTH + 1
        step = WIDTH // len(tables)
        if step == 2:
            text = (text[:-1].astype(np.int64) << 8) | text[1:]
        values = tables[0].take(text[:n], 0)
        for i in range(1, len(tables)):
            values += tables[i].take(text[i * step : i * step + n], 0)
        starts = np.arange(0, n, CHUNK)
        if not places:
            return np.maximum.reduceat(values, starts), None
        where = np.stack([s + values[s : s + CHUNK].argmax(0) for s in starts])
        return np.take_along_axis(values, where, 0), where

    def score(self, text: bytes | None, tables: np.ndarray) -> float:
        """Probability that the text is good; a null text counts as empty."""
        peaks, _ = self.peaks(text or b"", tables)
        total = np.concatenate([peaks.max(0), peaks.mean(0)]) @ self.weights + self.constant[0]
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def train(samples: list[bytes], good: np.ndarray, rounds: int = 7, batch: int = 32, rate: float = 0.01) -> Network:
    """A network fitted to labelled texts by gradient steps with running averages of the slopes."""
    net = Network.start()
    known = [net.letters, net.filters, net.weights, net.constant]
    first, second, step = [np.zeros_like(x) for x in known], [np.zeros_like(x) for x in known], 0
    random = np.random.default_rng(5)
    views = [np.frombuffer(t + b" " * max(0, WIDTH - len(t)), np.uint8) for t in samples]
    share = good.mean() if len(good) else 0.5
    balance = np.where(good == 1, 0.5 / max(share, 1e-3), 0.5 / max(1 - share, 1e-3)) if 0 < share < 1 else np.ones(len(good))
    for _ in range(rounds):
        order = random.permutation(len(samples))
        for at in range(0, len(order), batch):
            tables = net.tables()
            slopes = [np.zeros_like(x) for x in known]
            by_byte = np.zeros((WIDTH, 256, FILTERS))
            for i in order[at : at + batch]:
                peaks, where = net.peaks(samples[i], tables, True)
                top = peaks.argmax(0)
                pooled = np.concatenate([peaks.max(0), peaks.mean(0)])
                off = balance[i] * (1 / (1 + np.exp(-np.clip(pooled @ net.weights + net.constant[0], -30, 30))) - good[i]) / batch
                slopes[2] += off * pooled
                slopes[3] += off
                back = np.repeat(off * net.weights[None, FILTERS:] / len(peaks), len(peaks), 0)
                back[top, np.arange(FILTERS)] += off * net.weights[:FILTERS]
                for j in range(WIDTH):
                    np.add.at(by_byte[j], (views[i][where + j], np.arange(FILTERS)[None]), back)
            slopes[0] += np.einsum("jbf,jsf->bs", by_byte, net.filters)
            slopes[1] += np.einsum("jbf,bs->jsf", by_byte, net.letters)
            step += 1
            for x, m, v, slope in zip(known, first, second, slopes, strict=True):
                slope += 1e-4 * x
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                x -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    if 0 < share < 1:  # undo the balance: back to the labels' own shares
        net.constant += np.log(share / (1 - share))
    return net


def scored(docs: DataFrame, labelled: DataFrame, most_labelled: int = 3000) -> DataFrame:
    """`docs` with column score: the probability that the text has label 1.

    `labelled` has columns text and good (0 or 1). The `most_labelled` rows that
    come first by a hash of their text train the network; all of them, if there are
    fewer. The whole text of every row of `docs` is scored, a null one as empty. A
    column score of `docs` is replaced.
    """
    order = F.xxhash64("text")
    table = labelled.where("good is not null").select(F.coalesce("text", F.lit("")).alias("text"), "good").orderBy(order, "text", "good").limit(most_labelled).toArrow()
    net = train(texts(table["text"].combine_chunks()), table["good"].to_numpy().astype(float))
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = net.pair_tables()
        for batch in (part for whole in batches for part in text_slices(whole)):
            scores = [net.score(t, tables) for t in texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{kinds}, score double")


# A fifth of the documents, by a checksum of doc_id as text.
HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 5 = 0"


def training_rows(spark: SparkSession, tables: str, most: int = 3000) -> DataFrame:
    """Labelled documents (text, good), less a fifth that is held out to measure the network.

    Only the texts of the `most` labels that come first by a hash of doc_id are looked up.
    """
    labels = read(spark, tables, "labels").where(f"quality is not null and not ({HELD_OUT})").select("doc_id", F.col("quality").alias("good"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(most)
    return read(spark, tables, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "good")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    found = scored(docs, training_rows(spark, tables))
    return found.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
