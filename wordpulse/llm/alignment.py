"""Aligning the tokens that two tokenizers make of one text.

A group is the shortest run of tokens of each that covers the same bytes. Groups end
where tokens of both end. These places are found by dividing: one near the middle of a
stretch of tokens parts it into two, which are divided in turn; a stretch without one
is inside a group. The last tokens of a group are linked, since they end together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordpulse.llm.byte_level import byte_level, definition
from wordpulse.llm.files import text_slices
from wordpulse.llm.sentencepiece import BYTE, MARKER, Model
from wordpulse.llm.tables import read, saved


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in `a` of the numbers that `b` has too. Both ascend and have the same last number."""
    low, high = np.array([0]), np.array([len(a) - 1])  # stretches that may hold more of them
    found = [high]
    while (low < high).any():
        low, high = low[low < high], high[low < high]
        cut = nearest_to_middle(a, b, low, high)
        has = cut >= 0
        low, cut, high = low[has], cut[has], high[has]
        found.append(cut)
        low, high = np.stack([low, cut + 1], 1).ravel(), np.stack([cut, high], 1).ravel()
    return np.sort(np.concatenate(found))


def nearest_to_middle(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each stretch a[low:high], the place nearest to its middle whose number is in `b`; -1 if none."""
    middle = (low + high) // 2
    ends = a[middle]
    cut = np.where(b[np.searchsorted(b, ends)] == ends, middle, -1)
    stretches, near, far = np.flatnonzero((cut < 0) & (high - low > 1)), 1, 2
    while len(stretches):  # look further away, twice as far each time
        steps = np.arange(near, far)
        places = middle[stretches, None] + np.stack([steps, -steps], 1).ravel()
        inside = (places >= low[stretches, None]) & (places < high[stretches, None])
        ends = a[np.where(inside, places, 0)]
        good = inside & (b[np.searchsorted(b, ends)] == ends)
        first, row = good.argmax(1), np.arange(len(stretches))
        has = good[row, first]
        cut[stretches[has]] = places[row, first][has]
        stretches = stretches[~has & (high - low >= 2 * far - 1)[stretches]]
        near, far = far, far * 2
    return cut


class Aligner:
    """A byte-level BPE tokenizer and a SentencePiece model, and how each spells its ids."""

    def __init__(self, vocabulary: str, model: bytes) -> None:
        """`vocabulary`: the content of a tokenizers file; `model`: that of a SentencePiece file, which puts a space before texts."""
        self.byte_level = byte_level(vocabulary)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        parsed = Model.parse(model)
        spelled = [bytes([int(p[3:5], 16)]) if k == BYTE else p.replace(MARKER, " ").encode() for p, k in zip(parsed.pieces, parsed.kinds, strict=True)]
        self.spelled = (self.byte_level.spelled, spelled)
        self.sizes = tuple(np.array([len(s) for s in x]) for x in self.spelled)
        # Each id as text, with the sign behind it inside a group and at the group's end.
        self.written = np.array([f"{i}{sign}" for x, end in zip(self.spelled, "|;", strict=True) for i in range(len(x)) for sign in (",", end)], "S")
        self.lengths = np.char.str_len(self.written)

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of ` ` and each text by the first, and of each text by the second; none where they spell different bytes."""
        first = [self.byte_level.encode(" " + t) if t else [] for t in texts]
        second = self.pieces.encode([t or "" for t in texts], num_threads=1)
        for i, t in enumerate(texts):
            if first[i] and b"".join(map(self.spelled[1].__getitem__, second[i])) != b" " + t.encode():
                first[i], second[i] = [], []
            elif not first[i]:
                second[i] = []
        return first, second

    def groups(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in `first` and in `second` of the last token of each group."""
        a, b = np.cumsum(self.sizes[0][first]), np.cumsum(self.sizes[1][second])
        ends = shared_ends(a, b) if len(a) else np.empty(0, np.int64)
        return ends, np.searchsorted(b, a[ends])

    def text(self, first: np.ndarray, second: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[bytes, np.ndarray]:
        """All ids as text in the order of the groups, whose last tokens are at `a` and `b`, and where each id ends in it."""
        order = np.empty(len(first) + len(second), np.int64)
        last = np.zeros(len(first), np.int64)
        last[a] = 1
        order[np.arange(len(first)) + np.repeat(np.append(0, b[:-1] + 1)[: len(a)], np.diff(a, prepend=-1))] = first * 2 + last
        last = np.zeros(len(second), np.int64)
        last[b] = 1
        order[np.arange(len(second)) + np.repeat(a + 1, np.diff(b, prepend=-1))] = (second + len(self.spelled[0])) * 2 + last
        signs = self.written[order].view(np.uint8)
        return signs[signs != 0].tobytes(), np.cumsum(self.lengths[order])

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """For each text how many ids both have and how many groups, and the groups as text; then all linked pairs."""
        ids = self.encode(texts)
        sizes = [np.array([len(x) for x in side], np.int64) for side in ids]
        first, second = (np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in zip(ids, sizes, strict=True))
        a, b = self.groups(first, second)
        written, until = self.text(first, second, a, b)
        ends = [np.append(0, np.cumsum(n)) for n in sizes]
        until = np.append(0, until)[ends[0] + ends[1]].tolist()
        text = [written[s : max(s, e - 1)].decode() for s, e in pairwise(until)]
        return np.stack([*sizes, np.diff(np.searchsorted(a, ends[0]))]), text, (first[a] << 32) | second[b]


@lru_cache(maxsize=2)
def aligner(vocabulary: str, model: bytes) -> Aligner:
    """The aligner of this process, which its tasks share."""
    return Aligner(vocabulary, model)


def aligned(docs: DataFrame, vocabulary_file: str, model_file: str) -> DataFrame:
    """Groups of tokens of each text in `docs` (doc_id, text; other columns are left out).

    Columns: doc_id, n_a, n_b (tokens of each), n_groups, groups (text such as `5,7|9;8|3,2`: ids of
    the first and the second tokenizer, `|` between them and `;` between groups), block,
    links, pairs and uses. Documents of one `block` share `pairs`, which its first row holds: their
    distinct linked pairs of ids as numbers of 64 bits, the first id in the upper half, and `uses`, how often
    each is linked. `links` has the place there of each link. Both are in 32 bits.
    A text that is null or empty, or that the model doesn't spell exactly, has no tokens.
    """
    vocabulary = definition(vocabulary_file)
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = aligner(vocabulary, model)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in text_slices(batch):
                parts = [tools.align(part.column("text").to_pylist()) for part in text_slices(rows, 500_000)]
                sizes, text, linked = np.concatenate([p[0] for p in parts], 1), [t for p in parts for t in p[1]], np.concatenate([p[2] for p in parts])
                place, pairs = pd.factorize(linked)
                many = np.bincount(place, minlength=len(pairs))
                common = np.argsort(-many, kind="stable")  # frequent pairs get small numbers, which compress well
                rank = np.empty(len(pairs), "<u4")
                rank[common] = np.arange(len(pairs))
                links, until = rank[place], np.append(0, np.cumsum(sizes[2])).tolist()
                listed = [[x.tobytes()] + [None] * (len(rows) - 1) for x in (pairs[common].astype("<i8"), many[common].astype("<u4"))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *(pa.array(x) for x in sizes), pa.array(text, pa.string()), pa.array(np.full(len(rows), block)),
                     pa.array([links[s:e].tobytes() for s, e in pairwise(until)], pa.binary()), *(pa.array(x, pa.binary()) for x in listed)],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups", "block", "links", "pairs", "uses"])
                block += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups string, block long, links binary, pairs binary, uses binary")


def pair_counts(alignment: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all of `alignment`, as `aligned` returns it.

    Columns: pair (as in `pairs`), n, and is_best: no pair with the same second id has more.
    """
    by_second = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))  # at most one row for each first id
    counts = block_pairs(alignment).groupBy("pair").agg(F.sum("n").alias("n"))
    return counts.select("pair", "n", (F.col("n") == F.max("n").over(by_second)).alias("is_best"))


def block_pairs(alignment: DataFrame) -> DataFrame:
    """block, place, pair and n (its uses) of each distinct pair in each block."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs, uses in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                pairs, uses = np.frombuffer(pairs, "<i8"), np.frombuffer(uses, "<u4").astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.full(len(pairs), block), np.arange(len(pairs)), pairs, uses)], ["block", "place", "pair", "n"])

    return alignment.where("pairs is not null").select("block", "pairs", "uses").mapInArrow(unpack, "block long, place long, pair long, n long")


def link_scores(alignment: DataFrame) -> DataFrame:
    """How usual the links of each document are.

    Columns: all of `alignment` but links, pairs and uses; n_best, the links whose pair is_best in
    `pair_counts`; and count_sum, the sum of their pairs' counts.
    """
    kept = [c for c in alignment.columns if c not in ("links", "pairs", "uses")]

    def score(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        place = pairs["place"].to_numpy()
        totals = np.zeros((2, len(place) + 1), np.int64)
        totals[:, place] = pairs["is_best"].to_numpy(), pairs["n"].to_numpy()
        sums = [totals[:, np.frombuffer(links, "<u4")].sum(1) for links in documents["links"].to_pylist()]
        found = documents.select(kept)
        for i, name in enumerate(("n_best", "count_sum")):
            found = found.append_column(name, pa.array([int(s[i]) for s in sums], pa.int64()))
        return found

    scored = block_pairs(alignment).select("block", "place", "pair").join(pair_counts(alignment), "pair").select("block", "place", "n", F.col("is_best").cast("long").alias("is_best"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in alignment.select(kept).schema)
    return alignment.select(*kept, "links").groupBy("block").cogroup(scored.groupBy("block")).applyInArrow(score, f"{kinds}, n_best long, count_sum long")


def document_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two public tokenizers align in every document, and how usual their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    found = aligned(read(spark, tables, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    kept = saved(found.select("doc_id", "n_a", "n_b", "n_groups", digest, "block", "links", "pairs", "uses"), "alignment", compression="zstd")
    return link_scores(kept).select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
