"""Removal of long word passages that an earlier document has already.

The corpus is seen as a De Bruijn graph: a node is a run of `window - 1` words
and an edge a run of `window` words. Consecutive edges of a text that share their
least inner 4-gram form a path without branches in the text. They travel as one
piece, dealt by that 4-gram, so all copies of an edge meet in one bucket. There,
edges that start in several documents are found, and those of later documents
become spans of word positions. A join on the document brings its spans together
with its text, where overlapping ones merge.

Each slice of a batch of documents does the same within itself first and sends only the edges
of the earliest document that has them. So a passage that very many documents share
reaches its bucket once for each slice, not once for each document.

Edges are compared by a 64-bit hash of the 4-gram and 48 more bits of the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordpulse.llm.files import text_slices
from wordpulse.llm.hashing import WordHashes, mix, texts, unpacked, window_hashes, word_hashes
from wordpulse.llm.tables import partitions, read, saved

INNER = 4
MOST_EDGES = 250
SLICE = 4_000_000  # bytes of text whose edges a task holds at once


def without_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """`docs` with columns kept_text, n_words and n_removed added.

    A word goes when any run of `window` words that covers it also starts in a
    document with a smaller doc_id. Runs are judged on the input, so what is
    removed from one document still counts for later ones. kept_text holds the
    other words joined by one space. A null text counts as empty; columns of
    `docs` with the added names are replaced. A row with a null doc_id loses
    nothing, and nothing is removed for its sake. Rows that share a doc_id are taken
    as copies: each loses the words at the places found in any of them.
    """
    docs = docs.drop("kept_text", "n_words", "n_removed")
    spans = saved(repeated_spans(docs.where("doc_id is not null").select("doc_id", "text"), window), "repeated-spans")
    found = spans.groupBy("doc_id").agg(F.collect_list("spans").alias("_spans"))
    joined = docs.select("doc_id", F.struct(*docs.columns).alias("_row")).join(found, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            rows = batch.column("_row")
            for text, parts in zip(texts(rows.field("text")), batch.column("_spans").to_pylist(), strict=True):
                words = (text or b"").split()
                total.append(len(words))
                if parts:
                    edges = np.zeros(len(words) + 1, np.int64)
                    starts, ends = np.minimum(np.frombuffer(b"".join(parts), np.int32).reshape(-1, 2), len(words)).T
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, ends, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([rows, pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())], ["_row", "kept_text", "n_words", "n_removed"])

    kind = joined.schema["_row"].dataType.simpleString()
    return joined.select("_row", "_spans").mapInArrow(cut, f"_row {kind}, kept_text string, n_words long, n_removed long").select("_row.*", "kept_text", "n_words", "n_removed")


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of `width` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the stretches, one behind the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _edges(least: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """One number for each edge, from its least 4-gram and the 48 bits of its hash that travel."""
    return mix(least + mix(runs & np.uint64(0xFFFF0000FFFFFFFF)))


def _later(edge: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether another place of the same edge has a smaller owner."""
    if not len(edge):
        return np.zeros(0, bool)
    order = np.argsort(edge)
    edge = edge[order]
    heads = np.flatnonzero(np.concatenate([[True], edge[1:] != edge[:-1]]))
    first = np.empty(len(edge), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(owner[order], heads), np.diff([*heads, len(order)]))
    return first < owner


def _pieces(kept: np.ndarray, row: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First edge and length of each piece of the `kept` edges: neighbours in one text with one least 4-gram."""
    new = np.ones(len(kept), bool)
    new[1:] = (np.diff(kept) > 1) | (row[kept[1:]] != row[kept[:-1]]) | (least[kept[1:]] != least[kept[:-1]])
    heads = np.flatnonzero(new)
    new |= (np.arange(len(kept)) - np.repeat(heads, np.diff([*heads, len(kept)]))) % MOST_EDGES == 0
    heads = np.flatnonzero(new)
    return kept[heads], np.diff([*heads, len(kept)])


def _spans(owner: np.ndarray, word: np.ndarray, window: int) -> list[pa.Array]:
    """doc_id and spans of the words that runs of `window` words from the given places cover."""
    order = np.lexsort((word, owner))
    owner, word = owner[order], word[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (word[1:] > word[:-1] + 1)
    heads = np.flatnonzero(new)
    tails = np.concatenate([heads[1:], [len(owner)]]) - 1 if len(heads) else heads
    spans = np.stack([word[heads], word[tails] + window], 1).astype(np.int32)
    owner = owner[heads]
    cut = np.flatnonzero(np.concatenate([np.ones(min(1, len(owner)), bool), owner[1:] != owner[:-1]]))
    return [pa.array(owner[cut], pa.int64()), pa.array([x.tobytes() for x in np.split(spans, cut[1:])] if len(cut) else [], pa.binary())]


SENT = ["bucket", "least", "doc", "start", "edges", "low", "high", "doc_id", "spans"]


def _sent_spans(owner: np.ndarray, word: np.ndarray, window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Spans that are known already, dealt to buckets by document."""
    doc_id, spans = _spans(owner, word, window)
    bucket = (mix(doc_id.to_numpy().view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    yield pa.RecordBatch.from_arrays([pa.array(bucket), *[pa.nulls(len(bucket), pa.binary())] * 6, doc_id, spans], SENT)


def _sent_pieces(docs: DataFrame, window: int) -> DataFrame:
    """What each batch of `docs` sends to the buckets: pieces of its edges, and spans that it knows by itself."""
    buckets = 2 * partitions(docs.sparkSession)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in chain.from_iterable(text_slices(b, SLICE) for b in batches):
            runs, least, doc, lengths = [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text")), strict=True):
                found = word_hashes((text or b"").split(), known)
                if len(found) < window:
                    continue
                runs.append(window_hashes(found, window))
                least.append(_least(window_hashes(found, INNER), window - INNER + 1))
                doc.append(doc_id)
                lengths.append(len(runs[-1]))
            if not runs:
                continue
            runs, least, lengths = np.concatenate(runs), np.concatenate(least), np.array(lengths)
            row, word = np.repeat(np.arange(len(doc)), lengths), _positions(np.zeros(len(doc), np.int64), lengths)
            owner = np.array(doc, np.int64)[row]
            gone = _later(_edges(least, runs), owner)
            yield from _sent_spans(owner[gone], word[gone], window, buckets)
            begin, edges = _pieces(np.flatnonzero(~gone), row, least)
            least, doc, start = least[begin], owner[begin], word[begin]
            place = ((least >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(place, kind="stable")
            ends = np.searchsorted(place[order], np.arange(buckets + 1))
            rows = []
            for b in np.flatnonzero(np.diff(ends)):
                part = order[ends[b] : ends[b + 1]]
                prints = runs[_positions(begin[part], edges[part])]
                rows.append((int(b), least[part].tobytes(), doc[part].astype(np.int64).tobytes(), start[part].astype(np.int32).tobytes(), edges[part].astype(np.uint8).tobytes(), prints.astype(np.uint32).tobytes(), (prints >> np.uint64(48)).astype(np.uint16).tobytes()))
            kinds = [pa.int32(), *[pa.binary()] * 6]
            columns = [pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.binary())], SENT)

    return docs.mapInArrow(pieces, "bucket int, least binary, doc binary, start binary, edges binary, low binary, high binary, doc_id long, spans binary")


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Rows of doc_id and spans (pairs of 32-bit start and end) of words that earlier documents have."""

    def repeats(table: pa.Table) -> pa.Table:
        ready = table.filter(table["spans"].is_valid()).select(["doc_id", "spans"])
        table = table.filter(table["spans"].is_null())
        least, doc = unpacked(table["least"], np.uint64), unpacked(table["doc"], np.int64)
        start, edges = unpacked(table["start"], np.int32).astype(np.int64), unpacked(table["edges"], np.uint8).astype(np.int64)
        runs = unpacked(table["low"], np.uint32).astype(np.uint64) | (unpacked(table["high"], np.uint16).astype(np.uint64) << np.uint64(48))
        begin = np.cumsum(edges) - edges
        later = np.zeros(len(least), bool)
        if len(least):
            order = np.argsort(least)
            heads = np.flatnonzero(np.concatenate([[True], least[order][1:] != least[order][:-1]]))
            several = np.minimum.reduceat(doc[order], heads) != np.maximum.reduceat(doc[order], heads)
            later[order] = np.repeat(several, np.diff([*heads, len(order)]))
        piece = np.flatnonzero(later)
        at = _positions(begin[piece], edges[piece])
        piece, word = np.repeat(piece, edges[piece]), _positions(start[piece], edges[piece])
        owner = doc[piece]
        gone = _later(_edges(least[piece], runs[at]), owner)
        return pa.concat_tables([ready, pa.table(_spans(owner[gone], word[gone], window), names=["doc_id", "spans"])])

    return _sent_pieces(docs, window).groupBy("bucket").applyInArrow(repeats, "doc_id long, spans binary")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once passages of 13 words that earlier documents have are gone."""
    found = without_repeats(read(spark, tables, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
