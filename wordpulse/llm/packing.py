"""Packing documents into as few token sequences of one length as possible.

Only how many pieces there are of each length matters for the packing, so the search
works on those few numbers, however many documents there are. Best-fit gives a first
packing. Bin completion then looks for a better one: the largest piece left is filled up
in every way that no other way beats, and ways that waste too much are left out.
Tasks place the pieces: the n-th piece of a length goes to the n-th place for it.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordpulse.llm.byte_level import byte_level, definition
from wordpulse.llm.files import text_slices
from wordpulse.llm.tables import read, saved

Fill = tuple[tuple[int, int], ...]  # lengths and how many pieces of each

WAYS = 200  # ways to fill one sequence that are looked at


def best_fit(counts: np.ndarray, size: int) -> list[tuple[Fill, int]]:
    """Sequences and how many of each, when the longest piece always goes where it leaves the least room.

    `counts[n]` is the number of pieces of length n, up to `size`.
    """
    by_room: dict[int, list[tuple[Fill, int]]] = {}
    rooms: list[int] = []

    def put(room: int, fill: Fill, times: int) -> None:
        if times:
            if room not in by_room:
                rooms.insert(bisect_left(rooms, room), room)
            by_room.setdefault(room, []).append((fill, times))

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                fill, times = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room], rooms[at]
            else:
                room, fill, times = size, (), -(-left // (size // length))
            each = room // length
            full = min(times, left // each)
            put(room - each * length, (*fill, (length, each)), full)
            left, times = left - each * full, times - full
            if left and times:
                put(room - left * length, (*fill, (length, left)), 1)
                left, times = 0, times - 1
            put(room, fill, times)
    return [entry for room in rooms for entry in by_room[room]]


def fewest(counts: np.ndarray, size: int) -> int:
    """A number of sequences that no packing stays below.

    For each length k: pieces that leave no room for one of length k stand alone, and
    those of k up to half a sequence must fit beside the other long ones or in new ones.
    """
    number, total = np.append(np.cumsum(counts[::-1])[::-1], 0), np.append(np.cumsum((counts * np.arange(size + 1))[::-1])[::-1], 0)
    half = size // 2
    k = np.arange(half + 1)
    long, alone = number[half + 1], number[size - k + 1]
    beside = (long - alone) * size - (total[half + 1] - total[size - k + 1])
    return int(long + max(0, (-(-(total[k] - total[half + 1] - beside) // size)).max()))


def fills(counts: np.ndarray, room: int) -> list[tuple[int, ...]]:
    """Lengths of pieces that may fill `room`, each way unbeaten by another, the fullest first.

    A way is beaten if a piece left over could replace one or two of its pieces and waste
    less room or need fewer pieces. At most `WAYS` are looked at, those with long pieces first.
    """
    lengths = np.flatnonzero(counts[: room + 1]).tolist()
    found: list[tuple[int, ...]] = []
    looked = 0

    def beaten(way: tuple[int, ...], spare: int) -> bool:
        parts = [(n + 1, n + spare) for n in set(way)] + [(a + b, a + b + spare) for a, b in set(combinations(way, 2))]
        return any(
            counts[n] > way.count(n)
            for least, most in parts
            for n in lengths[bisect_left(lengths, least) : bisect_left(lengths, most + 1)]
        )

    open_ways = [((), room)]
    while open_ways and looked < WAYS:
        way, left = open_ways.pop()
        most = min(left, way[-1] if way else left)
        fitting = [n for n in lengths[: bisect_left(lengths, most + 1)] if counts[n] > way.count(n)][-WAYS:]
        open_ways += [((*way, n), left - n) for n in fitting]
        if not fitting:
            looked += 1
            if not beaten(way, left):
                found.append(way)
    return sorted(found, key=lambda way: (room - sum(way), len(way)))


def packing(counts: np.ndarray, size: int, tries: int = 300) -> list[tuple[Fill, int]]:
    """The best packing found: sequences and how many of each.

    The search ends when no packing can be better, or after `tries` partial packings.
    """
    best, least = best_fit(counts, size), fewest(counts, size)
    number = lambda packed: sum(times for _, times in packed)
    partial = [(counts, [])]
    while partial and tries > 0 and number(best) > least:
        left, done = partial.pop()
        if not left.any():
            continue
        longest = int(np.flatnonzero(left)[-1])
        rest = left.copy()
        rest[longest] -= 1
        new = []
        for way in fills(rest, size - longest):
            fill = tuple((n, (longest, *way).count(n)) for n in sorted({longest, *way}, reverse=True))
            most = min(int(left[n]) // many for n, many in fill)
            for times in sorted({1, most}, reverse=True):
                after = left.copy()
                for n, many in fill:
                    after[n] -= many * times
                packed = [*done, (fill, times)]
                if number(packed) + fewest(after, size) >= number(best):
                    continue  # it wastes too much
                tries -= 1
                whole = packed + best_fit(after, size)
                best = min(best, whole, key=number)
                new.append((after, packed))
        partial += new[::-1]
    return best


def places(packed: list[tuple[Fill, int]]) -> np.ndarray:
    """Where the pieces of each length go, in runs: columns length, first piece, first sequence, pieces a sequence, offset."""
    runs, placed, sequence = [], {}, 0
    for fill, times in packed:
        offset = 0
        for length, many in fill:
            first = placed.get(length, 0)
            runs.append((length, first, sequence, many, offset))
            placed[length] = first + many * times
            offset += length * many
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def cut_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, size: int) -> DataFrame:
    """The ids of each document in pieces of at most `size`, all but the first of which are full.

    Columns: doc_id, piece, start, length, ids, and a running number `n` among the pieces
    of that length in the partition `part`.
    """
    rules = definition(tokenizer_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level(rules).encode
        part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for rows in text_slices(batch):
                ids = [np.array([*encode(text or ""), end_id], "<u4") for text in rows.column("text").to_pylist()]
                total = np.array([len(x) for x in ids])
                many = -(-total // size)
                owner = np.repeat(np.arange(len(ids)), many)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
                first = total - (many - 1) * size
                length = np.where(piece == 0, first[owner], size)
                start = np.where(piece == 0, 0, first[owner] + (piece - 1) * size)
                order = np.argsort(length, kind="stable")
                kinds, at = np.unique(length[order], return_index=True)
                n = np.empty(len(owner), np.int64)
                n[order] = np.arange(len(owner)) - np.repeat(at, np.diff(np.append(at, len(owner)))) + seen[length[order]]
                seen[kinds] += np.diff(np.append(at, len(owner)))
                data = [ids[o][s : s + c].tobytes() for o, s, c in zip(owner.tolist(), start.tolist(), length.tolist(), strict=True)]
                columns = [rows.column("doc_id").take(pa.array(owner)), *(pa.array(x.astype(np.int64)) for x in (piece, start, length)), pa.array(data, pa.binary()), pa.array(n), pa.array(np.full(len(owner), part))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids", "n", "part"])

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece long, start long, length long, ids binary, n long, part long")
    return saved(pieces, "pieces", compression="zstd")


def packed_documents(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 1024) -> DataFrame:
    """Pack the texts of `docs` (doc_id, text; other columns are left out) into sequences of at most `size` tokens.

    A document is the ids of its whole text and `end_id`; a null text counts as empty.
    Longer documents are cut. Returns for each piece: doc_id, piece (from 0), start (the
    document's ids before it), length, ids (32-bit little-endian numbers), sequence_id
    and offset in the sequence. Every row is packed, those with equal or null doc_id too.
    """
    pieces = cut_pieces(docs, tokenizer_file, end_id, size)
    per_part = saved(pieces.groupBy("part", "length").agg(F.count("*").alias("many")), "lengths")
    counts = np.zeros(size + 1, np.int64)
    for row in per_part.groupBy("length").agg(F.sum("many").alias("many")).collect():  # at most `size` rows
        counts[row.length] = row.many
    runs = places(packing(counts, size))
    keys = (runs[:, 0] << 44) + runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, n = batch.column("length").to_numpy(), batch.column("n").to_numpy() + batch.column("before").to_numpy()
            run = runs[np.searchsorted(keys, (length << 44) + n, "right") - 1]
            n = n - run[:, 1]
            where = [pa.array(run[:, 2] + n // run[:, 3]), pa.array(run[:, 4] + n % run[:, 3] * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *where], [*batch.schema.names[:5], "sequence_id", "offset"])

    before = F.sum("many").over(Window.partitionBy("length").orderBy("part")) - F.col("many")  # one row a partition
    numbered = pieces.join(per_part.select("part", "length", before.alias("before")), ["part", "length"])
    return numbered.select("doc_id", "piece", "start", "length", "ids", "n", "before").mapInArrow(
        place, "doc_id long, piece long, start long, length long, ids binary, sequence_id long, offset long")


def sequences(pieces: DataFrame) -> DataFrame:
    """sequence_id and ids (as in `pieces`) of each whole sequence made by `packed_documents`."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])
    return pieces.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"))


def document_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document's pieces lie in sequences of 1,024 tokens, with a checksum of their ids."""
    pieces = packed_documents(read(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)
    return pieces.select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
