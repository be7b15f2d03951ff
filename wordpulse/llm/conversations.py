"""Finding faults in conversations and repairing their turn order with the cheapest edits.

A repaired conversation may start with a system row; after that, user and assistant
rows alternate, a user first and an assistant last. Edits are Keep (0), Rerole to user
or assistant (1), Delete (2) and Insert an empty row (5); a truncated row that stays
adds 5. The cheapest edits of a conversation are a shortest path through four states:
nothing yet, after a system, a user or an assistant row.

Conversations are cut into chunks of rows, so a long one is the work of many tasks.
Each chunk first reckons from guessed costs at its end. Then chunks whose guess differed
from what the next chunk found, by more than a constant, run again, until none does.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordpulse.llm.tables import partitions, saved

CHUNK_BITS = 16  # a chunk has at most 2^16 rows

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
AFTER_INSERT = (USER, USER, ASSISTANT, USER)  # by state: the row that may come next is a user's, but an assistant's after a user's
AT_END = (0, 10, 5, 0)  # by state: what the rows missing at the end cost

# Codes of a row: its role's initial (others: `o`), in capitals if it is truncated; `-` if it must go.
KEPT_AS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}


class Repair(NamedTuple):
    """What `repair` finds."""

    rows: DataFrame
    audits: DataFrame


def edits(state: int, code: str) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of each edit that uses up a row, in order of the letters."""
    yield "D", 2, state
    if code == "-":
        return
    extra = 5 if code.isupper() else 0
    role = KEPT_AS.get(code.lower())
    if role == AFTER_INSERT[state] or (role == SYSTEM and state == NOTHING):
        yield "K", extra, role
    yield "R", extra + 1, AFTER_INSERT[state]


@lru_cache(maxsize=None)
def costs_before(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """By state before a row: the least cost of it and all that follows, given those after it."""
    costs = [min(cost + after[then] for _, cost, then in edits(state, code)) for state in range(4)]
    for _ in range(2):  # up to two rows may be inserted before it
        costs = [min(cost, 5 + costs[AFTER_INSERT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=None)
def relative(costs: tuple[int, ...]) -> tuple[int, ...]:
    """The costs less the smallest of them; there are few such vectors, however long a conversation is."""
    least = min(costs)
    return tuple(cost - least for cost in costs)


@lru_cache(maxsize=None)
def best_edit(state: int, code: str, after: tuple[int, ...]) -> tuple[str, int]:
    """Edits up to and including a row's own, and the state after it: of the cheapest, those with the least letters.

    An inserted or reroled row's letter is followed by the initial of its role.
    """
    here = costs_before(code, after)
    made = ""
    while True:
        for letter, cost, then in edits(state, code):
            if letter > "I" and here[state] == 5 + here[AFTER_INSERT[state]]:
                break
            if here[state] == cost + after[then]:
                return made + letter + (" sua"[then] if letter == "R" else ""), then
        state = AFTER_INSERT[state]
        made += "I" + " sua"[state]


@lru_cache(maxsize=None)
def cost_of(code: str, made: str) -> int:
    """What the edits made at a row cost."""
    return 5 * made.count("I") + made.count("R") + (2 if "D" in made else 5 * code.isupper())


def back(codes: str, at_end: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Relative costs before each row of a chunk and, last, at its end."""
    found = [at_end]
    for code in reversed(codes):
        found.append(relative(costs_before(code, found[-1])))
    return found[::-1]


def trace(codes: str, costs: list[tuple[int, ...]], state: int) -> tuple[list[str], int]:
    """The edits of each row of a chunk entered in `state`, and the state it is left in."""
    made = []
    for code, after in zip(codes, costs[1:], strict=True):
        edit, state = best_edit(state, code, after)
        made.append(edit)
    return made, state


def _rows(table: pa.RecordBatch) -> Iterator[dict]:
    for at in range(0, len(table), 500):
        yield from table.slice(at, 500).to_pylist()


def _costs_at_start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(r["first"], list(back(r["codes"], tuple(r["at_end"]))[0])) for r in _rows(batch)]
        yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in found], pa.int64()), pa.array([c for _, c in found], pa.list_(pa.int32()))], ["first", "new"])


def _ways_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        firsts, ways = [], []
        for r in _rows(batch):
            costs = back(r["codes"], tuple(r["at_end"]))
            firsts.append(r["first"])
            ways.append("".join(str(trace(r["codes"], costs, state)[1]) for state in range(4)))
        yield pa.RecordBatch.from_arrays([pa.array(firsts, pa.int64()), pa.array(ways, pa.string())], ["first", "way"])


def _edits_made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        firsts, made, costs = [], [], []
        for r in _rows(batch):
            found, state = trace(r["codes"], back(r["codes"], tuple(r["at_end"])), r["state"])
            if r["is_last"]:
                found[-1] += {SYSTEM: "IuIa", USER: "Ia"}.get(state, "")
            firsts.append(r["first"])
            made.append(found)
            costs.append(sum(map(cost_of, r["codes"], found)))
        yield pa.RecordBatch.from_arrays([pa.array(firsts, pa.int64()), pa.array(made, pa.list_(pa.string())), pa.array(costs, pa.int64())], ["first", "edits", "cost"])


def in_order(rows: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and `at`, a number that ascends with conversation and turn.

    Null turns come first; rows of one turn go by role, then text. A null role or text
    becomes one space, and rows without a conv_id form one conversation. The rows of a
    conversation that is in one partition have numbers without gaps.
    """
    clean = rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # Texts count by their start and a hash, so that the bounds between partitions stay small; equal rows may be parted.
    order = ["conv_id", "turn", "role", "text_start", "text_hash", "copy"]
    keyed = clean.select("*", F.substring("text", 1, 40).alias("text_start"), F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("copy"))
    spread = keyed.repartitionByRange(partitions(rows.sparkSession), *order).sortWithinPartitions(*order)
    return saved(spread.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("at")), "turns")


def with_faults(ordered: DataFrame) -> DataFrame:
    """conv_id, turn, role and `at` of each row, with its first fault: blank, duplicate, truncated or none."""
    same = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    ended = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    marked = ordered.select("conv_id", "turn", "role", "at", blank.alias("blank"), ended.alias("ended")).join(same, "at", "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("is_first").isNull(), "duplicate").when(~F.col("ended"), "truncated")
    return saved(marked.select("conv_id", "turn", "role", "at", fault.alias("fault")), "faults")


def in_chunks(marked: DataFrame) -> DataFrame:
    """conv_id, first (`at` of the first row), codes, is_last and the next chunk's first initial."""
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    rows = marked.select("conv_id", "at", F.shiftright("at", CHUNK_BITS).alias("chunk"), code.alias("code"), known.alias("initial"))
    listed = F.array_sort(F.collect_list(F.struct("at", "code", "initial")))
    text = lambda part: F.array_join(F.transform("rows", lambda r: r[part]), "")
    chunks = rows.groupBy("conv_id", "chunk").agg(listed.alias("rows")).select("conv_id", F.col("rows")[0]["at"].alias("first"), text("code").alias("codes"), text("initial").alias("initials"))
    following = F.lead(F.substring("initials", 1, 1)).over(Window.partitionBy("conv_id").orderBy("first"))  # one row a chunk
    pairs = F.concat("initials", F.coalesce(following, F.lit("")))
    legal = F.regexp_count(pairs, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    return saved(chunks.select("conv_id", "first", "codes", following.isNull().alias("is_last"), (F.length(pairs) - 1 - legal).alias("illegal")), "chunks")


def stitched(chunks: DataFrame) -> DataFrame:
    """`chunks` with the right costs at the end of each, up to a constant (at_end), and the state it is entered in."""
    end = F.array(*[F.lit(c) for c in AT_END])
    following = Window.partitionBy("conv_id").orderBy("first")
    parts = chunks.withColumn("parts", F.count("*").over(Window.partitionBy("conv_id"))).where("parts > 1").drop("parts")
    known = saved(parts.select("*", end.alias("at_end"), F.lit(None).cast("array<int>").alias("at_start"), F.lit(True).alias("stale")), "costs")
    while known.where("stale").limit(1).count():
        new = known.where("stale").select("first", "codes", "at_end").mapInArrow(_costs_at_start, "first long, new array<int>")
        met = known.join(new, "first", "left").withColumn("at_start", F.coalesce("new", "at_start"))
        met = met.withColumn("right", F.coalesce(F.lead("at_start").over(following), end))
        known = saved(met.select(*chunks.columns, F.col("right").alias("at_end"), "at_start", (F.col("right") != F.col("at_end")).alias("stale")), "costs")
    ways = known.select("first", "codes", "at_end").mapInArrow(_ways_through, "first long, way string")
    before = F.collect_list("way").over(following.rowsBetween(Window.unboundedPreceding, -1))
    state = F.aggregate(before, F.lit(NOTHING), lambda s, way: F.substring(way, s + 1, F.lit(1)).cast("int"))
    entered = known.join(ways, "first").select(*chunks.columns, "at_end", state.alias("state"))
    alone = chunks.join(known, "first", "left_anti").select("*", end.alias("at_end"), F.lit(NOTHING).alias("state"))
    return alone.unionByName(entered)


def repair(rows: DataFrame) -> Repair:
    """Repair the conversations in `rows` (conv_id, turn, role, text; other columns are left out).

    `rows` of the result: conv_id, at, place, role and text of the repaired conversations,
    in order of at and place; conversations that lose all rows are missing. `audits`: for each
    conversation gaps (numbers missing between its turns), blank, duplicate, truncated, illegal (neighbours
    other than system-user, user-assistant and assistant-user), cost, and audit, the
    initials of the edits in order. Of equally cheap edits, those with the least audit
    are made. `in_order` says what becomes of nulls and equal turns.
    """
    ordered = in_order(rows)
    marked = with_faults(ordered)
    chunks = in_chunks(marked)
    found = stitched(chunks).select("first", "codes", "at_end", "state", "is_last")
    made = saved(found.mapInArrow(_edits_made, "first long, edits array<string>, cost long"), "edits")

    per_row = made.select("first", F.posexplode("edits").alias("i", "made")).select((F.col("first") + F.col("i")).alias("at"), "made")
    steps = per_row.select("at", F.posexplode(F.regexp_extract_all("made", F.lit("D|K|[IR][ua]"), 0)).alias("place", "step")).where("step <> 'D'")
    role = F.when(F.col("step") == "K", F.col("role")).when(F.col("step").endswith("u"), "user").otherwise("assistant")
    text = F.when(F.col("step").startswith("I"), "").otherwise(F.col("text"))
    repaired = ordered.join(steps, "at").select("conv_id", "at", "place", role.alias("role"), text.alias("text"))

    fault = lambda name: F.count_if(F.col("fault") == name).alias(name)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    counts = marked.groupBy(F.col("conv_id").alias("id")).agg(gaps, fault("blank"), fault("duplicate"), fault("truncated"))
    letters = F.translate(F.array_join("edits", ""), "ua", "").alias("letters")
    parts = chunks.select("conv_id", "first", "illegal").join(made.select("first", "cost", letters), "first")
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("first", "letters"))), lambda c: c["letters"]), "")
    audits = parts.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), audit.alias("audit"))
    return Repair(repaired, counts.join(audits, F.col("id").eqNullSafe(F.col("conv_id"))).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))


def text_digests(rows: DataFrame) -> DataFrame:
    """conv_id and sha256 of each conversation's rows as `role:text`, joined by line feeds.

    `rows` as `repair` returns them. A digest needs its text in order, so one task reads
    each conversation, but as a stream of small batches.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").cast(pa.binary()).to_pylist(), strict=True):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
            yield _digest_rows(done)
        if digest is not None:
            yield _digest_rows([(current, digest.hexdigest())])

    lines = rows.select("conv_id", "at", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition(partitions(rows.sparkSession), "conv_id").sortWithinPartitions("conv_id", "at", "place")
    return ordered.select("conv_id", "line").mapInArrow(digests, "conv_id long, sha256 string")


def _digest_rows(rows: list[tuple[int | None, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])
