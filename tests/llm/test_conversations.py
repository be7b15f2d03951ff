"""Conversation repair against trying all edits, with odd rows that the tests build."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from wordpulse.llm import conversations

PLAIN = re.compile("(s?(ua)+)?")


def plain_repair(rows):
    """Faults, cost, audit and text of one conversation, by a search over all edits."""
    rows = sorted(((t, r or " " if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, kept = heapq.heappop(queue)
        if i == len(rows) and PLAIN.fullmatch(roles):
            break
        state = (i, roles[-1:] + str(bool(roles)))
        if state in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", i, roles + role[0], (*kept, role + ":")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, roles, kept))
            if faults[i] not in ("blank", "duplicate"):
                more = 5 * (faults[i] == "truncated")
                heapq.heappush(queue, (cost + more, audit + "K", i + 1, roles + role[0], (*kept, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 1, audit + "R", i + 1, roles + new[0], (*kept, f"{new}:{text}")))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest()


def made_up(seed: int, lengths: list[int]):
    """Invented chat turns with every fault, null roles, texts and turns, and turns that repeat."""
    pick = random.Random(seed)
    rows = []
    for conv_id, length in enumerate(lengths):
        for turn in range(length):
            role = pick.choice(["user", "assistant"] * 4 + ["system", "tool", None]) if pick.random() < 0.4 else ("user", "assistant")[turn % 2]
            text = pick.choice(["Yes.", "No!\n", "Why", "", " \t", None, "Ça va?", f"Turn {turn}.", f"Turn {turn}.", f"Turn {turn}.", f"Cut {turn}"])
            rows.append((conv_id, None if pick.random() < 0.05 else turn + pick.choice([0, 0, 0, 1]), role, text))
    return rows


def found(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    result = conversations.repair(table.selectExpr("*", "1 as at", "2 as first", "3 as edits"))
    digests = {r.conv_id: r.sha256 for r in conversations.text_digests(result.rows).collect()}
    return {r.conv_id: (*r[1:], digests.get(r.conv_id, hashlib.sha256().hexdigest())) for r in result.audits.collect()}


def expected(rows):
    by_id = {}
    for conv_id, *row in rows:
        by_id.setdefault(conv_id, []).append(row)
    return {conv_id: plain_repair(part) for conv_id, part in by_id.items()}


def test_repairs_are_the_cheapest(spark):
    rows = made_up(3, [1, 2, 3, 4, 5, 6, 7, 8, 9] * 12)
    assert found(spark, rows) == expected(rows)


@pytest.mark.parametrize("bits", [1, 3])
def test_long_conversations_are_stitched_from_chunks(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "CHUNK_BITS", bits)
    rows = made_up(bits, [40, 1, 20, 2])
    # Made up: replies alone, so that costs at the end reach all chunks before.
    rows += [(9, i, "assistant", f"Reply {i}.") for i in range(12)]
    assert found(spark, rows) == expected(rows)


def test_copies_and_rows_without_a_conversation(spark):
    rows = [(None, 1, "user", "Hello."), (None, 2, "assistant", "Hello.")] + [(4, 7, "user", "Same.")] * 50
    result = found(spark, rows)
    assert result == expected(rows)
    assert result[4][2] == 49
    assert found(spark, []) == {}
