"""Ranges of offsets against plain sets, and jobs that remember and bound what they read by them."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from compare import rows_of_spark
from wordpulse.operators import ranges
from wordpulse.plans import reading, records
from wordpulse.sources.schemas import READ_LOG, TOPIC_RECORD
from wordpulse.streaming.state import BatchState

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
OFFSETS = "topic string, partition int, offset bigint"


def record(offset, value="a", partition=0, topic="chat-lines"):
    return (None, value.encode(), topic, partition, offset, T0, 0)


@pytest.mark.parametrize("bits", [2, 12])
def test_ranges_hold_exactly_the_offsets_read(spark, monkeypatch, bits):
    monkeypatch.setattr(ranges, "COMPARED", bits)
    monkeypatch.setattr(ranges, "NUMBERED", bits + 1)
    pick = random.Random(bits)
    seen = [("t", p, o) for p in range(3) for o in range(60) if pick.random() < (0.3, 0.9, 1)[p]]
    found = ranges.ranges_of(spark.createDataFrame(seen * 2, OFFSETS))
    got = [(r.topic, r.partition, o) for r in found.collect() for o in range(r.first_offset, r.last_offset + 1)]
    assert sorted(got) == sorted(seen)
    assert found.where("partition = 2").count() == 1
    every = [("t", p, o) for p in range(4) for o in range(-3, 70)]
    left = ranges.outside(spark.createDataFrame(every, OFFSETS), found).collect()
    assert sorted(map(tuple, left)) == sorted(set(every) - set(seen))


@pytest.fixture()
def few_tasks(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_ordered_batches_leave_one_range_a_partition(spark, scratch, few_tasks):
    state, read = BatchState(scratch), []
    for batch in range(100):
        rows = [("t", p, batch * 2 + i) for p in (0, 1) for i in (0, 1)] + ([("t", 0, batch)] if batch % 25 == 24 else [])  # some are redelivered
        table = spark.createDataFrame(rows, OFFSETS).coalesce(1)
        if batch % 25 == 24:
            read += map(tuple, state.unread(table, batch).collect())
            assert len(read) == (batch + 1) // 25 * 4
        state.remember(table, batch)
    last = spark.read.parquet(state.path("ranges", 99)).collect()
    assert sorted((r.partition, r.first_offset, r.last_offset) for r in last) == [(0, 0, 199), (1, 0, 199)]


def test_ranges_after_several_runs_equal_those_of_one(spark, scratch, monkeypatch, few_tasks):
    monkeypatch.setattr(reading, "NUMBERED", 2)
    pick = random.Random(9)
    rows = [(p, o) for p in (0, 1) for o in range(40) if pick.random() < 0.8]  # offsets may be missing
    table = spark.createDataFrame([record(o, partition=p) for p, o in rows] * 2, TOPIC_RECORD)
    log = [("chat-lines", p, o, T0, T0 + dt.timedelta(hours=min(9, o // 8 + pick.choice([0, 0, 0, 1, 3])))) for p, o in rows if pick.random() < 0.95]
    for hour in (2, 5, 5, 9):
        part = [r for r in log if r[4] <= T0 + dt.timedelta(hours=hour)]
        reading.keep_read_ranges(table, spark.createDataFrame(part, READ_LOG), f"{scratch}/steps")
    reading.keep_read_ranges(table, spark.createDataFrame(log, READ_LOG), f"{scratch}/once")
    steps, once = (spark.read.parquet(f"{scratch}/{name}/ranges").drop("run") for name in ("steps", "once"))
    assert rows_of_spark(steps) == rows_of_spark(once)

    expected = set()
    for hour in range(10):
        now = T0 + dt.timedelta(hours=hour)
        for p in {r[1] for r in log if r[4] == now}:
            read, run = {r[2] for r in log if r[1] == p and r[4] <= now}, []
            for o in [o for q, o in rows if q == p] + [None]:
                if o in read:
                    run.append(o)
                elif run:
                    expected.add((now.replace(tzinfo=None), p, run[0], run[-1], len(run)))
                    run = []
    assert {tuple(r) for r in once.collect()} == expected
