"""Sessions put together from parts, and files read in ranges of bytes."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from wordpulse.operators.files import file_lines, folder_lines
from wordpulse.operators.sessions import merged_sessions, record_sessions

RECORD = "part int, key binary, value binary, timestamp timestamp"


def test_sessions_of_parts_merge_into_those_of_all_records(spark):
    # Made up: three senders, pauses around the gap of 10 seconds, ties and values without words.
    pick = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for key in (b"", b"a", b"\xff"):
        at = 0.0
        for _ in range(150):
            at += pick.choice([0, 1, 9.999999, 10, 10.000001, 25])
            rows.append((pick.randrange(4), key, pick.choice([None, b"", b"two words", b"caf\xe9 x"]), start + dt.timedelta(seconds=at)))
    rows.append((0, None, b"no sender", start))
    expected = []
    for key in (b"", b"a", b"\xff"):
        last = None
        for _, _, value, at in sorted((r for r in rows if r[1] == key), key=lambda r: r[3]):
            if last is None or at - last >= dt.timedelta(seconds=10):
                expected.append([key, at, at, 0, 0])
            last = expected[-1][2] = at
            expected[-1][3] += 1
            expected[-1][4] += {None: 0, b"": 0, b"two words": 2, b"caf\xe9 x": 2}[value]
    pick.shuffle(rows)
    records = spark.createDataFrame(rows, RECORD)
    parts = [record_sessions(records.filter(F.col("part") == i), 10) for i in range(4)]
    merged = merged_sessions(parts[0].union(parts[1]).union(parts[2]).union(parts[3]), 10)
    for sessions in (record_sessions(records, 10), merged):
        assert sorted([bytes(r.key), *r[1:]] for r in sessions.collect()) == sorted(expected)


def test_files_cut_into_small_ranges_give_the_lines_of_whole_files(spark, tmp_path):
    # Made up: every kind of line end, at all places against the cuts, and ill-formed bytes.
    pick = random.Random(5)
    ends = [b"\n", b"\r\n", b"\r", b"\n\n", b"\r\n\r\n"]
    contents = {f"f{i}.txt": b"".join(b"x" * pick.randrange(12) + pick.choice([b"", b"\xff", "é".encode()]) + pick.choice(ends) for _ in range(40)) for i in range(6)}
    contents |= {"tail.txt": b"one\r\ntwo", "empty.txt": b"", "_DONE": b"marker\n", ".hidden": b"hidden\n"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    whole = file_lines(spark.createDataFrame(list(contents.items()), "path string, content binary"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "37")
    try:
        lines = folder_lines(spark, str(tmp_path))
        found = [(r.path.rsplit("/", 1)[1], r.line_no, r.line) for r in lines.collect()]
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 6
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(found) == sorted(tuple(r) for r in whole.collect())
