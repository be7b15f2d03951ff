"""Queries whose text output DuckDB cannot state (it has no U+FFFD repair),
checked against plain-Python versions over the odd tables."""

from __future__ import annotations

import re

from wordpulse.plans import files, records

WORD = re.compile(r"[A-Za-z0-9_]+")


def _text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def _chat_records(spark, folder):
    rows = spark.read.parquet(f"{folder}/topic_records.parquet").filter("topic = 'chat-lines'").collect()
    return {(r.partition, r.offset): r for r in rows}


def test_topic_scan_and_lines(spark, data_dir):
    folder = f"{data_dir}/odd"
    raw = _chat_records(spark, folder)
    scan = records.topic_scan(spark, folder).collect()
    assert len(scan) == len(raw)
    for r in scan:
        src = raw[(r.partition, r.offset)]
        assert (r.key, r.value, r.ts, r.timestamp_type) == (_text(src.key), _text(src.value), src.timestamp, src.timestampType)
    lines = {(r.partition, r.offset): r.line for r in records.lines_key_value(spark, folder).collect()}
    values = {(r.partition, r.offset): r.line for r in records.lines_value_only(spark, folder).collect()}
    for ident, src in raw.items():
        assert lines[ident] == (_text(src.key) or "") + " " + (_text(src.value) or "")
        assert values[ident] == (_text(src.value) or "")


def test_tokenize_positions(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    raw = _chat_records(spark, folder)
    expected = set()
    for (p, o), src in raw.items():
        line = (_text(src.key) or "") + " " + (_text(src.value) or "")
        for i, w in enumerate(WORD.findall(line)):
            expected.add((p, o, i, w, src.timestamp))
    got = records.tokenize(spark, folder, output=f"{scratch}/words").collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected


def test_text_lines_scan(spark, data_dir):
    folder = f"{data_dir}/odd"
    expected = set()
    for f in spark.read.parquet(f"{folder}/landed_files.parquet").collect():
        name = f.path.rsplit("/", 1)[-1]
        if name.startswith(("_", ".")):
            continue
        text = _text(f.content)
        parts = re.split(r"\r\n|\r|\n", text)
        if text == "" or text.endswith(("\r", "\n")):
            parts = parts[:-1]
        expected |= {(f.path, i + 1, line) for i, line in enumerate(parts)}
    got = files.text_lines_scan(spark, folder).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected
