"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

import struct

import pytest
from pyspark.sql import functions as F

from wordpulse.functions import (
    bytes_to_long,
    decode_utf8,
    double_to_bytes,
    is_valid_utf8,
    key_value_line,
    long_to_bytes,
    value_line,
    word_array,
)
from wordpulse.operators.files import split_lines


def test_key_value_lines_keep_the_space(spark):
    rows = [("k", "v"), (None, "v"), ("k", None), (None, None), ("", "")]
    df = spark.createDataFrame(rows, "key string, value string")
    got = df.select(key_value_line("key", "value").alias("l"), value_line("value").alias("v")).collect()
    assert [r.l for r in got] == ["k v", " v", "k ", " ", " "]
    assert [r.v for r in got] == ["v", "v", "", "", ""]


@pytest.mark.parametrize(
    "line, words",
    [
        ("  hi,  there!", ["hi", "there"]),
        ("don't stop-me", ["don", "t", "stop", "me"]),
        ("snake_case 3.14", ["snake_case", "3", "14"]),
        ("Hi hi HI", ["Hi", "hi", "HI"]),
        ("café über", ["caf", "ber"]),
        ("日本語 😀", []),
        ("?!", []),
        ("", []),
        ("tab\there\r\nnext\rline", ["tab", "here", "next", "line"]),
    ],
)
def test_words_are_ascii_runs(spark, line, words):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(word_array("line").alias("w")).first().w == words


def test_null_line_has_no_words(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert df.select(F.explode(word_array("line"))).count() == 0


# Byte strings made up for the test: valid text, Latin-1 bytes, truncated and
# overlong sequences, an encoded surrogate, a code point above U+10FFFF.
ODD_BYTES = [
    b"plain",
    b"caf\xe9",
    b"a\xffb",
    b"\xe2\x82",
    b"\xe2\x82a",
    b"\xc0\xafz",
    b"\xed\xa0\x80x",
    b"\xf4\x90\x80\x80",
    b"\xef\xbb\xbfbom",
    b"ok\xc3\xa9",
    b"",
]


def test_decoding_matches_unicode_replacement_practice(spark):
    df = spark.createDataFrame([(b,) for b in ODD_BYTES] + [(None,)], "b binary")
    got = df.select(decode_utf8("b").alias("t"), is_valid_utf8("b").alias("ok")).collect()
    for raw, row in zip(ODD_BYTES + [None], got):
        if raw is None:
            assert row.t is None and row.ok is None
            continue
        assert row.t == raw.decode("utf-8", "replace")
        try:
            raw.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert row.ok == valid


def test_decoding_the_odd_table_matches_python(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/odd/topic_records.parquet")
    rows = df.select("key", "value", decode_utf8("key").alias("k"), decode_utf8("value").alias("v")).collect()
    assert rows
    for r in rows:
        for raw, text in ((r.key, r.k), (r.value, r.v)):
            assert text == (None if raw is None else bytes(raw).decode("utf-8", "replace"))


@pytest.mark.parametrize("n", [0, 1, 5, 65, -1, -(2**63), 2**63 - 1, 1234567890123])
def test_long_wire_bytes_round_trip(spark, n):
    df = spark.createDataFrame([(n,)], "n long")
    row = df.select(long_to_bytes("n").alias("b")).select("b", bytes_to_long("b").alias("back")).first()
    assert bytes(row.b) == struct.pack(">q", n)
    assert row.back == n


@pytest.mark.parametrize("x", [2.7, 0.0, -1.5, float("nan"), float("inf"), 3.759427225876093])
def test_double_wire_bytes(spark, x):
    df = spark.createDataFrame([(x,)], "x double")
    got = bytes(df.select(double_to_bytes("x").alias("b")).first().b)
    expected = bytes.fromhex("7FF8000000000000") if x != x else struct.pack(">d", x)
    assert got == expected


def test_bytes_to_long_needs_eight_bytes(spark):
    df = spark.createDataFrame([(b"\x00" * 7,), (None,), (b"\x00" * 9,)], "b binary")
    assert [r.v for r in df.select(bytes_to_long("b").alias("v")).collect()] == [None, None, None]


@pytest.mark.parametrize(
    "text, lines",
    [
        ("a\nb\r\nc\rd\n\ne\n", ["a", "b", "c", "d", "", "e"]),
        ("no end", ["no end"]),
        ("", []),
        ("\n", [""]),
        ("x\r\n\r\n", ["x", ""]),
        ("﻿bom\r", ["﻿bom"]),
    ],
)
def test_split_lines(spark, text, lines):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(split_lines(F.col("t")).alias("l")).first().l == lines


def test_other_line_ends_are_text(spark):
    from wordpulse.operators.files import split_lines

    rows = spark.createDataFrame([("a\n\u2028",), ("a\n\u0085",), ("a\n",)], "t string")
    assert [r[0] for r in rows.select(split_lines(F.col("t"))).collect()] == [["a", "\u2028"], ["a", "\u0085"], ["a"]]
