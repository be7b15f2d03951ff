"""Estimates checked against exact answers on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from wordpulse.plans import approx, words
from wordpulse.operators.records import distinct_records
from wordpulse.operators.windows import hour_start
from wordpulse.functions.text import decode_utf8
from wordpulse.sources.tables import read_table


def _within(estimate: int, exact: int) -> tuple[bool, bool]:
    if exact < 100:
        return abs(estimate - exact) <= 2, abs(estimate - exact) <= 2
    err = abs(estimate - exact) / exact
    return err <= 0.05, err <= 0.15


def test_distinct_words_per_window(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    est = approx.approx_distinct_words_per_window(spark, folder)
    exact = words.window_activity(spark, folder).filter("words > 0").select("window_start", "distinct_words")
    rows = est.join(exact.withColumnRenamed("distinct_words", "exact"), "window_start", "full").collect()
    assert rows and all(r.distinct_words is not None and r.exact is not None for r in rows)
    checks = [_within(r.distinct_words, r.exact) for r in rows]
    assert all(wide for _, wide in checks)
    assert sum(tight for tight, _ in checks) >= 0.95 * len(checks)


def test_distinct_keys_per_hour(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    est = approx.approx_distinct_keys_per_hour(spark, folder)
    recs = distinct_records(read_table(spark, folder, "topic_records"), "chat-lines", ["key", "timestamp"])
    exact = recs.groupBy(hour_start("timestamp").alias("hour_start")).agg(
        F.count_distinct(decode_utf8("key")).alias("exact")
    )
    rows = est.join(exact, "hour_start", "full").collect()
    assert rows and all(r.distinct_keys is not None and r.exact is not None for r in rows)
    assert all(_within(r.distinct_keys, r.exact)[1] for r in rows)


def test_heavy_hitters(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {r.word: r["count"] for r in words.word_count(spark, folder).collect()}
    n = sum(exact.values())
    c5 = sorted(exact.values(), reverse=True)[4]
    got = approx.approx_top_k_words(spark, folder).collect()
    assert [r.rank for r in got] == [1, 2, 3, 4, 5]
    for r in got:
        assert abs(r["count"] - exact[r.word]) <= 0.001 * n
        assert exact[r.word] >= c5 - 0.002 * n
    listed = {r.word for r in got}
    assert all(w in listed for w, c in exact.items() if c > c5 + 0.002 * n)


def test_length_quantiles(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    hist = {r.length: r.occurrences for r in words.word_length_histogram(spark, folder).collect()}
    n = sum(hist.values())
    got = {r.q: r.length for r in approx.approx_word_length_quantiles(spark, folder).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, length in got.items():
        at_most = sum(c for l, c in hist.items() if l <= length) / n
        below = sum(c for l, c in hist.items() if l < length) / n
        assert at_most >= q - 0.01 and below <= q + 0.01
