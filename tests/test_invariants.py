"""Invariants across queries: totals agree, summaries merge exactly, and
results do not depend on how the input is partitioned or split."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import functions as F

from wordpulse.operators import aggregates as agg
from wordpulse.operators.records import record_words
from wordpulse.plans import consumers, words
from wordpulse.sources.tables import read_table


def test_counts_sum_to_occurrences(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    total = words.word_count(spark, folder).agg(F.sum("count")).first()[0]
    merged = words.length_stats_merge(spark, folder).first()
    hist = words.word_length_histogram(spark, folder).agg(
        F.sum("occurrences").alias("n"), F.sum(F.col("occurrences") * F.col("length")).alias("chars")
    ).first()
    assert total == merged.word_count == hist.n
    assert merged.sum_length == hist.chars
    assert abs(merged.avg_length - words.avg_word_length(spark, folder).first().avg_length) < 1e-12


def test_merging_split_summaries_equals_whole(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    hourly = words.length_stats_hourly(spark, folder, output=f"{scratch}/all")
    # Split the summary into two tables, as two runs or shards would write it.
    hourly.filter(F.hour("hour_start") % 2 == 0).write.parquet(f"{scratch}/even")
    hourly.filter(F.hour("hour_start") % 2 == 1).write.parquet(f"{scratch}/odd")
    split = words.length_stats_merge(spark, folder, summaries=[f"{scratch}/even", f"{scratch}/odd"]).first()
    whole = words.length_stats_merge(spark, folder).first()
    assert split == whole


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    records = read_table(spark, folder, "topic_records")
    shuffled = records.repartition(13, F.rand(7))
    a = agg.word_count(record_words(records)).collect()
    b = agg.word_count(record_words(shuffled)).collect()
    assert sorted(a) == sorted(b)
    la = agg.longest_word(record_words(records)).collect()
    lb = agg.longest_word(record_words(shuffled)).collect()
    assert la == lb


def test_rewinds_do_not_depend_on_the_blocks_of_time(spark):
    # Made-up commits: ties in time, a move back within a block and one across blocks.
    steps = [(0, 5), (0, 3), (1, 4), (2, 9), (7, 8), (7, 9), (30, 10), (31, 10), (90, 1)]
    rows = [("g", "t", 0, offset, datetime.fromtimestamp(second, UTC)) for second, offset in steps]
    commits = spark.createDataFrame(rows * 2, "group_id string, topic string, partition int, next_offset long, committed_at timestamp")
    for seconds in (1, 10, 3600):
        found = consumers.rewinds_of(commits, seconds).collect()
        assert sorted((r.next_offset, r.prior_max_offset) for r in found) == [(1, 10), (4, 5), (8, 9)]
