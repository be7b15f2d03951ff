"""Jobs that run again: nothing is counted or published twice, and empty input gives no rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from wordpulse.plans import files, reading, streams, words
from wordpulse.sources.schemas import OFFSET_COMMIT, READ_LOG, TOPIC_RECORD
from wordpulse.sources.tables import read_table
from wordpulse.streaming.tables import insert_new

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def record(offset: int, value: str, second: float = 0, partition: int = 0):
    return (None, value.encode(), "chat-lines", partition, offset, T0 + dt.timedelta(seconds=second), 0)


def read(offset: int, hour: int, partition: int = 0):
    return ("chat-lines", partition, offset, T0, T0 + dt.timedelta(hours=hour))


FAILS = set()


def test_resumed_top_k_adds_only_new_records(spark, scratch):
    commits = spark.createDataFrame([("g", "chat-lines", 0, 1, T0, None)], OFFSET_COMMIT)
    rows = [record(0, "consumed"), record(1, "a b"), record(1, "a b")]
    for extra, want in [([], {("a", 1), ("b", 1)}), ([], {("a", 1), ("b", 1)}), ([record(2, "b")], {("b", 2), ("a", 1)})]:
        rows += extra
        got = streams.resume_top_k(spark.createDataFrame(rows, TOPIC_RECORD), commits, scratch, "g")
        assert {(r.word, r["count"]) for r in got.collect()} == want


def test_positions_after_each_run_equal_those_of_one_run(spark, scratch):
    records = spark.createDataFrame([record(o, f"w{o}") for o in (3, 5, 8, 9)], TOPIC_RECORD)
    # Offset 8 is read ahead of 5, and again later; 9 is read last.
    log = [read(3, 1), read(8, 1), read(8, 2), read(5, 3), read(9, 4)]
    for n in (3, 3, 5):
        reading.commit_positions(records, spark.createDataFrame(log[:n], READ_LOG), scratch)
    got = {(r.next_offset, r.committed_at) for r in spark.read.parquet(f"{scratch}/commits").collect()}
    hours = {h: (T0 + dt.timedelta(hours=h)).replace(tzinfo=None) for h in (1, 3, 4)}
    assert got == {(5, hours[1]), (9, hours[3]), (10, hours[4])}
    counted = spark.read.parquet(f"{scratch}/counts").groupBy("word").agg(F.sum("count").alias("n")).collect()
    assert {(r.word, r.n) for r in counted} == {("w3", 1), ("w5", 1), ("w8", 1), ("w9", 1)}


def test_running_jobs_resume_with_the_same_result(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    for job in (streams.sender_running_stats_job, streams.landed_lines_publish_job):
        work = f"{scratch}/{job.__name__}"
        assert rows_of_spark(job(spark, folder, work)) == rows_of_spark(job(spark, folder, work))


def test_landed_lines_equal_the_batch_scan(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = streams.landed_lines_publish_job(spark, folder).select(
        "path", F.conv(F.hex("key"), 16, 10).cast("long").alias("line_no"), F.col("value").cast("string").alias("line")
    )
    assert rows_of_spark(got) == rows_of_spark(files.text_lines_scan(spark, folder).select("path", "line_no", "line"))


def test_a_batch_over_many_folders_is_inserted_once(spark, scratch):
    rows = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") % 400).alias("part"))
    for _ in range(2):
        insert_new(rows, f"{scratch}/table", ["k"], ["part"])
    assert spark.read.parquet(f"{scratch}/table").count() == 1000


def test_words_by_reading_time_sum_to_all_words(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = streams.top_k_words_processing_time(spark, folder, k=1_000_000).agg(F.sum("count")).first()[0]
    rows = read_table(spark, folder, "topic_records").filter("topic = 'chat-lines'")
    lines = words.to_lines(rows.dropDuplicates(["topic", "partition", "offset"]))
    assert got == words.to_words(lines).count()
