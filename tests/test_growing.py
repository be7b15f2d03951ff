"""Jobs that append to tables batch by batch: several runs leave what one run would."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from wordpulse.plans import growing
from wordpulse.sources.schemas import READ_LOG, TOPIC_RECORD
from wordpulse.sources.tables import read_table

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job", [growing.hourly_digest_job, growing.word_count_changes_job, growing.word_dictionary_job, growing.launched_running_jobs], ids=lambda j: j.__name__)
def test_several_runs_equal_one(spark, data_dir, scratch, job):
    source = f"{data_dir}/sf0.001"
    log = read_table(spark, source, "read_log")
    noon = F.lit("2024-05-06 12:00:00").cast("timestamp")
    read_table(spark, source, "topic_records").write.parquet(f"{scratch}/topic_records.parquet")
    read_table(spark, source, "launch_requests").write.parquet(f"{scratch}/launch_requests.parquet")
    log.filter(F.col("batch_at") < noon).write.parquet(f"{scratch}/read_log.parquet")
    first = rows_of_spark(job(spark, scratch, f"{scratch}/work"))
    assert rows_of_spark(job(spark, scratch, f"{scratch}/work")) == first
    log.filter(F.col("batch_at") >= noon).write.mode("append").parquet(f"{scratch}/read_log.parquet")
    last = rows_of_spark(job(spark, scratch, f"{scratch}/work"))
    assert last == rows_of_spark(job(spark, source, f"{scratch}/once"))
    assert set(first) < set(last)


def test_a_slow_partition_keeps_its_hour_open(spark, scratch):
    hour = lambda h: T0 + dt.timedelta(hours=h)
    # Made up: partition 0 is far ahead; partition 1 passes the first hour in the third batch; a record comes too late.
    reads = [(0, 0, "aa", 0.1, 1), (0, 1, "b", 5, 6), (1, 0, "slow", 0.2, 7), (1, 1, "c", 1.5, 8), (1, 2, "late", 0.3, 9), (0, 2, "wrong clock", 50, 9)]
    spark.createDataFrame([(None, w.encode(), "chat-lines", p, o, hour(t), 0) for p, o, w, t, _ in reads], TOPIC_RECORD).write.parquet(f"{scratch}/topic_records.parquet")
    spark.createDataFrame([("chat-lines", p, o, hour(b), hour(b)) for p, o, _, _, b in reads], READ_LOG).write.parquet(f"{scratch}/read_log.parquet")
    got = growing.hourly_digest_job(spark, scratch, f"{scratch}/work").collect()
    assert [(r.hour_start, r.completed_at, r.records, r.words, r.avg_length, r.longest_word) for r in got] == [
        (hour(0).replace(tzinfo=None), hour(8).replace(tzinfo=None), 2, 2, 3.0, "slow")]
    assert [(r.partition, r.offset) for r in spark.read.parquet(f"{scratch}/work/late").collect()] == [(1, 2)]


def test_tokens_decode_to_the_words(spark, data_dir, scratch):
    from wordpulse.plans.records import words_table

    source = f"{data_dir}/sf0.001"
    dictionary = growing.word_dictionary_job(spark, source, scratch)
    decoded = spark.read.parquet(f"{scratch}/tokens").join(dictionary, "word_id").select("partition", "offset", "position", "word")
    read = growing.first_reads(read_table(spark, source, "read_log"))
    expected = words_table(read_table(spark, source, "topic_records")).join(read, ["partition", "offset"], "left_semi")
    assert rows_of_spark(decoded) == rows_of_spark(expected.select("partition", "offset", "position", "word"))
