"""Streaming jobs on small hand-built micro-batches: windows, late rows,
running results, restarts from a checkpoint and keyed tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from wordpulse.sources.schemas import TOPIC_RECORD
from wordpulse.streaming import changes, jobs

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


class Replay:
    """Feeds one file per micro-batch and reruns a job from its checkpoint."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.source = f"{folder}/source"
        self.n = 0

    def add(self, rows):
        """rows: (value, seconds) pairs, written as one file of topic records."""
        records = [(None, v.encode(), "t", 0, self.n * 100 + i, at(s), 0) for i, (v, s) in enumerate(rows)]
        self.spark.createDataFrame(records, TOPIC_RECORD).coalesce(1).write.mode("overwrite").parquet(
            f"{self.source}/b{self.n:04d}"
        )
        self.n += 1

    def stream(self):
        return self.spark.readStream.schema(TOPIC_RECORD).option("recursiveFileLookup", "true").parquet(self.source)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_running_word_counts_are_appended_and_folded(spark, scratch):
    replay = Replay(spark, scratch)
    table = f"{scratch}/counts"
    for rows in ([("a b a", 0)], [("b c", 1)], [("...", 2)], [("a", 3)]):
        replay.add(rows)
        run(jobs.running_word_count_table(replay.stream(), table, f"{scratch}/c", available_now=True))
    assert {r.word: r["count"] for r in changes.counts(spark, table).collect()} == {"a": 3, "b": 2, "c": 1}
    assert {r.word: r["count"] for r in changes.counts(spark, table, 0).collect()} == {"a": 2, "b": 1}
    # The last batch wrote only its own word.
    assert [r.word for r in spark.read.parquet(f"{table}/changes/batch=3").collect()] == ["a"]


def test_folded_counts_equal_all_changes(spark, scratch):
    total = {}
    for batch in range(7):
        rows = [(f"w{(batch * i) % 5}", batch - 2) for i in range(4)]
        for _ in range(2):  # each batch is repeated, as after a failure
            changes.append_counts(spark.createDataFrame(rows, "word string, count bigint"), scratch, batch, fold_every=3)
        for word, n in rows:
            total[word] = total.get(word, 0) + n
        assert {r.word: r["count"] for r in changes.counts(spark, scratch).collect()} == {w: n for w, n in total.items() if n}
    assert spark.read.parquet(f"{scratch}/sums").select("until").distinct().count() == 2


def test_counts_follow_replaced_and_withdrawn_messages(spark, scratch):
    pick = random.Random(4)
    rows = [
        (pick.choice([None, b"", b"ann", b"bo"]), pick.choice([None, b"", b"x y", b"y z", b"ann x"]), "t", pick.randrange(2), i, at(pick.randrange(20)), 0)
        for i in range(40)
    ]
    seen = []
    for batch in range(5):
        new = pick.sample(rows, 8)  # some arrive again, and most out of order
        seen += new
        spark.createDataFrame(new, TOPIC_RECORD).coalesce(1).write.parquet(f"{scratch}/source/b{batch}")
        stream = spark.readStream.schema(TOPIC_RECORD).option("recursiveFileLookup", "true").parquet(f"{scratch}/source")
        run(jobs.latest_message_counts_job(stream, f"{scratch}/latest", f"{scratch}/c", available_now=True))
        latest = {}
        for r in sorted(seen, key=lambda r: (r[5], r[3], r[4])):
            latest[r[0]] = r[1]
        expected = Counter(w for k, v in latest.items() if k is not None and v is not None for w in (k + b" " + v).decode().split())
        assert {r.word: r["count"] for r in changes.counts(spark, f"{scratch}/latest/counts").collect()} == expected


def test_ingest_table_never_duplicates(spark, scratch):
    replay = Replay(spark, scratch)
    table = f"{scratch}/records"
    replay.add([("one", 0), ("two", 1)])
    run(jobs.topic_ingest_job(replay.stream(), table, f"{scratch}/c", available_now=True))
    # A later batch repeats a record already landed.
    spark.createDataFrame([(None, b"one", "t", 0, 0, at(0), 0)], TOPIC_RECORD).write.parquet(f"{replay.source}/b9999")
    run(jobs.topic_ingest_job(replay.stream(), table, f"{scratch}/c", available_now=True))
    rows = spark.read.parquet(table).select("offset", "value", "valid_utf8").collect()
    assert sorted((r.offset, r.value, r.valid_utf8) for r in rows) == [(0, "one", True), (1, "two", True)]


def test_streams_read_tables_stored_as_folders(spark, scratch):
    from wordpulse.plans import streams

    rows = [(None, f"w{i} x".encode(), "chat-lines", 0, i, at(i), 0) for i in range(20)]
    spark.createDataFrame(rows, TOPIC_RECORD).repartition(4).write.parquet(f"{scratch}/tables/topic_records.parquet")
    spark.range(3).write.parquet(f"{scratch}/tables/other.parquet")
    assert streams.running_word_count_table(spark, f"{scratch}/tables").where("word = 'x'").first()["count"] == 20
