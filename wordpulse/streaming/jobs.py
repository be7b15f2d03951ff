"""The streaming word jobs: record stream in, results published per micro-batch.

Every job takes a streaming DataFrame in the topic record layout (Spark's
Kafka source, or files of the same layout), a sink and a checkpoint folder,
and returns the started StreamingQuery. Results are published from
`foreachBatch`, keyed by the micro-batch id, so a batch retried after a
failure replaces its own output. The checkpoint holds offsets and state, so
a restarted job resumes where it stopped without losing or double-counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordpulse.functions.text import decode_utf8, key_value_line, word_array, word_chars_of, word_count_of
from wordpulse.functions.wire import double_to_bytes, long_to_bytes, text_to_bytes
from wordpulse.operators.aggregates import mean_length, word_count
from wordpulse.operators.files import data_files, file_lines, split_lines
from wordpulse.operators.ranges import positions
from wordpulse.operators.records import line_column, select_topic, to_words
from wordpulse.operators.sessions import SESSION, merged_sessions, record_sessions
from wordpulse.operators.topk import rank_top_k
from wordpulse.operators.windows import seconds_interval
from wordpulse.sources.topics import TopicSink
from wordpulse.streaming.changes import append, append_counts, folded
from wordpulse.streaming.closing import closing_windows
from wordpulse.streaming.state import BatchState
from wordpulse.streaming.tables import insert_new, table_exists
from wordpulse.streaming.words import timed_lines, timed_records, timed_words



def empty_key():
    """Zero bytes: the key running results are published under (never null)."""
    return F.encode(F.lit(""), "UTF-8")


# Batch id under which a bounded run publishes its closing default value.
FINAL_BATCH_ID = -1


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def await_end(query: StreamingQuery) -> None:
    """Wait until a bounded query has read all its input; raises if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


# ---------------------------------------------------------------- top-k words


def windowed_counts(words: DataFrame, seconds: int = 5) -> DataFrame:
    """(window, word, count) of a timed word stream; with a watermark on `ts`
    and append mode each window is emitted once, after it closes."""
    window = F.col("window") if "window" in words.columns else F.window("ts", seconds_interval(seconds)).alias("window")
    return words.groupBy(window, "word").agg(
        F.count(F.lit(1)).alias("count")
    )


def rank_closed_windows(counts: DataFrame, k: int) -> DataFrame:
    """Top-k rows of every window in one micro-batch of closed-window counts.

    A window's counts all close in the same micro-batch, so ranking a batch
    ranks whole windows. The rank filter runs as a batch query with a
    partial top-k before its shuffle.
    """
    flat = counts.select(F.col("window.start").alias("window_start"), "word", "count")
    ranked = rank_top_k(flat, k, ["window_start"])
    return ranked.select(
        "window_start", "rank", "word", "count", text_to_bytes("word").alias("key"), long_to_bytes("count").alias("value")
    )


def top_k_words_query(
    words: DataFrame, sink: TopicSink, checkpoint: str, k: int = 5, seconds: int = 5,
    available_now: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Publish the k most frequent words of each closed window of a timed word stream."""
    counts = windowed_counts(words, seconds)

    def publish(batch: DataFrame, batch_id: int) -> None:
        sink.publish(rank_closed_windows(batch, k), batch_id)

    writer = counts.writeStream.outputMode("append").foreachBatch(publish)
    return _start(writer, checkpoint, available_now, processing_time)


def top_k_words_job(
    records: DataFrame,
    sink: TopicSink,
    checkpoint: str,
    k: int = 5,
    seconds: int = 5,
    topic: str | None = None,
    watermark_delay: str = "0 seconds",
    include_key: bool = True,
    time_basis: str = "event",
    heartbeat: DataFrame | None = None,
    deduplicate: bool = True,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Topic in, k most frequent words per tumbling window out.

    Windows close when the watermark (latest record time minus the delay)
    passes their end; records arriving after that are dropped. Records of open windows
    wait in the shared folder, and a closed window is counted as a table. Each message
    is keyed by the word's UTF-8 bytes with the count as an 8-byte long.

    `heartbeat`, a stream of (ts) rows such as a `rate` source stamped with
    the clock, keeps windows closing while the topic is idle; use it with the
    processing-time basis only, or a replayed backlog turns late. `records` must
    then hold each record once, as those of brokers or of `read_once_job` do.
    """
    if heartbeat is None and time_basis == "event":

        def publish(closed: DataFrame, batch_id: int) -> None:
            sink.publish(rank_closed_windows(windowed_counts(timed_words(timed_lines(closed, include_key)), seconds), k), batch_id)

        add = closing_windows(f"{checkpoint.rstrip('/')}/kept", seconds, watermark_delay, deduplicate, publish)
        return _start(timed_records(records, topic).writeStream.foreachBatch(add), checkpoint, available_now, processing_time)
    if heartbeat is None:
        recs = timed_records(records, topic, time_basis, watermark_delay, deduplicate, seconds)
        lines = timed_lines(recs, include_key)
    else:
        recs = timed_records(records, topic, time_basis)
        beats = heartbeat.select("ts", F.lit("").alias("line"))
        lines = timed_lines(recs, include_key).unionByName(beats).withWatermark("ts", watermark_delay)
    return top_k_words_query(timed_words(lines), sink, checkpoint, k, seconds, available_now, processing_time)


def window_counts_job(
    records: DataFrame,
    sink: TopicSink,
    checkpoint: str,
    seconds: int = 5,
    topic: str | None = None,
    watermark_delay: str = "0 seconds",
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Publish each window's word counts once, when the watermark passes its end.

    Records arriving after their window closed are dropped (find them with
    `plans.records.late_by_arrival`).
    """

    def publish(closed: DataFrame, batch_id: int) -> None:
        rows = windowed_counts(timed_words(timed_lines(closed)), seconds).select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "word", "count"
        )
        sink.publish(rows.select("*", text_to_bytes("word").alias("key"), long_to_bytes("count").alias("value")), batch_id)

    add = closing_windows(f"{checkpoint.rstrip('/')}/kept", seconds, watermark_delay, True, publish)
    return _start(timed_records(records, topic).writeStream.foreachBatch(add), checkpoint, available_now, processing_time)


# ------------------------------------------------------------- running results


def _publish_running(sink: TopicSink, shape, marker: str | None):
    """foreachBatch function publishing the running result rows of a batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Spark calls this for empty micro-batches too; a running result is
        # one row, so caching it for the emptiness check is cheap.
        rows = shape(batch).persist()
        try:
            if rows.isEmpty():
                return
            sink.publish(rows, batch_id)
            if marker is not None:
                batch.sparkSession.range(1).write.mode("overwrite").parquet(marker)
        finally:
            rows.unpersist()

    return publish


def longest_word_job(
    records: DataFrame, sink: TopicSink, checkpoint: str, topic: str | None = None,
    include_key: bool = True, available_now: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Keep publishing the longest word seen so far under an empty key.

    The running arg-max keeps one row of state and never expires. A batch
    that brings no word updates nothing, so nothing is published for it.
    Repeated records cannot change a maximum, so no de-duplication state is
    kept.
    """
    recs = timed_records(records, topic)
    words = timed_words(timed_lines(recs, include_key))
    best = words.groupBy(F.lit("").alias("name")).agg(
        F.min(F.struct((-F.length("word")).alias("neg_length"), F.col("word").alias("word"))).alias("best")
    )

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select(
            empty_key().alias("key"),
            text_to_bytes("best.word").alias("value"),
            F.col("best.word").alias("word"),
            (-F.col("best.neg_length")).cast("int").alias("length"),
        )

    writer = best.writeStream.outputMode("update").foreachBatch(_publish_running(sink, shape, None))
    return _start(writer, checkpoint, available_now, processing_time)


def sender_stats_job(
    records: DataFrame, sink: TopicSink, checkpoint: str, topic: str | None = None,
    available_now: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Keep publishing, under each sender's key, the longest word and mean word length of its texts so far.

    A record is reduced to its longest word and two totals before it meets
    the state, which holds one row a key. Only keys that brought words in a
    batch are published for it. `records` holds each record once, as those of
    brokers or of `read_once_job` do.
    """
    recs = timed_records(records, topic)
    words = recs.select(decode_utf8("key").alias("key"), word_array(line_column(include_key=False)).alias("words")).filter(F.size("words") > 0)
    order = F.transform("words", lambda w: F.struct((-F.length(w)).alias("neg_length"), w.alias("word")))
    stats = words.select(
        "key", F.array_min(order).alias("best"), word_count_of("words").alias("n"), word_chars_of("words").alias("chars")
    ).groupBy("key").agg(F.min("best").alias("best"), F.sum("chars").alias("sum_length"), F.sum("n").alias("word_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        avg = mean_length("sum_length", "word_count")
        rows = batch.select(
            text_to_bytes("key").alias("key"),
            text_to_bytes(F.to_json(F.struct(F.col("best.word").alias("longest_word"), avg.alias("avg_length")))).alias("value"),
            F.col("best.word").alias("longest_word"),
            avg.alias("avg_length"),
        )
        sink.publish(rows, batch_id)

    return _start(stats.writeStream.outputMode("update").foreachBatch(publish), checkpoint, available_now, processing_time)


def avg_word_length_job(
    records: DataFrame,
    sink: TopicSink,
    checkpoint: str,
    without_defaults: bool = False,
    topic: str | None = None,
    deduplicate: bool = True,
    include_key: bool = True,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep publishing the mean length of all word occurrences seen so far.

    Each record is reduced to two totals, so words never become rows. Sums and
    counts are merged, never averages. A batch that brings no word publishes
    nothing. Redelivered records are told by the ranges of offsets read so far;
    brokers never repeat an offset, so jobs reading them can pass deduplicate=False.
    The value is the mean as an 8-byte big-endian double under an empty key. Unless
    `without_defaults`, a bounded run that saw no word at all publishes NaN once
    it ends (see `finish_avg_word_length`).
    """
    state = BatchState(f"{checkpoint.rstrip('/')}/kept")
    arrays = timed_records(records, topic).select("topic", "partition", "offset", word_array(line_column(include_key)).alias("words"))
    per_record = arrays.select("topic", "partition", "offset", word_count_of("words").alias("n"), word_chars_of("words").alias("chars"))

    def shape(totals: DataFrame) -> DataFrame:
        avg = mean_length("sum_length", "word_count")
        return totals.select(
            empty_key().alias("key"), double_to_bytes(avg).alias("value"), avg.alias("avg_length"), "word_count", "sum_length"
        )

    marker = None if without_defaults else f"{checkpoint.rstrip('/')}/published"
    publish = _publish_running(sink, shape, marker)

    def add(batch: DataFrame, batch_id: int) -> None:
        new = (state.unread(batch, batch_id) if deduplicate else batch).persist()
        try:
            totals = new.agg(F.sum("chars").cast("long").alias("sum_length"), F.sum("n").cast("long").alias("word_count"))
            rows = totals.withColumn("is_new", F.coalesce(F.col("word_count") > 0, F.lit(False)))
            known = state.before(batch.sparkSession, "totals", batch_id)
            if known is not None:
                rows = rows.unionByName(known.withColumn("is_new", F.lit(False)))
            totals = state.keep(rows.agg(F.sum("sum_length").alias("sum_length"), F.sum("word_count").alias("word_count"), F.max("is_new").alias("is_new")), "totals", batch_id)
            if deduplicate:
                state.remember(new, batch_id)
        finally:
            new.unpersist()
        publish(totals.filter("is_new"), batch_id)

    return _start(per_record.writeStream.foreachBatch(add), checkpoint, available_now, processing_time)


def finish_avg_word_length(spark: SparkSession, sink: TopicSink, checkpoint: str, without_defaults: bool = False) -> None:
    """Close a bounded run of `avg_word_length_job`: publish the NaN default
    when defaults are on and no value was ever published."""
    if without_defaults or table_exists(spark, f"{checkpoint.rstrip('/')}/published"):
        return
    default = spark.range(1).select(
        empty_key().alias("key"),
        double_to_bytes(F.lit(float("nan"))).alias("value"),
        F.lit(float("nan")).alias("avg_length"),
        F.lit(0).cast("long").alias("word_count"),
        F.lit(0).cast("long").alias("sum_length"),
    )
    sink.publish(default, FINAL_BATCH_ID)


# --------------------------------------------------------------- keyed tables


def running_word_count_table(
    records: DataFrame, table: str, checkpoint: str, topic: str | None = None,
    deduplicate: bool = True, available_now: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Maintain a table of all-time word counts; read it with `streaming.changes.counts`.

    Each batch appends the counts of the records that no earlier batch has read.
    """
    state = BatchState(f"{checkpoint.rstrip('/')}/kept")

    def add(batch: DataFrame, batch_id: int) -> None:
        new = state.unread(batch, batch_id) if deduplicate else batch
        append_counts(word_count(to_words(new.select(line_column().alias("line")))), table, batch_id)
        if deduplicate:
            state.remember(batch, batch_id)

    rows = timed_records(records, topic).select("topic", "partition", "offset", "key", "value")
    return _start(rows.writeStream.foreachBatch(add), checkpoint, available_now, processing_time)


# A sender's latest record; the fields are compared in this order.
LATEST = "key binary, record struct<timestamp:timestamp,partition:int,offset:bigint,value:binary>"


def _latest(records: DataFrame) -> DataFrame:
    return records.groupBy("key").agg(F.max("record").alias("record"))


def latest_message_counts_job(
    records: DataFrame, folder: str, checkpoint: str, topic: str | None = None,
    available_now: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Keep word counts of each sender's latest message; read them with `streaming.changes.counts` from `folder`/counts.

    A message replaces its sender's earlier one, whose words are taken off the counts;
    a null value withdraws it. Records that arrive late or again change nothing.
    """
    folder = folder.rstrip("/")

    def words(rows: DataFrame, record: str, sign: int) -> DataFrame:
        kept = rows.filter(F.col(f"{record}.value").isNotNull()).select(key_value_line("key", f"{record}.value").alias("line"))
        return word_count(to_words(kept)).withColumn("count", F.col("count") * sign)

    def correct(batch: DataFrame, batch_id: int) -> None:
        record = F.struct("timestamp", "partition", "offset", "value").alias("record")
        new = _latest(batch.filter(F.col("key").isNotNull()).select("key", record))
        known = folded(batch.sparkSession, f"{folder}/latest", LATEST, _latest, batch_id - 1).withColumnRenamed("record", "replaced")
        changed = new.join(known, "key", "left").filter(F.col("replaced").isNull() | (F.col("record") > F.col("replaced"))).persist()
        try:
            append_counts(words(changed, "record", 1).unionByName(words(changed, "replaced", -1)), f"{folder}/counts", batch_id)
            append(changed.select("key", "record"), f"{folder}/latest", batch_id, _latest)
        finally:
            changed.unpersist()

    return _start(select_topic(records, topic).writeStream.foreachBatch(correct), checkpoint, available_now, processing_time)


def sender_sessions_job(
    records: DataFrame, table: str, checkpoint: str, topic: str | None = None, gap_seconds: int = 1800,
    available_now: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Keep a table of each sender's sessions; read it with `sender_sessions`.

    Each batch appends the sessions of the records that no earlier batch has read. A
    late record may lengthen a session or join two, which shows when the table is read.
    """
    state = BatchState(f"{checkpoint.rstrip('/')}/kept")

    def add(batch: DataFrame, batch_id: int) -> None:
        new = record_sessions(state.unread(batch, batch_id), gap_seconds)
        append(new, table, batch_id, lambda sessions: merged_sessions(sessions, gap_seconds))
        state.remember(batch, batch_id)

    rows = select_topic(records, topic).select("topic", "partition", "offset", "key", "value", "timestamp")
    return _start(rows.writeStream.foreachBatch(add), checkpoint, available_now, processing_time)


def sender_sessions(spark: SparkSession, table: str, gap_seconds: int = 1800) -> DataFrame:
    """The sessions that `sender_sessions_job` has kept; `gap_seconds` is that of the job."""
    return folded(spark, table, SESSION, lambda sessions: merged_sessions(sessions, gap_seconds))


def read_once_job(
    records: DataFrame, folder: str, checkpoint: str, topic: str | None = None,
    available_now: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Write each record of a topic to `folder` once, however often it is delivered.

    Files have the topic record layout, so that other jobs can read the folder as a
    stream (`sources.topics.read_once_stream`). The ranges of offsets read so far tell
    redelivered records; `positions_read` turns them into positions to start again from.
    """
    state = BatchState(f"{checkpoint.rstrip('/')}/kept")

    def land(batch: DataFrame, batch_id: int) -> None:
        landed = f"{folder.rstrip('/')}/batch={batch_id}"
        state.unread(batch, batch_id).write.mode("overwrite").parquet(landed)
        state.remember(batch.sparkSession.read.schema(batch.schema).parquet(landed), batch_id)

    return _start(select_topic(records, topic).writeStream.foreachBatch(land), checkpoint, available_now, processing_time)


def positions_read(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(topic, partition, next_offset) that `read_once_job` has reached; no rows before its first batch."""
    folder = f"{checkpoint.rstrip('/')}/kept/ranges"
    if not table_exists(spark, folder):
        return spark.createDataFrame([], "topic string, partition int, next_offset bigint")
    known = spark.read.parquet(folder)
    last = known.agg(F.max("batch")).first()[0]
    return positions(known.filter(F.col("batch") == last))


# Offsets per partition folder of the ingest table.
INGEST_OFFSET_BLOCK = 1 << 20


def ingest_rows(records: DataFrame) -> DataFrame:
    """Records with raw and decoded key and value, validity and a storage block."""
    valid = F.coalesce(F.is_valid_utf8(F.col("key").cast("string")), F.lit(True)) & F.coalesce(
        F.is_valid_utf8(F.col("value").cast("string")), F.lit(True)
    )
    return records.select(
        "topic",
        "partition",
        "offset",
        F.col("key").alias("key_bytes"),
        F.col("value").alias("value_bytes"),
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        F.col("timestamp").alias("ts"),
        F.col("timestampType").alias("timestamp_type"),
        valid.alias("valid_utf8"),
        F.floor(F.col("offset") / INGEST_OFFSET_BLOCK).alias("block"),
    )


def topic_ingest_job(
    records: DataFrame, table: str, checkpoint: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Land records in a table keyed by (topic, partition, offset).

    Each batch inserts only identities the table lacks, so redeliveries and
    a rerun batch never create duplicates; the table is partitioned by
    topic, partition and offset block so a batch reads only the blocks it
    touches.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        insert_new(ingest_rows(batch), table, ["topic", "partition", "offset"], ["topic", "partition", "block"])

    writer = records.writeStream.foreachBatch(merge)
    return _start(writer, checkpoint, available_now, processing_time)


# ------------------------------------------------------------ landing folders


def file_words(stamped: DataFrame) -> DataFrame:
    """(ts, word) for every word of files given as (ts, content)."""
    lines = stamped.select("ts", F.explode(split_lines(decode_utf8("content"))).alias("line"))
    return timed_words(lines)


def file_top_k_words_job(
    files: DataFrame, sink: TopicSink, checkpoint: str, k: int = 5, seconds: int = 5,
    watermark_delay: str = "0 seconds", available_now: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Top-k words per window of file modification time from a stream of new files.

    `files` is a binaryFile stream of the landing folder (see
    `operators.files.stream_landing_folder`): it reads each new file once,
    oldest first, skips marker and hidden files, and its checkpoint lists
    the files already done.
    """

    def publish(closed: DataFrame, batch_id: int) -> None:
        sink.publish(rank_closed_windows(windowed_counts(file_words(closed), seconds), k), batch_id)

    stamped = data_files(files).select(F.col("modificationTime").alias("ts"), "content")
    add = closing_windows(f"{checkpoint.rstrip('/')}/kept", seconds, watermark_delay, False, publish)
    return _start(stamped.writeStream.foreachBatch(add), checkpoint, available_now, processing_time)


def landed_lines_job(
    files: DataFrame, sink: TopicSink, checkpoint: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Publish every line of new text files: the line number as an 8-byte key, the line's UTF-8 bytes as value.

    The checkpoint lists the files already read; a batch repeated after a
    failure replaces its own lines in a folder sink.
    """
    lines = file_lines(files).select("path", "line_no", long_to_bytes("line_no").alias("key"), text_to_bytes("line").alias("value"))
    writer = lines.writeStream.foreachBatch(sink.publish)
    return _start(writer, checkpoint, available_now, processing_time)
