"""Every query with reference SQL, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duckdb_over
from wordpulse.plans import consumers, encodings, files, growing, outbox, reading, records, streams, words
from wordpulse.sources.tables import read_table

CASES = [
    (words.word_count, words.WORD_COUNT_SQL),
    (words.word_count_per_window, words.WORD_COUNT_PER_WINDOW_SQL),
    (words.avg_word_length, words.AVG_WORD_LENGTH_SQL),
    (words.avg_word_length_no_default, words.AVG_WORD_LENGTH_NO_DEFAULT_SQL),
    (words.length_stats_hourly, words.LENGTH_STATS_HOURLY_SQL),
    (words.length_stats_merge, words.LENGTH_STATS_MERGE_SQL),
    (words.longest_word, words.LONGEST_WORD_SQL),
    (words.longest_word_per_window, words.LONGEST_WORD_PER_WINDOW_SQL),
    (words.avg_word_length_per_window, words.AVG_WORD_LENGTH_PER_WINDOW_SQL),
    (words.word_length_histogram, words.WORD_LENGTH_HISTOGRAM_SQL),
    (words.window_activity, words.WINDOW_ACTIVITY_SQL),
    (words.word_stats_per_topic, words.WORD_STATS_PER_TOPIC_SQL),
    (words.word_stats_per_key, words.WORD_STATS_PER_KEY_SQL),
    (words.top_k_words_per_window, words.TOP_K_WORDS_PER_WINDOW_SQL),
    (words.top_k_list, words.TOP_K_LIST_SQL),
    (words.top_k_words_overall, words.TOP_K_WORDS_OVERALL_SQL),
    (words.top_k_words_per_key, words.TOP_K_WORDS_PER_KEY_SQL),
    (words.top_k_words_hourly, words.TOP_K_WORDS_HOURLY_SQL),
    (words.top_k_words_values_only, words.TOP_K_WORDS_VALUES_ONLY_SQL),
    (words.trending_words_hourly, words.TRENDING_WORDS_HOURLY_SQL),
    (reading.position_commit_job, reading.POSITION_COMMITS_SQL),
    (reading.read_ranges_job, reading.READ_RANGES_SQL),
    (words.top_k_words_hour_spans, words.TOP_K_WORDS_HOUR_SPANS_SQL),
    (streams.latest_messages_word_count_job, streams.LATEST_MESSAGES_WORD_COUNT_SQL),
    (streams.sender_sessions_job, streams.SENDER_SESSIONS_SQL),
    (growing.launched_running_jobs, growing.LAUNCHED_RUNNING_JOBS_SQL),
    (growing.hourly_digest_job, growing.HOURLY_DIGEST_SQL),
    (growing.word_count_changes_job, growing.WORD_COUNT_CHANGES_SQL),
    (growing.word_dictionary_job, growing.WORD_DICTIONARY_SQL),
    (reading.top_k_corrections_job, reading.TOP_K_CORRECTIONS_SQL),
    (streams.sender_running_stats_job, streams.SENDER_RUNNING_STATS_SQL),
    (records.topic_redeliveries, records.TOPIC_REDELIVERIES_SQL),
    (records.record_quality_report, records.RECORD_QUALITY_REPORT_SQL),
    (records.malformed_record_quarantine, records.MALFORMED_RECORD_QUARANTINE_SQL),
    (records.late_records, records.LATE_RECORDS_SQL),
    (files.landed_file_audit, files.LANDED_FILE_AUDIT_SQL),
    (files.file_word_stats_job, files.FILE_WORD_STATS_SQL),
    (consumers.consumer_positions, consumers.CONSUMER_POSITIONS_SQL),
    (consumers.consumer_lag, consumers.CONSUMER_LAG_SQL),
    (consumers.commit_rewinds, consumers.COMMIT_REWINDS_SQL),
    (outbox.outbox_roundtrip_word_count, outbox.OUTBOX_ROUNDTRIP_WORD_COUNT_SQL),
    (outbox.outbox_publish_job, outbox.OUTBOX_PUBLISH_SQL),
    (streams.longest_word_job, streams.LONGEST_WORD_JOB_SQL),
    (streams.avg_word_length_job, streams.AVG_WORD_LENGTH_JOB_SQL),
    (streams.avg_word_length_without_defaults_job, streams.AVG_WORD_LENGTH_WITHOUT_DEFAULTS_JOB_SQL),
    (streams.running_word_count_table, streams.RUNNING_WORD_COUNT_TABLE_SQL),
    (streams.top_k_words_resume_job, streams.TOP_K_WORDS_RESUME_JOB_SQL),
    (encodings.topic_sink_long, encodings.TOPIC_SINK_LONG_SQL),
    (encodings.topic_sink_double, encodings.TOPIC_SINK_DOUBLE_SQL),
    (encodings.tumbling_windows, encodings.TUMBLING_WINDOWS_SQL),
    (encodings.top_k_flatten, encodings.TOP_K_FLATTEN_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, query, sql, tables):
    folder = f"{data_dir}/{tables}"
    assert_same(query(spark, folder), duckdb_over(folder), sql)


def test_seed_keys_match_reference_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = records.seed_records_scan(spark, folder).select("partition", "offset", "key_long", "key_ok")
    assert_same(got, duckdb_over(folder), records.SEED_RECORDS_KEYS_SQL)


def test_unconsumed_record_ids_match_reference_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = consumers.unconsumed_records(spark, folder).select("partition", "offset", "ts")
    assert_same(got, duckdb_over(folder), consumers.UNCONSUMED_RECORD_IDS_SQL)


def test_string_sink_and_constant_key_bytes(spark, data_dir):
    folder = f"{data_dir}/odd"
    raw = {
        (r.partition, r.offset): (r.key, r.value)
        for r in spark.read.parquet(f"{folder}/topic_records.parquet").filter("topic = 'chat-lines'").collect()
    }

    def text(b):
        return None if b is None else bytes(b).decode("utf-8", "replace")

    for r in encodings.topic_sink_string(spark, folder).collect():
        key, value = raw[(r.partition, r.offset)]
        assert (r.key, r.value) == tuple(None if t is None else bytearray(t.encode()) for t in (text(key), text(value)))
    for r in encodings.constant_key(spark, folder).collect():
        key, value = raw[(r.partition, r.offset)]
        assert bytes(r.key) == b""
        assert bytes(r.value).decode() == (text(key) or "") + " " + (text(value) or "")


def test_lag_is_the_same_for_any_block_of_offsets(spark, data_dir):
    commits, records = (read_table(spark, f"{data_dir}/sf0.001", name) for name in ("offset_commits", "topic_records"))
    want = {tuple(r) for r in consumers.lag_of(commits, records).collect()}
    assert {tuple(r) for r in consumers.lag_of(commits, records, 7).collect()} == want
