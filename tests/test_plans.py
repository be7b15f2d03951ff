"""Physical plans: pushed-down filters, pruned columns, no Python evaluation,
and a partial top-k before the shuffle."""

from __future__ import annotations

from wordpulse.plans import records, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(words.word_count(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,chat-lines)]" in plan
    assert "timestampType" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_no_python_evaluation(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    for query in (words.word_count, words.top_k_words_per_window, words.longest_word, records.record_quality_report):
        plan = _plan(query(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_limits_groups_before_the_shuffle(spark, data_dir):
    df = words.top_k_words_per_window(spark, f"{data_dir}/sf0.01")
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in text


def test_dedup_is_a_hash_aggregate(spark, data_dir):
    plan = _plan(words.word_count(spark, f"{data_dir}/sf0.01"))
    assert "SortAggregate" not in plan


def test_only_flags_of_records_are_shuffled_for_the_quality_report(spark, data_dir):
    text = records.record_quality_report(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().treeString()
    above_first_exchange = text.split("Exchange")[-2]
    assert "invalid_values" in above_first_exchange and "value#" not in above_first_exchange
