"""Word statistics over a message topic, as batch queries.

Each query takes a session and the folder holding the input tables and
returns a DataFrame. All start from the distinct records of the topic (one
per partition and offset, so redelivered copies count once), turn each
record into a line (key, a space, the value) and split it into words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordpulse.functions.text import decode_utf8, longest_word_of, word_array, word_chars_of, word_count_of
from wordpulse.operators import aggregates as agg
from wordpulse.operators.records import IDENTITY, line_column, record_lines, record_words, select_topic, to_lines, to_words
from wordpulse.operators.topk import as_ranked_list, rank_top_k, top_k_global
from wordpulse.operators.windows import hour_start, window_start
from wordpulse.session import run_dir
from wordpulse.sources.tables import read_table

TOPIC = "chat-lines"


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def _windowed_words(spark: SparkSession, root: str, seconds: int = 5, include_key: bool = True) -> DataFrame:
    words = record_words(_records(spark, root), TOPIC, include_key, carry=["ts"])
    return words.select(window_start("ts", seconds).alias("window_start"), "word")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every distinct word over the whole topic."""
    return agg.word_count(record_words(_records(spark, root), TOPIC))


def word_count_per_window(spark: SparkSession, root: str, seconds: int = 5) -> DataFrame:
    """Occurrences of each word in each tumbling event-time window."""
    counts = agg.word_count(_windowed_words(spark, root, seconds), ["window_start"])
    return counts.select(
        "window_start",
        (F.col("window_start") + F.make_interval(secs=F.lit(seconds))).alias("window_end"),
        "word",
        "count",
    )


def avg_word_length(spark: SparkSession, root: str) -> DataFrame:
    """Mean length of all word occurrences; one row, NaN without words."""
    return _mean_of_lines(spark, root, default_when_empty=True)


def avg_word_length_no_default(spark: SparkSession, root: str) -> DataFrame:
    """Mean length of all word occurrences; no row without words."""
    return _mean_of_lines(spark, root, default_when_empty=False)


def _line_totals(spark: SparkSession, root: str, carry: list[str] | None = None, include_key: bool = True) -> DataFrame:
    """(carry..., n_words, n_chars) of each distinct record.

    Totals are taken before copies are dropped, so the shuffle carries a few
    numbers a record and no text.
    """
    sources = {"ts": F.col("timestamp").alias("ts"), "key": decode_utf8("key").alias("key")}
    lines = select_topic(_records(spark, root), TOPIC).select(
        *IDENTITY, *[sources[c] for c in carry or []], word_array(line_column(include_key)).alias("words")
    )
    totals = lines.select(*IDENTITY, *(carry or []), word_count_of("words").alias("n_words"), word_chars_of("words").alias("n_chars"))
    return totals.distinct().drop(*IDENTITY)


def _mean_of_lines(spark: SparkSession, root: str, default_when_empty: bool) -> DataFrame:
    stats = _line_totals(spark, root).agg(
        F.coalesce(F.sum("n_chars"), F.lit(0)).cast("long").alias("sum_length"),
        F.coalesce(F.sum("n_words"), F.lit(0)).cast("long").alias("word_count"),
    )
    if not default_when_empty:
        stats = stats.filter(F.col("word_count") > 0)
    return stats.select(agg.mean_length("sum_length", "word_count").alias("avg_length"))


def length_stats_hourly_frame(spark: SparkSession, root: str) -> DataFrame:
    """(hour_start, sum_length, word_count) for every hour holding a word."""
    per_hour = _line_totals(spark, root, ["ts"]).groupBy(hour_start("ts").alias("hour_start")).agg(
        F.sum("n_chars").cast("long").alias("sum_length"),
        F.sum("n_words").cast("long").alias("word_count"),
    )
    return per_hour.filter(F.col("word_count") > 0)


def length_stats_hourly(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the hourly length summary table and return it as written.

    Later runs merge it with their own summaries through `length_stats_merge`.
    """
    target = output or f"{run_dir(spark, 'length_stats_hourly')}/hourly"
    length_stats_hourly_frame(spark, root).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def length_stats_merge(spark: SparkSession, root: str, summaries: list[str] | None = None) -> DataFrame:
    """Overall mean word length merged from hourly (sum, count) summaries.

    Without `summaries` the hourly summary of the topic is computed here;
    otherwise the summary tables at those paths (from any number of runs,
    shards or periods) are merged.
    """
    if summaries:
        stats = spark.read.parquet(*summaries)
    else:
        stats = length_stats_hourly_frame(spark, root)
    return agg.merge_length_stats(stats)


def longest_word(spark: SparkSession, root: str) -> DataFrame:
    """The longest word of the topic, ties to the smallest by code point.

    Copies of a record can't change a maximum, so none are dropped.
    """
    lines = to_lines(select_topic(_records(spark, root), TOPIC))
    return agg.longest_word(to_words(lines))


def longest_word_per_window(spark: SparkSession, root: str, seconds: int = 5) -> DataFrame:
    """The longest word of each tumbling window: that of each record first, then the longest of those.

    Copies of a record can't change a maximum, so none are dropped.
    """
    words = select_topic(_records(spark, root), TOPIC).select(window_start("timestamp", seconds).alias("window_start"), word_array(line_column()).alias("words"))
    best = words.groupBy("window_start").agg(F.min(longest_word_of("words")).alias("best")).filter("best is not null")
    return best.select("window_start", F.col("best.word").alias("word"), (-F.col("best.neg_length")).alias("length"))


def avg_word_length_per_window(spark: SparkSession, root: str, seconds: int = 5) -> DataFrame:
    """Word count and mean word length of each tumbling window with words."""
    per_window = _line_totals(spark, root, ["ts"]).groupBy(window_start("ts", seconds).alias("window_start")).agg(
        F.sum("n_chars").cast("long").alias("sum_length"),
        F.sum("n_words").cast("long").alias("word_count"),
    )
    return per_window.filter(F.col("word_count") > 0).select(
        "window_start", "word_count", agg.mean_length("sum_length", "word_count").alias("avg_length")
    )


def top_k_words_overall(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k most frequent words of the whole topic, ranked 1..k."""
    return top_k_global(agg.word_count(record_words(_records(spark, root), TOPIC)), k)


def top_k_words_per_window(spark: SparkSession, root: str, k: int = 5, seconds: int = 5, include_key: bool = True) -> DataFrame:
    """(window_start, rank, word, count) for the k best words of each window."""
    counts = agg.word_count(_windowed_words(spark, root, seconds, include_key), ["window_start"])
    return rank_top_k(counts, k, ["window_start"])


def top_k_words_values_only(spark: SparkSession, root: str, k: int = 5, seconds: int = 5) -> DataFrame:
    """Top-k words per window counting value words only, as when keys are ignored."""
    return top_k_words_per_window(spark, root, k, seconds, include_key=False)


def top_k_words_hourly(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most frequent words in each event-time hour."""
    return top_k_words_per_window(spark, root, k, seconds=3600)


def top_k_list(spark: SparkSession, root: str, k: int = 5, seconds: int = 5) -> DataFrame:
    """One ordered list of the k best (word, count) pairs per window."""
    return as_ranked_list(top_k_words_per_window(spark, root, k, seconds), ["window_start"])


def top_k_words_per_key(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k most frequent value words of each message key (null keys form one group)."""
    words = record_words(_records(spark, root), TOPIC, include_key=False, carry=["key"])
    return rank_top_k(agg.word_count(words, ["key"]), k, ["key"])


def hour_counts(words: DataFrame) -> DataFrame:
    """(hour, word, n): the word counts of each hour, the hours with words numbered from 1 in time order, and hour_start."""
    counts = agg.word_count(words.select(hour_start("ts").alias("hour_start"), "word"), ["hour_start"])
    hours = counts.select("hour_start").distinct()
    numbered = hours.select("hour_start", F.row_number().over(Window.orderBy("hour_start")).alias("hour"))  # one row an hour
    return counts.join(numbered, "hour_start").select("hour_start", "hour", "word", F.col("count").alias("n"))


def top_k_of_spans(counts: DataFrame, k: int) -> DataFrame:
    """The k most frequent words of every span of hours, from `hour_counts`: first, last, rank, word, count.

    A floor for each span comes from the words that are among the k best of some
    hour: the k-th best of these in the whole span. A word is looked at over spans that
    start and end with it. If it is below the floor there, it is below that of
    every wider span without further occurrences, since floors only rise. So rare words,
    nearly all of a vocabulary, leave before spans multiply them.
    """
    hours = counts.select("hour").distinct()
    last = F.col("a.hour") <= F.col("b.hour")
    spans = hours.alias("a").join(hours.alias("b"), last).select(F.col("a.hour").alias("first"), F.col("b.hour").alias("last"))
    by_word = Window.partitionBy("word").orderBy("hour")  # one row an hour
    placed = counts.select(
        "word", "hour", F.sum("n").over(by_word).alias("until"), "n",
        (F.coalesce(F.lag("hour").over(by_word), F.lit(0)) + 1).alias("from"), (F.lead("hour").over(by_word) - 1).alias("to"),
    )
    hours_in_all = counts.agg(F.max("hour").alias("hours"))

    def tight(rows: DataFrame) -> DataFrame:
        """Counts of each word over the spans that start and end with it, and how far these may widen."""
        ends = rows.select("word", F.col("hour").alias("last"), "until", "to")
        joined = rows.select("word", F.col("hour").alias("first"), (F.col("until") - F.col("n")).alias("before"), "from").join(ends, "word")
        return joined.filter(F.col("first") <= F.col("last")).select("word", "first", "last", "from", "to", (F.col("until") - F.col("before")).alias("count"))

    def widened(rows: DataFrame) -> DataFrame:
        whole = rows.join(F.broadcast(hours_in_all)).withColumn("to", F.coalesce("to", "hours"))  # one row
        return whole.select("word", "count", F.explode(F.sequence("from", "first")).alias("first"), "last", "to").select(
            "word", "count", "first", F.explode(F.sequence("last", "to")).alias("last"))

    leading = rank_top_k(counts.select("hour", "word", F.col("n").alias("count")), k, ["hour"]).select("word").distinct()
    known = rank_top_k(widened(tight(placed.join(leading, "word", "left_semi"))), k, ["first", "last"])
    floors = spans.join(known.filter(F.col("rank") == k), ["first", "last"], "left").select("first", "last", F.coalesce("count", F.lit(0)).alias("floor"))
    near = tight(placed).join(floors, ["first", "last"]).filter("count >= floor").drop("floor")
    return rank_top_k(widened(near), k, ["first", "last"])


def top_k_words_hour_spans(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k most frequent words of every span of whole hours that starts and ends with an hour that has words."""
    folder = f"{run_dir(spark, 'hour_spans')}/counts"
    hour_counts(record_words(_records(spark, root), TOPIC, carry=["ts"])).write.parquet(folder)
    counts = spark.read.parquet(folder)
    hours = counts.select("hour", "hour_start").distinct()
    starts = hours.select(F.col("hour").alias("first"), F.col("hour_start").alias("span_start"))
    ends = hours.select(F.col("hour").alias("last"), (F.col("hour_start") + F.expr("interval 1 hour")).alias("span_end"))
    return top_k_of_spans(counts, k).join(starts, "first").join(ends, "last").select("span_start", "span_end", "rank", "word", "count")


def trending_words_hourly(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k words whose use rose most in each hour against the hour before.

    Each hourly count is also the previous count of the next hour, so two
    grouped sums compare the hours without a join.
    """
    counts = agg.word_count(_windowed_words(spark, root, 3600), ["window_start"])
    here = F.struct(F.col("window_start").alias("hour_start"), F.col("count"), F.lit(0).cast("long").alias("previous_count"))
    following = F.struct(
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"), F.lit(0).cast("long").alias("count"), F.col("count").alias("previous_count")
    )
    hours = counts.select("word", F.inline(F.array(here, following))).groupBy("hour_start", "word").agg(
        F.sum("count").alias("count"), F.sum("previous_count").alias("previous_count")
    )
    rises = hours.withColumn("rise", F.col("count") - F.col("previous_count")).filter("rise > 0")
    ranked = rank_top_k(rises, k, ["hour_start"], "rise", keep=["count", "previous_count"])
    return ranked.select("hour_start", "rank", "word", "count", "previous_count")


def word_stats_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Records, value words and their mean length for each message key."""
    per_key = _line_totals(spark, root, ["key"], include_key=False).groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("n_words").cast("long").alias("words"),
        F.sum("n_chars").cast("long").alias("sum_length"),
    )
    return per_key.select("key", "records", "words", agg.mean_length("sum_length", "words", empty=None).alias("avg_length"))


def _words_and_records(lines: DataFrame, by: list[str]) -> DataFrame:
    """Per (group, word): occurrences and the number of records starting there.

    Every record yields exactly one row with `first` set (its first word, or a
    null word when it has none), so records and words are counted in the same
    aggregation, over one scan and one de-duplication of the input.
    """
    exploded = lines.select(*by, F.posexplode_outer(word_array("line")).alias("pos", "word"))
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    return exploded.groupBy(*by, "word").agg(
        F.count("word").alias("n"), F.count(F.when(first, F.lit(1))).alias("starts")
    )


def word_stats_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """Records, word occurrences, distinct words, mean length and longest word per topic."""
    per_word = _words_and_records(record_lines(_records(spark, root), None, carry=["topic"]), ["topic"])
    real = F.col("word").isNotNull()
    stats = per_word.groupBy("topic").agg(
        F.sum("starts").cast("long").alias("records"),
        F.sum("n").cast("long").alias("words"),
        F.count("word").alias("distinct_words"),
        F.sum(F.length("word") * F.col("n")).cast("long").alias("sum_length"),
        F.min(F.when(real, F.struct((-F.length("word")).alias("neg_length"), F.col("word").alias("word")))).alias("best"),
    )
    return stats.select(
        "topic",
        "records",
        "words",
        "distinct_words",
        agg.mean_length(F.coalesce(F.col("sum_length"), F.lit(0)), "words").alias("avg_length"),
        F.col("best.word").alias("longest_word"),
    )


def window_activity(spark: SparkSession, root: str, seconds: int = 5) -> DataFrame:
    """Records, word occurrences and distinct words per tumbling window."""
    lines = record_lines(_records(spark, root), TOPIC, carry=["ts"]).select(
        window_start("ts", seconds).alias("window_start"), "line"
    )
    per_word = _words_and_records(lines, ["window_start"])
    return per_word.groupBy("window_start").agg(
        F.sum("starts").cast("long").alias("records"),
        F.sum("n").cast("long").alias("words"),
        F.count("word").alias("distinct_words"),
    )


def word_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and distinct words per word length over the whole topic."""
    hist = agg.length_histogram(record_words(_records(spark, root), TOPIC))
    return hist.select(F.col("length").cast("int"), "occurrences", "distinct_words")


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the input tables (registered as views under their
# names) that state what the queries above return. DuckDB cannot repair
# ill-formed UTF-8, but words are ASCII runs: its blob-to-text cast spells
# every non-ASCII byte and the backslash as a \xNN escape, so blanking those
# escapes leaves exactly the word characters of the repaired text.

CHAT_WORDS_CTE = r"""
recs AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" AS ts
  FROM topic_records WHERE topic = 'chat-lines'),
lines AS (
  SELECT "partition", "offset", ts,
         coalesce(regexp_replace(key::VARCHAR, '\\x[0-9A-F]{2}', ' ', 'g'), '') || ' ' ||
         coalesce(regexp_replace(value::VARCHAR, '\\x[0-9A-F]{2}', ' ', 'g'), '') AS line
  FROM recs),
words AS (
  SELECT "partition", "offset", ts, unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word FROM lines),
windowed AS (
  SELECT to_timestamp(floor(epoch(ts) / 5) * 5) AS window_start, word FROM words)
"""

VALUE_WORDS_CTE = r"""
vrecs AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" AS ts
  FROM topic_records WHERE topic = 'chat-lines'),
vlines AS (
  SELECT ts, decode(key) AS key, coalesce(regexp_replace(value::VARCHAR, '\\x[0-9A-F]{2}', ' ', 'g'), '') AS line
  FROM vrecs),
vwords AS (
  SELECT ts, key, unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word FROM vlines)
"""

WORD_COUNT_SQL = f"WITH {CHAT_WORDS_CTE} SELECT word, count(*) AS count FROM words GROUP BY word"

WORD_COUNT_PER_WINDOW_SQL = f"""WITH {CHAT_WORDS_CTE}
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, word, count(*) AS count
FROM windowed GROUP BY ALL"""

AVG_WORD_LENGTH_SQL = f"WITH {CHAT_WORDS_CTE} SELECT coalesce(avg(length(word)), 'NaN'::DOUBLE) AS avg_length FROM words"

AVG_WORD_LENGTH_NO_DEFAULT_SQL = f"""WITH {CHAT_WORDS_CTE}
SELECT avg(length(word)) AS avg_length FROM words HAVING count(*) > 0"""

LENGTH_STATS_HOURLY_SQL = f"""WITH {CHAT_WORDS_CTE}
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start,
       sum(length(word))::BIGINT AS sum_length, count(*) AS word_count
FROM words GROUP BY ALL"""

LENGTH_STATS_MERGE_SQL = f"""WITH {CHAT_WORDS_CTE}
SELECT coalesce(sum(length(word)), 0)::BIGINT AS sum_length, count(*)::BIGINT AS word_count,
       CASE WHEN count(*) > 0 THEN sum(length(word)) / count(*) ELSE 'NaN'::DOUBLE END AS avg_length
FROM words"""

LONGEST_WORD_SQL = f"""WITH {CHAT_WORDS_CTE}
SELECT word, length(word)::INT AS length FROM words ORDER BY length(word) DESC, word LIMIT 1"""

LONGEST_WORD_PER_WINDOW_SQL = f"""WITH {CHAT_WORDS_CTE}
SELECT window_start, word, length(word)::INT AS length FROM windowed
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY length(word) DESC, word) = 1"""

AVG_WORD_LENGTH_PER_WINDOW_SQL = f"""WITH {CHAT_WORDS_CTE}
SELECT window_start, count(*) AS word_count, avg(length(word)) AS avg_length FROM windowed GROUP BY ALL"""

TOP_K_WORDS_PER_WINDOW_SQL = f"""WITH {CHAT_WORDS_CTE},
counts AS (SELECT window_start, word, count(*) AS count FROM windowed GROUP BY ALL)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word)::INT AS rank, word, count
FROM counts QUALIFY rank <= 5"""

TOP_K_LIST_SQL = f"""WITH ranked AS ({TOP_K_WORDS_PER_WINDOW_SQL})
SELECT window_start, list({{'word': word, 'count': count}} ORDER BY rank) AS top_words FROM ranked GROUP BY window_start"""

TOP_K_WORDS_HOURLY_SQL = f"""WITH {CHAT_WORDS_CTE},
counts AS (SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start, word, count(*) AS count FROM words GROUP BY ALL)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word)::INT AS rank, word, count
FROM counts QUALIFY rank <= 10"""

TOP_K_WORDS_OVERALL_SQL = f"""WITH {CHAT_WORDS_CTE},
counts AS (SELECT word, count(*) AS count FROM words GROUP BY ALL)
SELECT row_number() OVER (ORDER BY count DESC, word)::INT AS rank, word, count FROM counts QUALIFY rank <= 5"""

TOP_K_WORDS_VALUES_ONLY_SQL = f"""WITH {VALUE_WORDS_CTE},
counts AS (SELECT to_timestamp(floor(epoch(ts) / 5) * 5) AS window_start, word, count(*) AS count FROM vwords GROUP BY ALL)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word)::INT AS rank, word, count
FROM counts QUALIFY rank <= 5"""

TOP_K_WORDS_PER_KEY_SQL = f"""WITH {VALUE_WORDS_CTE},
counts AS (SELECT key, word, count(*) AS count FROM vwords GROUP BY ALL)
SELECT key, row_number() OVER (PARTITION BY key ORDER BY count DESC, word)::INT AS rank, word, count
FROM counts QUALIFY rank <= 5"""

WORD_STATS_PER_KEY_SQL = f"""WITH {VALUE_WORDS_CTE}
SELECT key, count(*) AS records,
       sum(len(regexp_extract_all(line, '[A-Za-z0-9_]+')))::BIGINT AS words,
       CASE WHEN sum(len(regexp_extract_all(line, '[A-Za-z0-9_]+'))) > 0
            THEN sum(length(regexp_replace(line, '[^A-Za-z0-9_]', '', 'g')))
                 / sum(len(regexp_extract_all(line, '[A-Za-z0-9_]+'))) END AS avg_length
FROM vlines GROUP BY key"""

WORD_STATS_PER_TOPIC_SQL = r"""WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", key, value FROM topic_records),
lines AS (
  SELECT topic, coalesce(regexp_replace(key::VARCHAR, '\\x[0-9A-F]{2}', ' ', 'g'), '') || ' ' ||
                coalesce(regexp_replace(value::VARCHAR, '\\x[0-9A-F]{2}', ' ', 'g'), '') AS line FROM recs),
words AS (SELECT topic, unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word FROM lines),
per_topic AS (SELECT topic, count(*) AS records FROM lines GROUP BY topic),
stats AS (
  SELECT topic, count(*) AS words, count(DISTINCT word) AS distinct_words, sum(length(word)) AS sum_length
  FROM words GROUP BY topic),
longest AS (
  SELECT topic, word AS longest_word FROM words
  QUALIFY row_number() OVER (PARTITION BY topic ORDER BY length(word) DESC, word) = 1)
SELECT p.topic, p.records, coalesce(s.words, 0)::BIGINT AS words, coalesce(s.distinct_words, 0)::BIGINT AS distinct_words,
       CASE WHEN coalesce(s.words, 0) > 0 THEN s.sum_length / s.words ELSE 'NaN'::DOUBLE END AS avg_length,
       l.longest_word
FROM per_topic p LEFT JOIN stats s USING (topic) LEFT JOIN longest l USING (topic)"""

WINDOW_ACTIVITY_SQL = f"""WITH {CHAT_WORDS_CTE},
traffic AS (
  SELECT to_timestamp(floor(epoch(ts) / 5) * 5) AS window_start, count(*) AS records,
         sum(len(regexp_extract_all(line, '[A-Za-z0-9_]+')))::BIGINT AS words
  FROM lines GROUP BY ALL),
vocab AS (SELECT window_start, count(DISTINCT word) AS distinct_words FROM windowed GROUP BY ALL)
SELECT t.window_start, t.records, t.words, coalesce(v.distinct_words, 0)::BIGINT AS distinct_words
FROM traffic t LEFT JOIN vocab v USING (window_start)"""

WORD_LENGTH_HISTOGRAM_SQL = f"""WITH {CHAT_WORDS_CTE}
SELECT length(word)::INT AS length, count(*) AS occurrences, count(DISTINCT word) AS distinct_words
FROM words GROUP BY ALL"""

TRENDING_WORDS_HOURLY_SQL = f"""WITH {CHAT_WORDS_CTE},
c AS (SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, word, count(*) AS count FROM words GROUP BY ALL),
r AS (
  SELECT c.hour_start, c.word, c.count, coalesce(p.count, 0) AS previous_count
  FROM c LEFT JOIN c p ON p.word = c.word AND p.hour_start + INTERVAL 1 HOUR = c.hour_start)
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY count - previous_count DESC, word)::INT AS rank,
       word, count, previous_count
FROM r WHERE count > previous_count QUALIFY rank <= 10"""

TOP_K_WORDS_HOUR_SPANS_SQL = f"""WITH {CHAT_WORDS_CTE},
n AS (SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, word, count(*) AS n FROM words GROUP BY ALL),
h AS (SELECT DISTINCT hour FROM n),
s AS (SELECT a.hour AS span_start, b.hour + INTERVAL 1 HOUR AS span_end FROM h a JOIN h b ON a.hour <= b.hour),
c AS (SELECT span_start, span_end, word, sum(n)::BIGINT AS count FROM s JOIN n ON hour >= span_start AND hour < span_end GROUP BY ALL)
SELECT span_start, span_end, (row_number() OVER (PARTITION BY span_start, span_end ORDER BY count DESC, word))::INT AS rank, word, count
FROM c QUALIFY rank <= 5"""
