"""Queries over the text files of a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordpulse.functions.text import decode_utf8, is_valid_utf8, word_array
from wordpulse.operators import aggregates as agg
from wordpulse.operators.files import data_files, file_lines
from wordpulse.sources.tables import read_table


def text_lines_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of every data file: path, line_no from 1, line."""
    return file_lines(read_table(spark, root, "landed_files"))


def audit_files(files: DataFrame) -> DataFrame:
    """Size, line count, byte-order mark, UTF-8 validity and line-end style per data file."""
    text = decode_utf8("content")
    crlf = F.regexp_count(text, F.lit("\r\n"))
    lone_cr = F.regexp_count(text, F.lit("\r(?!\n)"))
    lone_lf = F.regexp_count(text, F.lit("(?<!\r)\n"))
    described = data_files(files).select(
        "path",
        F.octet_length("content").cast("long").alias("bytes"),
        text.alias("text"),
        crlf.alias("crlf"),
        lone_cr.alias("cr"),
        lone_lf.alias("lf"),
        F.startswith(F.hex("content"), F.lit("EFBBBF")).alias("has_bom"),
        is_valid_utf8("content").alias("valid_utf8"),
    )
    breaks = F.col("crlf") + F.col("cr") + F.col("lf")
    ends = F.col("text").rlike(r"[\r\n]\z")
    unterminated_tail = (F.length("text") > 0) & ~ends
    kinds = (
        (F.col("crlf") > 0).cast("int") + (F.col("cr") > 0).cast("int") + (F.col("lf") > 0).cast("int")
    )
    style = (
        F.when(kinds == 0, "none")
        .when(kinds > 1, "mixed")
        .when(F.col("crlf") > 0, "CRLF")
        .when(F.col("cr") > 0, "CR")
        .otherwise("LF")
    )
    return described.select(
        "path",
        "bytes",
        (breaks + unterminated_tail.cast("int")).cast("long").alias("lines"),
        "has_bom",
        "valid_utf8",
        style.alias("line_end"),
        ends.alias("final_line_end"),
    )


def landed_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Validate each landed data file."""
    return audit_files(read_table(spark, root, "landed_files"))


def file_word_stats(files: DataFrame) -> DataFrame:
    """Word count, total and mean length, and longest word over all data files."""
    words = data_files(files).select(F.explode(word_array(decode_utf8("content"))).alias("word"))
    totals = words.agg(
        F.count(F.lit(1)).alias("word_count"),
        F.coalesce(F.sum(F.length("word")), F.lit(0)).cast("long").alias("sum_length"),
        F.min(F.struct((-F.length("word")).alias("neg_length"), F.col("word").alias("word"))).alias("best"),
    )
    return totals.select(
        "word_count",
        "sum_length",
        agg.mean_length("sum_length", "word_count").alias("avg_length"),
        F.col("best.word").alias("longest_word"),
    )


def file_word_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics over all text files of the landing folder."""
    return file_word_stats(read_table(spark, root, "landed_files"))


# ------------------------------------------------------------ reference SQL

DATA_FILES_CTE = r"""
f AS (
  SELECT path, modificationTime, content FROM landed_files
  WHERE NOT starts_with(regexp_extract(path, '[^/]*$'), '_') AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.'))
"""

FILE_WORD_STATS_SQL = rf"""WITH {DATA_FILES_CTE},
w AS (SELECT unnest(regexp_extract_all(regexp_replace(content::VARCHAR, '\\x[0-9A-F]{{2}}', ' ', 'g'), '[A-Za-z0-9_]+')) AS word FROM f)
SELECT count(*)::BIGINT AS word_count, coalesce(sum(length(word)), 0)::BIGINT AS sum_length,
       CASE WHEN count(*) > 0 THEN sum(length(word)) / count(*) ELSE 'NaN'::DOUBLE END AS avg_length,
       (SELECT word FROM w ORDER BY length(word) DESC, word LIMIT 1) AS longest_word
FROM w"""

LANDED_FILE_AUDIT_SQL = rf"""WITH {DATA_FILES_CTE},
t AS (SELECT path, content, regexp_replace(content::VARCHAR, '\\x0D\\x0A', chr(1), 'g') AS s FROM f),
c AS (
  SELECT path, content,
         length(s) - length(replace(s, chr(1), '')) AS crlf,
         (length(s) - length(replace(s, '\x0D', ''))) // 4 AS cr,
         (length(s) - length(replace(s, '\x0A', ''))) // 4 AS lf
  FROM t)
SELECT path, octet_length(content)::BIGINT AS bytes,
       (crlf + cr + lf + CASE WHEN octet_length(content) > 0
                              AND NOT (content::VARCHAR LIKE '%\x0A' OR content::VARCHAR LIKE '%\x0D') THEN 1 ELSE 0 END)::BIGINT AS lines,
       starts_with(hex(content), 'EFBBBF') AS has_bom,
       try(decode(content)) IS NOT NULL AS valid_utf8,
       CASE WHEN (crlf > 0)::INT + (cr > 0)::INT + (lf > 0)::INT = 0 THEN 'none'
            WHEN (crlf > 0)::INT + (cr > 0)::INT + (lf > 0)::INT > 1 THEN 'mixed'
            WHEN crlf > 0 THEN 'CRLF' WHEN cr > 0 THEN 'CR' ELSE 'LF' END AS line_end,
       content::VARCHAR LIKE '%\x0A' OR content::VARCHAR LIKE '%\x0D' AS final_line_end
FROM c"""
