"""Text files in a landing folder: data-file selection and line splitting.

Input has the layout of Spark's binaryFile source (path, modificationTime,
length, content). Marker files (`_DONE`, `_SUCCESS`) and hidden files
(`.name.crc`) are not data; Spark's own file listing skips the same names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordpulse.functions.text import decode_utf8

# Line terminators: CRLF (one terminator), lone CR, lone LF.
LINE_BREAK = "\r\n|\r|\n"


def file_name(path: Column | str) -> Column:
    """The last part of a path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(p, "/"), -1)


def data_files(files: DataFrame) -> DataFrame:
    """Files whose name starts with neither '_' nor '.'."""
    name = file_name("path")
    return files.filter(~name.startswith("_") & ~name.startswith("."))


def split_lines(text: Column) -> Column:
    """array<string> of lines: text after the last terminator is a line, a
    terminator at the very end adds none, and empty text has no lines."""
    parts = F.split(text, LINE_BREAK, -1)
    ends_with_break = text.rlike(r"[\r\n]\z") | (text == F.lit(""))
    return F.when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def file_lines(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(path, line_no, line, *keep) for every line of every data file."""
    extra = list(keep or [])
    text = decode_utf8("content")
    exploded = data_files(files).select("path", *extra, F.posexplode(split_lines(text)).alias("pos", "line"))
    return exploded.select("path", (F.col("pos") + 1).cast("long").alias("line_no"), "line", *extra)


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(path, line_no, line) for every line of the data files under `folder`, large ones read by many tasks.

    Spark cuts a file into ranges of bytes (`spark.sql.files.maxPartitionBytes`) and gives
    each line to the range in which it starts. The ranges' numbers of lines, added up, give
    the line numbers. Unlike in `file_lines`, a leading byte-order mark is not part of the text.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("range_start"),
        F.monotonically_increasing_id().alias("place"),  # without a gap within a range
        decode_utf8(F.col("value").cast("binary")).alias("line"),
    )
    ranges = lines.groupBy("path", "range_start").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("path").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("path", "range_start", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(ranges, ["path", "range_start"]).select("path", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def stream_landing_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a landing folder as a stream, oldest modification first."""
    from wordpulse.sources.schemas import LANDED_FILE

    reader = spark.readStream.format("binaryFile").schema(LANDED_FILE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)
