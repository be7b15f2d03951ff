"""Column expressions for turning raw message bytes into lines and words.

Everything here is a plain Spark column expression, so it runs inside
whole-stage codegen on the executors and works unchanged on batch and
streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordpulse.functions.columns import as_column

# A word is a maximal run of these ASCII characters: letters, digits and '_'.
# Everything else separates words, non-ASCII letters included, so 'café'
# gives 'caf' and "don't" gives 'don', 't'.
WORD_PATTERN = "[A-Za-z0-9_]+"
NON_WORD_PATTERN = "[^A-Za-z0-9_]+"


def decode_utf8(col: Column | str) -> Column:
    """Decode bytes as UTF-8 text, replacing ill-formed input.

    Each maximal ill-formed subsequence becomes one U+FFFD, the practice the
    Unicode standard recommends (and the one Kafka's string deserializer
    follows). Null stays null and zero bytes give ''.
    """
    return F.make_valid_utf8(as_column(col).cast("string"))


def is_valid_utf8(col: Column | str) -> Column:
    """True when bytes are well-formed UTF-8 (no overlong forms, surrogates
    or truncated sequences); null for null input."""
    return F.is_valid_utf8(as_column(col).cast("string"))


def key_value_line(key: Column | str, value: Column | str) -> Column:
    """The line a record contributes: key, one space, value.

    A null side becomes '' while the space always stays, so a record with
    neither key nor value gives ' '. Inputs are raw bytes or text.
    """
    return F.concat(
        F.coalesce(_as_text(key), F.lit("")),
        F.lit(" "),
        F.coalesce(_as_text(value), F.lit("")),
    )


def value_line(value: Column | str) -> Column:
    """The line of a record when keys are ignored: the value, '' when null."""
    return F.coalesce(_as_text(value), F.lit(""))


def word_array(line: Column | str) -> Column:
    """All words of a line, in order, as array<string>; null for a null line."""
    return F.regexp_extract_all(as_column(line), F.lit(WORD_PATTERN), 0)


def word_count_of(words: Column | str) -> Column:
    """Number of word occurrences in an array made by `word_array`."""
    return F.size(as_column(words))


def word_chars_of(words: Column | str) -> Column:
    """Total length of the words in an array made by `word_array`.

    Joining the extracted words and measuring the result is cheaper than a
    second regular-expression pass over the line.
    """
    return F.length(F.array_join(as_column(words), ""))


def longest_word_of(words: Column | str) -> Column:
    """The longest word of an array made by `word_array`, as struct<neg_length, word>; null without words.

    The least of several such values is the longest word of all, ties to the
    smallest by code point.
    """
    return F.array_min(F.transform(as_column(words), lambda w: F.struct((-F.length(w)).alias("neg_length"), w.alias("word"))))


def has_word(line: Column | str) -> Column:
    """True when a line holds at least one word."""
    return as_column(line).rlike(WORD_PATTERN)


def _as_text(col: Column | str) -> Column:
    """Decode binary input; text input passes through unchanged.

    Casting text to string is a no-op and make_valid_utf8 on valid text is
    the identity, so one expression serves both binary and string columns.
    """
    return F.make_valid_utf8(as_column(col).cast("string"))
