"""Column expressions: text decoding, tokenizing and topic wire formats."""

from wordpulse.functions.text import (
    NON_WORD_PATTERN,
    WORD_PATTERN,
    decode_utf8,
    has_word,
    is_valid_utf8,
    key_value_line,
    value_line,
    word_array,
    word_chars_of,
    word_count_of,
)
from wordpulse.functions.wire import bytes_to_long, double_to_bytes, long_to_bytes, text_to_bytes

__all__ = [
    "NON_WORD_PATTERN",
    "WORD_PATTERN",
    "bytes_to_long",
    "decode_utf8",
    "double_to_bytes",
    "has_word",
    "is_valid_utf8",
    "key_value_line",
    "long_to_bytes",
    "text_to_bytes",
    "value_line",
    "word_array",
    "word_chars_of",
    "word_count_of",
]
