"""Byte-level BPE vocabularies of the tokenizers library, run by tiktoken.

Both give the same ids for such a vocabulary, tiktoken in a fifth of the time.
"""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

# How such a vocabulary cuts texts before it joins bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def bytes_by_sign() -> dict[str, int]:
    """The visible sign that stands for each byte in a vocabulary file."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in visible]
    return {**{chr(b): b for b in visible}, **{chr(256 + i): b for i, b in enumerate(rest)}}


def definition(tokenizer_file: str) -> str:
    """The content of a tokenizer file, to hand to tasks."""
    return Tokenizer.from_file(tokenizer_file).to_str()


class ByteLevel:
    """A byte-level BPE tokenizer; strings of special tokens in a text are plain text."""

    def __init__(self, definition: str) -> None:
        """`definition`: the content of a tokenizer file, without steps that change texts."""
        rules = json.loads(definition)
        cut = rules["pre_tokenizer"] or {}
        if rules["normalizer"] or rules["model"]["type"] != "BPE" or cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut["use_regex"]:
            raise ValueError("not a byte-level BPE vocabulary with the usual cuts")
        special = {t["content"] for t in rules["added_tokens"]}
        sign, vocabulary = bytes_by_sign(), rules["model"]["vocab"]
        ids = {bytes(sign[c] for c in piece): i for piece, i in vocabulary.items() if piece not in special}
        joined = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in rules["model"]["merges"]]
        if joined != sorted(joined):
            raise ValueError("pieces must be numbered in the order in which they are joined")
        self._encoding = tiktoken.Encoding("pieces", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
        self.size = max(vocabulary.values()) + 1
        self.spelled = [b""] * self.size
        for piece, i in ids.items():
            self.spelled[i] = piece
        self.encode = self._encoding.encode_ordinary


@lru_cache(maxsize=2)
def byte_level(definition: str) -> ByteLevel:
    """The tokenizer of this process, which its tasks share."""
    return ByteLevel(definition)
