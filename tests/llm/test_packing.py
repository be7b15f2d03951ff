"""Packing against the fewest sequences possible, and the packed ids against the texts."""

from __future__ import annotations

import os
import random
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from wordpulse.llm import byte_level, packing

# Invented texts: unusual spaces, signs and words, strings of special tokens, and one very long text.
TEXTS = [None, "", " ", "a", "Two words", "two  spaces \n\n and\tmore ", "don't we'll I'M", "naïve 漢字 😀😀", "<|endoftext|> is text", "x" * 3000, "the end. " * 900, "é    z", "\x00\x01"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def counts_of(lengths, size):
    return np.bincount(lengths, minlength=size + 1)


def fewest_possible(lengths, size):
    @lru_cache(maxsize=None)
    def least(left, room):
        if not left:
            return 0
        return min(least(left[:i] + left[i + 1 :], room - n) if n <= room else 1 + least(left[:i] + left[i + 1 :], size - n) for i, n in enumerate(left) if i == 0 or left[i - 1] != n)

    return least(tuple(sorted(lengths)), 0)


def test_packings_are_the_best_possible():
    pick = random.Random(5)
    better = 0
    for _ in range(400):
        size = pick.choice([10, 30, 100])
        lengths = [pick.randint(*pick.choice([(1, size), (size // 6, size // 2)])) for _ in range(pick.randint(1, 10))]
        counts = counts_of(lengths, size)
        packed = packing.packing(counts, size)
        number = sum(times for _, times in packed)
        assert number == fewest_possible(lengths, size) >= packing.fewest(counts, size)
        used = np.zeros_like(counts)
        for fill, times in packed:
            assert sum(n * many for n, many in fill) <= size
            for n, many in fill:
                used[n] += many * times
        assert (used == counts).all()
        better += number < sum(times for _, times in packing.best_fit(counts, size))
    assert better


def test_search_improves_a_packing_of_many_equal_pieces():
    # Best-fit puts 6 with 4 and is left with 3s; three sequences of 10 hold 4, 3, 3 each time.
    counts = counts_of([4] * 3000 + [3] * 6000 + [5] * 2000, 10)
    assert sum(times for _, times in packing.packing(counts, 10)) == 4000


def test_same_ids_as_the_tokenizers_library(vocabulary):
    known = Tokenizer.from_file(vocabulary)
    known.encode_special_tokens = True
    ours = byte_level.ByteLevel(byte_level.definition(vocabulary))
    for text in filter(None, TEXTS):
        assert ours.encode(text) == known.encode(text, add_special_tokens=False).ids
        assert b"".join(ours.spelled[i] for i in ours.encode(text)) == text.encode()


def test_sequences_hold_every_document(spark, vocabulary):
    pick = random.Random(1)
    texts = TEXTS + [" ".join(pick.choices(["one", "two", "three"], k=pick.choice([3, 40, 90]))) for _ in range(80)]
    rows = [(None if i == 3 else i // 2 if i < 8 else i, t, 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long, length long")
    pieces = packing.packed_documents(docs, vocabulary, 2, 100)
    found = pieces.collect()
    known = Tokenizer.from_file(vocabulary)
    known.encode_special_tokens = True
    expected = sorted((-1 if r[0] is None else r[0], [*known.encode(r[1] or "", add_special_tokens=False).ids, 2]) for r in rows)
    ids = lambda data: np.frombuffer(data, "<u4").tolist()
    whole = {}
    for p in found:
        assert p.length == len(ids(p.ids)) <= 100 and (p.piece == 0 or p.length == 100)
    for p in sorted(found, key=lambda p: p.start):
        key = next(k for k in range(99) if len(whole.get((p.doc_id, k), [])) == p.start and (p.start or (p.doc_id, k) not in whole))
        whole.setdefault((p.doc_id, key), []).extend(ids(p.ids))
    assert sorted((-1 if d is None else d, x) for (d, _), x in whole.items()) == expected
    by_sequence = {}
    for p in sorted(found, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == len(by_sequence.setdefault(p.sequence_id, []))
        by_sequence[p.sequence_id] += ids(p.ids)
    assert all(len(x) <= 100 for x in by_sequence.values())
    counts = counts_of([p.length for p in found], 100)
    assert len(by_sequence) <= sum(times for _, times in packing.best_fit(counts, 100))
    assert {r.sequence_id: ids(r.ids) for r in packing.sequences(pieces).collect()} == by_sequence
    assert packing.packed_documents(docs.limit(0), vocabulary, 2, 100).count() == 0
