"""Token groups of two tokenizers against a plain walk over both."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from wordpulse.llm import alignment, byte_level, files

# Invented texts: odd spaces and signs, control strings, the model's own space sign, and one very long text.
TEXTS = [None, "", " ", "a", "Two words", "two  spaces \n\n and\tmore ", "naïve 漢字 😀😀 한국어", "<|endoftext|> <s> </s> <unk>", "a▁b", "x" * 2000,
         "unbelievably antidisestablishmentarianism", "the end. " * 400, "\x00\x01", "<0x41>", "é ﬁ ½"]


def plain_groups(text, first, second):
    """(ids of the first, ids of the second) of each group, walking over the bytes of both."""
    if not text:
        return []
    byte = byte_level.bytes_by_sign()
    a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in second.encode(text) for p in [second.id_to_piece(i)]]
    if b"".join(x for _, x in a) != b"".join(x for _, x in b):
        return []
    groups, left, right, size = [], [], [], 0
    b = b[::-1]
    for i, spelled in a:
        left.append(i)
        size += len(spelled)
        while size > 0:
            j, other = b.pop()
            right.append(j)
            size -= len(other)
        if size == 0:
            groups.append((left, right))
            left, right = [], []
    return groups


FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARY, MODEL = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def test_shared_ends_are_those_in_both():
    pick = np.random.default_rng(3)
    for _ in range(300):
        last = int(pick.integers(1, 400))
        a, b = (np.append(np.flatnonzero(pick.random(last) < share), last) for share in pick.choice([0.01, 0.2, 0.9], 2))
        assert alignment.shared_ends(a, b).tolist() == np.flatnonzero(np.isin(a, b)).tolist()


def test_groups_and_link_scores(spark):
    pick = random.Random(2)
    texts = TEXTS + [" ".join(pick.choices(["straightforwardly", "quasi", "Übergröße", "it", "3.14"], k=9)) for _ in range(30)]
    first, second = Tokenizer.from_file(VOCABULARY), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    first.encode_special_tokens = True
    expected = [plain_groups(t, first, second) for t in texts]
    assert sum(not g for g in expected) == 3  # null, empty, and the text with the model's own space sign
    counts = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)

    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, block int, pair int").repartition(3)
    found = {r.doc_id: r for r in alignment.link_scores(alignment.aligned(docs, VOCABULARY, MODEL)).collect()}
    for i, groups in enumerate(expected):
        r = found[i]
        assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        pairs = [(a[-1], b[-1]) for a, b in groups]
        assert r.count_sum == sum(counts[p] for p in pairs)
        assert r.n_best == sum(counts[p] == best[p[1]] for p in pairs)
    assert alignment.link_scores(alignment.aligned(docs.limit(0), VOCABULARY, MODEL)).count() == 0


def test_texts_are_taken_in_bounded_slices():
    batch = files.pa.RecordBatch.from_arrays([files.pa.array(["ab", None, "", "abcd", "x" * 50, "é"])], ["text"])
    assert [x.column("text").to_pylist() for x in files.text_slices(batch, 6)] == [["ab", None, "", "abcd"], ["x" * 50], ["é"]]
