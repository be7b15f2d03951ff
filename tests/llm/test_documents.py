"""Operators on documents against plain versions, with odd rows that the tests build."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wordpulse.llm import mixing, quality, sentencepiece, shingle_join, substring_dedup, token_files
from wordpulse.llm.trie import Trie

SCHEMA = "doc_id long, text string, source string, n long, ids int, shared int"


def made_up_texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, and odd ones."""
    pick = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    base = [" ".join(pick.choices(words, k=pick.choice([3, 20, 80, 300]))) for _ in range(25)]
    near = []
    for text in base:
        parts = text.split()
        parts[pick.randrange(len(parts))] = "changed"
        near.append(" ".join(parts))
    passage = " ".join(pick.choices(words, k=20))
    shared = [f"{a} {passage}  {b}" for a, b in zip(base, near[::-1], strict=True)]
    return [None, "", " \n\t", "One two", "one TWO", "same " * 400, "long " + "x" * 100_000, *base, *near, *base[:5], *shared]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, [None, "", "b", "a"][i % 4], 1, 2, 3) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


def test_similar_documents_match_all_pairs(docs):
    sets = {}
    for r in docs.collect():
        words = (r.text or "").lower().encode().split()
        sets[r.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs).collect()}
    assert found == {i: (len(s), component[i]) for i, s in sets.items()}


def test_large_groups_of_near_copies_are_compared_in_bounded_parts(spark, monkeypatch):
    # Made up: copies of one text with some words changed, from few to too many to be similar.
    pick = random.Random(7)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(f"x{pick.random()}" if pick.random() < rate else w for w in base) for rate in [0.005] * 60 + [0.02] * 40 + [0.04] * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(t.split()[i : i + 5]) for i in range(116)} for t in texts]
    component = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            component = [min(component[a], component[b]) if c in (component[a], component[b]) else c for c in component]
    placed = []
    in_parts = shingle_join._in_parts
    monkeypatch.setattr(shingle_join, "GROUP_MEMBERS", 2400)
    monkeypatch.setattr(shingle_join, "_in_parts", lambda known: placed.append(in_parts(known)) or placed[0])
    found = {r.doc_id: r.component_id for r in shingle_join.similar_documents(docs).collect()}
    assert found == dict(enumerate(component))
    parts = placed[0].groupBy("component", "part").agg(F.sum("n").alias("n")).collect()
    assert len(parts) > 5 and max(r.n for r in parts) <= 2 * 2400
    assert sum(r.n for r in parts) < 3 * 116 * len(texts)


def test_rows_of_equal_documents_are_spread(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("one text that all have").alias("text"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = shingle_join._shared_starts(docs, 5, 75, 64).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r["count"] for r in rows) == 400 and max(r["count"] for r in rows) < 200


def test_documents_that_only_share_a_passage_do_not_meet(spark):
    # Made up: 30 texts of their own words around one passage, and a near copy of the first.
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [" ".join(f"d{doc}w{i}" for i in range(60)) + " " + passage for doc in range(30)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " end"])), "doc_id long, text string")
    assert {r.doc_id for r in shingle_join._rare_members(shingle_join._sets(docs, 5), 75, 4).collect()} == {0, 30}


def test_trie_finds_exactly_the_similar_sets():
    random_numbers = np.random.default_rng(2)
    for _ in range(30):
        base = random_numbers.integers(0, 300, 40)
        sets = [np.unique(np.where(random_numbers.random(40) < 0.12, random_numbers.integers(0, 300, 40), base)).astype(np.uint64) for _ in range(12)]
        tree, wanted = Trie(sets, 75), np.ones(12, bool)
        near = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b))
        assert [sorted(tree.near(i, wanted).tolist()) for i in range(12)] == [[j for j in range(12) if near(sets[i], sets[j])] for i in range(12)]


def test_repeated_passages_go_from_later_documents(docs):
    first, expected = {}, {}
    for r in docs.orderBy("doc_id").collect():
        words = (r.text or "").encode().split()
        gone = set()
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), r.doc_id) < r.doc_id:
                gone.update(range(i, i + 13))
        expected[r.doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    found = substring_dedup.without_repeats(docs.withColumn("kept_text", F.lit(1)))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found.collect()} == expected


def test_a_passage_of_many_documents_is_sent_once_for_each_batch(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    docs = spark.range(0, 1000, 1, 2).select(F.col("id").alias("doc_id"), F.concat(F.lit(passage + " end"), "id").alias("text"))
    sent = substring_dedup._sent_pieces(docs, 13).agg(F.sum(F.length("low") / 4)).first()[0]
    assert sent == 1000 + 2 * 18  # the last run of each document is its own
    removed = {r.doc_id: r.n_removed for r in substring_dedup.without_repeats(docs).collect()}
    assert removed == {i: 30 if i else 0 for i in range(1000)}


def test_token_files_give_the_ids_back(spark, docs, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    # Made up: words with signs, digits, other letters, marks and special names.
    odd = ["Don't stop!!! it's a&&& É,é. ÉCOLE?! x_y_ 12.5% ...", "e\u0301. e\u0301a, İ. ΣΑΣ! a<|endoftext|>b. <|endoftext|>", "a' a's 's s' 're, _ a\u00a0b. \u3000 ﬁ. 漢字。 漢字. \u0958. \u0958"]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    files = token_files.write_token_files(docs, path, 1, f"{scratch}/ids", 3000)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(files).collect()}
    for r in docs.orderBy("doc_id").collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        assert found[r.doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), r.text
        start += len(ids)
    assert files.count() > 10


def test_boundaries_can_be_selected():
    for n in (1, 7, 512, 2000, 300_000):
        values = np.sort(np.random.default_rng(n).integers(5, 10**6, n))
        packed = token_files.EliasFano.of(values)
        assert list(packed) == values.tolist()
        assert all(packed.select(i) == values[i] for i in range(0, n, max(1, n // 2000)))
    assert list(token_files.EliasFano.of(np.array([], np.int64))) == []


def test_ids_decode_as_in_the_tokenizers_library_even_if_no_text_has_them():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        codec = sentencepiece.codec_of(file.read())
    pick = np.random.default_rng(1)
    rows = [pick.integers(0, most, 9) for most in (300, 32000) for _ in range(500)] + [np.empty(0, np.int64)]
    found = codec.tokenizer.decode_batch([r.tolist() for r in rows], skip_special_tokens=False)
    assert codec.decode(rows) == [t.removeprefix(" ") for t in found]


def test_pieces_equal_those_of_the_original_library(docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    original = SentencePieceProcessor(model_file=path)
    for r in sentencepiece.encoded(docs, path).collect():
        assert list(r.ids) == original.encode(r.text or "") and r.decoded_text == (r.text or "")


def test_pieces_that_reach_across_spaces_are_found():
    from sentencepiece import SentencePieceProcessor

    # Made up: a unigram model of eight pieces, written as its file has them.
    part = lambda number, value: bytes([number << 3 | 2, len(value)]) + value
    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), ("▁", -5, 1), ("a", -4, 1), ("b", -4.5, 1), ("▁a", -3, 1), ("a▁b", -2, 1)]
    data = b"".join(part(1, part(1, p.encode()) + b"\x15" + struct.pack("<f", score) + bytes([24, kind])) for p, score, kind in pieces)
    data += part(2, bytes([24, 1])) + part(3, b"")
    original, codec = SentencePieceProcessor(model_proto=data), sentencepiece.Codec(data)
    texts = ["a b", "a  b a b", "b a", "", "aab b", " a b "]
    assert [x.tolist() for x in codec.encode([*texts, None])] == [*map(original.encode, texts), []]
    assert 7 in codec.encode(["a a b"])[0]


def test_many_new_words_are_encoded_in_small_lots():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        codec = sentencepiece.Codec(file.read())
    library, lots = codec.tokenizer, []

    class Counted:
        def encode_batch_fast(self, words, **options):
            lots.append(len(words))
            return library.encode_batch_fast(words, **options)

    codec.tokenizer = Counted()
    text = " ".join(f"word{i}" for i in range(3000))
    assert codec.encode([text])[0].tolist() == library.encode(" " + text, add_special_tokens=False).ids
    assert sum(lots) == 3000 and max(lots) <= 500


def test_mix_meets_targets_and_reruns_agree(docs):
    rows = mixing.mix(docs).collect()
    assert {r.doc_id: r.taken for r in rows} == {r.doc_id: r.taken for r in mixing.mix(docs).collect()}
    assert len(rows) == docs.count() and all(r.taken <= 2 * r["size"] and r.taken == r["size"] * len(r.shards) for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)
    assert abs(sum({r.source: r.target for r in rows}.values()) - 1.5 * sum(r["size"] for r in rows)) < 1


def test_targets_match_a_plain_allocation(spark):
    pick = random.Random(6)
    for _ in range(4):
        sizes = {name: pick.choice([0, 3, 50, 1000, 40_000]) for name in [*"abcdefg"[: pick.randint(1, 7)], None]}
        weight = dict(zip(sizes, [5, 2, 1] * 3, strict=False))
        left, want, others = 1.5 * sum(sizes.values()), {}, set(sizes)
        while others:
            share = left / sum(weight[s] for s in others)
            full = {s for s in others if 2 * sizes[s] <= share * weight[s]}
            want |= {s: 2 * sizes[s] if full else share * weight[s] for s in full or others}
            left, others = left - sum(2 * sizes[s] for s in full), others - full if full else set()
        found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
        assert {r.source: r.target for r in found} == pytest.approx(want)


def test_columns_with_names_of_the_mix_stay(docs):
    named = docs.withColumns({"_id": F.lit(7), "_row": F.lit("x"), "_copy": F.lit(1), "size": F.lit(2)})
    found = mixing.mixed_documents(named)
    assert found.columns == named.columns and found.select("_id", "_row", "_copy", "size").distinct().collect() == [(7, "x", 1, 2)]


def test_repeated_rows_are_mixed_as_often_as_asked(docs):
    twice = docs.union(docs)
    asked = {r.doc_id: r.copies for r in mixing.mix(twice).groupBy("doc_id").agg(F.sum(F.size("shards")).alias("copies")).collect()}
    found = {r.doc_id: r["count"] for r in mixing.mixed_documents(twice).groupBy("doc_id").count().collect()}
    assert found == {i: n for i, n in asked.items() if n} and max(found.values()) <= 4


def test_one_row_of_each_document_is_kept(spark, docs):
    once = corpus_pipeline.keep_one_of_each(spark, docs, "").orderBy("doc_id").collect()
    assert corpus_pipeline.keep_one_of_each(spark, docs.union(docs), "").orderBy("doc_id").collect() == once
    assert len(once) == len({r.doc_id for r in once}) < docs.count()


def test_documents_without_an_id_stay_and_have_no_links(spark, scratch):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text, "a"), (2, text, "a"), (None, text, "a"), (None, text + " end", "a"), (None, None, None)], "doc_id long, text string, source string")
    similar = [tuple(r) for r in shingle_join.similar_documents(docs).collect()]
    assert sorted(similar, key=str) == [(1, 36, 1), (2, 36, 1), (None, 0, None), (None, 36, None), (None, 37, None)]
    removed = [(r.doc_id, r.n_removed) for r in substring_dedup.without_repeats(docs).collect()]
    assert sorted(removed, key=str) == [(1, 0), (2, 40), (None, 0), (None, 0), (None, 0)]
    tokens = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.read_token_files(token_files.write_token_files(docs, tokens, 1, f"{scratch}/unnamed")).collect()
    named = next(r for r in files if r.doc_id == 1)
    assert sorted((r.doc_id for r in files), key=str) == [1, 2, None, None, None]
    assert sum(r.ids_crc32 == named.ids_crc32 for r in files) == 3
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id for r in kept), key=str) == [1, None, None, None]
    asked = mixing.mix(docs).agg(F.sum(F.size("shards"))).first()[0]
    assert mixing.mixed_documents(docs).count() == asked


def test_quality_separates_held_out_texts(spark):
    # Made up: good texts are plain sentences, bad ones shout or consist of signs.
    pick = random.Random(1)
    plain = [" ".join(pick.choices(["the", "river", "was", "slow", "and", "old"], k=40)) for _ in range(200)]
    rows = [(t if i % 2 else t.upper().replace(" ", "!! "), i % 2) for i, t in enumerate(plain)]
    labelled = spark.createDataFrame(rows[:150], "text string, good int")
    scored = quality.scored(spark.createDataFrame([*rows[150:], (None, None), ("", None)], "text string, good int"), labelled).collect()
    assert all((r.score >= 0.5) == (r.good == 1) for r in scored if r.good is not None)
    assert all(0 <= r.score <= 1 for r in scored)


def test_empty_tables_give_empty_results(docs, scratch):
    none = docs.where("doc_id < 0")
    tokens = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for found in (
        shingle_join.similar_documents(none), substring_dedup.without_repeats(none), mixing.mix(none), mixing.mixed_documents(none),
        quality.scored(none, none.select("text", F.lit(1).alias("good"))), token_files.read_token_files(token_files.write_token_files(none, tokens, 1, f"{scratch}/none")),
        sentencepiece.encoded(none, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")),
    ):
        assert found.count() == 0


def test_kept_text_digest_is_of_utf8(spark):
    text = spark.createDataFrame([(1, "é  ö")], "doc_id long, text string")
    row = substring_dedup.without_repeats(text).select(F.sha2("kept_text", 256)).first()
    assert row[0] == hashlib.sha256("é ö".encode()).hexdigest()
