"""The stages that prepare documents for training, one after the other."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

PASSAGE = " ".join(f"passage{i}" for i in range(30))


@pytest.fixture(scope="module")
def tables(spark):
    """Made up: good texts are plain sentences, bad ones shout; 100 repeats 0 but for a word, 102 and 104 share a passage."""
    from wordpulse.session import run_dir

    pick = random.Random(2)
    words = [a + b for a in ("ri", "slo", "wa", "mo", "te", "la") for b in ("ver", "wer", "ter", "ning", "rn", "ke")]
    texts = {i: " ".join(pick.choices(words, k=60)) for i in range(0, 400, 2)}
    texts |= {i + 1: t.upper().replace(" ", "!! ") for i, t in texts.items()}
    texts[100] = texts[0] + " end"
    texts[102], texts[104] = f"{texts[102]} {PASSAGE}", f"{PASSAGE} {texts[104]}"
    folder = run_dir(spark, "tables")
    rows = [(i, t, "en", "ab"[i // 2 % 2], len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_does_its_part(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    good = corpus_pipeline.keep_good(spark, docs, tables)
    assert good.columns == docs.columns
    assert {r.doc_id for r in good.select("doc_id").collect()} == set(range(0, 400, 2))
    one = corpus_pipeline.keep_one_of_each(spark, good, tables)
    assert {r.doc_id for r in one.select("doc_id").collect()} == set(range(0, 400, 2)) - {100}
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, one, tables).collect()}
    before = {r.doc_id: r.text for r in one.collect()}
    assert cut[104].text == before[104].removeprefix(PASSAGE + " ") and cut[104].n_chars == len(cut[104].text)
    assert {i for i, r in cut.items() if r.text != before[i]} == {104}


def test_the_whole_run_gives_ids_of_what_is_left(spark, tables):
    found = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in found} <= set(range(0, 400, 2)) - {100}
    assert all(len(r.ids) == r.n_tokens > 0 for r in found)
    times = {}
    for r in found:
        times[r.doc_id] = times.get(r.doc_id, 0) + 1
    assert max(times.values()) == 2
