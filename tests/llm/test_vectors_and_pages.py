"""Operators on vectors and web pages against plain versions, odd rows included."""

from __future__ import annotations

import hashlib
import io
import zipfile
from pathlib import Path

import numpy as np
import pyarrow as pa

from wordpulse.llm import archive, embedding_dedup, topk, url_filter
from wordpulse.session import run_dir


def test_near_vectors_match_all_pairs(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(30, 16))
    rows = [*base, *(base + random.normal(0, 0.08, base.shape)), *base[:5], *(3 * base[:3])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [1.0, 2.0]]
    table = spark.createDataFrame([(i, v if v is None else [None if x is None else float(x) for x in v], 1) for i, v in enumerate([*rows, *odd])], "vec_id long, embedding array<double>, copies int")
    units = np.array([v / np.linalg.norm(v) for v in rows])
    near = (units @ units.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    component = np.arange(len(rows))
    for _ in rows:
        for i, j in zip(*np.nonzero(near), strict=True):
            component[i] = min(component[i], component[j])
    expected = {i: (int(near[i].sum()), int(component[i])) for i in range(len(rows))} | {i: (0, i) for i in range(len(rows), len(rows) + len(odd))}
    assert {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_vectors(table).collect()} == expected
    assert embedding_dedup.near_vectors(table.where("vec_id < 0")).count() == 0


def test_each_vector_is_stored_once_for_all_comparisons(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 16)
    folders = []
    monkeypatch.setattr(embedding_dedup, "run_dir", lambda *a: folders.append(run_dir(*a)) or folders[-1])
    random = np.random.default_rng(4)
    base = random.normal(size=(150, 12))
    rows = [*base, *(base[:90] + random.normal(0, 0.05, (90, 12))), *base[:40]]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    units = np.array([v / np.linalg.norm(v) for v in rows])
    near = (units @ units.T >= 0.95).sum(1) - 1
    assert {r.vec_id: r.n_links for r in embedding_dedup.near_vectors(table).collect()} == dict(enumerate(near.tolist()))
    files = list(Path(folders[0].removeprefix("file:")).glob("*.vectors"))
    assert len(files) >= 240 / 16 and sum(f.stat().st_size for f in files) == 240 * (16 + 8 * 12)


def test_top_k_matches_full_scores(spark):
    values = np.random.default_rng(5).integers(-9, 9, (300, 6))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)] + [(300, None)], "vec_id long, v array<long>")
    expected = set()
    for q in range(0, 300, 50):
        others = sorted((-int(values[q] @ values[i]), i) for i in range(300) if i != q)[:10]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(others, 1)}
    assert {tuple(r) for r in topk.top_k(table.where("vec_id % 50 = 0"), table).collect()} == expected
    assert topk.top_k(table.where("vec_id < 0"), table).count() == 0
    asked = table.where("vec_id % 50 = 0")
    assert {tuple(r) for r in topk.top_k(asked.union(asked), table).collect()} == expected


def test_every_query_stops_by_its_bounds():
    random = np.random.default_rng(8)
    vectors = random.integers(-200, 200, (2000, 32))
    found = topk.Lists(vectors).best(vectors[:50].astype(float), 10)
    for (rows, scores), full in zip(found, vectors[:50] @ vectors.T, strict=True):
        assert len(rows) <= 2000 / topk.FEW
        assert np.array_equal(np.sort(scores)[-10:], np.sort(full)[-10:])
    same = topk.Lists(np.ones((70, 3), np.int64)).best(np.ones((1, 3)), 10)  # all tie, so all are left
    assert len(same[0][0]) == 70
    assert len(topk.Lists(np.ones((1, 3), np.int64)).best(np.ones((1, 3)), 10)[0][0]) == 1


def test_steps_of_a_1024th(spark, scratch):
    rows = [(0, [0.5, -0.3]), (1, [1 / 1024, 0.0009]), (2, [-0.0001, 0.7]), (3, [float("nan"), 1.0]), (4, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = [tuple(r) for r in topk.nearest_vectors(spark, scratch).orderBy("rank").collect()]
    assert found == [(0, 1, 1, 512 * 1 - 308 * 0), (0, 2, 2, 512 * -1 - 308 * 716)]


def test_archived_pages_come_back(spark, scratch):
    long = "é" * 600
    pages = [(1, "http://a.example/", long), (2, None, long), (3, "x\r\ny", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "\r\n\r\n" * 400)]
    found = archive.read_packages(archive.write_packages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/p")).collect()
    full = {i: (h or "").encode() for i, _, h in pages}
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.refers_to) for r in found} == {i: (len(h), hashlib.sha1(h).hexdigest(), 2 if i == 1 else None) for i, h in full.items()}
    assert all(bytes(r.payload) == full[r.page_id] for r in found if r.record_type == "response")


def test_vectors_and_pages_without_an_id(spark, scratch):
    vectors = spark.createDataFrame([(1, [1, 2]), (2, [2, 1]), (None, [9, 9])], "vec_id long, v array<long>")
    assert {(r.query_id, r.vec_id) for r in topk.top_k(vectors, vectors, 2).collect()} == {(1, 2), (2, 1)}
    html = "made up " * 200
    pages = spark.createDataFrame([(1, "http://a/", html), (2, "http://b/", html), (None, "http://c/", html)], "page_id long, url string, html string")
    found = {(r.page_id, r.url, r.record_type, r.refers_to) for r in archive.read_packages(archive.write_packages(pages, f"{scratch}/unnamed")).collect()}
    assert found == {(1, "http://a/", "revisit", 2), (2, "http://b/", "response", None), (None, "http://c/", "response", None)}


def test_wide_directories_are_read():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package, package.open(zipfile.ZipInfo("a"), "w", force_zip64=True) as member:
        member.write(b"0123456789")
    assert archive.Package(pa.BufferReader(file.getvalue())).part("a", 3, 4) == b"3456"


def test_longest_fitting_rule_decides(spark):
    urls = ["http://A.example.ORG/es/1", "http://example.org/en/12?x", "http://b.org", "http://notexample.org/es/", "http://x.com/de/", "no address", None]
    table = spark.createDataFrame([(u, 1.0) for u in urls], "url string, score double")
    found = url_filter.judged(table, table.selectExpr("url", "cast(null as string) as verdict"), url_filter.RULES).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"), ("b.org", "", None, "allow"),
        ("notexample.org", "/es/", "org/", "allow"), ("x.com", "/de/", "com/de/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
    ]


def test_the_model_judges_addresses_that_it_has_not_seen(spark):
    # Made up: addresses to block have a marked host or a marked path.
    random = np.random.default_rng(9)
    rows = []

    def word() -> str:
        return "".join(random.choice(list("abcdefghijklmnop"), 7))

    for i in range(600):
        host, path = [(f"{word()}.net", f"/{word()}/{word()}"), (f"adserve{i}.{word()}.net", f"/{word()}"), (f"{word()}.net", f"/{word()}"), (f"{word()}.net", f"/casino/{word()}")][i % 4]
        rows.append((i, f"http://{host}{path}", "block" if i % 2 else "allow"))
    table = spark.createDataFrame(rows, "id int, url string, label string")
    found = url_filter.judged(table.where("id >= 400"), table.where("id < 400").selectExpr("url", "label as verdict"), {}).collect()
    assert len(found) == 200 and sum(r.verdict == r.label for r in found) >= 194
    assert url_filter.judged(table.limit(0), table.limit(0).selectExpr("url", "label as verdict"), {}).count() == 0


def test_repeated_pages_stay_as_many_and_keep_their_own_html(spark, scratch):
    # Made up: page 1 comes three times, page 2 has two texts, and page 3 equals page 1.
    rows = [(1, "u", "a" * 1200)] * 3 + [(2, "u", "b" * 1200), (2, "v", "c" * 1200), (3, "u", "a" * 1200), (4, "u", "b" * 1200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = archive.read_packages(archive.write_packages(pages, scratch)).collect()
    got = sorted((r.page_id, r.record_type, r.refers_to, r.payload and bytes(r.payload[:1]).decode()) for r in found)
    assert got == [(1, "revisit", 3, None)] * 3 + [(2, "response", None, "c"), (2, "revisit", 4, None), (3, "response", None, "a"), (4, "response", None, "b")]
    assert archive.read_packages(archive.write_packages(pages.limit(0), scratch)).count() == 0
