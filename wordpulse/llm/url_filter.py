"""Allowing and blocking web addresses by rules and, where none fits, by a model.

A rule names a host and the start of a path, and holds for the host and all its
subdomains. The longest rule that fits decides. Other addresses are judged by a
logistic regression on hashed character n-grams of host and path, trained on a
small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordpulse.llm.hashing import mix, texts
from wordpulse.llm.tables import read

FEATURES = 1 << 16
SIZES = (2, 3, 4, 5)
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """The host in small letters (A-Z only) and the path of an address; both empty without `://`."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits columns host and path, and its verdict; null if none does."""
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, rules[rule]).otherwise(verdict)
    return found, verdict


def grams(host: bytes | None, path: bytes | None) -> np.ndarray:
    """Distinct hashed n-grams of an address; those of the host differ from those of the path."""
    found = []
    for part, text in enumerate((host or b"", path or b"")):
        letters = np.frombuffer(b"^" + text + b"$", np.uint8).astype(np.uint64)
        for n in SIZES:
            if len(letters) >= n:
                total = np.full(len(letters) - n + 1, 16 * part + n, np.uint64)
                for i in range(n):
                    total = total * np.uint64(257) + letters[i : i + len(total)]
                found.append(mix(total) % np.uint64(FEATURES))
    return np.unique(np.concatenate(found)).astype(np.int64)


def train(hosts: list[bytes | None], paths: list[bytes | None], blocked: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Weights of the n-grams, with the constant last; stochastic gradient steps scaled by past ones."""
    weights, past = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-6)
    rows = [np.append(grams(h, p), FEATURES) for h, p in zip(hosts, paths, strict=True)]
    order = np.random.default_rng(1)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            at = rows[i]
            slope = 1 / (1 + np.exp(-np.clip(weights[at].sum(), -30, 30))) - blocked[i]
            past[at] += slope**2
            weights[at] -= 0.1 * (slope / np.sqrt(past[at]) + 1e-3 * weights[at])
    return weights


def judged(urls: DataFrame, labelled: DataFrame, rules: dict[str, str], most_labelled: int = 4000) -> DataFrame:
    """`urls` (with a column url) and added host, path, rule, score and verdict.

    `labelled` has url and verdict (`allow` or `block`); at most `most_labelled` of
    its rows, those first by a hash, train the model. score is the model's
    probability of `block`; without labelled rows it is 0.5, which blocks nothing.
    Null addresses have an empty host and path and are judged like others.
    Columns of `urls` with the added names are replaced.
    """
    host, path = host_and_path()
    table = labelled.select(host.alias("host"), path.alias("path"), (F.col("verdict") == "block").alias("blocked")).where("blocked is not null").distinct()
    table = table.orderBy(F.xxhash64("host", "path"), "host", "path").limit(most_labelled).toArrow()
    weights = train(texts(table["host"].combine_chunks()), texts(table["path"].combine_chunks()), table["blocked"].to_numpy().astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [weights[grams(h, p)].sum() + weights[-1] for h, p in zip(texts(batch.column("host")), texts(batch.column("path")), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))), pa.float64())], [*batch.schema.names, "score"])

    plain = urls.drop("host", "path", "rule", "score", "verdict").withColumns({"host": host, "path": path})
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema)
    rule, verdict = fitting_rule(rules)
    learned = F.when(F.col("score") > 0.5, "block").otherwise("allow")
    return plain.mapInArrow(score, f"{kinds}, score double").withColumns({"rule": rule, "verdict": F.coalesce(verdict, learned)})


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """A verdict on every page's address; the model learns from addresses that the rules judge."""
    pages = read(spark, tables, "pages").select("page_id", "url")
    host, path = host_and_path()
    labelled = pages.select("url", host.alias("host"), path.alias("path")).select("url", fitting_rule(RULES)[1].alias("verdict"))
    return judged(pages, labelled, RULES).select("page_id", "host", "path", "rule", "verdict", "score")
