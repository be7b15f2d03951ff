"""Prepares a folder's documents for training a language model, in five stages.

Each stage takes the session, the documents that the one before kept, and the folder
of the input tables. All but the last return documents; `run` writes each result to
the shared folder and reads it back as the input of the next.

    python corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordpulse.llm.mixing import mixed_documents
from wordpulse.llm.quality import scored, training_rows
from wordpulse.llm.sentencepiece import encoded
from wordpulse.llm.shingle_join import similar_documents
from wordpulse.llm.substring_dedup import without_repeats
from wordpulse.llm.tables import read, saved
from wordpulse.session import build_session


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose text is good with a probability of 0.3 or more."""
    return scored(docs, training_rows(spark, tables)).where("score >= 0.3").drop("score")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates, in one row.

    Rows with one doc_id count as one document. Those without a doc_id all stay.
    """
    first = similar_documents(docs).where("doc_id = component_id").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("_row"))
    return kept.select("_row.*").union(docs.where("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of 13 words or more that an earlier one has.

    Texts that lose nothing stay as they are; others have one space between words.
    """
    cut = without_repeats(docs).withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as their source's target asks for, shuffled; some appear twice, some not."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document; TOKENIZER_DIR names the folder with the model."""
    return encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).select("doc_id", "source", "n_tokens", "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("substring dedup", cut_repeats),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The documents under `tables` after all stages: doc_id, source, n_tokens and ids."""
    docs = read(spark, tables, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables), "corpus")
    return docs


if __name__ == "__main__":
    run(build_session("corpus"), sys.argv[1]).write.parquet(sys.argv[2])
