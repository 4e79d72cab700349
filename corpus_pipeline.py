"""Clean a corpus of documents in five stages, each a function of (spark, docs, sf_dir).

Every stage works on all documents that the one before kept and returns the
columns of ``documents``; the last returns the tokens.  ``sf_dir`` holds the
tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm import bpe, decontamination, near_dedup, quality, secrets
from loanlake.llm.jobs import RANKS
from loanlake.operators.joins import join_small
from loanlake.session import cut_lineage, new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; null and empty texts are judged like others."""
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.score("text") >= quality.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; those without an id stay."""
    copies = near_dedup.near_duplicate_classes(docs).where(~F.col("kept")).select("doc_id")
    return join_small(docs, copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage or an edited copy of one; those without an id stay."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = cut_lineage(decontamination.find_contamination(docs, benchmark).select("doc_id").distinct())
    return join_small(docs, leaks, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mask; all documents stay."""
    return secrets.mask_secrets(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return bpe.encode(docs, ranks, offsets=False, decoded=True).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.octet_length("decoded").cast("long").alias("n_bytes"),
        F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written before the next starts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage_{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
