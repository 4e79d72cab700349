"""Corpus jobs: each applies one operator to a whole table below ``source_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm import (
    bpe, decontamination, html_text, language_model, near_dedup, packing, passages, quality, secrets, token_alignment, vector_dedup)
from loanlake.llm.words import texts_of

RANKS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(doc_id: str = "doc_id") -> Column:
    """One of five folds of the documents, from the id's decimal text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of every document under a shared-shingle similarity of 0.8, on four-word shingles."""
    return near_dedup.near_duplicate_classes(_table(spark, source_dir, "documents"), width=4)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages, edited copies included, found in the documents."""
    return decontamination.find_contamination(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def tokenised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of every document's byte-level BPE ids and of their decoded bytes."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    tokens = bpe.encode(_table(spark, source_dir, "documents"), ranks, offsets=False, decoded=True)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document under a backoff model of four fifths of them."""
    scored = language_model.score(_table(spark, source_dir, "documents"), F.coalesce(_fold() != 1, F.lit(True)))
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts, and the places of all spans."""
    found = secrets.find_secrets(_table(spark, source_dir, "documents"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(secrets.listed("strong"), 256).alias("base_sha256"),
        secrets.listed(F.concat("strong", "linked")).alias("spans"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four fifths of them."""
    docs = _table(spark, source_dir, "documents")
    model = quality.fit(docs, _table(spark, source_dir, "labels").where(_fold() != 0))
    scored = docs.select("doc_id", F.coalesce(_fold() == 0, F.lit(False)).alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, words and rows."""
    packed = packing.pack(_table(spark, source_dir, "documents"), 16)
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visible text of every web page."""
    pages = texts_of(_table(spark, source_dir, "pages"), "page_id", "url", "html")
    return pages.select("page_id", "url", html_text.extract_text("html").alias("text"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and class of every embedding at a cosine of 0.9 or more."""
    return vector_dedup.near_duplicate_vectors(_table(spark, source_dir, "embeddings"), 0.9)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document loses of passages that the corpus repeats, and a digest of the rest."""
    found = passages.remove_repeats(_table(spark, source_dir, "documents"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How two public tokenizers cut every document, and which of their tokens correspond."""
    ranks, pieces = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (RANKS, PIECES))
    found = token_alignment.linked_tokens(_table(spark, source_dir, "documents"), ranks, pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
