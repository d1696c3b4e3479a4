"""The operators applied to the tables of a folder, with their standard parameters.

Each function takes a session and the folder, and returns a digest of the
operator's output with one row per document, vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import decontamination, embeddings, language_model, minhash, mixing, packing, sharding, tokens, toxicity
from tallyframe.plans.common import store
from tallyframe.session import run_dir
from tallyframe.sources.lines import load_table

SHARDS = 24


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put all documents into shards by their id alone."""
    text = F.coalesce("text", F.lit(""))
    docs = load_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = sharding.assign_shards(docs, SHARDS, "doc_id")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model that has not seen a fifth of the labels."""
    docs = load_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(docs, load_table(spark, sf_dir, "labels").where(~toxicity.held_out()))
    return toxicity.score_documents(docs, model).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", "predicted", F.size("passages").alias("n_passages")
    )


def score_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a language model that has not seen a fifth of them."""
    docs = load_table(spark, sf_dir, "documents")
    model = language_model.fit_language_model(docs.where(~toxicity.held_out("doc_id", 1)))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        toxicity.held_out("doc_id", 1).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents, whole, into training sequences."""
    return packing.pack(load_table(spark, sf_dir, "documents"))


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    sized = store(docs, run_dir(spark, "document-sizes"))
    return mixing.mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken", "copies")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    docs, items = load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "benchmark")
    return decontamination.find_passages(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max(F.col("matches.words")), F.lit(0)).alias("longest_match"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return minhash.near_duplicates(load_table(spark, sf_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings that point nearly the same way."""
    return embeddings.near_vectors(load_table(spark, sf_dir, "embeddings"))


def token_files(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Write all documents as token ids and read every document back from the files."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = run_dir(spark, "tokens")
    files = tokens.write_tokens(load_table(spark, sf_dir, "documents"), folder, tokenizer, end_id)
    return tokens.read_documents(folder, files)
