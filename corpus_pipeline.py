"""Turns raw documents into packed training sequences.

Toxic documents are dropped, one document of each group of near duplicates is
kept, sources are mixed to their weights, and the result is packed. Every stage
works on all documents that the one before kept. Between stages the documents are
stored as Parquet, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import minhash, mixing, packing, toxicity
from tallyframe.plans.common import store
from tallyframe.session import run_dir
from tallyframe.sources.lines import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled documents does not find toxic."""
    model = toxicity.fit_toxicity(load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(model)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Documents that share 80% of their shingles count as near duplicates; 30 bands
    miss fewer than one in 100,000 pairs that are just as alike as that.
    """
    return minhash.drop_near_duplicates(docs, percent=80, bands=30)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, each copy whole."""
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", mixing.word_count("text").alias("size"))
    mixed = mixing.mix_sources(sized, whole_documents=True).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of whole documents, without two of one source or two copies of a text."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    work = run_dir(spark, "corpus-pipeline")
    docs = load_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, sf_dir), f"{work}/{number}")
    return docs
