"""Preparing a training corpus: from raw documents to packed batches.

Each stage takes the rows that the one before it kept, written as Parquet in
the shared checkpoint folder, so a lost executor never sets the run back
further than the stage it is in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollrate.functions.stage import stage
from rollrate.llm.jobs import GOOD_SCORE, quality_model, table, tokenizer_file
from rollrate.llm.mixing import mixed
from rollrate.llm.near_duplicates import without_near_duplicates
from rollrate.llm.packing import batches
from rollrate.llm.quality_model import scored
from rollrate.llm.quality_rules import passing


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality model rejects."""
    return scored(docs, quality_model(spark, folder, docs)).where(f"score >= {GOOD_SCORE}").select(*docs.columns)


def regular_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return passing(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats documents towards the target mixture of sources."""
    return mixed(docs).select(*docs.columns)


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assigns every document's sequences to training batches."""
    return batches(docs, tokenizer_file())


STAGES = [
    ("quality model", good_documents),
    ("quality rules", regular_documents),
    ("near duplicates", distinct_documents),
    ("source mixture", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
