"""Corpus jobs over a dataset folder: each reads its table, applies one
operator with production parameters to all rows, and returns the result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollrate.functions.stage import new_path, stage
from rollrate.llm.embedding_duplicates import near_duplicate_vectors
from rollrate.llm.language_model import fitted, word_counts
from rollrate.llm.language_model import scored as with_likelihood
from rollrate.llm.licences import licence_notices
from rollrate.llm.main_text import with_main_text
from rollrate.llm.mixing import mixed
from rollrate.llm.near_duplicates import near_duplicates
from rollrate.llm.packing import batches
from rollrate.llm.quality_model import QualityModel, is_held_out, scored, train
from rollrate.llm.quality_rules import MEASURES, judged, measured, references
from rollrate.llm.token_files import read_token_files, with_checksums, write_token_files
from rollrate.llm.url_rules import Rule, url_verdicts

URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]

# Documents that score less are taken for low quality.
GOOD_SCORE = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs."""
    return near_duplicates(table(spark, folder, "documents"), width=2, percent=80)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the corpus' token files,
    read back from the files."""
    path = new_path(spark, "tokens")
    write_token_files(table(spark, folder, "documents"), path, tokenizer_file(), end_id=2)
    return with_checksums(read_token_files(spark, path))


def quality_model(spark: SparkSession, folder: str, docs: DataFrame) -> QualityModel:
    """Learned from the labelled documents of ``docs`` that are not held out."""
    labels = table(spark, folder, "labels")
    return train(docs, labels.where(~is_held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether it was held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = scored(docs, quality_model(spark, folder, docs))
    return found.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in random order."""
    return mixed(table(spark, folder, "documents"))


def training_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The batch and slot of every document's sequences."""
    return batches(table(spark, folder, "documents"), tokenizer_file())


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule measures and verdict."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text")
    rows = measured(docs)
    rows = stage(rows.select(F.col("row.doc_id").alias("doc_id"), *[c for c in rows.columns if c != "row"]), "measures")
    return judged(rows, references(rows)).select("doc_id", *MEASURES, "base_failed", "kept", "characters_distance", "words_distance")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    return url_verdicts(table(spark, folder, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.98 and equal labels."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"), cosine=0.98)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return with_main_text(table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    found = licence_notices(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "paragraph", "family", "probability", "confirmed", "notice")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability under a language model that learns from
    four fifths of them, and how much the training texts and it have in common."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    training = docs.where(~held_out)
    counts = stage(word_counts(training), "words")
    model = fitted(training, counts)
    return with_likelihood(docs, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
