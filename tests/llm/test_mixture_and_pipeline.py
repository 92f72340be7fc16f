"""The mixture against a plain Poisson inversion, and the whole pipeline on a
small made-up corpus."""

import math
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollrate.llm.mixing import mixed


def inverse_poisson(uniform, rate):
    count, chance = 0, math.exp(-rate)
    total = chance
    while total <= uniform:
        count += 1
        chance *= rate / count
        total += chance
    return count


def test_copies_follow_the_inverse_distribution(spark):
    rows = [(k, ["web", "books", None][min(k % 7, 2)], "x" * (1 + k % 90)) for k in range(2000)] + [(5000, "web", None), (5001, "web", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {r.doc_id: r["count"] for r in mixed(docs, epochs=1.5, seed=4).groupBy("doc_id").count().collect()}
    sizes = {}
    for _, source, text in rows:
        sizes[source] = sizes.get(source, 0) + max(len(text or ""), 1)
    weights = {source: size**0.7 for source, size in sizes.items()}
    hashes = {r.doc_id: r.hash for r in docs.select("doc_id", F.xxhash64("doc_id", "text", F.lit(4)).alias("hash")).collect()}
    for key, source, _ in rows:
        rate = 1.5 * sum(sizes.values()) * weights[source] / sum(weights.values()) / sizes[source]
        assert found.get(key, 0) == inverse_poisson((hashes[key] % 2**64 >> 11) / 2**53, rate)
    given = mixed(docs, {"books": 1.0})
    assert {r.source for r in given.select("source").distinct().collect()} == {"books"}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """The small tables' documents, a third of them also as edited copies."""
    folder = tmp_path_factory.mktemp("corpus")
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    copies = docs.where("doc_id % 3 = 0 and n_chars > 2000").withColumns({"doc_id": F.col("doc_id") + 1_000_000, "text": F.concat("text", F.lit("\nlast words"))})
    docs.unionByName(copies).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_pipeline(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{corpus}/labels.parquet").collect()}
    kept, before = {}, docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, before, corpus).persist()
        assert after.columns == docs.columns and after.exceptAll(before).isEmpty()
        kept[name] = {r.doc_id for r in after.select("doc_id").collect()}
        before = after
    bad = {k for k, quality in labels.items() if quality == 0}
    assert len(kept["quality model"] & bad) < 0.1 * len(bad)
    last = kept["near duplicates"]
    assert last and not any(k + 1_000_000 in last for k in last)
    batches = corpus_pipeline.run(spark, corpus)
    assert {r.doc_id for r in batches.select("doc_id").distinct().collect()} <= last
    assert batches.groupBy("bucket", "batch", "slot").count().where("count > 1").isEmpty()
