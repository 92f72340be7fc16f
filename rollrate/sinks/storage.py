"""Versioned table folders with atomic commits.

A table is a folder holding one sub-folder per committed version,
``<root>/<name>/v=<stamp>``. A version counts as committed once Spark's
writer has placed its ``_SUCCESS`` marker, so a job stopped half-way leaves
only an uncommitted folder that readers ignore, and the previous version
stays intact. Nothing is ever deleted or overwritten: a re-run adds a new
version, and readers take the newest committed one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, root: str, name: str, last_table: str = "") -> list[str]:
    """Committed version folders of a table, oldest first. A version that holds
    several tables counts once the one named ``last_table`` is complete."""
    table = f"{root.rstrip('/')}/{name}"
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        child = st.getPath()
        if st.isDirectory() and child.getName().startswith("v="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, f"{last_table}/{SUCCESS}".lstrip("/"))
            if fs.exists(marker):
                out.append(child.toString())
    return sorted(out, key=lambda s: s.rsplit("v=", 1)[1])


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    v = committed_versions(spark, root, name)
    return v[-1] if v else None


def new_version_path(root: str, name: str) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"-{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:8]}"
    return f"{root.rstrip('/')}/{name}/v={stamp}"


def commit_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Writes ``df`` as a new version and returns its path once committed. Rows
    of one partition value are brought together first, large ones in several
    tasks, so that a value gets few files."""
    path = new_version_path(root, name)
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(path, compression="zstd")
    else:
        df.write.mode("errorifexists").parquet(path, compression="zstd")
    return path


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    v = latest_version(spark, root, name)
    return spark.read.parquet(v) if v else None


def file_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Changes with the names, sizes and modification times of the files under
    ``paths``. No file is opened: Spark reads the listing alone."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    found = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{found[0]}:{found[1]}"


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
