"""Streaming ingest of portfolio sheets delivered as raw text.

Rows are read as a stream and parsed with the same expressions as the batch
ingest. Spark's state store holds, for each loan and month, the values of the
greatest file position seen so far; copies of one row merge as in the batch.
So a late old row changes nothing, whatever the order and the batches. Only
loan-months that a batch changed go on into the stored panel, where loading them
twice is as good as once. Rejected rows go to a quarantine of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollrate.functions.stage import stage
from rollrate.operators.panel import FLAG_COLUMNS, yes_flag
from rollrate.sinks.panel_table import PanelTable
from rollrate.sources import text
from rollrate.sources.layout import PROVENANCE, TEXT_SCHEMA

KEYS = ["loan_id", "month"]


@dataclass(frozen=True)
class StreamPaths:
    panel: str  # the stored panel of typed rows
    rejected: str  # quarantined rows with their reason (file sink)
    checkpoints: str  # progress of both queries

    @classmethod
    def under(cls, root: str) -> "StreamPaths":
        root = root.rstrip("/")
        return cls(f"{root}/panel", f"{root}/rejected", f"{root}/_checkpoints")


def text_stream(spark: SparkSession, folder: str, file_glob: str, files_per_batch: int | None = None) -> DataFrame:
    """The text sheets in ``folder`` whose names match ``file_glob``, as a stream."""
    reader = spark.readStream.schema(TEXT_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def newest_rows(keyed: DataFrame) -> DataFrame:
    """The typed row of each loan and month. Every value is compared together
    with its position, so that the result can grow row by row."""
    position = [F.col(c) for c in PROVENANCE]
    newest = [F.max(F.struct(*position, F.col(c).alias("value")))["value"].alias(c) for c in text.INGEST_COLUMNS if c not in KEYS]
    return keyed.groupBy(*KEYS).agg(*newest).withColumns({c: yes_flag(F.col(c)) for c in FLAG_COLUMNS})


def run(stream: DataFrame, paths: StreamPaths, until_done: bool = True):
    """Starts the two queries (panel and quarantine). With ``until_done`` it
    processes what is available now and waits for it."""
    keyed, rejected = text.split(text.parse(stream))
    newest = newest_rows(keyed)
    table = PanelTable(stream.sparkSession, paths.panel, newest.schema)
    queries = {
        # Stored first, because a load reads its rows more than once.
        "panel": newest.writeStream.outputMode("update").foreachBatch(lambda rows, _: table.load(stage(rows, "changed-rows"))),
        "rejected": rejected.writeStream.outputMode("append").format("parquet").option("path", paths.rejected),
    }
    started = []
    for name, query in queries.items():
        query = query.option("checkpointLocation", f"{paths.checkpoints}/{name}")
        started.append((query.trigger(availableNow=True) if until_done else query).start())
    if until_done:
        for query in started:
            query.awaitTermination()
    return started


def current_rows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The typed panel rows as of the last finished batch."""
    return PanelTable(spark, paths.panel, newest_rows(text.split(text.parse(spark.createDataFrame([], TEXT_SCHEMA)))[0]).schema).read()
