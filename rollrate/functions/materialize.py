"""Cutting long lineages at stage boundaries.

A frame that several later steps read (the narrow loan history, the link
summary, the stage tables of the build) is written once to the session's
checkpoint folder and read back, so its plan is computed once and a lost
executor only re-reads the written files. The folder is the shared one the
cluster names in ``spark.checkpoint.dir``; only when none is set (local runs
and tests) does the session helper create one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollrate.session import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
