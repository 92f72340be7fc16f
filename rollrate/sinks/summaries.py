"""Monthly summaries that are worked out once and kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollrate.sinks import storage


def with_new_months(rows: DataFrame, path: str, schema: str, summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The summaries stored in ``path``, after adding those of the months of
    ``rows`` that it lacks. Two runs at once may add a month twice with the same
    content; such repeats are read as one."""
    spark = rows.sparkSession

    def stored() -> DataFrame:
        found = spark.read.schema(schema).parquet(path) if storage.exists(spark, path) else spark.createDataFrame([], schema)
        return found.dropDuplicates(["month"])

    known = F.broadcast(stored().select("month"))  # one row a month
    missing = rows.join(known, "month", "left_anti")
    if not missing.select("month").isEmpty():
        summarise(missing).write.mode("append").parquet(path)
    return stored()
