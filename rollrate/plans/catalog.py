"""Every report by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollrate.plans import close, ingest_jobs, jobs, reports, risk_jobs

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    name: getattr(module, name)
    for module in (jobs, reports, risk_jobs, ingest_jobs, close)
    for name in module.__all__
}
