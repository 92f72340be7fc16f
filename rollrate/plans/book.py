"""The loan book of one dataset, with its derived frames built lazily.

A :class:`Book` reads the raw tables of a dataset folder and derives the
cleaned panel, arrears states, FX rates and so on on first use. Each derived
frame is built once per book, so a report that needs the panel twice gets the
same plan subtree twice and Spark reuses its exchanges.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollrate.config import DEFAULT, Config
from rollrate.functions.sizing import scalars
from rollrate.functions.materialize import materialize
from rollrate.functions.stage import stage_by_loan
from rollrate.functions.windows import with_neighbours
from rollrate.operators import arrears, currency, panel
from rollrate.operators import restructuring as H
from rollrate.sources.tables import Inputs


# Loan-months in one bucket of the stored panel: few enough to be sorted in a
# task's memory.
BUCKET_ROWS = 200_000

# What the rules and the reports over the migration table read of the panel.
# Its other columns move only when a whole table is asked for.
STORED = [
    "loan_id", "month", "client_id", "client_type", "branch", "product", "sector", "sub_sector", "currency", "principal",
    "accrued_interest", "accrued_penalty", "collateral", "arrears_days", "in_moratorium", "in_grace", "restructured", "refinanced",
    "nominal_rate", "rate_type", "disbursed_on", "disbursed_amount", "matures_on", "restructuring_count", "regulator_class",
    "ifrs_llp_principal", "ifrs_llp_interest", "ifrs_llp_penalty",
]

# Raw columns that say when and where a row was reported.
POSITION = ["report_date", "source_file", "source_row"]


class Book:
    def __init__(self, spark: SparkSession, inputs: Inputs, config: Config = DEFAULT, source: "Book | None" = None):
        self.spark = spark
        self.inputs = inputs
        self.config = config
        self.source = source  # the book whose panel this one has stored

    @classmethod
    def read(cls, spark: SparkSession, base: str, config: Config = DEFAULT, with_text: bool = False) -> "Book":
        # Joins by loan and month reuse the panel's partitioning by loan.
        spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        return cls(spark, Inputs.read(spark, base, with_text=with_text), config)

    def with_stored_panel(self) -> "Book":
        """The same book over the ``STORED`` columns of its panel, cleaned once and
        written in buckets by loan. The rules of a build read it many times."""
        if self.inputs.loan_buckets:
            return self
        # Stored tables are read bucket by bucket, in the order in which they were written.
        self.spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
        self.spark.conf.set("spark.sql.legacy.bucketedTableScan.outputOrdering", "true")
        rows = self.inputs.snapshots
        # Fewer buckets than Spark's own partitions would be split again in joins.
        buckets = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), ceil(rows.count() / BUCKET_ROWS))
        inputs = replace(self.inputs, snapshots=stage_by_loan(self._split(buckets, STORED), "panel", buckets), cleaned=True, loan_buckets=buckets)
        # Rows that cleaning drops still count when the local currency is looked for.
        return Book(self.spark, inputs, replace(self.config, local_currency=self.local_currency), source=self)

    @cached_property
    def _repeated_keys(self) -> DataFrame:
        return panel.repeated_keys(panel.with_key_hash(panel.usable_rows(self.inputs.snapshots)))

    def _split(self, buckets: int, columns: list[str] | None = None) -> DataFrame:
        """The panel (or some of its columns) in ``buckets`` partitions by loan."""
        rows = self.inputs.snapshots
        if not self.inputs.cleaned:
            narrow = rows if columns is None else rows.select(*[c for c in rows.columns if c in [*columns, *POSITION]])
            rows = panel.merge_repeated(narrow, self._repeated_keys, self.config)
        return rows.select(*[c for c in rows.columns if columns is None or c in columns]).repartition(buckets, "loan_id")

    @cached_property
    def whole_panel(self) -> DataFrame:
        """The panel with all its columns, split by loan like the stored one."""
        return self.source._split(self.inputs.loan_buckets) if self.source else self.panel

    # -- cleaning -------------------------------------------------------
    @cached_property
    def cleaned(self) -> panel.CleanResult:
        return panel.clean_portfolio(self.inputs.snapshots, self.config)

    @property
    def panel(self) -> DataFrame:
        return self._stored_panel if self.inputs.cleaned else self.cleaned.panel

    @cached_property
    def _stored_panel(self) -> DataFrame:
        return self.inputs.snapshots if self.inputs.loan_buckets else self.inputs.snapshots.repartition("loan_id")

    def _keyed_months(self) -> DataFrame:
        # Cleaning keeps every (loan, month) key of a row with a client, so
        # the panel's first and last months come from a scan with a partial
        # aggregate, without the de-duplication shuffle.
        snaps = self.inputs.snapshots
        if self.inputs.cleaned:
            return snaps.select("month")
        return snaps.where(F.col("client_id").isNotNull()).select(F.trunc("report_date", "month").alias("month"))

    @cached_property
    def month_bounds(self) -> tuple:
        """First and last month of the panel, from one scan."""
        return scalars(self._keyed_months(), F.min("month"), F.max("month"))

    @property
    def first_month(self):
        return self.month_bounds[0]

    @property
    def last_month(self):
        return self.month_bounds[1]

    # -- currency -------------------------------------------------------
    @cached_property
    def local_currency(self) -> str:
        return currency.resolve_local_currency(self.inputs.snapshots, self.inputs.fx, self.config)

    @cached_property
    def rates(self) -> DataFrame:
        return currency.monthly_fx_rates(self.inputs.fx, self.local_currency)

    @cached_property
    def exposure(self) -> DataFrame:
        return currency.loan_exposure(self.panel, self.rates, self.config)

    @cached_property
    def reporting(self) -> DataFrame:
        return currency.reporting_currency(self.exposure, self.rates, self.config)

    # -- arrears --------------------------------------------------------
    @cached_property
    def writeoff_dates(self) -> DataFrame:
        records = self.inputs.writeoffs
        if self.inputs.loan_buckets:
            records = records.repartition(self.inputs.loan_buckets, "loan_id")
        return arrears.writeoff_dates(records)

    @cached_property
    def states(self) -> DataFrame:
        return arrears.arrears_state(self.panel, self.writeoff_dates, self.config)

    @cached_property
    def adjacent(self) -> DataFrame:
        """Arrears states with bucket, principal and collateral of the loan's
        rows one month before and after (NULL across a gap)."""
        return with_neighbours(
            self.states,
            prev_cols=["bucket", "principal", "collateral"],
            next_cols=["bucket", "principal", "collateral"],
        )

    # -- refinancing and restructuring ------------------------------------
    @cached_property
    def hist(self) -> DataFrame:
        """Narrow panel with previous-month values and whole-life flags, read
        by every detector; materialised once."""
        history = H.with_history(self.panel)
        return stage_by_loan(history, "history", self.inputs.loan_buckets) if self.inputs.loan_buckets else materialize(history)

    @cached_property
    def linked(self) -> DataFrame:
        """One row per new loan with a predecessor, with the link statistics
        the detectors need; materialised once."""
        return materialize(H.linked_new_loans(self.hist, H.old_summary(self.hist)))

    @cached_property
    def restructuring_events(self) -> DataFrame:
        """One suspected restructuring event per new loan and month; read by
        the status rules and by the successor resolution, materialised once."""
        return materialize(H.all_restructuring_events(self.hist, self.linked, self.config))
