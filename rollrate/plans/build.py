"""The migration build: monthly panel to migration table.

Stage one puts every loan-month beside its arrears state, exposures,
refinancing status (all detection rules) and repayment indicators. Stage two
adds next month's state, following successors, plus contamination, sector
grouping, reporting-currency amounts and restructuring counts. Both stage
results are read several times. Without a work folder, what a stage works out is
stored in the session's checkpoint folder, in buckets by loan like the panel. Reports
read the join of these tables, which moves no rows and reads only a report's
columns; the whole migration table has the panel's other columns too. With a work folder, stages become committed, versioned tables, and a
restarted build picks up the last committed one.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollrate.functions import domains as D
from rollrate.functions.sizing import checked_broadcast
from rollrate.functions.stage import small_side, stage, stage_by_loan
from rollrate.operators import arrears, currency, repayment
from rollrate.operators import migration as M
from rollrate.operators import restructuring as H
from rollrate.plans.book import Book
from rollrate.session import checkpoint_dir, ensure_checkpoint_dir
from rollrate.sinks import storage
from rollrate.sources.tables import FX_QUOTES, SNAPSHOTS, WRITEOFFS, table_path

# Raise this when a rule changes, so that stored stages are built again.
RULES = 5

STAGE_ONE = "stage_one"
STAGE_TWO = "migration"

# Helper columns that do not belong in the published table.
HELPERS = ["has_prev", "prev_bucket", "prev_principal", "prev_collateral", "due_k"]


def stage_one(book: Book) -> DataFrame:
    """Per loan and month, what the rules of stage one add to the panel."""
    cfg = book.config
    df = repayment.repayment_indicators(book.states, cfg, book.first_month)
    status = H.refinancing_status(book.hist, book.linked, book.states, cfg, restr=book.restructuring_events).select(
        "loan_id", "month", "status", "reason", "event_count", "replaced_by_refinanced", "replaced_by_restructured"
    )
    known = [c for c in book.panel.columns if c not in ("loan_id", "month")]
    return df.drop(*known).join(status, ["loan_id", "month"], "left")


def beside_panel(book: Book, one: DataFrame) -> DataFrame:
    """The panel with the columns of stage one. Exposures and the reported status
    follow from a row's own values, so they are worked out here and never stored."""
    df = currency.loan_exposure(book.panel.join(one, ["loan_id", "month"]), book.rates, book.config)
    return df.withColumn("reported_status", arrears.reported_status(F.col("restructured"), F.col("refinanced")))


# What the month-to-month rules read of a loan-month.
MOVING = [
    "loan_id", "month", "client_id", "sector", "fx_rate", "principal_lcy", "interest_lcy", "written_off_on", *M.NEXT_COPIES,
]


def stage_two(book: Book, one: DataFrame) -> DataFrame:
    """Works out next month's state on narrow rows, and joins them once to the
    panel and the other columns of stage one."""
    cfg = book.config
    t_last = book.last_month
    buckets = book.inputs.loan_buckets
    one = beside_panel(book, one)
    df = M.adjacent(one.select(*MOVING))
    df = M.with_savings_use(df)
    df = M.implied_moratorium(df, cfg)
    df = M.close_exited(df)
    df = M.resolve_successor(df, M.successor_candidates(book.hist, book.linked, cfg, book.restructuring_events))
    df = stage_by_loan(df, "adjacent", buckets)
    inherited = M.successor_values(df, *M.INHERITED).repartition(buckets, "loan_id")
    df = M.inherit_successor_state(df, stage_by_loan(inherited, "inherited", buckets))
    df = M.reconcile_reported(df)
    df = M.writeoff_transitions(df, cfg)
    df = M.censor_last_month(df, t_last)
    df = M.ifrs_buckets(df)
    clients = M.client_contamination(df, cfg.skew_salts).repartition(buckets, "loan_id")
    df = df.join(stage_by_loan(clients, "clients", buckets), ["loan_id", "month"])
    fcy = book.rates.where(F.col("currency") == cfg.reporting_currency).select("month", F.col("fx_rate").alias("fcy_rate"))
    df = df.join(checked_broadcast(fcy, cfg.broadcast_max_rows), "month", "left").withColumns(
        {
            "principal_fcy": F.try_divide(F.col("principal_lcy"), F.col("fcy_rate")),
            "interest_fcy": F.try_divide(F.col("interest_lcy"), F.col("fcy_rate")),
        }
    )
    sector_rows = book.exposure.select("sector", "month", "principal_lcy").join(checked_broadcast(fcy, cfg.broadcast_max_rows), "month", "left")
    groups = M.top_sector_groups(
        sector_rows.withColumn("principal_fcy", F.try_divide(F.col("principal_lcy"), F.col("fcy_rate"))), t_last, cfg.top_sectors
    )
    groups = small_side(stage(groups.select("sector", "sector_group"), "sectors"))
    df = df.join(groups, "sector", "left").withColumn("sector_group", F.coalesce("sector_group", F.lit("Other")))
    df = M.regulator_class_next(df)
    days = F.datediff(F.col("matures_on"), F.col("month")) / 365.0
    df = df.withColumns(
        {
            "remaining_years": F.when(days < 0, F.lit(0.0)).otherwise(days),
            "next_principal_lcy": F.col("next_principal") * F.col("fx_rate"),
        }
    )
    df = M.restructuring_counts(df)
    df = one.select("loan_id", "month", *[c for c in one.columns if c not in df.columns]).join(df, ["loan_id", "month"])
    return df.drop(*HELPERS)


def work_key(book: Book, base: str) -> str:
    """Identifies a build: the dataset folder, the files of its three input
    tables, the configuration and the rules. When one of them changes, stage
    tables of an earlier build are not reused."""
    files = storage.file_fingerprint(book.spark, [table_path(base, name) for name in (SNAPSHOTS, WRITEOFFS, FX_QUOTES)])
    return hashlib.sha1(f"{base}|{files}|{book.config!r}|{RULES}".encode()).hexdigest()[:16]


class MigrationBuild:
    """Runs the two stages.

    ``workdir``: folder for committed stage tables. A build that finds a
    committed stage there reuses it, so a stopped build restarts from its
    last materialised stage and ends with the same table.
    """

    def __init__(self, book: Book, workdir: str | None = None):
        self._given = book
        self.workdir = workdir

    @cached_property
    def book(self) -> Book:
        return self._given.with_stored_panel()

    def _committed(self, name: str, make) -> DataFrame:
        spark = self._given.spark
        if storage.latest_version(spark, self.workdir, name) is None:
            storage.commit_table(make(), self.workdir, name)
        return storage.read_latest(spark, self.workdir, name)

    def stage_one(self) -> DataFrame:
        """In buckets by loan. One that an earlier build committed is split that way
        again, since its buckets are known only to the session that wrote it."""
        buckets = self.book.inputs.loan_buckets
        if self.workdir is None:
            return stage_by_loan(stage_one(self.book), STAGE_ONE, buckets)
        found = storage.read_latest(self._given.spark, self.workdir, STAGE_ONE)
        if found is not None:
            return found.repartition(buckets, "loan_id")
        return stage_by_loan(stage_one(self.book), STAGE_ONE, buckets, storage.new_version_path(self.workdir, STAGE_ONE))

    def _stage_two(self) -> DataFrame:
        return stage_two(self.book, self.stage_one())

    def for_reports(self) -> DataFrame:
        """The migration table with the columns that reports read."""
        return self._stage_two()

    def run(self) -> DataFrame:
        def whole() -> DataFrame:
            return with_whole_panel(self.book, self._stage_two())

        return whole() if self.workdir is None else self._committed(STAGE_TWO, whole)


def with_whole_panel(book: Book, mig: DataFrame) -> DataFrame:
    """Adds the panel's columns that no rule and no report reads."""
    panel = book.whole_panel
    return panel.select("loan_id", "month", *[c for c in panel.columns if c not in mig.columns]).join(mig, ["loan_id", "month"])


def default_workdir(book: Book, base: str) -> str:
    """A build folder under the session's shared checkpoint folder."""
    root = checkpoint_dir(book.spark) or ensure_checkpoint_dir(book.spark)
    return f"{root.rstrip('/')}/rollrate-builds/{work_key(book, base)}"


def migration_table(book: Book, workdir: str | None = None) -> DataFrame:
    return MigrationBuild(book, workdir).run()


def net_repayments(mig: DataFrame, t_last) -> DataFrame:
    """Per month before the last: LCY principal that left the book, net of
    next month's balance at this month's rate and of the successor's LCY
    balance next month (subtracted once per old loan)."""
    moved = M.successor_values(mig, "principal_lcy")
    df = mig.where(F.col("month") < F.lit(t_last)).join(moved, ["loan_id", "month"], "left")
    repaid = (
        F.coalesce(F.col("principal_lcy"), F.lit(0.0))
        - F.coalesce(F.col("next_principal_lcy"), F.lit(0.0))
        - F.coalesce(F.col("successor_principal_lcy"), F.lit(0.0))
    )
    return df.groupBy("month").agg(F.sum(repaid).alias("repaid_lcy"), F.count(F.lit(1)).alias("loans"))


def published(mig: DataFrame) -> DataFrame:
    """The migration table as users see it: keys first, no working columns,
    and labels beside ranks."""
    working = ["raw_bucket", "first_writeoff_month", "has_next", "amount", "rate"]
    keys = ["loan_id", "month"]
    return labelled(mig.select(*keys, *sorted(c for c in mig.columns if c not in [*keys, *working])))


def labelled(df: DataFrame) -> DataFrame:
    """Rank columns with their labels, for spreadsheet users."""
    pairs = {
        "bucket": D.BUCKET_LABELS, "next_bucket": D.BUCKET_LABELS,
        "ifrs_bucket": D.IFRS_LABELS, "next_ifrs_bucket": D.IFRS_LABELS,
        "client_bucket": D.IFRS_LABELS, "next_client_bucket": D.IFRS_LABELS,
        "status": D.STATUS_LABELS, "next_status": D.STATUS_LABELS,
        "client_status": D.STATUS_LABELS, "next_client_status": D.STATUS_LABELS,
        "reason": D.REASON_LABELS, "next_reason": D.REASON_LABELS,
    }
    return df.withColumns({f"{c}_label": D.label(F.col(c), labels) for c, labels in pairs.items() if c in df.columns})


