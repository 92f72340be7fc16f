"""Reports over the migration table: next-month states, vintages, risk
segments, default and refinancing probabilities, extracts and stored stages.

The migration table is built once per session, dataset and configuration
(both build stages materialised) and shared by every report here, so a
session that runs several reports pays for the build once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollrate.config import DEFAULT, Config
from rollrate.functions import domains as D
from rollrate.functions.stage import stage
from rollrate.operators import markov, vintage
from rollrate.plans import build
from rollrate.plans.book import Book
from rollrate.session import ensure_checkpoint_dir
from rollrate.sinks import storage

__all__ = [
    "build_migration_table",
    "next_month_state",
    "ifrs_transitions",
    "client_contamination",
    "restructuring_counts",
    "successor_resolution",
    "net_repayments",
    "migration_extract",
    "vintage_cube",
    "vintage_report",
    "segment_transition_matrices",
    "refinancing_probability",
    "default_probability_report",
    "risk_report",
    "save_stage_tables",
    "export_reports",
    "resume_migration_build",
]

_BUILT: dict[tuple, tuple[Book, DataFrame]] = {}


def migration(spark: SparkSession, base: str, config: Config = DEFAULT) -> tuple[Book, DataFrame]:
    """The book and its migration table with the columns that reports read,
    built once per session and state of the input files."""
    book = Book.read(spark, base, config)
    key = (spark.sparkContext.applicationId, build.work_key(book, base))
    if key not in _BUILT:
        made = build.MigrationBuild(book)
        _BUILT[key] = (made.book, made.for_reports())
    return _BUILT[key]


# -- the migration table and its parts -----------------------------------------


def build_migration_table(spark: SparkSession, base: str) -> DataFrame:
    """Every panel row with arrears state, exposures, restructuring status,
    repayment indicators and next-month state; ranks come with labels."""
    return build.published(build.with_whole_panel(*migration(spark, base)))


def next_month_state(spark: SparkSession, base: str) -> DataFrame:
    """Next month's bucket, status and reason per loan-month, following the
    loan to its successor and through write-off (NULL in the last month)."""
    _, mig = migration(spark, base)
    return mig.select(
        "loan_id", "month", "successor_id",
        "bucket", "next_bucket", D.label(F.col("next_bucket"), D.BUCKET_LABELS).alias("next_bucket_label"),
        "status", "next_status", D.label(F.col("next_status"), D.STATUS_LABELS).alias("next_status_label"),
        "reason", "next_reason", D.label(F.col("next_reason"), D.REASON_LABELS).alias("next_reason_label"),
    )


def ifrs_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Current and next IFRS state per loan-month; a loan that becomes
    refinanced or restructured moves to state 9."""
    _, mig = migration(spark, base)
    return mig.select(
        "loan_id", "month", "ifrs_bucket", D.label(F.col("ifrs_bucket"), D.IFRS_LABELS).alias("ifrs_label"),
        "next_ifrs_bucket", D.label(F.col("next_ifrs_bucket"), D.IFRS_LABELS).alias("next_ifrs_label"),
    )


def client_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Worst IFRS state and worst status over the client's loans each month,
    now and next month (NULL when any of the client's values is NULL)."""
    _, mig = migration(spark, base)
    return mig.select(
        "client_id", "loan_id", "month", "ifrs_bucket", "client_bucket", "next_client_bucket",
        "status", "client_status", "next_client_status",
    )


def restructuring_counts(spark: SparkSession, base: str) -> DataFrame:
    """Calculated and reported restructuring counts now and next month, and
    whether the loan is restructured again."""
    _, mig = migration(spark, base)
    return mig.select(
        "loan_id", "month", "event_count", "next_event_count", "restructuring_count",
        "next_restructuring_count", "next_re_restructured",
    )


def successor_resolution(spark: SparkSession, base: str) -> DataFrame:
    """The one successor chosen for each old loan and month, with the status
    that the link kind implies."""
    _, mig = migration(spark, base)
    return mig.where(F.col("successor_id").isNotNull()).select(
        "loan_id", "month", "client_id", "successor_id", "next_status",
        D.label(F.col("next_status"), D.STATUS_LABELS).alias("next_status_label"),
    )


def net_repayments(spark: SparkSession, base: str) -> DataFrame:
    """Per month before the last: local-currency principal that left the
    book, net of balances moved to successor loans."""
    book, mig = migration(spark, base)
    return build.net_repayments(mig, book.last_month)


# Numeric columns of the extract whose NULL or non-finite values become 0.
EXTRACT_NUMBERS = [
    "principal", "principal_lcy", "principal_fcy", "interest_lcy", "interest_fcy", "total_exposure",
    "total_exposure_lcy", "net_principal", "net_principal_lcy", "collateral", "accrued_interest",
    "accrued_penalty", "fx_rate", "fcy_rate", "arrears_days", "paid_share", "interest_months", "excess_months",
    "remaining_years", "next_principal", "next_principal_lcy", "event_count", "next_event_count",
    "restructuring_count",
]
EXTRACT_TEXT = [
    "loan_id", "client_id", "client_type", "branch", "product", "sector", "sector_group", "sub_sector", "currency",
    "regulator_class", "next_regulator_class", "reported_status", "paid_share_bucket", "interest_bucket",
    "excess_bucket", "savings_use", "next_savings_use", "next_re_restructured", "successor_id",
]
EXTRACT_STATES = {
    "bucket": D.BUCKET_LABELS, "next_bucket": D.BUCKET_LABELS, "ifrs_bucket": D.IFRS_LABELS,
    "next_ifrs_bucket": D.IFRS_LABELS, "status": D.STATUS_LABELS, "next_status": D.STATUS_LABELS,
    "reason": D.REASON_LABELS, "next_reason": D.REASON_LABELS, "client_bucket": D.IFRS_LABELS,
    "next_client_bucket": D.IFRS_LABELS, "client_status": D.STATUS_LABELS, "next_client_status": D.STATUS_LABELS,
}


def extract(mig: DataFrame) -> DataFrame:
    """Flat extract for spreadsheets: rows dated at month end, states as
    labels, dates as dates, and missing or non-finite numbers as 0."""
    def zero(c: str):
        v = F.col(c).cast("double")
        bad = v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
        return F.when(bad, F.lit(0.0)).otherwise(v).alias(c)

    return mig.select(
        F.last_day("month").alias("report_date"),
        *EXTRACT_TEXT,
        "disbursed_on", "matures_on", "written_off_on",
        *[D.label(F.col(c), labels).alias(c) for c, labels in EXTRACT_STATES.items()],
        *[zero(c) for c in EXTRACT_NUMBERS],
    )


def migration_extract(spark: SparkSession, base: str) -> DataFrame:
    _, mig = migration(spark, base)
    return extract(mig)


def write_extract(df: DataFrame, path: str) -> None:
    """Writes the extract as CSV files with a header, one folder per month."""
    df.write.mode("errorifexists").option("header", True).partitionBy("report_date").csv(path)


# -- vintages ---------------------------------------------------------------------


def vintage_cube(spark: SparkSession, base: str) -> DataFrame:
    """Vintage measures by cohort, age, client type, status, product, branch,
    currency, sector and sub-sector, in loan currency."""
    _, mig = migration(spark, base)
    return vintage.vintage_cube(mig)


def vintage_report(spark: SparkSession, base: str) -> DataFrame:
    """Vintage curves by cohort and age, of the whole book and for every value
    of the cube's seven dimensions: non-performing, PAR30 and refinanced
    principal and their shares of outstanding principal."""
    _, mig = migration(spark, base)
    return vintage.vintage_curves(vintage.vintage_cube(mig))


# -- risk segments and probabilities ------------------------------------------------

SEGMENT = "segment"
ABSORBING = [1, 8, 9]


def segments(config: Config) -> list[str]:
    return [
        f"{refi} / {client}"
        for refi in ("Not refinanced or restructured", "Refinanced or restructured")
        for client in ("SME", "Other")
    ]


def segment_matrices(mig: DataFrame, config: Config) -> DataFrame:
    pairs = mig.select(
        markov.risk_segment(F.col("status"), F.col("client_type"), config).alias(SEGMENT),
        F.col("ifrs_bucket").alias("from_state"),
        F.col("next_ifrs_bucket").alias("to_state"),
    )
    return markov.transition_matrix(pairs, D.IFRS_ALL_STATES, by=[SEGMENT])


def segment_transition_matrices(spark: SparkSession, base: str) -> DataFrame:
    """One-month IFRS transition matrices (9 states) per risk segment."""
    book, mig = migration(spark, base)
    return segment_matrices(mig, book.config).select(SEGMENT, "from_state", "to_state", "n", "p")


def segment_probabilities(matrices: DataFrame, config: Config) -> DataFrame:
    """Twelve-month ``pd`` and ``refinancing`` per segment and start state."""
    chain = markov.stochastic_matrices(matrices, size=9, absorbing=ABSORBING, by=[SEGMENT])
    h = [config.horizon]
    starts = range(2, 7)
    pd = markov.state_probabilities(chain, h, starts, [7, 8], size=9, by=[SEGMENT], value_name="pd")
    refi = markov.state_probabilities(chain, h, starts, [9], size=9, by=[SEGMENT], value_name="refinancing")
    return pd.join(refi.drop("horizon"), [SEGMENT, "start_state"]).drop("horizon")


def refinancing_probability(spark: SparkSession, base: str) -> DataFrame:
    """Twelve-month probability of moving into the refinanced or restructured
    state, per start state and segment."""
    book, mig = migration(spark, base)
    probs = segment_probabilities(segment_matrices(mig, book.config), book.config)
    return probs.select(SEGMENT, "start_state", F.col("refinancing").alias("probability"))


def default_probability_report(spark: SparkSession, base: str) -> DataFrame:
    """Per segment: twelve-month default and refinancing probabilities by
    start state, and the one-month transition cells, in long form."""
    book, mig = migration(spark, base)
    return segment_report(mig, book.config)


def segment_report(mig: DataFrame, config: Config) -> DataFrame:
    m = segment_matrices(mig, config)
    probs = segment_probabilities(m, config)
    p_rows = probs.select(
        SEGMENT, F.lit("pd_12m").alias("measure"), F.col("start_state").alias("from_state"),
        F.lit(None).cast("int").alias("to_state"), F.col("pd").alias("value"),
    ).unionByName(
        probs.select(
            SEGMENT, F.lit("refinancing_12m").alias("measure"), F.col("start_state").alias("from_state"),
            F.lit(None).cast("int").alias("to_state"), F.col("refinancing").alias("value"),
        )
    )
    cells = m.select(SEGMENT, F.lit("one_month").alias("measure"), "from_state", "to_state", F.col("p").alias("value"))
    return p_rows.unionByName(cells)


def risk_report(spark: SparkSession, base: str) -> DataFrame:
    """Default and refinancing probabilities and one-month cells, one column
    per segment; rows are keyed by state, shown with labels."""
    book, mig = migration(spark, base)
    return risk_table(mig, book.config)


def risk_table(mig: DataFrame, config: Config) -> DataFrame:
    long = segment_report(mig, config)
    wide = long.groupBy("measure", "from_state", "to_state").pivot(SEGMENT, segments(config)).agg(F.first("value"))
    return wide.select(
        "measure", "from_state", D.label(F.col("from_state"), D.IFRS_LABELS).alias("from_label"),
        "to_state", D.label(F.col("to_state"), D.IFRS_LABELS).alias("to_label"),
        *segments(config),
    )


# -- stored stages and exports ------------------------------------------------------


def _output_root(spark: SparkSession) -> str:
    """Where outputs go when the caller names no folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/rollrate-output"


def save_stage_tables(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Stores the cleaned panel, write-off dates, monthly FX rates and the
    migration table as month-partitioned Parquet (each write a new committed
    version) in ``folder``, reloads them, and reports rows per table and month
    and the path to read each table from."""
    book, mig = migration(spark, base)
    root = folder or _output_root(spark)
    tables = {
        "panel": book.whole_panel,
        "writeoff_dates": book.writeoff_dates.withColumn("month", F.trunc("written_off_on", "month")),
        "fx_rates": book.rates,
        "migration": build.with_whole_panel(book, mig),
    }
    out = None
    for name, df in tables.items():
        path = storage.commit_table(df, root, name, partition_by=["month"])
        back = spark.read.parquet(path).groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
        part = back.select(F.lit(name).alias("table_name"), "month", "rows", F.lit(path).alias("path"))
        out = part if out is None else out.unionByName(part)
    return out


def write_reports(mig: DataFrame, config: Config, paths: dict[str, str]) -> None:
    """Writes the vintage cube and the two risk tables as CSV files with
    headers, each to the new folder that ``paths`` names for it."""
    risk = stage(risk_table(mig, config), "risk")
    tables = {
        "vintage_cube": vintage.vintage_cube(mig),
        "risk_probabilities": risk.where(F.col("measure") != "one_month"),
        "risk_one_month": risk.where(F.col("measure") == "one_month"),
    }
    for name, path in paths.items():
        tables[name].write.mode("errorifexists").option("header", True).csv(path)


REPORT_TABLES = ["vintage_cube", "risk_probabilities", "risk_one_month"]


def export_reports(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Writes the vintage cube and the two risk report tables as CSV files
    with headers below ``folder``, and reports each table's rows and path."""
    root = folder or _output_root(spark)
    book, mig = migration(spark, base)
    paths = {name: storage.new_version_path(root, f"export_{name}") for name in REPORT_TABLES}
    write_reports(mig, book.config, paths)
    out = None
    for name, path in paths.items():
        back = spark.read.option("header", True).csv(path).agg(F.count(F.lit(1)).alias("rows"))
        part = back.select(F.lit(name).alias("table_name"), "rows", F.lit(path).alias("path"))
        out = part if out is None else out.unionByName(part)
    return out


def resume_migration_build(spark: SparkSession, base: str, workdir: str | None = None) -> DataFrame:
    """Runs the build against committed stage tables in ``workdir`` (by
    default a folder under the session's checkpoint folder, keyed by the
    dataset, its files and the configuration). A build stopped after a stage
    restarts from the last committed stage and ends with the same table."""
    book = Book.read(spark, base)
    wd = workdir or build.default_workdir(book, base)
    return build.published(build.MigrationBuild(book, wd).run())
