"""Credit-risk and cash-flow reports: default probabilities tested and bounded,
expected loss, loan families, default by age, and where principal comes from
and goes to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollrate.functions import domains as D
from rollrate.functions.sizing import scalars
from rollrate.operators import arrears, cashflow, credit_risk, families, markov, vintage, year_profile
from rollrate.operators import restructuring as H
from rollrate.plans import build, reports
from rollrate.plans.book import Book
from rollrate.session import ensure_checkpoint_dir
from rollrate.sinks.summaries import with_new_months

__all__ = [
    "default_probability_backtest",
    "default_probability_bands",
    "detected_status",
    "expected_credit_loss",
    "lifetime_default_curve",
    "loan_families",
    "maturity_ladder",
    "principal_movement",
    "trailing_year_profile",
]

START_STATES = range(2, 7)


def detected_status(spark: SparkSession, base: str) -> DataFrame:
    """Status, reason and event that a month's reports and detection rules give
    each loan, before its history is applied."""
    b = Book.read(spark, base)
    return H.detected_status(b.hist, b.linked, b.config).select("loan_id", "month", "status", "reason", "event_count")


# -- default probabilities --------------------------------------------------------


def _default_probability(pairs: DataFrame, horizon: int) -> DataFrame:
    chain = markov.stochastic_matrices(markov.transition_matrix(pairs, D.IFRS_STATES), size=8, absorbing=[1, 8])
    return markov.state_probabilities(chain, [horizon], START_STATES, credit_risk.IN_DEFAULT, size=8).select("start_state", "pd")


def default_probability_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Default probabilities as they stood a year before the latest month,
    against the defaults observed since. Later rows change no prediction."""
    b = Book.read(spark, base)
    horizon = b.config.horizon
    then = spark.range(1).select(F.add_months(F.lit(b.last_month), -horizon)).first()[0]
    predicted = _default_probability(markov.arrears_pairs(b.adjacent, then), horizon)
    return credit_risk.backtest(predicted, credit_risk.observed_defaults(b.states, then, b.last_month))


def default_probability_bands(spark: SparkSession, base: str, samples: int = 1000, seed: int = 11) -> DataFrame:
    """95% band of each twelve-month default probability, from resamples of
    whole clients."""
    b = Book.read(spark, base)
    pairs = markov.arrears_pairs(b.adjacent, b.last_month, "client_id")
    counts = credit_risk.resampled_matrices(pairs, b.panel, samples, seed)
    chains = markov.stochastic_matrices(counts, size=8, absorbing=[1, 8], by=["sample"])
    drawn = markov.state_probabilities(chains, [b.config.horizon], START_STATES, credit_risk.IN_DEFAULT, size=8, by=["sample"], value_name="drawn")
    bands = drawn.groupBy("start_state").agg(F.percentile("drawn", F.lit(0.025)).alias("lower"), F.percentile("drawn", F.lit(0.975)).alias("upper"))
    found = _default_probability(pairs, b.config.horizon).join(bands, "start_state", "left")
    # Sums of rounded shares may pass 1 by a hair.
    bounded = {c: F.when(F.col("pd").isNotNull(), F.least(F.col(c), F.lit(1.0))) for c in ("lower", "upper")}
    return found.withColumns(bounded).select("start_state", "pd", "lower", "upper")


def expected_credit_loss(spark: SparkSession, base: str) -> DataFrame:
    """Twelve-month expected loss of the latest month's book per risk segment
    and arrears state, against the provisions booked."""
    book, mig = reports.migration(spark, base)
    latest = mig.where(F.col("month") == F.lit(book.last_month)).select(
        markov.risk_segment(F.col("status"), F.col("client_type"), book.config).alias("segment"), F.col("ifrs_bucket").alias("state"),
        "total_exposure_lcy", "fx_rate", "ifrs_llp_principal", "ifrs_llp_interest", "ifrs_llp_penalty",
    )
    written, recovered = scalars(arrears.recoveries(book.inputs.writeoffs, book.rates), F.sum("principal_lcy"), F.sum("recovered_lcy"))
    probabilities = reports.segment_probabilities(reports.segment_matrices(mig, book.config), book.config)
    return credit_risk.expected_loss(latest, probabilities, 1 - recovered / written if written else 1.0)


def lifetime_default_curve(spark: SparkSession, base: str) -> DataFrame:
    """Share of loans that ever defaulted by months on book, per product."""
    b = Book.read(spark, base)
    return vintage.lifetime_default_curve(b.states, b.last_month)


# -- loans and principal over time ----------------------------------------------------


def loan_families(spark: SparkSession, base: str) -> DataFrame:
    """Each loan's first predecessor and how long the debt has been running."""
    return families.loan_families(reports.migration(spark, base)[1])


def maturity_ladder(spark: SparkSession, base: str) -> DataFrame:
    """When the latest month's book falls due, per currency."""
    b = Book.read(spark, base)
    return cashflow.maturity_ladder(b.states, b.last_month, b.config)


def principal_movement(spark: SparkSession, base: str) -> DataFrame:
    """How disbursements, repayments, replacements and write-offs lead from
    opening to closing principal, per month and currency."""
    b, mig = reports.migration(spark, base)
    successors = mig.where("successor_id is not null").select("loan_id", "month", "successor_id")
    rows = b.states.select("loan_id", "month", "currency", "principal", "written_off", "written_off_on").join(successors, ["loan_id", "month"], "left")
    return cashflow.principal_movement(rows, b.rates, b.first_month, b.last_month)


def trailing_year_profile(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Clients and loans served, and typical balance, over the twelve months up
    to each month. Monthly summaries are kept in ``folder``: a month is read once
    and never again, so name a new folder after old months were restated. By
    default it lies below the session's checkpoint folder, one for each state of
    the input files."""
    b = Book.read(spark, base)
    path = folder or f"{ensure_checkpoint_dir(spark).rstrip('/')}/year-profiles/{build.work_key(b, base)}"
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = with_new_months(b.exposure, path, year_profile.SUMMARY, lambda rows: year_profile.summaries(rows, partitions))
    return year_profile.trailing_year(kept)
