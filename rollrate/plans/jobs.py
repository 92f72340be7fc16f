"""Report jobs over a dataset folder.

Each job takes a Spark session and the folder holding the monthly-report
tables, and returns a lazy DataFrame with the report's columns. Jobs share
their building blocks through :class:`~rollrate.plans.book.Book`.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollrate.config import DEFAULT, Config
from rollrate.functions import domains as D
from rollrate.functions.dates import month_start
from rollrate.functions.sizing import scalar
from rollrate.operators import arrears, currency, markov, panel, quality, repayment
from rollrate.operators import restructuring as H
from rollrate.plans.book import Book
from rollrate.sources.tables import FX_QUOTES, SNAPSHOTS, WRITEOFFS


__all__ = [
    "adjacent_states",
    "amortization_schedule",
    "approx_portfolio_quantiles",
    "arrears_bucket_raw",
    "arrears_state",
    "arrears_transition_matrix",
    "clean_portfolio_panel",
    "client_history",
    "constant_fx_principal",
    "contract_versions",
    "currency_exposure",
    "declared_replacements",
    "default_term_structure",
    "dimension_values",
    "duplicate_snapshot_keys",
    "first_reported_events",
    "hidden_event_counts",
    "hidden_refinancing_events",
    "hidden_restructuring_events",
    "loan_exposure",
    "loan_history",
    "local_currency",
    "monthly_fx_rates",
    "monthly_portfolio_summary",
    "monthly_principal_totals",
    "monthly_transition_counts",
    "new_disbursements",
    "new_loans",
    "par_by_branch",
    "portfolio_profile",
    "predecessor_history",
    "principal_increase_events",
    "refinancing_status",
    "rejected_snapshot_rows",
    "remaining_maturity",
    "repayment_history",
    "repayment_indicators",
    "replaced_loans",
    "replacement_links",
    "reported_status",
    "reporting_currency_amounts",
    "residual_balances",
    "restructuring_event_totals",
    "restructuring_events",
    "rows_per_month",
    "schedule_totals",
    "scheduled_balance_gap",
    "snapshot_null_counts",
    "sticky_status",
    "term_change_events",
    "top_client_exposure",
    "trailing_expected",
    "trailing_repaid",
    "transition_confidence_intervals",
    "twelve_month_default_probability",
    "uneven_disbursements",
    "writeoff_dates",
    "writeoff_reconciliation",
    "writeoff_recoveries",
    "savings_use",
    "implied_moratorium",
    "top_sectors",
    "sector_exposure",
    "vintage_arrears_curve",
]


def _book(spark: SparkSession, base: str, config: Config = DEFAULT) -> Book:
    return Book.read(spark, base, config)


# -- cleaning and input checks ---------------------------------------------


def clean_portfolio_panel(spark: SparkSession, base: str) -> DataFrame:
    """Typed, normalised panel with one row per loan and month."""
    return panel.published_panel(_book(spark, base).panel)


def duplicate_snapshot_keys(spark: SparkSession, base: str) -> DataFrame:
    """Loan-months delivered more than once; must be empty before keys are trusted."""
    return panel.duplicate_keys(_book(spark, base).inputs.snapshots)


def snapshot_null_counts(spark: SparkSession, base: str) -> DataFrame:
    return panel.null_counts(_book(spark, base).inputs.snapshots)


def rows_per_month(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    return quality.rows_per_month(
        {SNAPSHOTS: b.inputs.snapshots, WRITEOFFS: b.inputs.writeoffs, FX_QUOTES: b.inputs.fx}
    )


def dimension_values(spark: SparkSession, base: str) -> DataFrame:
    return quality.dimension_values(_book(spark, base).panel)


def portfolio_profile(spark: SparkSession, base: str) -> DataFrame:
    cols = ["principal", "disbursed_amount", "arrears_days", "nominal_rate", "accrued_interest"]
    return quality.profile(_book(spark, base).panel, cols)


def approx_portfolio_quantiles(spark: SparkSession, base: str) -> DataFrame:
    e = _book(spark, base).exposure
    return quality.approx_quantiles(
        e, "principal_lcy", ["month"], [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    ).select("month", "p", "value", "n")


def residual_balances(spark: SparkSession, base: str) -> DataFrame:
    return quality.residual_balances(_book(spark, base).panel)


# -- currency --------------------------------------------------------------


def local_currency(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    return currency.local_currency_frame(b.inputs.snapshots, b.inputs.fx)


def monthly_fx_rates(spark: SparkSession, base: str) -> DataFrame:
    return _book(spark, base).rates.select("month", "currency", "fx_rate")


def loan_exposure(spark: SparkSession, base: str) -> DataFrame:
    return _book(spark, base).exposure.select(
        "loan_id", "month", "fx_rate", "total_exposure", "net_principal",
        "principal_lcy", "interest_lcy", "total_exposure_lcy", "net_principal_lcy",
    )


def reporting_currency_amounts(spark: SparkSession, base: str) -> DataFrame:
    return _book(spark, base).reporting.select("loan_id", "month", "fcy_rate", "principal_fcy", "interest_fcy")


def constant_fx_principal(spark: SparkSession, base: str) -> DataFrame:
    """Next month's principal at this month's rate, separating repayment from FX moves."""
    from rollrate.functions.windows import next_value

    e = _book(spark, base).exposure
    return e.select("loan_id", "month", (next_value("principal") * F.col("fx_rate")).alias("next_principal_lcy"))


def currency_exposure(spark: SparkSession, base: str) -> DataFrame:
    r = _book(spark, base).reporting
    return r.groupBy("month", "currency").agg(
        F.sum("principal").alias("principal"),
        F.sum("principal_lcy").alias("principal_lcy"),
        F.sum("principal_fcy").alias("principal_fcy"),
        F.count_if(F.col("fx_rate").isNull()).alias("missing_rate"),
    )


# -- arrears ---------------------------------------------------------------


def writeoff_dates(spark: SparkSession, base: str) -> DataFrame:
    return _book(spark, base).writeoff_dates.select("loan_id", "written_off_on", "first_report_date")


def arrears_bucket_raw(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    bucket = arrears.raw_bucket(F.col("principal"), F.col("arrears_days"), b.config)
    return b.panel.select("loan_id", "month", bucket.alias("bucket")).withColumn(
        "label", D.label(F.col("bucket"), D.BUCKET_LABELS)
    )


def reported_status(spark: SparkSession, base: str) -> DataFrame:
    p = _book(spark, base).panel
    return p.select(
        "loan_id", "month", arrears.reported_status(F.col("restructured"), F.col("refinanced")).alias("reported_status")
    )


def arrears_state(spark: SparkSession, base: str) -> DataFrame:
    s = _book(spark, base).states
    return s.select(
        "loan_id", "month", "bucket", D.label(F.col("bucket"), D.BUCKET_LABELS).alias("label"), "written_off"
    )


def adjacent_states(spark: SparkSession, base: str) -> DataFrame:
    a = _book(spark, base).adjacent
    return a.select(
        "loan_id", "month", "bucket", "prev_bucket", "next_bucket",
        "prev_principal", "next_principal", "prev_collateral", "next_collateral", "has_next",
    )


def remaining_maturity(spark: SparkSession, base: str) -> DataFrame:
    p = _book(spark, base).panel
    days = F.datediff(F.col("matures_on"), F.col("month")) / 365.0
    return p.select(
        "loan_id", "month", F.when(days < 0, F.lit(0.0)).otherwise(days).alias("remaining_years")
    )


def writeoff_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    return quality.writeoff_reconciliation(b.writeoff_dates, b.states)


# -- transitions and default probabilities ---------------------------------


def _arrears_matrix(b: Book) -> DataFrame:
    pairs = markov.arrears_pairs(b.adjacent, b.last_month)
    return markov.transition_matrix(pairs, D.IFRS_STATES)


def arrears_transition_matrix(spark: SparkSession, base: str) -> DataFrame:
    return _arrears_matrix(_book(spark, base)).select("from_state", "to_state", "n", "p")


def _arrears_chain(b: Book) -> DataFrame:
    return markov.stochastic_matrices(_arrears_matrix(b), size=8, absorbing=[1, 8])


def twelve_month_default_probability(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    pd = markov.state_probabilities(_arrears_chain(b), [b.config.horizon], range(2, 7), [7, 8], size=8)
    return pd.select("start_state", "pd")


def default_term_structure(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    return markov.state_probabilities(
        _arrears_chain(b), range(1, b.config.horizon + 1), range(2, 7), [7, 8], size=8
    ).select("start_state", "horizon", "pd")


def transition_confidence_intervals(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    return markov.confidence_intervals(_arrears_matrix(b), b.config.confidence_z)


def monthly_transition_counts(spark: SparkSession, base: str) -> DataFrame:
    """Roll rates per month: loans and LCY principal moving between IFRS states."""
    b = _book(spark, base)
    rates = currency.rates_for_join(b.rates, b.config)
    with_lcy = b.adjacent.join(rates, ["month", "currency"], "left").withColumn(
        "principal_lcy", F.col("principal") * F.col("fx_rate")
    )
    pairs = markov.arrears_pairs(with_lcy, b.last_month)
    from pyspark.sql import Window

    counts = pairs.groupBy("month", "from_state", "to_state").agg(
        F.count(F.lit(1)).alias("loans"),
        F.coalesce(F.sum("principal_lcy"), F.lit(0.0)).alias("principal_lcy"),
    )
    share = F.col("loans") / F.sum("loans").over(Window.partitionBy("month", "from_state"))
    return counts.withColumn("share", share)


# -- portfolio reports -----------------------------------------------------


def _states_with_exposure(b: Book) -> DataFrame:
    rates = currency.rates_for_join(b.rates, b.config)
    return b.states.join(rates, ["month", "currency"], "left").withColumn(
        "principal_lcy", F.col("principal") * F.col("fx_rate")
    )


def _par_sums(group_cols):
    lcy = F.col("principal_lcy")
    return [
        F.coalesce(F.sum(lcy), F.lit(0.0)).alias("principal_lcy"),
        F.coalesce(F.sum(F.when(F.col("bucket") >= D.PAR30, lcy)), F.lit(0.0)).alias("par30_lcy"),
        F.coalesce(F.sum(F.when(F.col("bucket") >= D.NON_PERFORMING, lcy)), F.lit(0.0)).alias("npl_lcy"),
    ]


def monthly_portfolio_summary(spark: SparkSession, base: str) -> DataFrame:
    s = _states_with_exposure(_book(spark, base))
    return s.groupBy("month").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_distinct("client_id").alias("clients"),
        *_par_sums(["month"]),
        F.count_if(F.col("bucket") == D.WRITTEN_OFF).alias("written_off"),
    )


def par_by_branch(spark: SparkSession, base: str) -> DataFrame:
    s = _states_with_exposure(_book(spark, base))
    g = s.groupBy("month", "branch").agg(*_par_sums(["month", "branch"]))
    return g.select(
        "month", "branch", "principal_lcy", "par30_lcy",
        F.when(F.col("principal_lcy") != 0, F.col("par30_lcy") / F.col("principal_lcy")).alias("par30_ratio"),
    )


def monthly_principal_totals(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    per_month = b.exposure.groupBy("month").agg(
        F.sum("principal").alias("principal"), F.sum("principal_lcy").alias("principal_lcy")
    )
    wo = b.inputs.writeoffs.groupBy(month_start(F.col("report_date")).alias("month")).agg(
        F.sum("principal_at_writeoff").alias("written_off_principal")
    )
    return per_month.join(wo, "month", "left").select(
        F.last_day("month").alias("month_end"),
        "principal",
        "principal_lcy",
        F.coalesce("written_off_principal", F.lit(0.0)).alias("written_off_principal"),
    )


def top_client_exposure(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    """The clients with the largest LCY total exposure in the latest month."""
    from pyspark.sql import Window

    b = _book(spark, base)
    latest = b.exposure.where(F.col("month") == F.lit(b.last_month))
    per_client = (
        latest.groupBy("client_id")
        .agg(F.sum("total_exposure_lcy").alias("exposure"), F.count(F.lit(1)).alias("loans"))
        .where(F.col("exposure").isNotNull())
    )
    # Global top-k: each partition keeps its own top rows before the final
    # single-partition sort, so only about k rows per partition move.
    ranked = per_client.orderBy(F.col("exposure").desc(), F.col("client_id").asc()).limit(top)
    w = Window.orderBy(F.col("exposure").desc(), F.col("client_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "client_id", "exposure", "loans")


def new_disbursements(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    new = b.panel.where(F.col("month") == month_start(F.col("disbursed_on")))
    rates = currency.rates_for_join(b.rates, b.config)
    return (
        new.join(rates, ["month", "currency"], "left")
        .groupBy("month", "product")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.coalesce(F.sum(F.col("disbursed_amount") * F.col("fx_rate")), F.lit(0.0)).alias("disbursed_lcy"),
        )
    )


def rejected_snapshot_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows that the clean panel leaves out, with the reason."""
    return _book(spark, base).cleaned.rejected


def writeoff_recoveries(spark: SparkSession, base: str) -> DataFrame:
    """Principal written off per month and the part recovered since."""
    b = _book(spark, base)
    return arrears.recoveries(b.inputs.writeoffs, b.rates)


def loan_history(spark: SparkSession, base: str, loan_id: str | None = None) -> DataFrame:
    """Timeline of one loan. Without an id, the loan with the most months
    (smallest id on a tie) is shown."""
    b = _book(spark, base)
    if loan_id is None:
        loan_id = scalar(
            b.panel.groupBy("loan_id").agg(F.count(F.lit(1)).alias("n")),
            F.min_by("loan_id", F.struct(-F.col("n"), F.col("loan_id"))),
        )
    return b.states.where(F.col("loan_id") == F.lit(loan_id)).select(
        "loan_id", "month", "principal", "arrears_days", "bucket", "restructured", "refinanced"
    )


def client_history(spark: SparkSession, base: str, client_id: str | None = None) -> DataFrame:
    """Timeline of all loans of one client. Without an id, the client with the
    most loan-months (smallest id on a tie) is shown."""
    b = _book(spark, base)
    if client_id is None:
        client_id = scalar(
            b.panel.groupBy("client_id").agg(F.count(F.lit(1)).alias("n")),
            F.min_by("client_id", F.struct(-F.col("n"), F.col("client_id"))),
        )
    # Only loans that this client ever held are cleaned; a loan's other rows
    # stay, because they decide its state.
    rows = b.inputs.snapshots
    held = rows.where(F.col("client_id") == F.lit(client_id)).select("loan_id").distinct()
    client = Book(spark, replace(b.inputs, snapshots=rows.join(held, "loan_id", "left_semi")), b.config)
    return client.states.where(F.col("client_id") == F.lit(client_id)).select(
        "client_id", "loan_id", "month", "principal", "arrears_days", "bucket", "disbursed_on"
    )


# -- refinancing and restructuring detection ---------------------------------



def _hist(b: Book) -> DataFrame:
    return b.hist


def _linked(b: Book) -> DataFrame:
    return b.linked


def new_loans(spark: SparkSession, base: str) -> DataFrame:
    return H.new_loans(_book(spark, base).panel).select(
        "loan_id", "client_id", "month", "disbursed_amount", "restructured", "refinanced"
    )


def replacement_links(spark: SparkSession, base: str) -> DataFrame:
    return H.replacement_links(_hist(_book(spark, base)))


def predecessor_history(spark: SparkSession, base: str) -> DataFrame:
    return H.predecessor_history(_linked(_book(spark, base)))


def declared_replacements(spark: SparkSession, base: str) -> DataFrame:
    """Predecessors that the lender names itself, beside what the links show."""
    b = _book(spark, base)
    return H.declared_replacements(b.panel, _hist(b))


def uneven_disbursements(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    return H.uneven_disbursements(_hist(b), _linked(b))


def term_change_events(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    return H.term_changes(_hist(b), b.config)


def hidden_refinancing_events(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    months = H.refinancing_months(_linked(b))
    return H.event_links(_hist(b), months, ~F.col("new_restructured") & ~F.col("new_refinanced"))


def hidden_restructuring_events(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    months = H.restructuring_months(_linked(b))
    return H.event_links(_hist(b), months, ~F.col("new_restructured"))


def restructuring_events(spark: SparkSession, base: str) -> DataFrame:
    return _book(spark, base).restructuring_events


def principal_increase_events(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    return H.principal_increase(_hist(b), b.config)


def first_reported_events(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    return H.first_reported_events(b.panel, b.config)


def replaced_loans(spark: SparkSession, base: str) -> DataFrame:
    return H.replaced_loans(_hist(_book(spark, base))).select(
        "loan_id", "month", "successor_id", "reason", "status", "event_count"
    )


def hidden_event_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per detector, month and reason: distinct loans flagged."""
    b = _book(spark, base)
    h, linked = _hist(b), _linked(b)
    parts = {
        "refinancing": H.hidden_refinancing_new(linked),
        "restructuring": H.hidden_restructuring_new(linked),
        "uneven": H.uneven_disbursements(h, linked),
        "term_change": H.term_changes(h, b.config),
        "principal_increase": H.principal_increase(h, b.config),
    }
    out = None
    for name, df in parts.items():
        part = df.groupBy("month", "reason").agg(F.count_distinct("loan_id").alias("loans")).select(
            F.lit(name).alias("source"), "month", F.col("reason").cast("int").alias("reason"), "loans"
        )
        out = part if out is None else out.unionByName(part)
    return out


def _status_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "loan_id", "month", "status", D.label(F.col("status"), D.STATUS_LABELS).alias("status_label"),
        "reason", D.label(F.col("reason"), D.REASON_LABELS).alias("reason_label"), "event_count",
    )


def _states(b: Book) -> DataFrame:
    """Arrears states from the stored loan history, so that the raw rows are not
    cleaned a second time."""
    return arrears.arrears_state(_hist(b), b.writeoff_dates, b.config)


def refinancing_status(spark: SparkSession, base: str) -> DataFrame:
    """Status, reason and running event count per loan-month after all rules."""
    b = _book(spark, base)
    return _status_columns(H.refinancing_status(_hist(b), _linked(b), _states(b), b.config))


def sticky_status(spark: SparkSession, base: str) -> DataFrame:
    """Worst-so-far status with the reason filled from statuses already seen,
    before running totals."""
    b = _book(spark, base)
    return _status_columns(H.refinancing_status(_hist(b), _linked(b), _states(b), b.config, running=False))


def restructuring_event_totals(spark: SparkSession, base: str) -> DataFrame:
    """Running worst reason and running event count, restarting after a gap."""
    b = _book(spark, base)
    df = H.refinancing_status(_hist(b), _linked(b), _states(b), b.config)
    return df.select(
        "loan_id", "month", F.col("reason").alias("worst_reason"),
        D.label(F.col("reason"), D.REASON_LABELS).alias("worst_reason_label"),
        F.col("event_count").alias("events_to_date"),
    )


# -- repayment behaviour -------------------------------------------------------


def contract_versions(spark: SparkSession, base: str) -> DataFrame:
    return repayment.contract_versions(_book(spark, base).panel)


def amortization_schedule(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    return repayment.amortization_schedule(repayment.contract_versions(b.panel), b.config)


def schedule_totals(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    sched = repayment.amortization_schedule(repayment.contract_versions(b.panel), b.config)
    return repayment.schedule_totals(sched)


def repayment_history(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    return repayment.repayment_history_long(b.panel, b.config)


def trailing_repaid(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    h = repayment.with_repayment_history(b.panel, b.config)
    return h.select("loan_id", "month", repayment.trailing_repaid(b.config, b.first_month).alias("repaid"))


def trailing_expected(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    v = repayment.with_schedule_terms(repayment.version_terms(b.panel), b.config)
    return repayment.with_trailing_expected(v, b.config, b.first_month).select("loan_id", "month", "expected")


def scheduled_balance_gap(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    d = repayment.with_due_this_month(b.panel, b.config).where(F.col("due_k").isNotNull())
    return d.select(
        "loan_id", "month", "scheduled_opening", "principal_due", "interest_due",
        (F.col("principal") - F.col("scheduled_opening")).alias("gap"),
    )


def repayment_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Paid share, months of accrued interest and of excess principal, and
    their text buckets, per loan-month."""
    b = _book(spark, base)
    d = repayment.repayment_indicators(b.panel, b.config, b.first_month)
    return d.select(
        "loan_id", "month", "repaid", "expected", "paid_share", "interest_months", "excess_months",
        "paid_share_bucket", "interest_bucket", "excess_bucket",
    )


# -- next-month views that need only the arrears states ------------------------


def savings_use(spark: SparkSession, base: str) -> DataFrame:
    """Whether cash collateral was drawn to improve or repay the loan, looking
    forward (next_savings_use) and backward (savings_use) one month."""
    from rollrate.operators import migration as M

    a = M.with_savings_use(_book(spark, base).adjacent)
    return a.select("loan_id", "month", "savings_use", "next_savings_use")


def implied_moratorium(spark: SparkSession, base: str) -> DataFrame:
    """Loans reported current whose principal did not move between two months
    are treated as in moratorium in the later month."""
    from rollrate.operators import migration as M

    b = _book(spark, base)
    return M.implied_moratorium(b.adjacent, b.config).select("loan_id", "month", "bucket", "next_bucket")


def top_sectors(spark: SparkSession, base: str) -> DataFrame:
    """Sector grouping: the sectors with most USD principal in the latest
    month keep their name (ties share a rank), the rest become Other."""
    from rollrate.operators import migration as M

    b = _book(spark, base)
    return M.top_sector_groups(b.reporting, b.last_month, b.config.top_sectors)


def sector_exposure(spark: SparkSession, base: str) -> DataFrame:
    """USD principal per grouped sector in the latest month, largest first."""
    from rollrate.operators import migration as M

    b = _book(spark, base)
    groups = M.broadcast_sector_groups(M.top_sector_groups(b.reporting, b.last_month, b.config.top_sectors), b.config)
    latest = b.reporting.where(F.col("month") == F.lit(b.last_month))
    return (
        latest.join(groups, latest["sector"].eqNullSafe(groups["sector"]), "left")
        .groupBy(F.coalesce(F.col("sector_group"), F.lit("Other")).alias("sector_group"))
        .agg(F.sum("principal_fcy").alias("principal_fcy"))
        .orderBy(F.col("principal_fcy").desc_nulls_last(), F.col("sector_group"))
    )


def vintage_arrears_curve(spark: SparkSession, base: str) -> DataFrame:
    """Non-performing share of outstanding principal by disbursement cohort
    and months on book."""
    from rollrate.operators import vintage

    return vintage.arrears_curve(_book(spark, base).states).select(
        "cohort", "age", "outstanding", "non_performing", "ratio"
    )
