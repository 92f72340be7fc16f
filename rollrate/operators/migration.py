"""Month-to-month migration: each loan-month beside its state next month.

Next-month values come from the loan's own row one month later. When the
loan is replaced by a successor (a reported or suspected refinancing or
restructuring under a new loan number), the successor's state next month is
used instead. Steps run in a fixed order because later rules overwrite
earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollrate.config import Config
from rollrate.functions import domains as D
from rollrate.functions.dates import month_start
from rollrate.functions.sizing import checked_broadcast
from rollrate.functions.skew import lookup_join, salted_join, two_smallest
from rollrate.functions.stage import stage
from rollrate.functions.windows import next_exists, next_value, prev_exists, prev_value
from rollrate.operators import restructuring as H

# Next-month copies taken from the loan's own row one month later.
NEXT_COPIES = [
    "bucket", "status", "reason", "reported_status", "principal", "total_exposure", "collateral",
    "matures_on", "nominal_rate", "restructuring_count", "event_count", "paid_share_bucket",
    "interest_bucket", "excess_bucket", "regulator_class",
]
PREV_COPIES = ["bucket", "principal", "collateral"]


def adjacent(df: DataFrame) -> DataFrame:
    """Adds ``next_*`` and ``prev_*`` copies and ``has_next`` / ``has_prev``."""
    cols = {"has_next": next_exists(), "has_prev": prev_exists()}
    cols.update({f"next_{c}": next_value(c) for c in NEXT_COPIES})
    cols.update({f"prev_{c}": prev_value(c) for c in PREV_COPIES})
    return df.withColumns(cols)


def savings_use(
    exists: Column, collateral_then: Column, collateral_now: Column, principal_before: Column,
    bucket_before: Column, bucket_after: Column, missing_label: str,
) -> Column:
    """Whether cash collateral was drawn to repay or improve the loan."""
    return (
        F.when(~exists, F.lit(missing_label))
        .when(
            F.coalesce((collateral_then == 0) | (collateral_now >= collateral_then), F.lit(False)),
            F.lit(D.SAVINGS_UNCHANGED),
        )
        .when(F.coalesce((principal_before > 0) & (bucket_after == D.REPAID), F.lit(False)), F.lit(D.SAVINGS_REPAID))
        .when(F.coalesce(bucket_after < bucket_before, F.lit(False)), F.lit(D.SAVINGS_IMPROVED))
        .otherwise(F.lit(D.SAVINGS_UNCHANGED))
    )


def with_savings_use(df: DataFrame) -> DataFrame:
    nxt = savings_use(
        F.col("has_next"), F.col("collateral"), F.col("next_collateral"), F.col("principal"),
        F.col("bucket"), F.col("next_bucket"), D.SAVINGS_NOT_EXISTING,
    )
    # backward: the zero test is on this month's collateral
    cur = (
        F.when(~F.col("has_prev"), F.lit(D.SAVINGS_NEW_LOAN))
        .when(
            F.coalesce((F.col("collateral") == 0) | (F.col("collateral") >= F.col("prev_collateral")), F.lit(False)),
            F.lit(D.SAVINGS_UNCHANGED),
        )
        .when(F.coalesce((F.col("prev_principal") > 0) & (F.col("bucket") == D.REPAID), F.lit(False)), F.lit(D.SAVINGS_REPAID))
        .when(F.coalesce(F.col("bucket") < F.col("prev_bucket"), F.lit(False)), F.lit(D.SAVINGS_IMPROVED))
        .otherwise(F.lit(D.SAVINGS_UNCHANGED))
    )
    return df.withColumns({"next_savings_use": nxt, "savings_use": cur})


def implied_moratorium(df: DataFrame, config: Config) -> DataFrame:
    """Two adjacent months in bucket 2 or 3 with equal principal above the
    repaid balance: the later month is treated as moratorium (bucket 3)."""
    quiet = F.col("bucket").isin(D.NO_ARREARS, D.MORATORIUM)
    nxt = (
        quiet & F.col("has_next") & F.col("next_bucket").isin(D.NO_ARREARS, D.MORATORIUM)
        & (F.col("principal") == F.col("next_principal")) & (F.col("next_principal") > config.repaid_balance)
    )
    cur = (
        quiet & F.col("has_prev") & F.col("prev_bucket").isin(D.NO_ARREARS, D.MORATORIUM)
        & (F.col("principal") == F.col("prev_principal")) & (F.col("principal") > config.repaid_balance)
    )
    return df.withColumns(
        {
            "next_bucket": F.when(F.coalesce(nxt, F.lit(False)), F.lit(D.MORATORIUM)).otherwise(F.col("next_bucket")),
            "bucket": F.when(F.coalesce(cur, F.lit(False)), F.lit(D.MORATORIUM)).otherwise(F.col("bucket")),
        }
    )


def close_exited(df: DataFrame) -> DataFrame:
    """A loan without a row next month moves to repaid (write-off comes later)."""
    return df.withColumn("next_bucket", F.coalesce(F.col("next_bucket"), F.lit(D.REPAID)))


def successor_candidates(
    hist: DataFrame, linked: DataFrame, config: Config, restr: DataFrame | None = None
) -> DataFrame:
    """Per old loan and month t: its successor by kind of link, each the
    smallest new loan id of that kind. Kinds: a hidden-refinancing link, a
    restructuring event naming the loan as its old loan, and a reported
    (refinanced or restructured) new loan of the client."""
    old_t = hist.where(F.col("principal") > 0).select(
        "client_id", F.col("loan_id"), F.col("month").alias("t"), F.add_months(F.col("month"), 1).alias("month")
    )

    def smallest_other(cands: DataFrame, name: str, *extra: str) -> DataFrame:
        both = two_smallest(cands, H.KEYS, *extra)
        j = lookup_join(old_t, both, H.KEYS, salts=config.skew_salts)
        pick = F.when(F.col("first.loan_id") != F.col("loan_id"), F.col("first")).otherwise(F.col("second"))
        return j.select(F.col("loan_id"), F.col("t").alias("month"), pick.alias(name)).where(F.col(name).isNotNull())

    refi_months = H.refinancing_months(linked)
    h4_new = linked.where(~F.col("restructured") & ~F.col("refinanced")).join(refi_months.select(*H.KEYS), H.KEYS).select(
        *H.KEYS, "loan_id"
    )
    h4 = smallest_other(h4_new, "h4")
    reported = H.new_loans(hist).where(F.col("restructured") | F.col("refinanced")).select(
        *H.KEYS, "loan_id", "restructured", "refinanced"
    )
    rep = smallest_other(reported, "rep", "restructured", "refinanced")
    if restr is None:
        restr = H.all_restructuring_events(hist, linked, config)
    h8 = (
        restr.where(F.col("old_loan_id").isNotNull())
        .groupBy(F.col("old_loan_id").alias("loan_id"), F.add_months(F.col("month"), -1).alias("month"))
        .agg(F.min(F.col("loan_id")).alias("h8"))
    )
    out = h4.select("loan_id", "month", F.col("h4.loan_id").alias("h4_successor"))
    out = out.join(
        rep.select("loan_id", "month", F.col("rep.loan_id").alias("rep_successor"),
                   F.col("rep.restructured").alias("rep_restructured"), F.col("rep.refinanced").alias("rep_refinanced")),
        ["loan_id", "month"], "full",
    )
    return out.join(h8.select("loan_id", "month", F.col("h8").alias("h8_successor")), ["loan_id", "month"], "full")


def resolve_successor(df: DataFrame, succ: DataFrame) -> DataFrame:
    """One successor per old loan and month, with the next status that its
    link gives. A reported successor comes first, then one of a restructuring
    event, then one of a hidden refinancing. Without a link the loan keeps its
    own next status."""

    def link(successor: str, status: Column) -> Column:
        return F.when(F.col(successor).isNotNull(), F.struct(status.alias("status"), F.col(successor).alias("loan_id")))

    reported = F.when(F.col("rep_restructured"), F.lit(D.RESTRUCTURED)).otherwise(F.lit(D.REFINANCED))
    chosen = F.coalesce(
        link("rep_successor", reported),
        link("h8_successor", F.lit(D.POTENTIAL_RESTRUCTURED)),
        link("h4_successor", F.lit(D.POTENTIAL_REFINANCED)),
    )
    linked = succ.select("loan_id", "month", chosen.alias("link"))
    return df.join(linked, ["loan_id", "month"], "left").withColumns(
        {"next_status": F.coalesce("link.status", "next_status"), "successor_id": F.col("link.loan_id")}
    ).drop("link")


def successor_values(df: DataFrame, *columns: str) -> DataFrame:
    """Per loan and month with a successor: the successor's ``columns`` one
    month later, each as ``successor_<column>``. Only rows with a successor take
    part. All old loans of one client may have the same one, so such a successor
    is looked up in several tasks."""
    heirs = df.where(F.col("successor_id").isNotNull()).select("loan_id", "month", "successor_id")
    values = df.select(
        F.col("loan_id").alias("successor_id"), F.add_months(F.col("month"), -1).alias("month"), *[F.col(c).alias(f"successor_{c}") for c in columns]
    )
    return salted_join(heirs, values, ["successor_id", "month"]).drop("successor_id")


INHERITED = ["reason", "bucket", "regulator_class"]


def inherit_successor_state(df: DataFrame, inherited: DataFrame | None = None) -> DataFrame:
    """Next reason is the worse of the loan's own and its successor's; next
    bucket and regulator class are the successor's at t + 1. ``inherited``: the
    successors' values, if the caller has stored them."""
    found = successor_values(df, *INHERITED) if inherited is None else inherited
    df = df.join(found, ["loan_id", "month"], "left")
    return df.withColumns(
        {
            "next_reason": F.greatest("next_reason", "successor_reason"),
            "next_bucket": F.coalesce("successor_bucket", "next_bucket"),
            "next_regulator_class": F.coalesce("successor_regulator_class", "next_regulator_class"),
        }
    ).drop(*[f"successor_{c}" for c in INHERITED])


def reconcile_reported(df: DataFrame) -> DataFrame:
    """A reported refinancing lifts the reason to at least 5, a reported
    restructuring to at least 12; statuses 5 and 3 drop to 4 and 2 unless so
    reported this month."""
    rs = F.col("reported_status")
    reason = F.col("reason")
    reason = F.when((rs == D.REPORTED_REFINANCED) & (reason <= D.R_REPORTED_REFINANCED), F.lit(D.R_REPORTED_REFINANCED)).otherwise(reason)
    reason = F.when((rs == D.REPORTED_RESTRUCTURED) & (reason <= D.R_REPORTED_RESTRUCTURED), F.lit(D.R_REPORTED_RESTRUCTURED)).otherwise(reason)
    st = F.col("status")
    st = (
        F.when((st == D.RESTRUCTURED) & (rs != D.REPORTED_RESTRUCTURED), F.lit(D.POTENTIAL_RESTRUCTURED))
        .when((st == D.REFINANCED) & (rs != D.REPORTED_REFINANCED), F.lit(D.POTENTIAL_REFINANCED))
        .otherwise(st)
    )
    return df.withColumns({"reason": reason, "status": st})


def writeoff_transitions(df: DataFrame, config: Config) -> DataFrame:
    wo_next = F.coalesce(month_start(F.col("written_off_on")) == F.add_months(F.col("month"), 1), F.lit(False))
    df = df.withColumn("next_bucket", F.when(wo_next, F.lit(D.WRITTEN_OFF)).otherwise(F.col("next_bucket")))
    pot = (F.col("bucket") >= config.potential_writeoff_bucket) & (F.col("next_bucket") == D.REPAID)
    return df.withColumns(
        {
            "next_bucket": F.when(pot, F.lit(D.POTENTIAL_WO)).otherwise(F.col("next_bucket")),
            "next_reason": F.when(pot, F.lit(D.R_POTENTIAL_WO)).otherwise(F.col("next_reason")),
        }
    )


def censor_last_month(df: DataFrame, t_last) -> DataFrame:
    last = F.col("month") == F.lit(t_last)
    return df.withColumns(
        {c: F.when(last, F.lit(None)).otherwise(F.col(c)).cast("int") for c in ("next_bucket", "next_status", "next_reason")}
    )


def ifrs_buckets(df: DataFrame) -> DataFrame:
    moved = (F.col("status") == D.NOT_REFINANCED) & (F.col("next_status") != D.NOT_REFINANCED)
    return df.withColumns(
        {
            "ifrs_bucket": D.ifrs_state(F.col("bucket")),
            "next_ifrs_bucket": F.when(F.coalesce(moved, F.lit(False)), F.lit(D.IFRS_REFINANCED)).otherwise(
                D.ifrs_state(F.col("next_bucket"))
            ),
        }
    )


def client_contamination(df: DataFrame, salts: int = 32) -> DataFrame:
    """Per loan and month: worst IFRS state and status over the client's loans
    in the month, now and next month; NULL when any of the client's values is
    NULL. Only keys travel to the clients and back. The clients' values are stored
    first, because finding hot clients reads them too."""
    keys = ["client_id", "month"]

    def worst(c: str) -> Column:
        return F.when(F.count_if(F.col(c).isNull()) == 0, F.max(c))

    agg = df.groupBy(*keys).agg(
        worst("ifrs_bucket").alias("client_bucket"),
        worst("next_ifrs_bucket").alias("next_client_bucket"),
        worst("status").alias("client_status"),
        worst("next_status").alias("next_client_status"),
        F.count(F.lit(1)).alias("_rows"),
    )
    agg = stage(agg, "client-months")
    loans = df.select("loan_id", *keys)
    return salted_join(loans, agg, keys, "left", salts=salts, counts=agg, rows="_rows").drop("_rows", "client_id")


def top_sector_groups(reporting: DataFrame, t_last, k: int) -> DataFrame:
    """Sector -> sector_group: the k sectors with most reporting-currency
    principal in the last month (ties share a rank) keep their name."""
    sectors = reporting.select("sector").distinct()
    totals = (
        reporting.where((F.col("month") == F.lit(t_last)) & F.col("sector").isNotNull())
        .groupBy("sector")
        .agg(F.coalesce(F.sum("principal_fcy"), F.lit(0.0)).alias("_t"))
    )
    df = sectors.join(totals, "sector", "left").withColumn("total_fcy", F.coalesce(F.col("_t"), F.lit(0.0))).drop("_t")
    ranked = df.withColumn(
        "_rank",
        F.when(F.col("sector").isNotNull(), F.rank().over(Window.partitionBy(F.col("sector").isNull()).orderBy(F.col("total_fcy").desc()))),
    )
    return ranked.select(
        "sector",
        F.when(F.col("_rank") <= k, F.col("sector")).otherwise(F.lit("Other")).alias("sector_group"),
        "total_fcy",
    )


def regulator_class_next(df: DataFrame) -> DataFrame:
    nb = F.col("next_bucket")
    return df.withColumn(
        "next_regulator_class",
        F.when(nb == D.REPAID, F.lit("00 Repaid")).when(nb == D.WRITTEN_OFF, F.lit("F Written off")).otherwise(
            F.col("next_regulator_class")
        ),
    )


def restructuring_counts(df: DataFrame) -> DataFrame:
    has_succ = F.col("successor_id").isNotNull()
    nxt = F.when(has_succ, F.col("event_count") + 1).otherwise(F.coalesce(F.col("next_event_count"), F.col("event_count")))
    df = df.withColumns(
        {"next_event_count": F.coalesce(nxt, F.lit(0)).cast("int"), "event_count": F.coalesce(F.col("event_count"), F.lit(0))}
    )
    return df.withColumns(
        {
            "next_re_restructured": F.when(
                (F.col("event_count") > 0) & (F.col("next_event_count") > F.col("event_count")), F.lit("Re-restructured")
            ).otherwise(F.lit("Not re-restructured")),
            "restructuring_count": F.greatest(F.coalesce(F.col("restructuring_count"), F.lit(0)), F.col("event_count")),
            "next_restructuring_count": F.greatest(
                F.coalesce(F.col("next_restructuring_count"), F.lit(0)), F.col("next_event_count")
            ),
        }
    )


def broadcast_sector_groups(groups: DataFrame, config: Config) -> DataFrame:
    return checked_broadcast(groups.select("sector", "sector_group"), config.broadcast_max_rows)
