"""Detection of reported and hidden refinancing or restructuring.

A *link* pairs a client's loan with principal at month ``t`` with another loan
of that client that is new (disbursed) at ``t + 1``. A client with ``k`` such
old loans and ``j`` new ones has ``k * j`` links, and one umbrella client can
hold a large share of all loans, so the rules below never build the pairs.
They read two per-(client, month) summaries instead: one over old loans
(count, two smallest ids, largest arrears and days to maturity with their
runner-up, NULL counts) and one over new loans. "Every other loan of the
client" is then exact, including the corner case where a loan is both old and
new, because the summary keeps the runner-up of each extreme.

Only :func:`replacement_links` and :func:`event_links` emit pairs, because
their output is the list of pairs itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollrate.config import Config
from rollrate.functions import domains as D
from rollrate.functions.dates import month_start
from rollrate.functions.skew import lookup_join, salted_join, two_smallest
from rollrate.functions.stage import BROADCAST_ROWS, small_side, stage
from rollrate.functions.windows import (
    by_loan,
    loan_to_date,
    prev_exists,
    prev_value,
    whole_loan,
)

KEYS = ["client_id", "month"]

# Columns the detectors need; the wide panel is joined back only at the end.
NARROW = [
    "loan_id", "client_id", "month", "principal", "arrears_days", "matures_on", "nominal_rate",
    "rate_type", "disbursed_on", "disbursed_amount", "product", "restructured", "refinanced",
    "in_moratorium", "in_grace",
]


# -- building blocks ---------------------------------------------------------


def new_loans(panel: DataFrame) -> DataFrame:
    """Rows reported in the loan's disbursement month."""
    return panel.where(F.col("month") == month_start(F.col("disbursed_on")))


def with_history(panel: DataFrame) -> DataFrame:
    """Narrow panel with the previous month's values (NULL across a gap)."""
    p = panel.select(*NARROW)
    return p.withColumns(
        {
            "has_prev": prev_exists(),
            "prev_principal": prev_value("principal"),
            "prev_client_id": prev_value("client_id"),
            "prev_arrears_days": prev_value("arrears_days"),
            "prev_matures_on": prev_value("matures_on"),
            "prev_nominal_rate": prev_value("nominal_rate"),
            "prev_days_to_maturity": prev_value(
                F.datediff(F.col("matures_on"), F.last_day(F.col("month")))
            ),
            "ever_restructured": F.max(F.col("restructured")).over(whole_loan()),
            "ever_refinanced": F.max(F.col("refinanced")).over(whole_loan()),
            "uneven_amount": F.max(
                F.coalesce(F.col("disbursed_amount") % 1 != 0, F.lit(False))
            ).over(whole_loan()),
        }
    ).withColumn(
        # The client whose old loan this was in the previous month, if any.
        "old_client_id", F.when(F.col("prev_principal") > 0, F.col("prev_client_id")),
    ).withColumn("was_old", F.coalesce(F.col("old_client_id") == F.col("client_id"), F.lit(False)))


def old_loan_rows(hist: DataFrame) -> DataFrame:
    """Old side of the links, keyed by the month the new loan appears (t + 1)."""
    return hist.where(F.col("principal") > 0).select(
        "client_id",
        F.add_months(F.col("month"), 1).alias("month"),
        F.col("loan_id"),
        F.col("arrears_days").alias("a"),
        F.datediff(F.col("matures_on"), F.last_day(F.col("month"))).alias("d"),
    )


def old_loans_present(hist: DataFrame) -> DataFrame:
    """Old loans that still have a row when their successors appear, under the
    client that held them the month before."""
    return hist.where(F.col("old_client_id").isNotNull()).select(F.col("old_client_id").alias("client_id"), "month", "loan_id")


def _argmax_order(v: str) -> Column:
    # non-null values first, then the largest value, then the smallest id
    return F.struct(F.col(v).isNull(), -F.col(v), F.col("loan_id"))


def beside_new_loans(old: DataFrame, hist: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The rows of ``old`` whose client has a new loan in their month, stored for
    the steps that read them. Few rows of other months may stay (equal hashes).
    With at most ``max_rows`` such client-months ``old`` does not move; with more,
    its rows move once, here."""
    started = stage(new_loans(hist).select(F.xxhash64(*KEYS).alias("_started")).distinct(), "started")
    kept = old.join(small_side(started, max_rows), F.xxhash64(*KEYS) == F.col("_started"), "left_semi")
    return stage(kept, "old-loans")


def old_summary(hist: DataFrame) -> DataFrame:
    """Per client and month t + 1 in which the client has a new loan: statistics
    over the client's old loans at t."""
    old = beside_new_loans(old_loan_rows(hist), hist)
    first = old.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_old"),
        F.min("loan_id").alias("old_min1"),
        F.max("a").alias("a_max1"),
        F.min_by("loan_id", _argmax_order("a")).alias("a_arg"),
        F.count_if(F.col("a").isNull()).alias("a_nulls"),
        F.max("d").alias("d_max1"),
        F.min_by("loan_id", _argmax_order("d")).alias("d_arg"),
        F.count_if(F.col("d").isNull()).alias("d_nulls"),
    )
    second = (
        salted_join(old, first.select(*KEYS, "old_min1", "a_arg", "d_arg"), KEYS, counts=first, rows="n_old")
        .groupBy(*KEYS)
        .agg(
            F.min(F.when(F.col("loan_id") != F.col("old_min1"), F.col("loan_id"))).alias("old_min2"),
            F.max(F.when(F.col("loan_id") != F.col("a_arg"), F.col("a"))).alias("a_max2"),
            F.max(F.when(F.col("loan_id") != F.col("d_arg"), F.col("d"))).alias("d_max2"),
        )
    )
    return first.join(second, KEYS, "left")


def linked_new_loans(hist: DataFrame, summary: DataFrame) -> DataFrame:
    """New loans with at least one link, with the link statistics that
    exclude the loan itself: ``old_loan_id`` (smallest other old loan),
    ``a_excl`` / ``d_excl`` (largest values, NULL if any is NULL) and the
    predecessor's ever-reported flags."""
    new = new_loans(hist).select(
        "client_id", "month", "loan_id", "restructured", "refinanced", "was_old",
        "prev_arrears_days", "prev_days_to_maturity",
    )
    # The predecessor is one of two loans of the client-month, so its flags are
    # looked up there, not once for each of perhaps very many new loans.
    ever = hist.select("loan_id", F.struct("ever_restructured", "ever_refinanced").alias("ever")).distinct()
    for old in ("old_min1", "old_min2"):
        summary = summary.join(ever.select(F.col("loan_id").alias(old), F.col("ever").alias(f"{old}_ever")), old, "left")
    df = salted_join(new, summary, KEYS)
    self_ = F.col("was_old")
    n_links = F.col("n_old") - self_.cast("int")
    self_is_first = self_ & (F.col("loan_id") == F.col("old_min1"))

    def predecessor(suffix: str) -> Column:
        return F.when(self_is_first, F.col(f"old_min2{suffix}")).otherwise(F.col(f"old_min1{suffix}"))

    def excl_max(v: str, prev_v: str) -> Column:
        nulls = F.col(f"{v}_nulls") - (self_ & F.col(prev_v).isNull()).cast("int")
        best = F.when(self_ & (F.col("loan_id") == F.col(f"{v}_arg")), F.col(f"{v}_max2")).otherwise(
            F.col(f"{v}_max1")
        )
        return F.when(nulls == 0, best)

    return df.where(n_links > 0).select(
        "client_id", "month", "loan_id", "restructured", "refinanced", "was_old",
        predecessor("").alias("old_loan_id"),
        excl_max("a", "prev_arrears_days").alias("a_excl"),
        excl_max("d", "prev_days_to_maturity").alias("d_excl"),
        F.when(F.col("a_nulls") == 0, F.col("a_max1")).alias("a_all"),
        F.when(F.col("d_nulls") == 0, F.col("d_max1")).alias("d_all"),
        predecessor("_ever")["ever_restructured"].alias("old_ever_restructured"),
        predecessor("_ever")["ever_refinanced"].alias("old_ever_refinanced"),
    )


def predecessor_history(linked: DataFrame) -> DataFrame:
    return linked.select(
        F.col("loan_id").alias("new_loan_id"), "month", "old_loan_id",
        "old_ever_restructured", "old_ever_refinanced",
    )


def _group_stats(linked: DataFrame, flag: str) -> DataFrame:
    """Per client, month and predecessor flag: the links' largest arrears and
    days to maturity. A group of one self-linked new loan excludes that loan."""
    g = linked.groupBy("client_id", "month", F.col(flag).alias("f")).agg(
        F.count(F.lit(1)).alias("g_n"),
        F.first("a_excl").alias("a_one"),
        F.first("d_excl").alias("d_one"),
        F.first("a_all").alias("a_all"),
        F.first("d_all").alias("d_all"),
        F.max(F.col("was_old").cast("int")).alias("any_self"),
    )
    single_self = (F.col("g_n") == 1) & (F.col("any_self") == 1)
    return g.select(
        "client_id", "month", "f",
        F.when(single_self, F.col("a_one")).otherwise(F.col("a_all")).alias("A"),
        F.when(single_self, F.col("d_one")).otherwise(F.col("d_all")).alias("D"),
    )


def refinancing_months(linked: DataFrame) -> DataFrame:
    """Client-months where a group of links fires the hidden-refinancing rule:
    slightly late (1-30 days) with over 60 days to maturity, or a predecessor
    once reported refinanced."""
    g = _group_stats(linked, "old_ever_refinanced")
    fires = F.coalesce((F.col("A") >= 1) & (F.col("A") <= 30) & (F.col("D") > 60), F.lit(False)) | F.coalesce(
        F.col("f"), F.lit(False)
    )
    return g.where(fires).select(*KEYS).distinct().withColumn("reason", F.lit(D.R_REPLACED_PAR1_30))


def restructuring_months(linked: DataFrame) -> DataFrame:
    """Client-months where a group fires the hidden-restructuring rule, with
    the highest reason: 11 for a predecessor once reported restructured, else
    9 for arrears over 30 days."""
    g = _group_stats(linked, "old_ever_restructured")
    reason = F.when(F.coalesce(F.col("f"), F.lit(False)), F.lit(D.R_REPORTED_RESTRUCTURED_PAST)).when(
        F.coalesce(F.col("A") > 30, F.lit(False)), F.lit(D.R_REPLACED_PAR30)
    )
    return g.select(*KEYS, reason.alias("reason")).where(F.col("reason").isNotNull()).groupBy(*KEYS).agg(
        F.max("reason").alias("reason")
    )


def hidden_refinancing_new(linked: DataFrame) -> DataFrame:
    """New loans flagged as hidden refinancing (reason 2)."""
    m = refinancing_months(linked)
    unflagged = ~F.col("restructured") & ~F.col("refinanced")
    return linked.where(unflagged).join(m, KEYS).select("client_id", "month", "loan_id", "old_loan_id", "reason")


def hidden_restructuring_new(linked: DataFrame) -> DataFrame:
    """New loans flagged as hidden restructuring (reason 9 or 11)."""
    m = restructuring_months(linked)
    return linked.where(~F.col("restructured")).join(m, KEYS).select(
        "client_id", "month", "loan_id", "old_loan_id", "reason"
    )


def uneven_disbursements(hist: DataFrame, linked: DataFrame) -> DataFrame:
    """New loans, not reported restructured, whose disbursed amount has a
    fraction in any snapshot (reason 6)."""
    new = new_loans(hist).where(~F.col("restructured") & F.col("uneven_amount"))
    return new.join(linked.select("loan_id", "month", "old_loan_id"), ["loan_id", "month"], "left").select(
        "loan_id", "month", "old_loan_id", F.lit(D.R_UNEVEN_AMOUNT).alias("reason")
    )


def term_changes(hist: DataFrame, config: Config) -> DataFrame:
    """Loan-months whose maturity moved out by over two months (unreported),
    whose fixed rate fell by over 1%, or whose rate rose by over 1% while more
    than 30 days late (reason 7)."""
    a = ~F.col("restructured") & (F.col("matures_on") > F.add_months(F.col("prev_matures_on"), 2))
    b = F.col("rate_type").isin(*config.fixed_rate_types) & (
        F.col("nominal_rate") < F.col("prev_nominal_rate") * 0.99
    )
    c = (F.col("nominal_rate") > F.col("prev_nominal_rate") * 1.01) & (F.col("arrears_days") > 30)
    hit = F.col("has_prev") & (F.coalesce(a, F.lit(False)) | F.coalesce(b, F.lit(False)) | F.coalesce(c, F.lit(False)))
    return hist.where(hit).select("loan_id", "month", F.lit(D.R_TERM_CHANGE).alias("reason"))


def restructuring_events(hidden_restr: DataFrame, uneven: DataFrame, terms: DataFrame) -> DataFrame:
    """One event per new loan and month: reason 11 over 9 over 6 with the
    smallest old loan of that reason; term changes (7) fill in where there is
    no event yet."""
    u = hidden_restr.select("loan_id", "month", "old_loan_id", "reason").unionByName(uneven)
    best = u.groupBy("loan_id", "month").agg(
        F.max("reason").alias("reason"),
        F.min_by("old_loan_id", F.struct(-F.col("reason"), F.col("old_loan_id").isNull(), F.col("old_loan_id"))).alias(
            "old_loan_id"
        ),
    )
    extra = terms.join(best.select("loan_id", "month"), ["loan_id", "month"], "left_anti").select(
        "loan_id", "month", F.lit(None).cast("string").alias("old_loan_id"), "reason"
    )
    return best.select("loan_id", "month", "old_loan_id", "reason").unionByName(extra)


def principal_increase(hist: DataFrame, config: Config) -> DataFrame:
    """Loan-months whose principal rose by more than one unit while the loan
    was in arrears the month before (reason 1, or 8 over 30 days)."""
    prev_p = F.coalesce(F.col("prev_principal"), F.lit(0.0))
    prev_a = F.coalesce(F.col("prev_arrears_days"), F.lit(0))
    hit = (F.col("principal") - 1 > prev_p) & (prev_a > 0)
    revolving = F.coalesce(F.col("product").isin(*config.revolving_products), F.lit(False))
    reason = F.when(prev_a > 30, F.lit(D.R_PRINCIPAL_UP_PAR30)).otherwise(F.lit(D.R_PRINCIPAL_UP_PAR1_30))
    counted = ~F.array_contains(F.array(*[F.lit(r) for r in config.uncounted_reasons] or [F.lit(-1)]), reason)
    event = ~F.col("restructured") & ~F.col("refinanced") & ~revolving & counted
    return hist.where(hit).select(
        "loan_id", "month", reason.alias("reason"),
        (~revolving).alias("potential_refinanced"),
        ((prev_a > 30) & ~revolving).alias("potential_restructured"),
        F.when(event, 1).otherwise(0).alias("event_count"),
    )


def first_reported_events(panel: DataFrame, config: Config) -> DataFrame:
    """Each loan's first month reported restructured or refinanced."""
    flagged = panel.where(F.col("restructured") | F.col("refinanced"))
    first = flagged.groupBy("loan_id").agg(
        F.min_by(F.struct("month", "restructured", "refinanced"), F.col("month")).alias("x")
    ).select("loan_id", "x.month", "x.restructured", "x.refinanced")
    skip_refi = D.R_REPORTED_REFINANCED_PAST in config.uncounted_reasons
    skip_restr = D.R_REPORTED_RESTRUCTURED_PAST in config.uncounted_reasons
    uncounted = (F.col("refinanced") & F.lit(skip_refi)) | (F.col("restructured") & F.lit(skip_restr))
    return first.withColumn("event_count", F.when(uncounted, 0).otherwise(1))


def reported_successors(hist: DataFrame) -> DataFrame:
    """Per client and month: the two smallest new loans reported refinanced or
    restructured, with their restructured flags."""
    return two_smallest(new_loans(hist).where(F.col("restructured") | F.col("refinanced")), KEYS, "restructured")


def replaced_loans(hist: DataFrame) -> DataFrame:
    """Old loans still on the books when a reported successor appears: status
    5, reason 10 if the successor is restructured, else 3."""
    succ = reported_successors(hist)
    df = lookup_join(old_loans_present(hist), succ, KEYS)
    pick = F.when(F.col("first.loan_id") != F.col("loan_id"), F.col("first")).otherwise(F.col("second"))
    df = df.withColumn("s", pick).where(F.col("s").isNotNull())
    return df.select(
        "loan_id", "month", "client_id",
        F.col("s.loan_id").alias("successor_id"),
        F.col("s.restructured").alias("successor_restructured"),
        F.when(F.col("s.restructured"), F.lit(D.R_REPLACED_BY_RESTRUCTURED))
        .otherwise(F.lit(D.R_REPLACED_BY_REFINANCED))
        .alias("reason"),
        F.lit(D.RESTRUCTURED).alias("status"),
        F.lit(1).alias("event_count"),
    )


# -- pair lists (outputs that are the links themselves) -----------------------


def replacement_links(hist: DataFrame) -> DataFrame:
    """All links: each old loan with principal at t paired with each other new
    loan of the client at t + 1."""
    return _paired(hist, _new_sides(hist)).select(
        "client_id", "old_loan_id", "new_loan_id", "month", "new_restructured", "new_refinanced",
        "old_arrears_days", "old_matures_on",
    )


def event_links(hist: DataFrame, months: DataFrame, new_filter: Column) -> DataFrame:
    """Links of the client-months ``months`` whose new loan passes
    ``new_filter``; no other loans are paired."""
    new = _new_sides(hist).where(new_filter).join(months, KEYS)
    return _paired(hist, new).select("client_id", "new_loan_id", "old_loan_id", "month", "reason")


def _new_sides(hist: DataFrame) -> DataFrame:
    return new_loans(hist).select(
        "client_id", "month", F.col("loan_id").alias("new_loan_id"),
        F.col("restructured").alias("new_restructured"), F.col("refinanced").alias("new_refinanced"),
    )


def _paired(hist: DataFrame, new: DataFrame) -> DataFrame:
    old = hist.where(F.col("principal") > 0).select(
        "client_id",
        F.add_months(F.col("month"), 1).alias("month"),
        F.col("loan_id").alias("old_loan_id"),
        F.col("arrears_days").alias("old_arrears_days"),
        F.col("matures_on").alias("old_matures_on"),
    )
    return salted_join(old, new, KEYS, spread_by="old_loan_id").where(F.col("old_loan_id") != F.col("new_loan_id"))


def declared_replacements(panel: DataFrame, hist: DataFrame) -> DataFrame:
    """Predecessors that the lender names itself, one row per loan and named
    loan, with the named loan's last row before the first declaration and
    whether the two are also linked by the rule of :func:`replacement_links`."""
    named = F.col("previous_loan_id")
    said = (
        panel.where((F.trim(named) != "") & (named != "NULL") & (named != F.col("loan_id")))
        .groupBy("loan_id", "previous_loan_id")
        .agg(F.min(F.struct("month", (F.col("restructured") | F.col("refinanced")).alias("reported"))).alias("first"))
        .select("loan_id", "previous_loan_id", "first.month", "first.reported")
    )
    rows = hist.select(
        F.col("loan_id").alias("previous_loan_id"), F.col("month").alias("previous_month"), "principal", "arrears_days", "client_id"
    )
    before = (
        said.select("loan_id", "previous_loan_id", "month").join(rows.drop("client_id"), "previous_loan_id")
        .where(F.col("previous_month") < F.col("month"))
        .groupBy("loan_id", "previous_loan_id")
        .agg(F.max(F.struct("previous_month", "principal", "arrears_days")).alias("last"))
    )
    started = new_loans(hist).select("loan_id", "client_id", F.add_months("month", -1).alias("previous_month"))
    detected = (
        said.select("loan_id", "previous_loan_id").join(started, "loan_id")
        .join(rows.where("principal > 0"), ["previous_loan_id", "client_id", "previous_month"], "left_semi")
        .select("loan_id", "previous_loan_id", F.lit(True).alias("detected")).distinct()
    )
    keys = ["loan_id", "previous_loan_id"]
    return said.join(before, keys, "left").join(detected, keys, "left").select(
        *keys, "month", "last.previous_month", F.col("last.principal").alias("previous_principal"),
        F.col("last.arrears_days").alias("previous_arrears_days"), "reported", F.coalesce("detected", F.lit(False)).alias("detected"),
    )


# -- applying the events to every loan-month ----------------------------------


def _counted(reason: Column, config: Config) -> Column:
    unc = [F.lit(r) for r in config.uncounted_reasons] or [F.lit(-1)]
    return F.coalesce(~F.array_contains(F.array(*unc), reason), F.lit(False))


def all_restructuring_events(hist: DataFrame, linked: DataFrame, config: Config) -> DataFrame:
    """Restructuring events from hidden restructuring, uneven amounts and term changes."""
    return restructuring_events(
        hidden_restructuring_new(linked), uneven_disbursements(hist, linked), term_changes(hist, config)
    )


def event_roles(hist: DataFrame, linked: DataFrame, config: Config, restr: DataFrame | None = None) -> DataFrame:
    """Per loan-month touched by a hidden-refinancing or restructuring event:
    potential flags, the winning reason (later role wins: refinancing new,
    refinancing old, restructuring new, restructuring old) and the count."""
    refi_months = refinancing_months(linked)
    unflagged = linked.where(~F.col("restructured") & ~F.col("refinanced"))
    # new role of hidden refinancing
    refi_new = unflagged.join(refi_months, KEYS).select(
        "loan_id", "month", F.lit(1).alias("prio"), "reason", F.lit(True).alias("pot_refi"), F.lit(False).alias("pot_restr")
    )
    # old role: every old loan linked to an unflagged new loan of a firing month
    u = unflagged.join(refi_months, KEYS).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("u_n"), F.min("loan_id").alias("u_one"), F.first("reason").alias("reason")
    )
    refi_old = (
        lookup_join(old_loans_present(hist), u, KEYS, salts=config.skew_salts)
        .where((F.col("u_n") >= 2) | (F.col("u_one") != F.col("loan_id")))
        .select("loan_id", "month", F.lit(2).alias("prio"), "reason", F.lit(True).alias("pot_refi"), F.lit(False).alias("pot_restr"))
    )
    if restr is None:
        restr = all_restructuring_events(hist, linked, config)
    restr_new = restr.select(
        "loan_id", "month", F.lit(3).alias("prio"), "reason", F.lit(False).alias("pot_refi"), F.lit(True).alias("pot_restr")
    )
    restr_old = (
        restr.where(F.col("old_loan_id").isNotNull())
        .groupBy(F.col("old_loan_id").alias("loan_id"), "month")
        .agg(F.min_by("reason", F.col("loan_id")).alias("reason"))
        .select("loan_id", "month", F.lit(4).alias("prio"), "reason", F.lit(False).alias("pot_refi"), F.lit(True).alias("pot_restr"))
    )
    roles = refi_new.unionByName(refi_old).unionByName(restr_new).unionByName(restr_old)
    return roles.groupBy("loan_id", "month").agg(
        F.max("pot_refi").alias("pot_refi"),
        F.max("pot_restr").alias("pot_restr"),
        F.max_by("reason", F.col("prio")).alias("reason"),
        F.max(_counted(F.col("reason"), config).cast("int")).alias("event_count"),
    )


def detected_status(hist: DataFrame, linked: DataFrame, config: Config, restr: DataFrame | None = None) -> DataFrame:
    """Status, reason and event count that the month's own reports and all
    detection rules give each loan-month: hidden events, principal increases,
    first reports, the reported flags and replaced loans.

    Returns narrow rows keyed by loan and month.
    """
    roles = event_roles(hist, linked, config, restr)
    df = hist.join(roles, ["loan_id", "month"], "left").withColumns(
        {
            "pot_refi": F.coalesce(F.col("pot_refi"), F.lit(False)),
            "pot_restr": F.coalesce(F.col("pot_restr"), F.lit(False)),
            "event_count": F.coalesce(F.col("event_count"), F.lit(0)),
        }
    )
    # principal increases; revolving products lose both potential flags
    prev_p = F.coalesce(F.col("prev_principal"), F.lit(0.0))
    prev_a = F.coalesce(F.col("prev_arrears_days"), F.lit(0))
    hit = (F.col("principal") - 1 > prev_p) & (prev_a > 0)
    revolving = F.coalesce(F.col("product").isin(*config.revolving_products), F.lit(False))
    up_reason = F.when(prev_a > 30, F.lit(D.R_PRINCIPAL_UP_PAR30)).otherwise(F.lit(D.R_PRINCIPAL_UP_PAR1_30))
    df = df.withColumns(
        {
            "pot_refi": F.when(revolving, F.lit(False)).when(hit, F.lit(True)).otherwise(F.col("pot_refi")),
            "pot_restr": F.when(revolving, F.lit(False)).when(hit & (prev_a > 30), F.lit(True)).otherwise(F.col("pot_restr")),
            "reason": F.when(hit & ~revolving, up_reason).otherwise(F.col("reason")),
            "event_count": F.when(
                hit & ~revolving & ~F.col("restructured") & ~F.col("refinanced") & _counted(up_reason, config), 1
            ).otherwise(F.col("event_count")),
        }
    )
    # the first month reported restructured or refinanced counts once
    first = first_reported_events(hist, config).select(
        "loan_id", "month", F.col("event_count").alias("_first_count")
    )
    df = df.join(first, ["loan_id", "month"], "left").withColumn(
        "event_count", F.greatest(F.col("event_count"), F.coalesce(F.col("_first_count"), F.lit(0)))
    ).drop("_first_count")
    # resolve status from reported and potential flags
    status = (
        F.when(F.col("restructured"), F.lit(D.RESTRUCTURED))
        .when(F.col("pot_restr"), F.lit(D.POTENTIAL_RESTRUCTURED))
        .when(F.col("refinanced"), F.lit(D.REFINANCED))
        .when(F.col("pot_refi"), F.lit(D.POTENTIAL_REFINANCED))
        .otherwise(F.lit(D.NOT_REFINANCED))
    )
    df = df.withColumn("status", status).withColumn(
        "reason",
        F.when(F.col("status") == D.RESTRUCTURED, F.lit(D.R_REPORTED_RESTRUCTURED_PAST))
        .when(F.col("status") == D.REFINANCED, F.lit(D.R_REPORTED_REFINANCED_PAST))
        .otherwise(F.col("reason")),
    )
    # old loans still present when a reported successor appears
    rep = replaced_loans(hist).select(
        "loan_id", "month", "successor_id", "successor_restructured", F.col("reason").alias("_rep_reason")
    )
    df = df.join(rep, ["loan_id", "month"], "left")
    replaced = F.col("_rep_reason").isNotNull()
    return df.withColumns(
        {
            "replaced_by_refinanced": F.when(replaced, ~F.col("successor_restructured")),
            "replaced_by_restructured": F.when(replaced, F.col("successor_restructured")),
            "status": F.when(replaced, F.lit(D.RESTRUCTURED)).otherwise(F.col("status")),
            "reason": F.when(replaced, F.col("_rep_reason")).otherwise(F.col("reason")),
            "event_count": F.when(
                replaced & (_counted(F.col("_rep_reason"), config) | _counted(F.lit(D.R_REPORTED_RESTRUCTURED_PAST), config)),
                1,
            ).otherwise(F.col("event_count")),
        }
    ).drop("_rep_reason", "successor_restructured", "successor_id")


def refinancing_status(
    hist: DataFrame, linked: DataFrame, states: DataFrame, config: Config, running: bool = True,
    restr: DataFrame | None = None,
) -> DataFrame:
    """:func:`detected_status` with the loan's history applied: worst-so-far
    status with reason fill, sticky write-off and running totals that restart
    after a missing month."""
    df = sticky_status(detected_status(hist, linked, config, restr))
    b = states.select("loan_id", "month", "bucket", "first_writeoff_month")
    df = df.join(b, ["loan_id", "month"], "left")
    df = df.withColumn(
        "reason",
        F.when(F.col("month") >= F.col("first_writeoff_month"), F.lit(D.R_WRITTEN_OFF)).otherwise(F.col("reason")),
    )
    return accumulate_history(df) if running else df


def sticky_status(df: DataFrame) -> DataFrame:
    """Worst status so far (across gaps). A NULL reason takes the first that
    applies among statuses already seen, in order 2, 3, 4, 5: statuses 3 and 5
    give reasons 4 and 11; statuses 2 and 4 give their own reason whose first
    appearance is the latest so far."""
    run = loan_to_date()
    out = df
    fills = {}
    for s in (D.POTENTIAL_REFINANCED, D.POTENTIAL_RESTRUCTURED):
        w_first = Window.partitionBy("loan_id", "reason")
        first_seen = F.min(F.when(F.col("status") == s, F.col("month"))).over(w_first)
        out = out.withColumn(f"_first_{s}", (F.col("status") == s) & (F.col("month") == first_seen))
        fills[s] = F.last(F.when(F.col(f"_first_{s}"), F.col("reason")), ignorenulls=True).over(run)
    seen = {s: F.max((F.col("status") == s).cast("int")).over(run) == 1 for s in range(2, 6)}
    fill = F.coalesce(
        F.col("reason"),
        F.when(seen[2], fills[2]),
        F.when(seen[3], F.lit(D.R_REPORTED_REFINANCED_PAST)),
        F.when(seen[4], fills[4]),
        F.when(seen[5], F.lit(D.R_REPORTED_RESTRUCTURED_PAST)),
    )
    out = out.withColumn("reason", fill).withColumn("status", F.max("status").over(run))
    return out.drop(*[c for c in out.columns if c.startswith("_first_")])


def accumulate_history(df: DataFrame) -> DataFrame:
    """Running worst reason and running event count, restarting after a
    missing month (islands of consecutive months)."""
    from rollrate.functions.dates import month_index

    island = month_index(F.col("month")) - F.row_number().over(by_loan())
    df = df.withColumn("_island", island)
    w = (
        Window.partitionBy("loan_id", "_island").orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {"reason": F.max("reason").over(w), "event_count": F.sum("event_count").over(w).cast("int")}
    ).drop("_island")
