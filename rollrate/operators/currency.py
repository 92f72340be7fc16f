"""FX rates, exposures and currency conversion.

FX quotes are tiny (months x currencies) and do not grow with the loan book,
so the monthly rate table is broadcast behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollrate.config import Config
from rollrate.functions.dates import month_start
from rollrate.functions.sizing import checked_broadcast


class LocalCurrencyError(ValueError):
    pass


def unquoted_currencies(snapshots: DataFrame, fx: DataFrame) -> DataFrame:
    """Loan currencies (exact text, non-null) that never appear among the FX quotes."""
    loan_ccy = snapshots.select("currency").where(F.col("currency").isNotNull()).distinct()
    quoted = fx.select("currency").distinct()
    return loan_ccy.join(quoted, "currency", "left_anti")


def resolve_local_currency(snapshots: DataFrame, fx: DataFrame, config: Config) -> str:
    """The configured local currency, else the single unquoted loan currency."""
    if config.local_currency:
        return config.local_currency
    names = F.array_join(F.array_sort(F.collect_list("currency")), ", ")
    found = unquoted_currencies(snapshots, fx).agg(F.count(F.lit(1)).alias("n"), names.alias("names")).first()
    if found["n"] != 1:
        raise LocalCurrencyError(
            "expected exactly one loan currency without an FX quote, found: " + (found["names"] or "none")
        )
    return found["names"]


def local_currency_frame(snapshots: DataFrame, fx: DataFrame) -> DataFrame:
    """One row with the local currency; the job fails, naming the candidates,
    unless exactly one loan currency lacks an FX quote."""
    cands = unquoted_currencies(snapshots, fx)
    summary = cands.agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(F.array_sort(F.collect_list("currency")), ", ").alias("names"),
        F.min("currency").alias("currency"),
    )
    message = F.concat(
        F.lit("expected exactly one loan currency without an FX quote, found: "),
        F.when(F.col("n") == 0, F.lit("none")).otherwise(F.col("names")),
    )
    return summary.select(
        F.when(F.col("n") == 1, F.col("currency")).otherwise(F.raise_error(message)).cast("string").alias("currency")
    )


def monthly_fx_rates(fx: DataFrame, local_currency: str) -> DataFrame:
    """One rate per month and currency: the quote with the latest date in the
    month (smallest rate on a tie), plus rate 1 for the local currency."""
    q = fx.withColumn("month", month_start(F.col("report_date")))
    quoted = q.groupBy("month", "currency").agg(
        F.max_by("fx_rate", F.struct(F.col("report_date"), -F.col("fx_rate"))).alias("fx_rate")
    )
    local = q.select("month").distinct().select(
        "month", F.lit(local_currency).alias("currency"), F.lit(1.0).alias("fx_rate")
    )
    return quoted.unionByName(local)


def rates_for_join(rates: DataFrame, config: Config) -> DataFrame:
    return checked_broadcast(rates, config.broadcast_max_rows)


def loan_exposure(panel: DataFrame, rates: DataFrame, config: Config) -> DataFrame:
    """Adds the month's FX rate, total and net exposure and their LCY values."""
    r = rates_for_join(rates, config)
    df = panel.join(r, ["month", "currency"], "left")
    total = F.col("principal") + F.col("accrued_interest") + F.col("accrued_penalty") - F.col("collateral")
    net = F.col("principal") - F.col("collateral")
    df = df.withColumns({"total_exposure": total, "net_principal": net})
    return df.withColumns(
        {
            "principal_lcy": F.col("principal") * F.col("fx_rate"),
            "interest_lcy": F.col("accrued_interest") * F.col("fx_rate"),
            "total_exposure_lcy": F.col("total_exposure") * F.col("fx_rate"),
            "net_principal_lcy": F.col("net_principal") * F.col("fx_rate"),
        }
    )


def reporting_currency(df: DataFrame, rates: DataFrame, config: Config) -> DataFrame:
    """Adds the reporting-currency rate and FCY principal and interest."""
    fcy = rates.where(F.col("currency") == config.reporting_currency).select(
        "month", F.col("fx_rate").alias("fcy_rate")
    )
    df = df.join(checked_broadcast(fcy, config.broadcast_max_rows), "month", "left")
    return df.withColumns(
        {
            "principal_fcy": F.try_divide(F.col("principal_lcy"), F.col("fcy_rate")),
            "interest_fcy": F.try_divide(F.col("interest_lcy"), F.col("fcy_rate")),
        }
    )
