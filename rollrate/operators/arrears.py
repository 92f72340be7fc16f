"""Arrears state of every loan-month.

The raw bucket comes from principal and days in arrears. Write-offs, reported
moratorium or grace and the sticky write-off rule then override it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollrate.config import Config
from rollrate.functions import domains as D
from rollrate.functions.dates import month_start
from rollrate.functions.windows import whole_loan


def writeoff_dates(writeoffs: DataFrame) -> DataFrame:
    """Per loan: the write-off date of its earliest record (earliest date among
    records of that report date; NULL only if all are NULL)."""
    order = F.struct(
        F.col("report_date"), F.col("written_off_on").isNull(), F.col("written_off_on")
    )
    return writeoffs.groupBy("loan_id").agg(
        F.min_by("written_off_on", order).alias("written_off_on"),
        F.min("report_date").alias("first_report_date"),
    )


def recoveries(writeoffs: DataFrame, rates: DataFrame) -> DataFrame:
    """Per write-off month: loans, principal written off and the part of it
    recovered since, in local currency. Amounts at write-off come from a loan's
    earliest record that has them, the balance still owed from its latest.
    Loans without an amount or a rate count in ``loans`` only."""
    written, owed = F.col("principal_at_writeoff"), F.col("principal")
    amounts = writeoffs.groupBy("loan_id").agg(
        F.min_by(written, F.when(written.isNotNull(), F.struct("report_date", -written))).alias("written"),
        F.min_by("currency", F.when(F.col("currency").isNotNull(), F.struct("report_date", "currency"))).alias("currency"),
        F.max_by(owed, F.when(owed.isNotNull(), F.struct("report_date", -owed))).alias("owed"),
    )
    loans = writeoff_dates(writeoffs).where(F.col("written_off_on").isNotNull()).join(amounts, "loan_id")
    priced = loans.withColumn("month", month_start(F.col("written_off_on"))).join(rates, ["month", "currency"], "left")
    whole = priced.withColumn("rate", F.when(F.col("written").isNotNull() & F.col("owed").isNotNull(), F.col("fx_rate")))
    return whole.groupBy("month").agg(
        F.count(F.lit(1)).alias("loans"),
        F.coalesce(F.sum(F.col("written") * F.col("rate")), F.lit(0.0)).alias("principal_lcy"),
        F.coalesce(F.sum(F.greatest(F.col("written") - F.col("owed"), F.lit(0.0)) * F.col("rate")), F.lit(0.0)).alias("recovered_lcy"),
    ).withColumn("recovered_share", F.try_divide("recovered_lcy", "principal_lcy"))


def raw_bucket(principal: Column, days: Column, config: Config) -> Column:
    """Bucket from principal and days in arrears alone (first match wins)."""
    return (
        F.when(principal <= config.repaid_balance, F.lit(D.REPAID))
        .when(days > 360, F.lit(16))
        .when(days > 0, F.ceil(days / 30.0) + 3)
        .otherwise(F.lit(D.NO_ARREARS))
        .cast("int")
    )


def reported_status(restructured: Column, refinanced: Column) -> Column:
    return (
        F.when(restructured, F.lit(D.REPORTED_RESTRUCTURED))
        .when(refinanced, F.lit(D.REPORTED_REFINANCED))
        .otherwise(F.lit(D.REPORTED_NONE))
    )


def arrears_state(panel: DataFrame, wo_dates: DataFrame, config: Config) -> DataFrame:
    """Adds ``written_off_on``, ``raw_bucket``, ``bucket`` and ``written_off``.

    In the write-off month the bucket is 18; a reported moratorium or grace
    then sets 3 whatever the bucket was; from the loan's first bucket-18 row
    on, every row is 18, across missing months.
    """
    df = panel.join(wo_dates.select("loan_id", "written_off_on"), "loan_id", "left")
    b0 = raw_bucket(F.col("principal"), F.col("arrears_days"), config)
    in_wo_month = F.coalesce(month_start(F.col("written_off_on")) == F.col("month"), F.lit(False))
    b1 = F.when(in_wo_month, F.lit(D.WRITTEN_OFF)).otherwise(F.col("raw_bucket"))
    b2 = F.when(F.col("in_moratorium") | F.col("in_grace"), F.lit(D.MORATORIUM)).otherwise(b1)
    df = df.withColumn("raw_bucket", b0).withColumn("_b", b2)
    first_wo = F.min(F.when(F.col("_b") == D.WRITTEN_OFF, F.col("month"))).over(whole_loan())
    df = df.withColumn("_first_wo", first_wo)
    bucket = F.when(F.col("month") >= F.col("_first_wo"), F.lit(D.WRITTEN_OFF)).otherwise(F.col("_b")).cast("int")
    return (
        df.withColumn("bucket", bucket)
        .withColumn("written_off", F.col("bucket") == D.WRITTEN_OFF)
        .withColumn("first_writeoff_month", F.col("_first_wo"))
        .drop("_b", "_first_wo")
    )
