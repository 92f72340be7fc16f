"""How principal moves: when the book falls due, and what changed since the
month before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollrate.config import Config
from rollrate.functions.dates import month_start
from rollrate.functions.windows import by_loan, next_exists, next_value, prev_value
from rollrate.operators import repayment


def maturity_ladder(states: DataFrame, last_month, config: Config) -> DataFrame:
    """Contractual principal and interest of the latest month's open loans, per
    currency and month due. A loan's remaining instalments are scaled to its
    balance; without any, all of it is due at once.

    Instalments come from the schedule's closed form inside each loan's row, so
    nothing is joined."""
    loans = states.where((F.col("month") == F.lit(last_month)) & (F.col("principal") > 0) & ~F.col("written_off"))
    terms = repayment.with_schedule_terms(repayment.version_terms(loans), config)
    schedule = repayment.schedule_of(config)

    def instalment(k: Column) -> Column:
        due = F.add_months("disbursed_on", k.cast("int"))
        return F.struct(
            due.alias("due_on"), schedule.opening(k).alias("opening"), schedule.principal(k).alias("principal"), schedule.interest(k).alias("interest")
        )

    numbers = F.sequence(F.lit(1), F.col("_sn") + config.grace_months)
    remaining = F.filter(F.transform(numbers, instalment), lambda i: (i["due_on"] > F.last_day("month")) & (i["opening"] >= 1))
    rows = terms.select("currency", "month", "principal", F.when(repayment.schedulable(terms), remaining).alias("plan"))
    rows = rows.withColumn("planned", F.aggregate("plan", F.lit(0.0), lambda total, i: total + i["principal"]))
    factor = F.col("principal") / F.col("planned")
    scaled = F.transform(
        "plan",
        lambda i: F.struct(month_start(i["due_on"]).alias("due_month"), (i["principal"] * factor).alias("principal"), (i["interest"] * factor).alias("interest")),
    )
    at_once = F.array(F.struct(F.col("month").alias("due_month"), F.col("principal").alias("principal"), F.lit(0.0).alias("interest")))
    due = rows.select("currency", F.explode(F.when(F.col("planned") > 0, scaled).otherwise(at_once)).alias("due"))
    # A loan has one instalment a month.
    return due.groupBy("currency", "due.due_month").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("due.principal").alias("principal_due"), F.sum("due.interest").alias("interest_due")
    )


MOVEMENTS = ("disbursed", "increased", "repaid", "replaced", "written_off")


def principal_movement(rows: DataFrame, rates: DataFrame, first_month, last_month) -> DataFrame:
    """What leads from one month's principal to the next, per currency, for the
    months of the book after its first.

    ``rows`` are loan-months with ``principal``, ``currency``, ``written_off``,
    ``written_off_on`` and ``successor_id``. Each of them closes its own month
    and opens the next one; both sides carry what their loan's neighbouring row
    says, so a loan that leaves or changes currency needs no join."""
    balance = F.when(F.col("written_off"), 0.0).otherwise(F.col("principal"))
    rows = rows.withColumns({"balance": balance, "first": F.row_number().over(by_loan()) == 1})
    rows = rows.withColumns(
        {
            "next_balance": F.coalesce(next_value("balance"), F.lit(0.0)),
            "next_written": F.when(next_exists(), F.lead("written_off").over(by_loan())).otherwise(
                F.coalesce(month_start(F.col("written_off_on")) == F.add_months("month", 1), F.lit(False))
            ),
            "left_to": prev_value("successor_id"),
        }
    )
    closing = rows.select(
        "loan_id", "month", "currency", F.lit(0.0).alias("opening"), F.col("balance").alias("closing"),
        F.col("written_off").alias("written"), (F.col("left_to").isNotNull() & (F.col("balance") <= 1)).alias("replaced"), "first",
    )
    gone = F.col("successor_id").isNotNull() & (F.col("next_balance") <= 1)
    opening = rows.where(F.col("month") < F.lit(last_month)).select(
        "loan_id", F.add_months("month", 1).alias("month"), "currency", F.col("balance").alias("opening"), F.lit(0.0).alias("closing"),
        F.col("next_written").alias("written"), gone.alias("replaced"), F.lit(False).alias("first"), F.when(gone, F.col("successor_id")).alias("successor"),
    )
    loans = closing.unionByName(opening.drop("successor")).groupBy("loan_id", "month", "currency").agg(
        F.sum("opening").alias("opening"), F.sum("closing").alias("closing"), *[F.max(c).alias(c) for c in ("written", "replaced", "first")]
    )
    heirs = opening.where("successor is not null").select(F.col("successor").alias("loan_id"), "month", F.lit(True).alias("heir")).distinct()
    change = F.col("closing") - F.col("opening")
    kind = (
        F.when(F.col("written"), "written_off").when(F.col("replaced") | F.col("heir"), "replaced").when(F.col("first"), "disbursed")
        .when(change < 0, "repaid").otherwise("increased")
    )
    moved = loans.join(heirs, ["loan_id", "month"], "left").withColumns({"change": change, "kind": kind})
    totals = moved.groupBy("month", "currency").agg(
        F.sum("opening").alias("opening"),
        *[F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("change"))), F.lit(0.0)).alias(name) for name in MOVEMENTS],
        F.sum("closing").alias("closing"),
    )
    months = rows.where(F.col("month") > F.lit(first_month)).select("month").distinct()
    before = rates.select(F.add_months("month", 1).alias("month"), "currency", F.col("fx_rate").alias("old_rate"))
    priced = totals.join(months, "month").join(rates.select("month", "currency", "fx_rate"), ["month", "currency"], "left").join(before, ["month", "currency"], "left")
    return priced.select(
        "month", "currency", "opening", *MOVEMENTS, "closing", (F.col("closing") * (F.col("fx_rate") - F.col("old_rate"))).alias("fx_effect_lcy")
    )
