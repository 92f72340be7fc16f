"""Extract, risk table and timelines on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollrate.config import Config
from rollrate.functions import domains as D
from rollrate.plans import jobs, reports

JAN = dt.date(2020, 1, 1)


def test_extract_has_no_missing_numbers(spark):
    numbers = {c: F.lit(None).cast("double") for c in reports.EXTRACT_NUMBERS}
    numbers |= {"principal": F.lit(12.5), "paid_share": F.lit(float("inf")), "interest_months": F.lit(float("nan")), "arrears_days": F.lit(7)}
    states = {c: F.lit(2) for c in reports.EXTRACT_STATES} | {"reason": F.lit(None).cast("int"), "next_bucket": F.lit(18)}
    texts = {c: F.lit("text") for c in reports.EXTRACT_TEXT} | {"successor_id": F.lit(None).cast("string")}
    dates = {c: F.lit(JAN) for c in ("month", "disbursed_on", "matures_on", "written_off_on")}
    (row,) = reports.extract(spark.range(1).select(*[v.alias(c) for c, v in (numbers | states | texts | dates).items()])).collect()
    assert row.report_date == dt.date(2020, 1, 31) and row.disbursed_on == JAN
    assert (row.principal, row.arrears_days) == (12.5, 7)
    assert all(row[c] == 0 for c in reports.EXTRACT_NUMBERS if c not in ("principal", "arrears_days"))
    assert (row.bucket, row.next_bucket, row.reason, row.successor_id) == ("02 No arrears", "17 Written off", None, None)
    assert row.status == D.STATUS_LABELS[1]


def test_risk_table(spark):
    plain, flagged = D.NOT_REFINANCED, D.REFINANCED
    rows = [
        # status, client type, state, next state
        *[(plain, "SME", 2, 2)] * 9, (plain, "SME", 2, 8), *[(plain, "Retail", 2, 2)] * 4, (plain, "Retail", 2, 9), (flagged, "SME", 4, 7), (flagged, "SME", 7, 7),
    ]
    mig = spark.createDataFrame(rows, "status int, client_type string, ifrs_bucket int, next_ifrs_bucket int")
    sme, other, flagged_sme, flagged_other = reports.segments(Config())
    found = {(r.measure, r.from_state, r.to_state): r for r in reports.risk_table(mig, Config()).collect()}
    assert found["pd_12m", 2, None][sme] == pytest.approx(1 - 0.9**12)
    assert found["refinancing_12m", 2, None][other] == pytest.approx(1 - 0.8**12) and found["pd_12m", 2, None][other] == 0
    assert found["pd_12m", 4, None][flagged_sme] == 1 and found["pd_12m", 3, None][sme] is None
    assert found["one_month", 2, 8][sme] == pytest.approx(0.1) and found["one_month", 2, 8].to_label == "17 Written off"
    assert all(r[flagged_other] is None for r in found.values()) and len(found) == 91


def test_timelines(spark, sf0001):
    states = jobs.arrears_state(spark, sf0001)
    loan = states.groupBy("loan_id").count().orderBy(F.desc("count"), "loan_id").first()
    rows = jobs.loan_history(spark, sf0001).collect()
    assert {r.loan_id for r in rows} == {loan.loan_id} and len(rows) == loan["count"]
    panel = spark.read.parquet(f"{sf0001}/loan_snapshots.parquet").where("client_id is not null")
    client = panel.select("client_id", "loan_id", F.trunc("report_date", "month").alias("month")).distinct()
    held = client.where(F.col("client_id") == rows_of(client))
    assert jobs.client_history(spark, sf0001).count() == held.count()


def rows_of(loan_months):
    return loan_months.groupBy("client_id").count().orderBy(F.desc("count"), "client_id").first().client_id
