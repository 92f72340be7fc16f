"""Workbook scan: an exact round trip of sheet text through made-up workbooks."""

import os
import tempfile
import tracemalloc

import pyarrow.parquet as pq

from rollrate.sources import text, workbook
from rollrate.sources.tables import SNAPSHOT_TEXT
from tests.compare import normalize
from tests.xlsx_writer import write_workbook


def test_portfolio_sheet_round_trip(spark, sf0001):
    src = pq.read_table(os.path.join(sf0001, f"{SNAPSHOT_TEXT}.parquet")).to_pylist()
    cols = list(workbook.PORTFOLIO.columns)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    expected = []
    for part, name in ((src[: len(src) // 2], "portfolio_2022_01.xlsx"), (src[len(src) // 2:], "portfolio_2022_02.xlsx")):
        junk = [["Portfolio report"], [], ["made-up bank"]]
        header = [cols]
        dropped = [["units"] * len(cols)]
        body = [[r[c] for c in cols] for r in part]
        fx = [["ReportDate", "Currency", "FXRate"], ["x", "x", "x"], ["44592", "USD", "100.25"]]
        write_workbook(os.path.join(folder, name), {"FX rates": fx, "Portfolio OnBalance": junk + header + dropped + body})
        for i, r in enumerate(part):
            if any(r[c] not in (None, "") for c in cols):
                expected.append(tuple(r[c] for c in cols) + (name, 6 + i))
    got = workbook.scan_workbooks(spark, folder, workbook.PORTFOLIO)
    assert normalize([tuple(r) for r in got.collect()]) == normalize(expected)
    # the scanned text feeds the same ingest as raw-text sheets
    assert text.ingest(got).rows.count() > 0
    fx = workbook.typed_fx(workbook.scan_workbooks(spark, folder, workbook.FX_RATES)).collect()
    assert [(str(r["report_date"]), r["currency"], r["fx_rate"]) for r in fx] == [("2022-01-31", "USD", 100.25)] * 2


def test_rows_without_keys_or_numbers(spark):
    """A made-up sheet whose rows carry no numbers and end in a totals line."""
    cols = list(workbook.PORTFOLIO.columns)
    line = dict.fromkeys(cols) | {"report_date": "44592", "loan_id": "L1", "client_id": "C1", "restructured": "YES", "purpose": " Ä & YES ", "branch": ""}
    lines = [line, line, line | {"loan_id": "NULL"}, line | {"report_date": "soon"}, dict.fromkeys(cols) | {"principal": "300"}]
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "portfolio_2022_01.xlsx")
    body = [[r[c] for c in cols] for r in lines]
    write_workbook(path, {"Portfolio OnBalance": [["Report"], [None], [None], cols, cols, *body]}, numbered=False)
    rows, rejected = workbook.portfolio_rows(spark, os.path.dirname(path))
    found = rows.select("loan_id", "restructured", "purpose", "branch", "source_row").sort("source_row").collect()
    assert [tuple(r) for r in found] == [("L1", "Yes", " Ä & YES ", None, 6), ("L1", "Yes", " Ä & YES ", None, 7)]
    reasons = [(r.source_row, r.reason) for r in rejected.sort("source_row").collect()]
    assert reasons == [(8, "missing_loan_id"), (9, "missing_report_date"), (10, "missing_loan_id")]


def test_book_from_workbooks(spark, sf0001):
    from rollrate.plans.book import Book
    from rollrate.sources.tables import Inputs

    src = pq.read_table(os.path.join(sf0001, f"{SNAPSHOT_TEXT}.parquet")).to_pylist()
    cols = list(workbook.PORTFOLIO.columns)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    body = [[r[c] for c in cols] for r in src]
    # made-up write-off and FX sheets for the same month
    wo = [list(workbook.WRITE_OFFS.columns), ["44592", src[0]["loan_id"], src[0]["client_id"], "44580", "400", "10",
                                                 "LCU", "1", "0", "10", "1", "0"]]
    fx = [["ReportDate", "Currency", "FXRate"], ["x", "x", "x"], ["44592", "USD", "100"], ["44592", "EUR", "110"]]
    write_workbook(os.path.join(folder, "portfolio_2022_01.xlsx"),
                   {"Portfolio OnBalance": [[], [], [], cols, cols] + body, "Write Offs": wo, "FX rates": fx})
    b = Book(spark, Inputs.from_workbooks(spark, folder))
    assert b.local_currency == "LCU"
    assert b.states.count() == text.ingest(spark.read.parquet(os.path.join(sf0001, f"{SNAPSHOT_TEXT}.parquet"))).rows.count()
    assert b.writeoff_dates.count() == 1


def test_rows_of_a_long_sheet_do_not_stay_in_memory(tmp_path):
    path = tmp_path / "long.xlsx"
    write_workbook(str(path), {"Portfolio OnBalance": [["1"]] * 40_000})
    rows = workbook.sheet_rows(path.read_bytes(), "Portfolio OnBalance")
    tracemalloc.start()
    try:
        held = [tracemalloc.get_traced_memory()[0] for number, _ in rows if number in (1_000, 39_000)]
    finally:
        tracemalloc.stop()
    assert held[1] - held[0] < 500_000
