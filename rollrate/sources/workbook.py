"""Scan of monthly spreadsheet workbooks (``.xlsx``) as text rows.

Spark has no workbook reader, so the files are listed and loaded with the
``binaryFile`` source and each workbook is decoded on an executor inside
``mapInArrow``: an ``.xlsx`` file is a zip archive of XML parts, and the
wanted sheet is streamed row by row. Every cell comes out as text, named by
position; typing is left to the text parsers, exactly as for sheets that
arrive as raw text. Files are decoded in parallel, one task per group of
files, and nothing passes through the driver.
"""

from __future__ import annotations

import posixpath
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rollrate.sources.layout import PORTFOLIO_LAYOUT

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


@dataclass(frozen=True)
class SheetLayout:
    """Where a sheet's data starts and which columns it has, by position."""

    sheet: str
    columns: tuple[str, ...]
    skip_rows: int  # rows above the header
    dropped_rows: int  # data rows right after the header that are discarded


# The three sheets of a monthly workbook.
PORTFOLIO = SheetLayout("Portfolio OnBalance", tuple(f.name for f in PORTFOLIO_LAYOUT.fields), 3, 1)
WRITE_OFFS = SheetLayout(
    "Write Offs",
    ("report_date", "loan_id", "client_id", "written_off_on", "arrears_at_writeoff", "principal_at_writeoff",
     "currency", "interest_at_writeoff", "penalty_at_writeoff", "principal", "accrued_interest", "accrued_penalty"),
    0, 0,
)
FX_RATES = SheetLayout("FX rates", ("report_date", "currency", "fx_rate"), 0, 1)


def _column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as ``AB12``."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{_NS}t"))


def _sheet_path(z: zipfile.ZipFile, sheet: str) -> str | None:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rid = None
    for s in wb.iter(f"{_NS}sheet"):
        if s.get("name") == sheet:
            rid = s.get(_REL)
    if rid is None:
        return None
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for r in rels:
        if r.get("Id") == rid:
            target = r.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return None


def sheet_rows(content: bytes, sheet: str) -> Iterator[tuple[int, list[str | None]]]:
    """(row number, cell texts by position) of one sheet of a workbook. Rows
    without a number follow the one before them; empty cells are None."""
    with zipfile.ZipFile(BytesIO(content)) as z:
        path = _sheet_path(z, sheet)
        if path is None:
            return
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_NS}si")]
        number = 0
        with z.open(path) as f:
            sheet_data = None
            for event, el in ElementTree.iterparse(f, ["start", "end"]):
                if event == "start":
                    sheet_data = el if el.tag == f"{_NS}sheetData" else sheet_data
                    continue
                if el.tag != f"{_NS}row":
                    continue
                cells: dict[int, str] = {}
                for pos, c in enumerate(el.iter(f"{_NS}c")):
                    ref, kind = c.get("r"), c.get("t")
                    i = _column_index(ref) if ref else pos
                    if kind == "inlineStr":
                        cells[i] = _text(c)
                    else:
                        v = c.find(f"{_NS}v")
                        if v is not None and v.text is not None:
                            cells[i] = shared[int(v.text)] if kind == "s" else v.text
                width = max(cells) + 1 if cells else 0
                number = int(el.get("r") or number + 1)
                yield number, [cells.get(i) or None for i in range(width)]
                # The row leaves its sheet too, or a long sheet would fill the memory.
                sheet_data.clear()


def text_schema(layout: SheetLayout) -> StructType:
    return StructType(
        [StructField(c, StringType()) for c in layout.columns]
        + [StructField("source_file", StringType()), StructField("source_row", LongType())]
    )


def _decoder(layout: SheetLayout):
    names = [*layout.columns, "source_file", "source_row"]
    width = len(layout.columns)
    # Named outright, because a column may be empty in a whole batch.
    schema = pa.schema([*[(n, pa.string()) for n in names[:-1]], ("source_row", pa.int64())])
    first_data = layout.skip_rows + 1 + layout.dropped_rows  # sheet rows before the first kept one

    def decode(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                name = posixpath.basename(path)
                cols = {n: [] for n in names}
                for row_no, cells in sheet_rows(content, layout.sheet):
                    if row_no <= first_data or not any(cells):
                        continue
                    cells = (cells + [None] * width)[:width]
                    for n, v in zip(layout.columns, cells):
                        cols[n].append(v)
                    cols["source_file"].append(name)
                    cols["source_row"].append(row_no)
                    if len(cols["source_row"]) >= 10_000:
                        yield pa.RecordBatch.from_pydict(cols, schema)
                        cols = {n: [] for n in names}
                if cols["source_row"]:
                    yield pa.RecordBatch.from_pydict(cols, schema)

    return decode


def scan_workbooks(spark: SparkSession, folder: str, layout: SheetLayout, file_glob: str = "*.xlsx") -> DataFrame:
    """One sheet of every workbook in ``folder`` as text rows, with the file
    name and the sheet's row number of each row."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(folder).select("path", "content")
    return files.mapInArrow(_decoder(layout), text_schema(layout))


def portfolio_rows(spark: SparkSession, folder: str, file_glob: str = "*.xlsx") -> tuple[DataFrame, DataFrame]:
    """Typed rows of the portfolio sheets in the snapshot layout, and the rows
    that cannot be keyed, such as a sheet's totals line, with file and reason."""
    from rollrate.sources.text import parse, split

    rows, rejected = split(parse(scan_workbooks(spark, folder, PORTFOLIO, file_glob)))
    texts = [f.name for f in PORTFOLIO_LAYOUT.fields if isinstance(f.dataType, StringType)]
    words = {c: F.when(F.col(c) == "YES", "Yes").when(F.col(c) == "NO", "No").otherwise(F.col(c)) for c in texts}
    return rows.withColumns(words).drop("month"), rejected


def typed_fx(text_rows: DataFrame) -> DataFrame:
    """FX sheet rows typed: serial dates, numeric rates."""
    from rollrate.sources.text import cell, number
    from rollrate.functions.dates import serial_to_date

    return text_rows.select(
        serial_to_date(F.floor(number(cell("report_date"))).try_cast("int")).alias("report_date"),
        cell("currency").alias("currency"),
        number(cell("fx_rate")).alias("fx_rate"),
    ).where(F.col("report_date").isNotNull() & F.col("currency").isNotNull() & F.col("fx_rate").isNotNull())


def typed_writeoffs(text_rows: DataFrame) -> DataFrame:
    """Write-off sheet rows typed, with their file and row."""
    from rollrate.sources.text import cell, number
    from rollrate.functions.dates import serial_to_date

    def date(c):
        return serial_to_date(F.floor(number(cell(c))).try_cast("int")).alias(c)

    nums = ["principal_at_writeoff", "interest_at_writeoff", "penalty_at_writeoff", "principal", "accrued_interest",
            "accrued_penalty"]
    return text_rows.select(
        date("report_date"), cell("loan_id").alias("loan_id"), cell("client_id").alias("client_id"),
        date("written_off_on"), F.floor(number(cell("arrears_at_writeoff"))).try_cast("int").alias("arrears_at_writeoff"),
        cell("currency").alias("currency"), *[number(cell(c)).alias(c) for c in nums],
        "source_file", "source_row",
    ).where(F.col("loan_id").isNotNull() & F.col("report_date").isNotNull())
