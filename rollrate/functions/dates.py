"""Calendar helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of spreadsheet serial dates.
SERIAL_ORIGIN = "1899-12-30"


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")


def month_index(d: Column) -> Column:
    """Months since year 0: consecutive months differ by exactly one."""
    return (F.year(d) * 12 + F.month(d) - 1).cast("int")


def whole_months(start: Column, end: Column) -> Column:
    """Whole months from ``start`` to ``end``: the month-index difference,
    less one if adding it to ``start`` overshoots ``end``."""
    d = month_index(end) - month_index(start)
    return F.when(F.add_months(start, d) > end, d - 1).otherwise(d).cast("int")


def serial_to_date(serial_number: Column) -> Column:
    """Spreadsheet serial day number (a double) to a date, flooring any fraction."""
    return F.date_add(F.lit(SERIAL_ORIGIN).cast("date"), F.floor(serial_number).cast("int"))
