"""Per-loan windows over the monthly panel.

A loan's rows form a short monthly time series that may have gaps. Neighbour
values count only when the neighbouring row is exactly one calendar month
away; across a gap they are NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollrate.functions.dates import month_index

LOAN = "loan_id"
MONTH = "month"


def by_loan() -> Window:
    return Window.partitionBy(LOAN).orderBy(MONTH)


def loan_to_date() -> Window:
    """All rows of the loan up to and including the current one."""
    return by_loan().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole_loan() -> Window:
    return Window.partitionBy(LOAN)


def _mi() -> Column:
    return month_index(F.col(MONTH))


def prev_exists() -> Column:
    """Whether the loan has a row exactly one month earlier."""
    return F.coalesce(F.lag(_mi()).over(by_loan()) == _mi() - 1, F.lit(False))


def next_exists() -> Column:
    """Whether the loan has a row exactly one month later."""
    return F.coalesce(F.lead(_mi()).over(by_loan()) == _mi() + 1, F.lit(False))


def prev_value(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(prev_exists(), F.lag(col).over(by_loan()))


def next_value(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(next_exists(), F.lead(col).over(by_loan()))


def with_neighbours(
    df: DataFrame,
    prev_cols: Iterable[str] = (),
    next_cols: Iterable[str] = (),
    prev_prefix: str = "prev_",
    next_prefix: str = "next_",
) -> DataFrame:
    """Adds ``prev_<c>`` / ``next_<c>`` columns plus ``has_prev`` / ``has_next``,
    all computed in one window pass over each loan."""
    cols = {"has_prev": prev_exists(), "has_next": next_exists()}
    for c in prev_cols:
        cols[prev_prefix + c] = prev_value(c)
    for c in next_cols:
        cols[next_prefix + c] = next_value(c)
    return df.withColumns(cols)
