"""Reference SQL for the reports, in the DuckDB dialect.

Each ``<report>.sql`` file states what the report of the same name returns,
written independently of the Spark code: neighbouring months are found with
calendar self-joins instead of windows, and links between loans with plain
joins. The input tables are referred to by their names (``loan_snapshots``,
``writeoff_records``, ``fx_quotes``). Shared steps live in ``_<step>.sql``
fragments and are spliced in where a query names them as ``@step@``.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
_FRAGMENT = re.compile(r"@([a-z_]+)@")


def names() -> list[str]:
    """Reports that have reference SQL."""
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The complete SQL of one report, fragments spliced in."""
    text = (HERE / f"{name}.sql").read_text()
    return _FRAGMENT.sub(lambda m: (HERE / f"_{m.group(1)}.sql").read_text().strip(), text)
