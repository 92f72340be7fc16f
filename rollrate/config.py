"""Business parameters of the migration analysis, as one frozen object.

Every operator takes a :class:`Config`; changing a rule means passing a
different config, never editing code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Config:
    # Balance (in loan currency) at or below which a loan counts as repaid.
    repaid_balance: float = 1.0
    # Bucket from which a loan that leaves the book is treated as a potential write-off.
    potential_writeoff_bucket: int = 16
    # Rate types treated as fixed by the rate-cut detector.
    fixed_rate_types: tuple[str, ...] = ("Fixed",)
    # Products whose principal moves up and down by design (revolving overdrafts).
    revolving_products: tuple[str, ...] = ("Corporate overdraft",)
    # Detection reasons that never add to the restructuring count.
    uncounted_reasons: tuple[int, ...] = (1, 8)
    # Grace months before the first scheduled instalment.
    grace_months: int = 1
    # Paid-share cut-off and month cut-off of the repayment buckets.
    paid_share_cutoff: float = 0.4
    months_cutoff: float = 3.0
    # Months looked back by the repayment indicators.
    lookback_months: int = 10
    # Reporting currency of the FCY amounts.
    reporting_currency: str = "USD"
    # Local currency; None means "the one loan currency without an FX quote".
    local_currency: str | None = None
    # Number of sectors kept by name in the sector grouping.
    top_sectors: int = 4
    # First words of client types that form the SME segment.
    sme_client_types: tuple[str, ...] = ("SME",)
    # Horizon of the Markov projection, in months.
    horizon: int = 12
    # Two-sided normal quantile of the transition confidence intervals (95%).
    confidence_z: float = 1.959964
    # Buckets over which a client's loan rows of one month are spread when a
    # per-client summary is joined back (one client may hold a third of rows).
    skew_salts: int = 32
    # Largest row count of a table that may be broadcast to every executor.
    broadcast_max_rows: int = 200_000
    # Extra options kept for callers; not read by the operators.
    extras: dict = field(default_factory=dict, compare=False, hash=False)


DEFAULT = Config()
