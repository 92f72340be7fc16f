"""Ordered domains of the migration analysis.

States are compared by rank (a higher rank is worse) and shown by label.
Rank order is not label order: "02 No arrears" ranks better than
"01 Moratorium or Grace Period".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arrears bucket labels, listed by rank 1..18.
BUCKET_LABELS = [
    "00 Repaid",
    "02 No arrears",
    "01 Moratorium or Grace Period",
    "03 PAR 1-30",
    "04 PAR 31-60",
    "05 PAR 61-90",
    "06 PAR 91-120",
    "07 PAR 121-150",
    "08 PAR 151-180",
    "09 PAR 181-210",
    "10 PAR 211-240",
    "11 PAR 241-270",
    "12 PAR 271-300",
    "13 PAR 301-330",
    "14 PAR 331-360",
    "15 PAR > 360",
    "16 Potential WO",
    "17 Written off",
]

REPAID = 1
NO_ARREARS = 2
MORATORIUM = 3
PAR30 = 5  # first bucket over 30 days
NON_PERFORMING = 7  # first bucket over 90 days
POTENTIAL_WO = 17
WRITTEN_OFF = 18

# IFRS state labels, listed by rank 1..9.
IFRS_LABELS = [
    "00 Repaid",
    "02 No arrears",
    "01 Moratorium or Grace Period",
    "03 PAR 1-30",
    "04 PAR 31-60",
    "05 PAR 61-90",
    "06 PAR > 90",
    "17 Written off",
    "18 Refinanced or restructured",
]
IFRS_REFINANCED = 9
IFRS_STATES = list(range(1, 9))  # states of the arrears-only matrix
IFRS_ALL_STATES = list(range(1, 10))  # states including refinanced or restructured

# Refinancing status labels, listed by rank 1..5.
STATUS_LABELS = [
    "Not refinanced or restructured",
    "Potential refinanced",
    "Refinanced",
    "Potential restructured",
    "Restructured",
]
NOT_REFINANCED = 1
POTENTIAL_REFINANCED = 2
REFINANCED = 3
POTENTIAL_RESTRUCTURED = 4
RESTRUCTURED = 5

# Reasons for flagging a loan as refinanced or restructured, listed by rank 1..14.
REASON_LABELS = [
    "Principal increased in PAR1-30",
    "Replaced PAR1-30 loan",
    "Replaced by refinanced loan",
    "Reported as refinanced in past",
    "Reported as refinanced",
    "Uneven disbursed amount",
    "Changed maturity or interest",
    "Principal increased in PAR30",
    "Replaced (by) loan in PAR30",
    "Replaced by restructured loan",
    "Reported as restructured in past",
    "Reported as restructured",
    "Potential WO",
    "Written off",
]
R_PRINCIPAL_UP_PAR1_30 = 1
R_REPLACED_PAR1_30 = 2
R_REPLACED_BY_REFINANCED = 3
R_REPORTED_REFINANCED_PAST = 4
R_REPORTED_REFINANCED = 5
R_UNEVEN_AMOUNT = 6
R_TERM_CHANGE = 7
R_PRINCIPAL_UP_PAR30 = 8
R_REPLACED_PAR30 = 9
R_REPLACED_BY_RESTRUCTURED = 10
R_REPORTED_RESTRUCTURED_PAST = 11
R_REPORTED_RESTRUCTURED = 12
R_POTENTIAL_WO = 13
R_WRITTEN_OFF = 14

# Reported restructuring status texts.
REPORTED_RESTRUCTURED = "Restructured"
REPORTED_REFINANCED = "Refinanced"
REPORTED_NONE = "Not restructured / refinanced"

# Savings-use texts.
SAVINGS_NOT_EXISTING = "Not existing"
SAVINGS_NEW_LOAN = "New loan"
SAVINGS_UNCHANGED = "Did not change status using savings"
SAVINGS_REPAID = "Repaid using savings"
SAVINGS_IMPROVED = "Improved status using savings"


def label(rank: Column, labels: list[str]) -> Column:
    """Label of a 1-based rank; NULL for a NULL or out-of-range rank."""
    return F.try_element_at(F.array(*[F.lit(x) for x in labels]), rank.cast("int"))


def ifrs_state(bucket: Column) -> Column:
    """Collapse an arrears bucket (1..18) to an IFRS state (1..8)."""
    return (
        F.when(bucket.isNull(), F.lit(None))
        .when(bucket <= 6, bucket)
        .when(bucket <= 16, F.lit(7))
        .otherwise(F.lit(8))
        .cast("int")
    )
