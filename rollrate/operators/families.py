"""Loan families: replaced loans followed back to the first one.

A loan's parent is the smallest earlier loan that it ever succeeded. Parents are
followed by pointer doubling: in each round every loan looks up where its
current ancestor points to, so a chain of 1,000 replacements takes ten joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollrate.functions.dates import month_index
from rollrate.functions.skew import salted_join
from rollrate.functions.stage import stage


def parents(successions: DataFrame, lives: DataFrame) -> DataFrame:
    """``loan_id`` and ``parent`` from rows of ``loan_id`` and ``successor_id``.
    ``lives`` holds each loan's ``first_month``. Many loans may have one
    successor, so they are reduced to one per first month before they meet it."""
    old = successions.where(F.col("successor_id").isNotNull()).select("loan_id", "successor_id").distinct()
    earliest = old.join(lives.select("loan_id", "first_month"), "loan_id").groupBy("successor_id", "first_month").agg(F.min("loan_id").alias("parent"))
    own = lives.select(F.col("loan_id").alias("successor_id"), F.col("first_month").alias("started"))
    return earliest.join(own, "successor_id").where("first_month < started").groupBy(F.col("successor_id").alias("loan_id")).agg(F.min("parent").alias("parent"))


def ancestors(loans: DataFrame, parents: DataFrame) -> DataFrame:
    """Per loan of ``loans``: ``family_id``, the loan at the end of its parents,
    and ``replacements``, the number of steps to it."""
    start = loans.select("loan_id").join(parents, "loan_id", "left")
    known = stage(
        start.select("loan_id", F.coalesce("parent", "loan_id").alias("family_id"), F.col("parent").isNotNull().cast("int").alias("replacements")), "families"
    )
    moved = True
    while moved:
        above = known.where("replacements > 0").select(
            F.col("loan_id").alias("family_id"), F.col("family_id").alias("further"), F.col("replacements").alias("steps")
        )
        found = salted_join(known, above, ["family_id"], "left").select(
            "loan_id",
            F.coalesce("further", "family_id").alias("family_id"),
            (F.col("replacements") + F.coalesce("steps", F.lit(0))).alias("replacements"),
            F.col("further").isNotNull().alias("moved"),
        )
        known = stage(found, "families")
        moved = not known.where("moved").isEmpty()
    return known.drop("moved")


def loan_families(migration: DataFrame) -> DataFrame:
    """Every loan with its family's first loan and how long the debt has been
    running, from the successors in the migration table."""
    lives = stage(migration.groupBy("loan_id").agg(F.min("month").alias("first_month"), F.max("month").alias("last_month")), "lives")
    found = ancestors(lives, parents(migration, lives))
    start = lives.select(F.col("loan_id").alias("family_id"), F.col("first_month").alias("family_start"))
    rows = salted_join(found, start, ["family_id"]).join(lives.select("loan_id", "last_month"), "loan_id")
    age = month_index(F.col("last_month")) - month_index(F.col("family_start"))
    return rows.select("loan_id", "family_id", "replacements", "family_start", "last_month", age.alias("family_months"))
