"""Default probabilities held against what happened, with their confidence
bands, and the loss they imply."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollrate.functions import domains as D
from rollrate.functions.sizing import scalar
from rollrate.functions.stage import stage

IN_DEFAULT = [7, 8]  # over 90 days in arrears, written off

STATES = len(D.IFRS_STATES)

# Clients drawn for in one task at a time.
GROUP_CLIENTS = 20_000


def observed_defaults(states: DataFrame, start, end) -> DataFrame:
    """Per state in the month ``start``: its loans, and those in default in the
    month ``end``. A loan that left the book before then defaulted if it left
    from a bucket that counts as a potential write-off."""
    loans = states.where(F.col("month").between(F.lit(start), F.lit(end))).groupBy("loan_id").agg(
        F.max(F.when(F.col("month") == F.lit(start), D.ifrs_state(F.col("bucket")))).alias("start_state"),
        F.max(F.struct("month", "bucket")).alias("last"),
    )
    still_there = D.ifrs_state(F.col("last.bucket")).isin(IN_DEFAULT)
    defaulted = F.when(F.col("last.month") == F.lit(end), still_there).otherwise(F.col("last.bucket") >= 16)
    return loans.where(F.col("start_state").isNotNull()).groupBy("start_state").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(defaulted).alias("defaulted")
    )


def backtest(predicted: DataFrame, observed: DataFrame) -> DataFrame:
    """``pd`` per start state beside the observed share of defaults."""
    rows = predicted.join(observed, "start_state", "left").select(
        "start_state", F.col("pd").alias("predicted"), F.coalesce("loans", F.lit(0)).alias("loans"), F.coalesce("defaulted", F.lit(0)).alias("defaulted")
    )
    rows = rows.withColumn("observed", F.try_divide("defaulted", "loans"))
    return rows.withColumn("gap", F.col("observed") - F.col("predicted"))


def resampled_matrices(pairs: DataFrame, clients: DataFrame, samples: int, seed: int) -> DataFrame:
    """Transition counts of ``samples`` resamples of the clients, each drawn
    with replacement and as large as the book: ``sample``, ``from_state``,
    ``to_state``, ``n`` and ``p``. A drawn client brings all its transitions, so
    defaults that come together stay together.

    Clients are dealt to groups by a hash. How many of a sample's draws fall to
    each group is drawn first, from the groups' sizes and the same seed in every
    task; each group then deals its draws to its own clients. Together that is
    one draw over all clients, though no task sees more than a group."""
    cells = pairs.groupBy("client_id", "from_state", "to_state").agg(F.count(F.lit(1)).alias("n"))
    held = clients.select("client_id").distinct()
    everyone = stage(held.join(cells, "client_id", "left"), "client-transitions")
    groups = 1 + scalar(everyone, F.count_distinct("client_id")) // GROUP_CLIENTS
    dealt = everyone.withColumn("group", F.pmod(F.xxhash64("client_id"), F.lit(groups)).cast("int"))
    sizes = {r["group"]: r["clients"] for r in dealt.groupBy("group").agg(F.count_distinct("client_id").alias("clients")).collect()}
    drawn = dealt.groupBy("group").applyInPandas(_drawer([sizes.get(g, 0) for g in range(groups)], samples, seed), "sample int, cell int, n long")
    counts = drawn.groupBy("sample", "cell").agg(F.sum("n").alias("n"))
    total = counts.groupBy("sample", F.expr(f"cell div {STATES}").alias("start")).agg(F.sum("n").alias("total"))
    both = counts.withColumn("start", F.expr(f"cell div {STATES}")).join(total, ["sample", "start"])
    return both.select(
        "sample", (F.col("start") + 1).cast("int").alias("from_state"), (F.col("cell") % STATES + 1).alias("to_state"), "n", F.try_divide("n", "total").alias("p")
    )


def _drawer(sizes: list[int], samples: int, seed: int):
    shares = np.array(sizes) / max(sum(sizes), 1)

    def draw(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        group = int(key[0])
        # In a fixed order, so that a repeated task draws the same.
        owner, names = pd.factorize(rows["client_id"], sort=True)
        known = rows["from_state"].notna().to_numpy()
        cell = ((rows["from_state"] - 1) * STATES + rows["to_state"] - 1)[known].to_numpy(int)
        owner, n = owner[known], rows["n"][known].to_numpy(float)
        even = np.full(len(names), 1 / len(names))
        found = np.empty((samples, STATES * STATES), np.int64)
        for sample in range(samples):
            draws = np.random.default_rng([seed, sample]).multinomial(sum(sizes), shares)[group]
            times = np.random.default_rng([seed, sample, group]).multinomial(draws, even)
            found[sample] = np.bincount(cell, n * times[owner], STATES * STATES)
        sample, cells = np.indices(found.shape)
        return pd.DataFrame({"sample": sample.ravel(), "cell": cells.ravel(), "n": found.ravel()})

    return draw


def expected_loss(book: DataFrame, probabilities: DataFrame, loss_share: float) -> DataFrame:
    """Twelve-month expected loss of ``book`` (``segment``, ``state``, exposure,
    rate and provisions of each loan) beside the provisions booked. Loans in
    default lose ``loss_share`` for sure, others by their probability in
    ``probabilities``. Loans without a rate are counted, not valued."""
    booked = sum((F.coalesce(F.col(f"ifrs_llp_{part}"), F.lit(0.0)) for part in ("principal", "interest", "penalty")), F.lit(0.0))
    exposure = F.when(F.col("total_exposure_lcy") < 0, 0.0).otherwise(F.col("total_exposure_lcy"))
    rows = book.where(F.col("state") != D.REPAID).groupBy("segment", "state").agg(
        F.count(F.lit(1)).alias("loans"),
        F.coalesce(F.sum(exposure), F.lit(0.0)).alias("exposure_lcy"),
        F.coalesce(F.sum(booked * F.col("fx_rate")), F.lit(0.0)).alias("booked_lcy"),
    )
    known = probabilities.select("segment", F.col("start_state").alias("state"), F.col("pd").alias("likely"))
    return (
        rows.join(known, ["segment", "state"], "left")
        .withColumns({"pd": F.when(F.col("state").isin(IN_DEFAULT), 1.0).otherwise(F.col("likely")), "loss_share": F.lit(loss_share)})
        .withColumn("expected_loss_lcy", F.col("exposure_lcy") * F.col("pd") * F.col("loss_share"))
        .withColumn("shortfall_lcy", F.col("expected_loss_lcy") - F.col("booked_lcy"))
        .select("segment", "state", "loans", "exposure_lcy", "pd", "loss_share", "expected_loss_lcy", "booked_lcy", "shortfall_lcy")
    )
