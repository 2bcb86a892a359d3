"""Companies that move alike: among the day's biggest movers together, or correlated day by day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barnacle.session import ensure_checkpoint_dir


def frequent_groups(sets: DataFrame, least: int, name: str) -> DataFrame:
    """``members`` (sorted) of every group of two or more that is part of at least ``least`` of the ``symbols`` sets, with their number."""
    rows = max(sets.count(), 1)
    # Half a set less than the least number, so that rounding the share never loses a group.
    found = FPGrowth(itemsCol="symbols", minSupport=min((least - 0.5) / rows, 1.0)).fit(sets).freqItemsets
    return found.where(F.size("items") > 1).select(F.array_sort("items").alias("members"), F.col("freq").alias(name))


def moves_together(movers: DataFrame, min_dates: int = 5) -> DataFrame:
    """Groups of symbols that are all gainers, or all losers, on at least ``min_dates`` dates of ``movers`` (date, side, symbol).

    Groups are mined over the sides of all dates.  With few companies a group
    can be on both sides of a date; such dates, mined from what both sides
    share, are taken away once.
    """
    if min_dates < 1:
        raise ValueError("min_dates must be at least 1")
    ensure_checkpoint_dir(movers.sparkSession)
    sides = movers.groupBy("date", "side").agg(F.collect_set("symbol").alias("symbols")).checkpoint()
    both = movers.groupBy("date", "symbol").agg(F.count_distinct("side").alias("n")).where("n = 2").groupBy("date").agg(
        F.collect_set("symbol").alias("symbols")).where(F.size("symbols") > 1).checkpoint()
    groups = frequent_groups(sides, min_dates, "sides")
    if both.isEmpty():
        counted = groups.withColumnRenamed("sides", "dates")
    else:
        twice = frequent_groups(both, 1, "twice")
        counted = groups.join(twice, "members", "left").select("members", (F.col("sides") - F.coalesce("twice", F.lit(0))).alias("dates"))
    return counted.where(F.col("dates") >= min_dates).select(
        F.array_join("members", ",").alias("members"), F.size("members").alias("companies"), "dates")


def profiles(companies: pd.DataFrame, dates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row per company and one column per date: whether it moved there, and by how much (0 where it did not)."""
    known, moves = np.zeros((2, len(companies), len(dates)))
    for i, (days, values) in enumerate(zip(companies["dates"], companies["moves"])):
        at = np.searchsorted(dates, days)
        known[i, at], moves[i, at] = 1, values
    return known, moves


def correlations(companies: pd.DataFrame, others: pd.DataFrame, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Common dates and correlation of each of ``companies`` with each of ``others``; minus infinity where two cannot be compared."""
    dates = np.unique(np.concatenate([*companies["dates"], *others["dates"]]))
    (in_a, a), (in_b, b) = profiles(companies, dates), profiles(others, dates)
    # Moves are whole hundredths of a percent, so these sums are exact and a constant series has variance 0.
    days, sum_a, sum_b = in_a @ in_b.T, a @ in_b.T, in_a @ b.T
    spread_a, spread_b = days * ((a * a) @ in_b.T) - sum_a**2, days * (in_a @ (b * b).T) - sum_b**2
    different = companies["symbol"].to_numpy()[:, None] != others["symbol"].to_numpy()
    usable = (days >= min_days) & (spread_a > 0) & (spread_b > 0) & different
    scale = np.sqrt(np.where(usable, spread_a, 1)) * np.sqrt(np.where(usable, spread_b, 1))
    return days, np.where(usable, (days * (a @ b.T) - sum_a * sum_b) / scale, -np.inf)


def closest(names: np.ndarray, other_names: np.ndarray, days: np.ndarray, correlation: np.ndarray, k: int) -> pd.DataFrame:
    """For each name (a row of the matrices) the ``k`` other names, given in order, with the greatest correlation."""
    best = np.argsort(-correlation, axis=1, kind="stable")[:, :k]
    row = np.repeat(np.arange(len(names)), best.shape[1])
    found = pd.DataFrame({"symbol": names[row], "other_symbol": other_names[best.ravel()],
                          "common_days": days[row, best.ravel()].astype("int64"), "correlation": correlation[row, best.ravel()]})
    return found[found["correlation"] > -np.inf]


def closest_between(first: pd.DataFrame, second: pd.DataFrame | None, k: int, min_days: int, at_once: int) -> pd.DataFrame:
    """The ``k`` closest in the other block for each company of two blocks, or within the ``first`` when there is no second.

    Only ``at_once`` companies of each block are compared at a time.
    """
    def parts(block: pd.DataFrame) -> list[pd.DataFrame]:
        block = block.sort_values("symbol")
        return [block.iloc[i:i + at_once] for i in range(0, len(block), at_once)]

    found = pd.DataFrame({"symbol": [], "other_symbol": [], "common_days": [], "correlation": []})
    for part in parts(first):
        names, new = part["symbol"].to_numpy(), []
        for others in parts(first if second is None else second):
            other_names = others["symbol"].to_numpy()
            days, correlation = correlations(part, others, min_days)
            new.append(closest(names, other_names, days, correlation, k))
            if second is not None:
                new.append(closest(other_names, names, days.T, correlation.T, k))
        ordered = pd.concat([found, *new]).sort_values(["correlation", "other_symbol"], ascending=[False, True])
        found = ordered.groupby("symbol", sort=False).head(k)
    return found


def similar_companies(
    facts: DataFrame, k: int = 5, min_days: int = 60, block: int = 1000, most_blocks: int = 32, block_moves: int = 5_000_000
) -> DataFrame:
    """For each symbol the ``k`` others whose daily_change_pct correlates most with its own over all common dates.

    Needs ``symbol``, ``date_id`` and ``daily_change_pct`` with two decimals.
    Pairs need ``min_days`` common dates, on which neither may stand still.
    Every two blocks of companies meet once, by matrix products of ``block``
    companies at a time; a task returns only the closest, so pairs of companies
    are never rows.  A series is sent once per block, so there are at most
    ``most_blocks``, unless they would hold more than ``block_moves`` moves each.
    """
    move = F.struct("date_id", F.round(F.col("daily_change_pct") * 100).alias("move"))
    series = facts.where(F.col("daily_change_pct").isNotNull()).groupBy("symbol").agg(F.collect_list(move).alias("_moves"))
    ensure_checkpoint_dir(facts.sparkSession)
    series = series.where(F.size("_moves") >= min_days).select(
        "symbol", F.col("_moves.date_id").alias("dates"), F.col("_moves.move").alias("moves")).checkpoint()
    size = series.agg(F.count(F.lit(1)).alias("companies"), F.coalesce(F.sum(F.size("dates")), F.lit(0)).alias("moves")).first()
    blocks = max(min(1 + size["companies"] // block, most_blocks), 1 + size["moves"] // block_moves)
    met = series.withColumn("own", F.pmod(F.xxhash64("symbol"), F.lit(blocks))).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def closest_of_pair(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = rows["a"].iloc[0], rows["b"].iloc[0]
        return closest_between(rows[rows["own"] == a], None if a == b else rows[rows["own"] == b], k, min_days, block)

    found = met.select("symbol", "dates", "moves", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).groupBy(
        "a", "b").applyInPandas(closest_of_pair, "symbol string, other_symbol string, common_days long, correlation double")
    order = Window.partitionBy("symbol").orderBy(F.desc("correlation"), "other_symbol")
    return found.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k).drop("_rank")
