"""Datasets behind the dashboard's visuals, computed from the flat view."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barnacle.functions.numeric import exact_mean
from barnacle.operators.ranking import global_rank
from barnacle.session import ensure_checkpoint_dir

# 2^53: hashes are mapped onto [0, 1) with this many evenly spaced values.
_UNIT = float(2 ** 53)


def close_series(flat: DataFrame) -> DataFrame:
    """Closing price over time per company, for the line chart."""
    return flat.select("date", "symbol", "close").orderBy("date", "symbol")


def return_by_month_slice(
    flat: DataFrame, year: int | None = None, months: Iterable[int] | None = None
) -> DataFrame:
    """Mean daily percent change per company over the selected year and months (3 places).

    A missing parameter selects everything.
    """
    rows = flat
    if year is not None:
        rows = rows.where(F.col("year") == year)
    if months is not None:
        rows = rows.where(F.col("month").isin(sorted(set(int(m) for m in months))))
    return rows.groupBy("symbol").agg(
        exact_mean(F.col("daily_change_pct"), 3, 2).alias("avg_daily_return_pct")
    ).orderBy("symbol")


def latest_close_cards(flat: DataFrame) -> DataFrame:
    """Each company's close at its own last date, for the KPI cards."""
    last = flat.groupBy("symbol").agg(F.max(F.struct("date", "close")).alias("_last"))
    return last.select(
        "symbol", F.col("_last.date").alias("latest_date"), F.col("_last.close").alias("latest_close")
    ).orderBy("symbol")


def range_ranking(flat: DataFrame) -> DataFrame:
    """Companies ranked by mean daily range (2 places); ties share a rank, NULL means last.

    The per-company means are checkpointed once, so the distributed ranking
    reads them back instead of recomputing the flat view.
    """
    means = flat.groupBy("symbol").agg(
        exact_mean(F.col("daily_range"), 2, 2).alias("avg_daily_range")
    )
    ensure_checkpoint_dir(flat.sparkSession)
    ranked = global_rank(means.checkpoint(), "avg_daily_range", "range_rank", descending=True)
    return ranked.select("symbol", "avg_daily_range", "range_rank").orderBy("range_rank", "symbol")


def weekday_effect(flat: DataFrame) -> DataFrame:
    """Bars and mean daily percent change (3 places) per day of the week."""
    return flat.groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("bars"),
        exact_mean(F.col("daily_change_pct"), 3, 2).alias("avg_daily_return_pct"),
    ).orderBy("day_of_week")


def sampled_flat_view(flat: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Keep each flat-view row independently with probability ``fraction``.

    The coin of a row is a hash of the seed and the row's key, so the same
    seed and input give the same sample however the data is partitioned,
    and every sector is sampled at the same rate.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    coin = F.pmod(F.xxhash64(F.lit(seed), F.col("symbol"), F.col("date")), F.lit(2 ** 53)) / _UNIT
    return flat.where(coin < fraction).select(
        "date", "symbol", "sector", "close", "daily_change_pct"
    )
