"""Dates on which a company's price moved to a lastingly different level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHIFTS = "symbol string, shift_date date, level_before double, level_after double"


def best_runs(y: np.ndarray, penalty: float) -> list[int]:
    """Starts of the runs into which ``y`` is best divided.

    A division costs the squared distances of all values from their run's mean
    plus ``penalty`` per run.  ``cost[i]`` is the least cost of the first i
    values: that of the values before the last run, plus the last run's own.
    """
    y = y - y.mean()
    total, squares = np.concatenate([[0], np.cumsum(y)]), np.concatenate([[0], np.cumsum(y * y)])
    cost, runs, start = np.zeros(len(y) + 1), np.zeros(len(y) + 1, int), np.zeros(len(y) + 1, int)
    for i in range(1, len(y) + 1):
        length = np.arange(i, 0, -1)
        options = cost[:i] + np.maximum(squares[i] - squares[:i] - (total[i] - total[:i]) ** 2 / length, 0) + penalty
        # Sums in another order differ in the last digits; such costs count as equal.
        equal = np.flatnonzero(options <= options.min() + 1e-9)
        start[i] = equal[np.argmin(runs[equal])]
        cost[i], runs[i] = options[start[i]], runs[start[i]] + 1
    starts, i = [], len(y)
    while i:
        i = int(start[i])
        starts.append(i)
    return starts[::-1]


def price_level_shifts(history: DataFrame, penalty: float = 1.0) -> DataFrame:
    """One row per run of closes after a symbol's first, with the level before and after the shift.

    Levels are means of log closes, so multiplying all closes by one number
    keeps the dates.  A symbol has one row per trading day, so the group that
    one task divides is bounded by the calendar.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be above 0")

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date", ignore_index=True)
        y = np.log(rows["close"].to_numpy(float))
        starts = best_runs(y, penalty)
        levels = [float(np.exp(y[a:b].mean())) for a, b in zip(starts, [*starts[1:], len(y)])]
        return pd.DataFrame({"symbol": rows["symbol"][0], "shift_date": rows["date"][starts[1:]].to_numpy(),
                             "level_before": levels[:-1], "level_after": levels[1:]})

    return history.where(F.col("close") > 0).select("symbol", "date", "close").groupBy("symbol").applyInPandas(shifts, SHIFTS)
