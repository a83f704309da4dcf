"""Calm and turbulent periods: the best split of each ticker's returns by their variance."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A regime has at least this many rows.
MIN_ROWS = 30
#: Variances below this count as this much, so that quiet spells don't split without end.
LEAST_VARIANCE = 1e-4
REGIME_SCHEMA = "ticker string, start_date date, end_date date, bars long, mean_return double, volatility double"


def best_split(returns: np.ndarray, min_rows: int = MIN_ROWS) -> list[int]:
    """The first row of each regime in the cheapest split of ``returns``.

    A regime of ``m`` rows costs ``m * ln(variance) + 3 * ln(n)``. For each end the cheapest
    start follows from the cheapest splits that end before it, so all splits are covered.
    """
    n = len(returns)
    centred = returns - returns.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (centred, centred**2))
    cost = np.full(n + 1, np.inf)
    cost[0] = 0.0
    start = np.zeros(n + 1, int)
    for end in range(min(min_rows, n), n + 1):
        starts = np.arange(max(1, end - min_rows + 1))
        rows = end - starts
        variance = (squares[end] - squares[starts]) / rows - ((sums[end] - sums[starts]) / rows) ** 2
        total = cost[starts] + rows * np.log(np.maximum(variance, LEAST_VARIANCE)) + 3 * math.log(n)
        start[end] = total.argmin()
        cost[end] = total[start[end]]
    firsts, at = [], n
    while at:
        at = int(start[at])
        firsts.append(at)
    return firsts[::-1]


def _regimes(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("date", ignore_index=True)
    returns, dates = rows["daily_return"].to_numpy(), rows["date"]
    firsts = best_split(returns)
    found = [(dates[i], dates[j - 1], j - i, returns[i:j].mean(), returns[i:j].std()) for i, j in zip(firsts, [*firsts[1:], len(rows)])]
    out = pd.DataFrame(found, columns=["start_date", "end_date", "bars", "mean_return", "volatility"])
    out.insert(0, "ticker", rows["ticker"][0])
    return out


def volatility_regimes(returns: DataFrame) -> DataFrame:
    """One row per regime of each ticker in ``returns`` (``ticker, date, daily_return``).

    Regimes follow each other without a gap; rows without a return are left out. A ticker has
    at most one row a trading day, so one task holds its whole series.
    """
    known = returns.where(F.col("daily_return").isNotNull()).select("ticker", "date", "daily_return")
    return known.groupBy("ticker").applyInPandas(_regimes, REGIME_SCHEMA)
