"""Indicators of several tickers held together."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.correlation import series_returns
from tickwise.operators.indicators import series_window, with_daily_return, with_drawdown, with_sharpe, with_volatility

START_LEVEL = 100.0


def portfolio_kpis(bars: DataFrame) -> DataFrame:
    """One row per date: return, volatility, Sharpe ratio and drawdown of equal parts in all tickers.

    A date's return is the mean over the tickers that have one; dates without any are
    left out. ``level`` is what 100 grew to. The windows run over one row per
    trading date, whatever the number of tickers.
    """
    days = series_returns(bars).where(F.col("daily_return").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("tickers"), F.avg("daily_return").alias("daily_return")
    )
    growth = F.product(1 + F.col("daily_return") / 100).over(series_window([]).rowsBetween(Window.unboundedPreceding, 0))
    return (
        days.withColumns({"level": START_LEVEL * growth, "_start": F.lit(START_LEVEL)})
        .transform(with_volatility, key=[])
        .transform(with_sharpe, key=[])
        .transform(with_drawdown, price="level", key=[], prior_peak="_start")
        .select("date", "tickers", "daily_return", "level", "volatility_30d", "sharpe_ratio", "max_drawdown")
    )


def least_variance_mix(returns: np.ndarray, gap: float = 1e-4) -> np.ndarray:
    """Weights of at least 0, adding up to 1, that give ``returns`` (dates by tickers) the lowest variance.

    Each step moves weight from the ticker that adds most variance to the one that adds least. The
    difference between the mix and its cheapest ticker bounds how far the variance is above the
    lowest; the steps end when that is a share ``gap`` of it.
    """
    centred = returns - returns.mean(0)
    weights = np.full(returns.shape[1], 1 / returns.shape[1])
    while True:
        mix = centred @ weights
        slope = centred.T @ mix
        variance = mix @ mix
        best = slope.argmin()
        if variance - slope[best] <= gap * variance or variance <= 1e-18:
            return weights / weights.sum()
        worst = np.where(weights > 0, slope, -np.inf).argmax()
        change = centred[:, best] - centred[:, worst]
        step = min((slope[worst] - slope[best]) / (change @ change), weights[worst])
        weights[best] += step
        weights[worst] = weights[worst] - step if step < weights[worst] else 0.0


def _weigh(n: int, min_share: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        grid = rows.pivot(index="date", columns="ticker", values="daily_return").reindex(columns=sorted(rows["ticker"].unique()))
        held = grid.loc[:, (grid.count() >= min_share * n) & (grid.max() > grid.min())]
        out = pd.DataFrame({"ticker": held.columns})
        if len(out):
            returns = np.zeros((n, len(out)))
            returns[: len(held)] = held.fillna(0.0).to_numpy()
            out["weight"] = least_variance_mix(returns)
            out["volatility"] = (returns @ out["weight"].to_numpy()).std(ddof=1)
            out["equal_volatility"] = returns.mean(1).std(ddof=1)
        return out.reindex(columns=["ticker", "weight", "volatility", "equal_volatility"])

    return run


def minimum_variance_weights(bars: DataFrame, dates: int = 252, min_share: float = 0.9) -> DataFrame:
    """The mix of tickers with the lowest volatility over the latest ``dates``, beside equal parts.

    Tickers with a return on at least ``min_share`` of the dates take part, unless it never changes;
    a missing return counts as 0. One task weighs all of them: at most ``dates`` returns of each
    ticker in ``bars``, which are the tracked ones.
    """
    returns = with_daily_return(bars.select("ticker", "date", "close")).where(F.col("daily_return").isNotNull())
    days = [r[0] for r in returns.select("date").distinct().orderBy(F.desc("date")).limit(dates).collect()]
    latest = returns.where(F.col("date") >= (days[-1] if days else None)).select("ticker", "date", "daily_return")
    return latest.groupBy().applyInPandas(_weigh(len(days), min_share), "ticker string, weight double, volatility double, equal_volatility double")
