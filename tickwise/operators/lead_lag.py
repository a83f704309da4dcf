"""Which tickers move ahead of others: correlations of their returns at every shift."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.correlation import ticker_pairs
from tickwise.operators.gram import block_matrix, collect_series, route_blocks

#: Tickers per block; a task correlates two blocks at all shifts.
BLOCK_TICKERS = 64
#: Correlations this close to the greatest tie with it.
TIE = 1e-9


def best_lag(by_lag: np.ndarray, n: int) -> int:
    """The shift with the greatest absolute correlation; ``by_lag[n - 1]`` belongs to shift 0.

    Of several the nearest to 0 wins, then the positive one.
    """
    size = np.abs(by_lag)
    lags = np.flatnonzero(size >= size.max() - TIE) - (n - 1)
    return int(min(lags, key=lambda lag: (abs(lag), -lag)))


def _correlate(n: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    width = 1 << (2 * n - 1).bit_length()

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["position", "ticker"], ignore_index=True)
        series = block_matrix(rows, 0, n)
        total, square = series.sum(0), (series**2).sum(0)
        varies = n * square - total**2 > 1e-12 * n * square
        series -= series.mean(0)
        length = np.sqrt((series**2).sum(0))
        waves = np.fft.rfft(series, width, axis=0)
        low, high, block = rows["_lo"][0], rows["_hi"][0], rows["_blk"].to_numpy()
        found = []
        for i in np.flatnonzero(varies):
            others = np.flatnonzero(varies & (np.arange(len(rows)) > i) & ((block != block[i]) | (low == high)))
            if len(others):
                shifted = np.fft.irfft(waves[:, [i]].conj() * waves[:, others], width, axis=0)
                by_lag = np.concatenate((shifted[width - n + 1 :], shifted[:n])) / (length[i] * length[others])
                for j, values in zip(others, by_lag.T):
                    lag = best_lag(values, n)
                    found.append((rows["ticker"][i], rows["ticker"][j], lag, *np.clip((values[lag + n - 1], values[n - 1]), -1, 1)))
        return pd.DataFrame(found, columns=["ticker1", "ticker2", "lag", "correlation", "same_day_correlation"])

    return run


def lead_lag_pairs(returns: DataFrame, watchlist: DataFrame, block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """For each watchlist pair the shift, in trading days, at which their returns correlate most.

    ``returns`` holds ``ticker, date, daily_return`` of tracked tickers; a missing return counts as 0 on every
    date that any of them has. ``lag`` is positive where ``ticker1`` moves first. All values are NULL
    for a series that never varies. Shifts are found for whole blocks of tickers by Fourier
    transform, and each pair of blocks is one task.
    """
    dates: list[dt.date] = sorted(r[0] for r in returns.select("date").distinct().collect())  # one per trading day
    pairs = ticker_pairs(watchlist).select("ticker1", "ticker2")
    if not dates:
        nothing = [F.lit(None).cast(t).alias(c) for c, t in (("lag", "int"), ("correlation", "double"), ("same_day_correlation", "double"))]
        return pairs.select("*", *nothing)
    days = F.create_map(*[F.lit(x) for i, d in enumerate(dates) for x in ((d - dates[0]).days, i)])
    series = collect_series(returns.select("ticker", F.datediff("date", F.lit(dates[0])).alias("day"), F.col("daily_return").alias("r")), [])
    series = series.withColumn("days", F.transform("days", lambda d: F.element_at(days, d))).join(watchlist.select("ticker", "position"), "ticker")
    blocks = -(-watchlist.count() // block_tickers)
    found = route_blocks(series, [], max(1, blocks)).groupBy("_lo", "_hi").applyInPandas(
        _correlate(len(dates)), "ticker1 string, ticker2 string, lag int, correlation double, same_day_correlation double"
    )
    return pairs.join(found, ["ticker1", "ticker2"], "left")
