"""Indicators of new bars within seconds, from a small state for each ticker.

The state holds what the next bar needs: the last closes and returns that the rolling windows
reach, the running peak and the last date. So a bar costs the same however long the history
is, and no stored table is read or written besides the output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickwise import config
from tickwise.operators.indicators import KPI_COLUMNS, daily_risk_free
from tickwise.sources.feed import feed_deliveries
from tickwise.streaming.sources import feed_stream

LIVE_SCHEMA = "ticker string, date date, close double, " + ", ".join(f"{c} double" for c in KPI_COLUMNS)
STATE_SCHEMA = "last date, closes array<double>, returns array<double>, peak double"
#: Earlier rows that a window which ends at a new row can reach.
HELD = max(config.MA_LONG_ROWS, config.VOLATILITY_ROWS, config.RSI_ROWS) - 1
#: Deliveries among which a task looks for repeats before they are sent on.
COMBINED_ROWS = 200_000


def _windows(values: np.ndarray, rows: int, first: int) -> np.ndarray:
    """The ``rows`` values up to each one from ``first`` on, NaN before the series begins."""
    return np.lib.stride_tricks.sliding_window_view(np.concatenate((np.full(rows - 1, np.nan), values)), rows)[first:]


def _mean(windows: np.ndarray) -> np.ndarray:
    known = (~np.isnan(windows)).sum(1)
    return np.divide(np.nansum(windows, 1), known, out=np.full(len(windows), np.nan), where=known > 0)


def _ratio(top: np.ndarray, bottom: np.ndarray) -> np.ndarray:
    return np.divide(top, bottom, out=np.full(len(top), np.nan), where=bottom != 0)


def extend(closes: np.ndarray, returns: np.ndarray, peak: float, new: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, float]:
    """The indicators of ``new`` closes after earlier ones, and the state behind them; NaN is missing."""
    first = len(closes)
    closes = np.concatenate((closes, new))
    before = np.concatenate(([np.nan], closes[:-1]))[first:]
    returns = np.concatenate((returns, _ratio(new - before, before) * 100))
    peaks = np.fmax.accumulate(np.concatenate(([peak], new)))[1:]
    month = _windows(returns, config.VOLATILITY_ROWS, first)
    mean, known = _mean(month), (~np.isnan(month)).sum(1)
    squares = np.nansum((month - mean[:, None]) ** 2, 1)
    volatility = np.sqrt(np.divide(squares, known - 1, out=np.full(len(new), np.nan), where=known > 1))
    # Rows before the first bar are in no window; a missing return counts as neither gain nor loss.
    moves = np.nan_to_num(returns)
    rows = np.minimum(np.arange(first, len(closes)) + 1, config.RSI_ROWS)
    gain, loss = (np.nansum(_windows(np.maximum(sign * moves, 0), config.RSI_ROWS, first), 1) / rows for sign in (1, -1))
    found = {
        "daily_return": returns[first:],
        "ma7": _mean(_windows(closes, config.MA_SHORT_ROWS, first)),
        "ma30": _mean(_windows(closes, config.MA_LONG_ROWS, first)),
        "volatility_30d": volatility,
        "sharpe_ratio": _ratio(mean - daily_risk_free(config.ANNUAL_RISK_FREE_RATE, config.TRADING_DAYS_PER_YEAR), volatility),
        "max_drawdown": _ratio(new - peaks, peaks) * 100,
        "rsi": np.where(loss == 0, 100.0, np.where(gain == 0, 0.0, 100 - 100 / (1 + _ratio(gain, loss)))),
    }
    return found, closes[-HELD:], returns[-HELD:], float(peaks[-1])


def latest_of_each_part(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The latest delivery per ticker and date among every ``COMBINED_ROWS`` rows or so.

    Very many files carry the benchmark's bars, and one task gets all rows of a ticker.
    """
    held: list[pd.DataFrame] = []
    latest = lambda: pd.concat(held).sort_values(["landed_at", "source_file"]).drop_duplicates(["ticker", "date"], keep="last")
    for rows in parts:
        held.append(rows)
        if sum(map(len, held)) >= COMBINED_ROWS:
            yield latest()
            held = []
    if held:
        yield latest()


def _of_ticker(key: tuple[str], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    last, closes, returns, peak = state.get if state.exists else (None, [], [], None)
    latest: dict[dt.date, tuple] = {}  # one delivery a date, however many files carry it
    for rows in parts:
        for date, landed_at, source_file, close in rows[["date", "landed_at", "source_file", "close"]].itertuples(index=False):
            if last is None or date > last:
                latest[date] = max(latest.get(date, (landed_at, source_file, close)), (landed_at, source_file, close), key=lambda x: x[:2])
    if latest:
        dates = sorted(latest)
        number = lambda values: np.array([np.nan if v is None else v for v in values], float)
        found, closes, returns, peak = extend(number(closes), number(returns), np.nan if peak is None else peak, number([latest[d][2] for d in dates]))
        plain = lambda values: [None if np.isnan(v) else float(v) for v in values]
        state.update((dates[-1], plain(closes), plain(returns), None if np.isnan(peak) else peak))
        yield pd.DataFrame({"ticker": key[0], "date": dates, "close": plain([np.nan if latest[d][2] is None else latest[d][2] for d in dates]), **{k: plain(v) for k, v in found.items()}})


def live_indicators(spark: SparkSession, feed_path: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """The indicators of each new bar as it streams in: ``ticker, date, close`` and the seven columns.

    Equal to ``kpi_table`` for bars that land in order. A bar dated before the last one seen, and a
    correction of one, is left to ``stream_kpis``, which revises. Offsets and state are kept
    below ``root``, so a later call resumes.
    """
    bars = feed_deliveries(feed_stream(spark, feed_path, files_per_batch)).where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    deliveries = bars.select("ticker", "date", F.unix_micros("landed_at").alias("landed_at"), "source_file", "close")
    found = deliveries.mapInPandas(latest_of_each_part, deliveries.schema).groupBy("ticker").applyInPandasWithState(
        _of_ticker, LIVE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    sink = found.writeStream.format("parquet").option("path", f"{root}/indicators").option("checkpointLocation", f"{root}/_stream")
    sink.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(LIVE_SCHEMA).parquet(f"{root}/indicators")
