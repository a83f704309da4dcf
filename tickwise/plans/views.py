"""Dashboard views: history, snapshots, zones, crossings and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise import config
from tickwise.operators import indicators as ind
from tickwise.operators import periods, signals
from tickwise.operators import views as v
from tickwise.plans.inputs import Inputs


def ticker_history(spark: SparkSession, data_dir: str, ticker: str = config.BENCHMARK_TICKER) -> DataFrame:
    """All indicator rows of one ticker, oldest first, numbered by ``seq``."""
    return v.ticker_history(Inputs(spark, data_dir).kpis, ticker)


def price_trend_series(spark: SparkSession, data_dir: str, ticker: str = config.BENCHMARK_TICKER) -> DataFrame:
    """Close with its 7-row and 30-row moving averages for one ticker."""
    return v.price_trend_series(Inputs(spark, data_dir).kpis, ticker)


def risk_series(spark: SparkSession, data_dir: str, ticker: str = config.BENCHMARK_TICKER) -> DataFrame:
    """RSI, volatility and drawdown series for one ticker."""
    return v.risk_series(Inputs(spark, data_dir).kpis, ticker)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's latest close, return, Sharpe ratio, volatility and drawdown."""
    return v.latest_snapshot(Inputs(spark, data_dir).kpis)


def rsi_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each ticker spent overbought, neutral and oversold."""
    return v.rsi_zone_counts(Inputs(spark, data_dir).kpis)


def rsi_zone_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a ticker's RSI zone changes."""
    return v.rsi_zone_changes(Inputs(spark, data_dir).kpis)


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which the 7-row average crosses the 30-row average."""
    return v.ma_crossovers(Inputs(spark, data_dir).kpis)


def zone_alerts_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers whose latest RSI is overbought or oversold."""
    return v.zone_alerts_latest(Inputs(spark, data_dir).kpis)


def latest_sharpe_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers ranked by their latest Sharpe ratio, best first."""
    return v.latest_sharpe_ranking(Inputs(spark, data_dir).kpis)


def worst_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest drawdown of each ticker and when it was first reached."""
    return v.worst_drawdown(Inputs(spark, data_dir).bars.transform(ind.with_drawdown))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each period a ticker spent below its running peak."""
    return v.drawdown_episodes(Inputs(spark, data_dir).bars.transform(ind.with_drawdown))


def drawdown_recovery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days from trough to recovery of each drawdown, and each ticker's speed."""
    return v.drawdown_recovery_days(Inputs(spark, data_dir).closes.transform(ind.with_drawdown))


def weekly_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly bars of every ticker, with the return over each period."""
    return periods.weekly_monthly_bars(Inputs(spark, data_dir).bars)


def rsi_signal_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """What buying each ticker when oversold and selling it when overbought would have earned."""
    return signals.rsi_trades(Inputs(spark, data_dir).closes.transform(ind.with_daily_return).transform(ind.with_rsi))
