"""Indicator reports over all tickers' bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import indicators as ind
from tickwise.plans.inputs import Inputs


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage change of each ticker's close from its previous bar."""
    bars = Inputs(spark, data_dir).closes
    return bars.transform(ind.with_daily_return).select("ticker", "date", "close", "daily_return")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """7-row and 30-row simple moving averages of each ticker's close."""
    bars = Inputs(spark, data_dir).closes
    return bars.transform(ind.with_moving_averages).select("ticker", "date", "close", "ma7", "ma30")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-row rolling sample deviation of daily returns, not annualized."""
    bars = Inputs(spark, data_dir).closes
    return (
        bars.transform(ind.with_daily_return)
        .transform(ind.with_volatility)
        .select("ticker", "date", "daily_return", "volatility_30d")
    )


def rolling_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-row rolling Sharpe ratio of percent returns against a 2% annual rate."""
    bars = Inputs(spark, data_dir).closes
    return (
        bars.transform(ind.with_daily_return)
        .transform(ind.with_sharpe)
        .select("ticker", "date", "daily_return", "sharpe_ratio")
    )


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current drawdown of each ticker's close from its running peak."""
    bars = Inputs(spark, data_dir).closes
    return bars.transform(ind.with_drawdown).select("ticker", "date", "close", "max_drawdown")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-row RSI from simple means of percentage gains and losses."""
    bars = Inputs(spark, data_dir).closes
    return (
        bars.transform(ind.with_daily_return)
        .transform(ind.with_rsi)
        .select("ticker", "date", "daily_return", "rsi")
    )


def rsi_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker-day labelled overbought, oversold or neutral from its RSI."""
    bars = Inputs(spark, data_dir).bars
    return (
        bars.transform(ind.with_daily_return)
        .transform(ind.with_rsi)
        .transform(ind.with_rsi_zone)
        .select("ticker", "date", "rsi", "zone")
    )


def kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of all tickers with the seven indicator columns."""
    return Inputs(spark, data_dir).kpis


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-row beta of each ticker's daily returns against the benchmark index."""
    from tickwise.operators.signals import rolling_beta as beta

    return beta(Inputs(spark, data_dir).bars)


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which volume reaches three times the median of the previous 30 rows."""
    from tickwise.operators.signals import volume_spikes as spikes

    return spikes(Inputs(spark, data_dir).bars)


def gain_loss_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's return split into the gain and loss the RSI averages."""
    bars = Inputs(spark, data_dir).bars
    return (
        bars.transform(ind.with_daily_return)
        .transform(ind.with_gain_loss)
        .select("ticker", "date", "daily_return", "gain", "loss")
    )
