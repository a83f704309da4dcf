"""Correlation reports over the watchlist (and one over all tickers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import correlation as corr
from tickwise.operators import lead_lag
from tickwise.plans.inputs import Inputs
from tickwise.session import saved


def watchlist_tickers(watchlist: DataFrame) -> list[str]:
    """Tracked tickers in list order (the list is small; it sizes pivots)."""
    return [r["ticker"] for r in watchlist.orderBy("position", "ticker").select("ticker").collect()]


def ticker_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unordered pair of watchlist tickers once, in watchlist order."""
    return corr.ticker_pairs(Inputs(spark, data_dir).watchlist).select("ticker1", "ticker2")


def pairwise_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-period zero-filled correlation of every watchlist pair."""
    inp = Inputs(spark, data_dir)
    return corr.pairwise_correlation(inp.tracked_closes, inp.watchlist)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetric K x K correlation matrix in long form, diagonal 1."""
    inp = Inputs(spark, data_dir)
    return corr.correlation_matrix(corr.pairwise_correlation(inp.tracked_closes, inp.watchlist), inp.watchlist)


def correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All watchlist pairs ranked by signed correlation, highest first."""
    inp = Inputs(spark, data_dir)
    return corr.correlation_ranking(corr.pairwise_correlation(inp.tracked_closes, inp.watchlist))


def top_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most positively correlated watchlist pairs."""
    inp = Inputs(spark, data_dir)
    ranking = corr.correlation_ranking(corr.pairwise_correlation(inp.tracked_closes, inp.watchlist))
    return corr.top_correlated_pairs(ranking, 10)


def yearly_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every watchlist pair within each calendar year."""
    inp = Inputs(spark, data_dir)
    return corr.yearly_correlation(inp.tracked_closes, inp.watchlist)


def benchmark_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every ticker's returns with the benchmark index."""
    return corr.benchmark_correlation(Inputs(spark, data_dir).closes)


def correlated_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist tickers grouped by chains of strongly correlated pairs."""
    inp = Inputs(spark, data_dir)
    return corr.correlated_groups(corr.pairwise_correlation(inp.tracked_closes, inp.watchlist), inp.watchlist)


def returns_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per date, one daily-return column per watchlist ticker."""
    inp = Inputs(spark, data_dir)
    return corr.returns_pivot(inp.tracked_closes, watchlist_tickers(inp.watchlist))


def returns_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled long date-by-ticker return grid for the watchlist."""
    inp = Inputs(spark, data_dir)
    return corr.returns_grid(inp.tracked_closes, watchlist_tickers(inp.watchlist))


def lead_lag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each watchlist pair, the shift in trading days at which their returns correlate most."""
    inp = Inputs(spark, data_dir)
    return lead_lag.lead_lag_pairs(saved(corr.series_returns(inp.tracked_closes)), inp.watchlist)
