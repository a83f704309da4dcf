"""Dashboard traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import traffic as t
from tickwise.plans.inputs import Inputs


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily requests and distinct sessions per page."""
    return t.request_counts(Inputs(spark, data_dir).requests)


def popular_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most requested tickers of each day."""
    return t.popular_tickers(Inputs(spark, data_dir).requests, 5)


def unknown_ticker_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests naming a ticker that is not on the watchlist."""
    inp = Inputs(spark, data_dir)
    return t.unknown_ticker_requests(inp.requests, inp.watchlist)


def request_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's ticker indicators as known before the request's day."""
    inp = Inputs(spark, data_dir)
    return t.request_snapshot(inp.requests, inp.bars)


def approx_distinct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sessions per day."""
    return t.approx_distinct_sessions(Inputs(spark, data_dir).requests)


def approx_request_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers drawing at least one percent of all ticker requests."""
    return t.request_heavy_hitters(Inputs(spark, data_dir).requests, 0.01)


def slow_views(spark: SparkSession, data_dir: str, slow_ms: int = 1000) -> DataFrame:
    """How fast each page answered on each day, and how many views took longer than ``slow_ms``."""
    inp = Inputs(spark, data_dir)
    return t.slow_views(inp.requests, inp.timings, slow_ms)
