"""Trades, restatements and forecasts against hand-worked rows and reruns."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tickwise.operators.backtests import momentum_deciles, value_at_risk
from tickwise.operators.models import volatility_forecast
from tickwise.operators.portfolio import portfolio_kpis
from tickwise.operators.signals import rsi_trades
from tickwise.plans import refresh
from tickwise.plans.inputs import Inputs


def day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(days=n)


def test_trades_open_once_and_close_once(spark):
    series = [(80, 9.0), (20, None), (20, 10.0), (10, 5.0), (50, 6.0), (90, 12.0), (90, 20.0), (25, 8.0), (71, 0.0)]
    kpis = spark.createDataFrame([("A", day(i), c, float(r)) for i, (r, c) in enumerate(series)] + [("B", day(0), 1.0, 50.0)], "ticker string, date date, close double, rsi double")
    got = sorted(tuple(r) for r in rsi_trades(kpis).collect())
    assert got == [("A", day(2), 10.0, day(5), 12.0, pytest.approx(20.0)), ("A", day(7), 8.0, None, None, None)]


def test_momentum_sorts_by_the_year_before(spark):
    month = lambda n: dt.date(2020 + n // 12, 1 + n % 12, 15)
    closes = {f"T{i:02}": {0: 10.0, 12: 10.0 + i, 13: (10.0 + i) * (2 if i == 19 else 1.1)} for i in range(20)}
    closes["T00"].pop(13)
    closes["new"] = {12: 5.0, 13: 50.0}
    bars = spark.createDataFrame([(t, month(n), c) for t, cs in closes.items() for n, c in cs.items()], "ticker string, date date, close double")
    got = {r.decile: r for r in momentum_deciles(bars).collect()}
    assert sorted(got) == list(range(1, 11)) and {(r.month, r.tickers) for r in got.values()} == {(dt.date(2021, 2, 1), 2)}
    assert (got[1].mean_momentum, got[1].mean_return, got[1].level) == pytest.approx((185, 55, 155))
    assert (got[10].mean_momentum, got[10].mean_return) == pytest.approx((5, 5))


def test_value_at_risk_ignores_the_day_itself(spark):
    returns = [5.0, -3.0, None, -3.0, 1.0, -9.0, 0.0]
    df = spark.createDataFrame([("A", day(i), r) for i, r in enumerate(returns)], "ticker string, date date, daily_return double")
    got = [tuple(r)[1:] for r in value_at_risk(df, rows=4, worst=2).orderBy("date").collect()]
    assert got == [(day(5), -9.0, -3.0, -3.0, True, 0.5), (day(6), 0.0, -3.0, -6.0, False, 0.5)]


def test_portfolio_averages_known_returns(spark):
    closes = {"A": [10.0, 11.0, None, 11.0], "B": [10.0, 9.0, 4.5, None]}
    bars = spark.createDataFrame([(t, day(i), c) for t, cs in closes.items() for i, c in enumerate(cs)], "ticker string, date date, close double")
    got = [(r.date, r.tickers, r.level, r.max_drawdown) for r in portfolio_kpis(bars).orderBy("date").collect()]
    assert got == [(day(1), 2, pytest.approx(100), pytest.approx(0)), (day(2), 1, pytest.approx(50), pytest.approx(-50))]


def test_restatements_show_what_was_published_then(spark, sf001, tmp_path):
    """The same tiles come from a folder that holds only what had landed."""
    as_of = dt.date(2025, 8, 1)
    for name in ("index_frames", "watchlist"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    feed = spark.read.parquet(os.path.join(sf001, "bar_feed.parquet"))
    feed.where(F.col("landed_at") < F.lit("2025-08-01 08:00:00 UTC").cast("timestamp")).write.parquet(str(tmp_path / "bar_feed.parquet"))
    values = ["ticker", "date", "close", "daily_return", "sharpe_ratio", "volatility_30d", "max_drawdown"]
    now = refresh.refresh_restatements(spark, sf001, [as_of]).select(*values, "missing_bars", "revised_bars").toPandas()
    then = refresh.dashboard_snapshot_history(spark, str(tmp_path), [as_of]).select(values).toPandas()
    both = [x.sort_values("ticker", ignore_index=True) for x in (now[values], then)]
    assert len(then) and (both[0][["ticker", "date"]] == both[1][["ticker", "date"]]).all(axis=None)
    for v in values[2:]:
        assert both[0][v].tolist() == pytest.approx(both[1][v].tolist(), nan_ok=True)
    assert now["missing_bars"].sum() > 0


def test_forecast_beats_current_volatility_and_ignores_later_bars(spark, sf001):
    bars = Inputs(spark, sf001).closes
    found = volatility_forecast(bars)
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual")))
    model, naive, least = found.agg(error("forecast"), error("volatility_30d"), F.min("forecast")).first()
    assert model < 0.9 * naive and least >= 0
    few = volatility_forecast(bars.where("date >= '2024-10-01'"))  # many tickers, each with a short history
    assert few.where("abs(forecast - volatility_30d) > 0.001").count() > 0
    same = lambda df: {(r.ticker, r.date): r.forecast for r in df.where("date < '2025-03-01'").collect()}
    assert same(volatility_forecast(bars.where("date < '2025-03-01'"))) == pytest.approx(same(found))
