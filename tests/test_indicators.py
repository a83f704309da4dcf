import datetime as dt
import math

import pytest

from tickwise.operators.indicators import kpi_table, KPI_COLUMNS
from tickwise.sources.layers import BAR_SCHEMA

D0 = dt.date(2024, 1, 1)


def bars_df(spark, series):
    rows = []
    for ticker, closes in series.items():
        for i, c in enumerate(closes):
            rows.append((ticker, D0 + dt.timedelta(days=i), None, None, None, c, None))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def by_row(df, ticker):
    out = df.where(df.ticker == ticker).orderBy("date").collect()
    return {i + 1: r for i, r in enumerate(out)}


def approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=5e-6)


WARMUP = [
    # row, close, daily_return, ma7, ma30, volatility_30d, sharpe_ratio, max_drawdown, rsi
    (1, 100, None, 100, 100, None, None, 0, 100),
    (2, 110, 10, 105, 105, None, None, 0, 100),
    (3, 99, -10, 103, 103, 14.142136, -0.000006, -10, 50),
    (4, 99, 0, 102, 102, 10, -0.000008, -10, 50),
    (5, 120, 21.212121, 105.6, 105.6, 13.384887, 0.396189, 0, 75.735294),
    (6, 90, -25, 103, 103, 17.833147, -0.042486, -25, 47.139588),
    (7, 108, 20, 103.714286, 103.714286, 18.061831, 0.149594, -10, 59.40246),
    (8, 135, 25, 108.714286, 107.625, 18.517199, 0.31794, 0, 68.52861),
]


def test_warmup_and_formulas(spark):
    closes = [float(r[1]) for r in WARMUP]
    got = by_row(kpi_table(bars_df(spark, {"A": closes})), "A")
    for row, close, *expected in WARMUP:
        r = got[row]
        for name, want in zip(KPI_COLUMNS, expected):
            assert approx(r[name], None if want is None else float(want)), (row, name, r[name], want)


FRAME_EDGES = [
    (14, 124, 6.896552, 115.714286, 112.857143, 5.042962, 0.234508, 0, 63.322599),
    (15, 121, -2.419355, 117.428571, 113.4, 4.939834, 0.187319, -2.419355, 60.774455),
    (16, 118, -2.479339, 117.571429, 113.6875, 4.840639, 0.144267, -4.83871, 61.077637),
    (30, 131, -2.238806, 132.142857, 120.6, 4.543611, 0.168357, -4.379562, 60.984652),
    (31, 139, 6.10687, 133.857143, 121.633333, 4.569869, 0.206354, 0, 60.485871),
    (32, 136, -2.158273, 134, 122.666667, 4.553847, 0.211615, -2.158273, 60.742892),
    (40, 145, -2.027027, 143, 130.566667, 4.263532, 0.208914, -2.027027, 60.630442),
]


def test_frame_edges(spark):
    closes = [float(100 + i + (7 * i) % 11) for i in range(1, 41)]
    got = by_row(kpi_table(bars_df(spark, {"E": closes})), "E")
    for row, close, *expected in FRAME_EDGES:
        r = got[row]
        assert r["close"] == close
        for name, want in zip(KPI_COLUMNS, expected):
            assert approx(r[name], float(want)), (row, name, r[name], want)


# ticker: closes, then expected last-row daily_return, ma7, volatility_30d,
# sharpe_ratio, max_drawdown, rsi
DEGENERATE = {
    "ONE": ([7.0], (None, 7, None, None, 0, 100)),
    "UP": ([100.0, 110.0, 132.0], (20, 114, 7.071068, 2.121309, 0, 100)),
    "DOWN": ([100.0, 90.0, 72.0], (-20, 87.333333, 7.071068, -2.121332, -28, 0)),
    "FLAT": ([50.0, 50.0, 50.0, 50.0], (0, 50, 0, None, 0, 100)),
    "HOLE": ([100.0, None, 110.0, 121.0], (10, 110.333333, None, None, 0, 100)),
    "ZERO": ([10.0, 0.0, 5.0], (None, 5, None, None, -50, 0)),
}


@pytest.mark.parametrize("ticker", sorted(DEGENERATE))
def test_degenerate_series(spark, ticker):
    closes, expected = DEGENERATE[ticker]
    got = by_row(kpi_table(bars_df(spark, {ticker: closes})), ticker)
    last = got[len(closes)]
    names = ("daily_return", "ma7", "volatility_30d", "sharpe_ratio", "max_drawdown", "rsi")
    for name, want in zip(names, expected):
        assert approx(last[name], None if want is None else float(want)), (name, last[name], want)


def test_row_count_kept_and_rsi_bounds(spark):
    closes = [float(100 + (i * 37) % 17 - 8) for i in range(200)]
    df = kpi_table(bars_df(spark, {"P": closes, "Q": list(reversed(closes))}))
    rows = df.collect()
    assert len(rows) == 400
    assert all(0.0 <= r["rsi"] <= 100.0 for r in rows)
    assert all(r["max_drawdown"] <= 0.0 for r in rows)


def test_independent_of_partitioning(spark):
    closes = [float(50 + (i * 13) % 7) for i in range(90)]
    df = bars_df(spark, {"P": closes, "Q": closes[::-1], "R": closes[::2]})
    a = sorted(kpi_table(df).collect())
    b = sorted(kpi_table(df.repartition(5).orderBy("close")).collect())
    assert a == b


def test_appending_bars_keeps_earlier_rows(spark):
    closes = [float(80 + (i * 11) % 9) for i in range(60)]
    short = kpi_table(bars_df(spark, {"P": closes[:40]})).orderBy("date").collect()
    full = kpi_table(bars_df(spark, {"P": closes})).orderBy("date").collect()[:40]
    assert short == full


def test_single_shuffle_and_no_python(spark):
    df = kpi_table(bars_df(spark, {"P": [1.0, 2.0, 3.0]}))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1
    assert "Python" not in plan
