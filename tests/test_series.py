"""Regimes, similar periods, lead and lag, and portfolio weights against exhaustive search."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tickwise.operators import patterns
from tickwise.operators.correlation import pairwise_correlation, series_returns
from tickwise.operators.indicators import with_daily_return
from tickwise.operators.lead_lag import lead_lag_pairs
from tickwise.operators.patterns import similar_periods
from tickwise.operators.portfolio import minimum_variance_weights
from tickwise.operators.regimes import best_split, volatility_regimes

BARS = "ticker string, date date, close double"


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def closes(returns):
    return [100.0, *(100 * np.cumprod(1 + np.array(returns) / 100))]


def bars(spark, series):
    return spark.createDataFrame([(t, day(i), None if c is None else float(c)) for t, cs in series.items() for i, c in enumerate(cs)], BARS)


def cost(returns, n):
    return len(returns) * math.log(max(returns.var(), 1e-4)) + 3 * math.log(n)


def cheapest(returns, least):
    n = len(returns)

    def best(start):
        whole = cost(returns[start:], n)
        return min([whole, *(cost(returns[start:cut], n) + best(cut) for cut in range(start + least, n - least + 1))])

    return best(0)


@pytest.mark.parametrize("seed", range(6))
def test_the_best_split_equals_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    returns = np.concatenate([rng.normal(0, s, 9) for s in (0.0, 3.0, 0.5)])[: 20 + seed]
    firsts = best_split(returns, 4)
    total = sum(cost(returns[i:j], len(returns)) for i, j in zip(firsts, [*firsts[1:], len(returns)]))
    assert firsts[0] == 0 and min(np.diff([*firsts, len(returns)])) >= 4
    assert total == pytest.approx(cheapest(returns, 4), abs=1e-9)


def test_regimes_cover_each_ticker(spark):
    rng = np.random.default_rng(1)
    series = {"A": closes([*rng.normal(0, 0.3, 80), *rng.normal(0, 4, 80)]), "B": closes(rng.normal(0, 1, 20)), "C": [1.0], "D": [None] * 5}
    got = sorted(tuple(r) for r in volatility_regimes(series_returns(bars(spark, series))).collect())
    assert [r[0] for r in got] == ["A", "A", "B"]
    (_, start, end, n, _, calm), (_, after, last, m, _, wild), short = got
    assert start == day(1) and abs((end - day(80)).days) <= 3 and after == end + dt.timedelta(1) and last == day(160) and n + m == 160
    assert calm < 0.5 < 3 < wild and short[3] == 20
    assert volatility_regimes(series_returns(bars(spark, {"A": [1.0]}))).count() == 0


def test_similar_periods_equal_a_full_scan(spark):
    rng = np.random.default_rng(2)
    series = {t: closes(rng.normal(0, 1, n)) for t, n in (("A", 150), ("B", 170), ("C", 120), ("E", 20))}
    series["C2"] = series["C"]  # ties
    series["B"][60] = None
    returns = with_daily_return(bars(spark, series)).cache()
    tracked = returns.where("ticker IN ('A', 'E')")
    got = [tuple(r)[1:] for r in similar_periods(tracked, returns).orderBy("rank").collect()]

    known = {t: {(r.date - day(0)).days: (r.close, r.daily_return) for r in returns.where(f"ticker = '{t}'").collect()} for t in series}

    def shape(t, end):
        values = np.array([np.nan if known[t][i][1] is None else known[t][i][1] for i in range(end - 29, end + 1)])
        return None if np.isnan(values).any() else (values - values.mean()) / values.std()

    pattern = shape("A", 150)
    best = {}
    for t in series:
        for end in range(29, min(len(series[t]), 121)):
            found = shape(t, end)
            if found is not None:
                best[end] = min(best.get(end, (9e9, "")), (round(float(np.linalg.norm(found - pattern)), 9), t))
    want = sorted((d, end, t) for end, (d, t) in best.items())[:10]
    assert [(r[1], r[3], round(r[4], 9)) for r in got] == [(t, day(end), d) for d, end, t in want]
    for _, t, start, end, _, outcome in got:
        close, later = series[t][(end - day(0)).days], dict(enumerate(series[t])).get((end - day(0)).days + 30)
        assert start == end - dt.timedelta(29)
        assert outcome == (None if later is None or close is None else pytest.approx(100 * (later - close) / close))


def test_lead_and_lag_equal_direct_sums(spark):
    rng = np.random.default_rng(3)
    lead = rng.normal(0, 1, 90)
    series = {"A": closes(lead), "B": closes([*rng.normal(0, 0.2, 3), *(0.8 * lead[:-3])]), "C": closes(rng.normal(0, 1, 70)), "D": [5.0] * 40}
    frame = bars(spark, series)
    watchlist = spark.createDataFrame([("B", 1), ("A", 2), ("D", 3), ("C", 4), ("none", 5)], "ticker string, position long")
    for block in (64, 1):
        got = {(r.ticker1, r.ticker2): tuple(r)[2:] for r in lead_lag_pairs(series_returns(frame), watchlist, block).collect()}
        assert len(got) == 10
        assert got["B", "A"][0] == -3 and all(v == (None, None, None) for k, v in got.items() if {"D", "none"} & set(k))
        grid = {t: np.array([0.0, *np.diff(cs) / cs[:-1] * 100, *[0.0] * (91 - len(cs))]) for t, cs in series.items()}
        for (a, b), (lag, most, same) in ((k, v) for k, v in got.items() if v[0] is not None):
            x, y = (grid[t] - grid[t].mean() for t in (a, b))
            direct = {k: sum(x[i] * y[i + k] for i in range(91) if 0 <= i + k < 91) / math.sqrt(x @ x * (y @ y)) for k in range(-90, 91)}
            best = min((k for k in direct if abs(direct[k]) >= max(map(abs, direct.values())) - 1e-9), key=lambda k: (abs(k), -k))
            assert (lag, most, same) == (best, pytest.approx(direct[best]), pytest.approx(direct[0]))
        whole = {(r.ticker1, r.ticker2): r.correlation for r in pairwise_correlation(frame, watchlist).collect()}
        assert {k: v[2] for k, v in got.items()} == pytest.approx(whole)


def test_weights_meet_the_conditions_of_the_lowest_variance(spark):
    rng = np.random.default_rng(4)
    market = rng.normal(0, 1, 300)
    series = {f"T{i}": closes(market * b + rng.normal(0, s, 300)) for i, (b, s) in enumerate([(1, 0.5), (0.5, 1), (-0.3, 2), (2, 0.1), (0, 1.5)])}
    series |= {"new": closes(rng.normal(0, 0.1, 50)), "flat": [7.0] * 301}
    rows = minimum_variance_weights(bars(spark, series)).orderBy("ticker").collect()
    assert [r.ticker for r in rows] == [f"T{i}" for i in range(5)]
    weights = np.array([r.weight for r in rows])
    returns = np.stack([np.diff(series[r.ticker]) / np.array(series[r.ticker][:-1]) * 100 for r in rows], 1)[-252:]
    slope = np.cov(returns.T) @ weights
    variance = weights @ slope
    assert weights.sum() == pytest.approx(1) and weights.min() >= 0
    assert slope.min() >= 0.999 * variance and rows[0].volatility == pytest.approx(math.sqrt(variance))
    assert rows[0].volatility < rows[0].equal_volatility == pytest.approx(returns.mean(1).std(ddof=1))
    assert minimum_variance_weights(bars(spark, {"flat": [7.0] * 9})).count() == 0
    assert minimum_variance_weights(bars(spark, {"one": [7.0]})).count() == 0


def test_a_task_offers_only_its_own_best_periods():
    rng, n = np.random.default_rng(4), 90
    rows = pd.DataFrame({"ticker": np.repeat([f"T{i}" for i in range(6)], n), "date": [day(i) for i in range(n)] * 6, "close": 1.0, "daily_return": rng.normal(0, 1, 6 * n), "_later": 2.0})
    latest = patterns._latest(rows[rows["ticker"] == "T3"].reset_index(drop=True))
    batches = pa.Table.from_pandas(rows, preserve_index=False).to_batches(max_chunksize=50)
    found = pa.Table.from_batches(patterns._matches(latest, 4)(iter(batches))).to_pandas()
    every = []
    for t, series in rows.groupby("ticker"):
        ends, shapes = patterns.shapes(series["daily_return"].to_numpy())
        every += [(float(np.linalg.norm(x - latest["shape"][0])), day(int(e)), t) for e, x in zip(ends, shapes) if e < n - patterns.ROWS]
    nearest = {}
    for distance, end, t in sorted(every):
        nearest.setdefault(end, (distance, end, t))
    want = sorted(nearest.values())[:4]
    assert [(r.end_date, r.match_ticker) for r in found.itertuples()] == [x[1:] for x in want]
    assert found["distance"].tolist() == pytest.approx([x[0] for x in want]) and set(found["next_return"]) == {100.0}
