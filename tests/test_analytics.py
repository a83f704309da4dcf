"""Approximate and model-based reports against brute-force answers."""

import datetime as dt
import math

import numpy as np
import pytest

from tests.compare import duck
from tickwise.operators.correlation import pairwise_correlation
from tickwise.operators.models import return_factors, return_quantiles, risk_clusters
from tickwise.plans.catalog import JOBS
from tickwise.sources.layers import BAR_SCHEMA
from tickwise.sources.watchlist import WATCHLIST_SCHEMA

D0 = dt.date(2020, 1, 1)


def panel(spark, closes_by_ticker):
    rows = []
    for t, closes in closes_by_ticker.items():
        for i, c in enumerate(closes):
            if c is not None:
                rows.append((t, D0 + dt.timedelta(days=i), None, None, None, float(c), None))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def made_up_prices(seed=7, days=300):
    """Made-up price paths for the test: three that share one common factor, one that
    follows it loosely, two independent ones and a flat one."""
    rng = np.random.default_rng(seed)
    common = rng.normal(0, 1, days)
    out = {}
    for name, mix in (("A", 1.0), ("B", 0.97), ("C", 0.95), ("D", 0.5)):
        noise = rng.normal(0, 1, days)
        r = mix * common + math.sqrt(1 - mix * mix) * noise
        out[name] = list(100 * np.exp(np.cumsum(r) / 100))
    out["E"] = list(100 * np.exp(np.cumsum(rng.normal(0, 1, days)) / 100))
    out["F"] = list(50 * np.exp(np.cumsum(rng.normal(0, 1, days)) / 100))
    out["FLAT"] = [10.0] * days
    out["F"][10] = None
    return out


def brute_force_corr(prices):
    dates = sorted({i for t, c in prices.items() for i, v in enumerate(c) if v is not None})
    grid = {}
    for t, c in prices.items():
        r, prev = {}, None
        for i, v in enumerate(c):
            if v is None:
                continue
            r[i] = 0.0 if prev is None or prev == 0 else (v - prev) / prev * 100
            prev = v
        grid[t] = np.array([r.get(i, 0.0) for i in dates])
    out = {}
    names = sorted(prices)
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            x, y = grid[a], grid[b]
            out[(a, b)] = None if x.std() == 0 or y.std() == 0 else float(np.corrcoef(x, y)[0, 1])
    return out


def test_pairwise_correlation_matches_numpy(spark):
    prices = made_up_prices(seed=3)
    wl = spark.createDataFrame([(t, i) for i, t in enumerate(sorted(prices))], WATCHLIST_SCHEMA)
    exact = brute_force_corr(prices)
    for r in pairwise_correlation(panel(spark, prices), wl, block_tickers=2).collect():
        want = exact[(r.ticker1, r.ticker2)]
        if want is None:
            assert r.correlation is None
        else:
            assert math.isclose(r.correlation, want, rel_tol=1e-9, abs_tol=1e-9)


def test_return_quantiles_rank_within_tolerance(spark):
    prices = made_up_prices(seed=11)
    got = {r.ticker: r for r in return_quantiles(panel(spark, prices)).collect()}
    for t, closes in prices.items():
        c = [v for v in closes if v is not None]
        rets = sorted((b - a) / a * 100 for a, b in zip(c, c[1:]) if a)
        n = len(rets)
        assert got[t].n == n
        for q, v in ((0.05, got[t].p05), (0.5, got[t].p50), (0.95, got[t].p95)):
            ranks = [i + 1 for i, x in enumerate(rets) if x == v]
            assert any(abs(k - math.ceil(q * n)) <= max(1, 0.01 * n) for k in ranks)


def test_return_factors_match_numpy_eigenvectors(spark):
    prices = made_up_prices(seed=5)
    names = sorted(prices)
    got = return_factors(panel(spark, prices), names, k=2).collect()
    dates = sorted({i for c in prices.values() for i, v in enumerate(c) if v is not None})
    cols = []
    for t in names:
        r, prev = {}, None
        for i, v in enumerate(prices[t]):
            if v is None:
                continue
            r[i] = 0.0 if prev is None or prev == 0 else (v - prev) / prev * 100
            prev = v
        cols.append([r.get(i, 0.0) for i in dates])
    cov = np.cov(np.array(cols))
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(2):
        mine = np.array([next(r.loading for r in got if r.factor == j + 1 and r.ticker == t) for t in names])
        assert min(np.abs(mine - top[:, j]).max(), np.abs(mine + top[:, j]).max()) < 1e-6


def test_risk_clusters_keep_every_ticker(spark):
    prices = made_up_prices(seed=9)
    prices["ONE"] = [5.0] + [None] * 10
    rows = risk_clusters(panel(spark, prices), k=3).collect()
    assert sorted(r.ticker for r in rows) == sorted(prices)
    assert all(r.cluster is None for r in rows if r.ticker == "ONE")
    assert {r.cluster for r in rows if r.ticker != "ONE"} <= {0, 1, 2}


def test_distinct_sessions_within_five_percent(spark, sf001):
    con = duck(sf001)
    exact = dict(
        con.sql(
            "SELECT CAST(timezone('UTC', requested_at) AS DATE), count(DISTINCT session_id) FROM view_requests GROUP BY 1"
        ).fetchall()
    )
    got = {r.day: r.sessions for r in JOBS["approx_distinct_sessions"](spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_heavy_hitters_against_exact_counts(spark, sf001):
    con = duck(sf001)
    rows = con.sql("SELECT ticker, count(*) FROM view_requests WHERE ticker IS NOT NULL GROUP BY 1").fetchall()
    total = sum(c for _, c in rows)
    got = {r.ticker: r.requests for r in JOBS["approx_request_heavy_hitters"](spark, sf001).collect()}
    for t, c in rows:
        if c >= 0.01 * total:
            assert t in got and abs(got[t] - c) <= 0.001 * total
        if c < 0.009 * total:
            assert t not in got
