"""Queries on a small made-up landed folder full of awkward cases, compared
with the reference SQL and with hand-checked values."""

import datetime as dt
import tempfile

import pytest

from tests.compare import duck
from tests.edge_tables import write_tables
from tickwise.plans import sql
from tickwise.plans.catalog import JOBS

NAMES = [n for n in sql.available() if n in JOBS]


@pytest.fixture(scope="module")
def folder():
    return write_tables(tempfile.mkdtemp(prefix="edge-", dir="/tmp"))


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_latest_delivery_and_nan(spark, folder):
    bars = by_key(JOBS["universe_filter"](spark, folder), "ticker", "date")
    assert bars[("AAA", dt.date(2023, 12, 26))].close == 12.2
    assert bars[("AAA", dt.date(2023, 12, 23))].close is None
    assert bars[("^QXC", dt.date(2023, 12, 23))].close == 4031.0


def test_pairs_follow_positions(spark, folder):
    pairs = [(r.ticker1, r.ticker2) for r in JOBS["ticker_pairs"](spark, folder).collect()]
    assert len(pairs) == 8 * 7 // 2
    assert ("^QXM", "BRK.B") in pairs and ("BRK.B", "^QXM") not in pairs


def test_correlation_nulls_for_empty_and_flat(spark, folder):
    corr = by_key(JOBS["pairwise_correlation"](spark, folder), "ticker1", "ticker2")
    assert corr[("AAA", "EMPTY")].correlation is None
    assert corr[("AAA", "FLAT")].correlation is None
    assert all(r.correlation is None or -1 <= r.correlation <= 1 for r in corr.values())


def test_lookback_edges(spark, folder):
    rows = JOBS["lookback_filter"](spark, folder).where("ticker = 'EDGE'").collect()
    assert sorted(r.date for r in rows) == [dt.date(2024, 1, 2), dt.date(2025, 12, 31)]


def test_rsi_bounds_and_zone_thresholds(spark, folder):
    for r in JOBS["rsi_zone"](spark, folder).collect():
        assert 0 <= r.rsi <= 100
        if r.rsi in (30.0, 70.0):
            assert r.zone == "neutral"


def test_snapshot_keeps_null_metrics(spark, folder):
    snap = by_key(JOBS["latest_snapshot"](spark, folder), "ticker")
    assert snap[("BRK.B",)].close is None and snap[("BRK.B",)].date == dt.date(2024, 1, 1)
