"""Physical-plan checks: filters reach the scan, no Python in the indicator plan,
and the latest-row views add no sort beyond the indicators' own."""

from tickwise.operators.correlation import series_returns
from tickwise.plans.catalog import JOBS
from tickwise.plans.inputs import Inputs


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_filter_reaches_feed_scan(spark, sf001):
    plan = executed(JOBS["ticker_history"](spark, sf001))
    assert "EqualTo(symbol,^QXC)" in plan


def test_lookback_reaches_feed_scan(spark, sf001):
    plan = executed(JOBS["lookback_filter"](spark, sf001))
    assert "GreaterThanOrEqual(bar_date,2024-01-02T00:00)" in plan and "LessThan(bar_date,2026-01-01" in plan


def test_indicators_one_ticker_shuffle_no_python(spark, sf001):
    plan = executed(JOBS["kpi_table"](spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange hashpartitioning(ticker") == 2
    assert plan.count("Exchange") == 2


def test_latest_snapshot_adds_no_sort(spark, sf001):
    kpis = executed(JOBS["kpi_table"](spark, sf001))
    snap = executed(JOBS["latest_snapshot"](spark, sf001))
    assert snap.count("Sort [") == kpis.count("Sort [")


def test_correlations_read_closes_once(spark, sf001):
    returns = executed(series_returns(Inputs(spark, sf001).tracked_closes))
    scans = [line for line in returns.splitlines() if "FileScan" in line and "symbol" in line]
    assert len(scans) == 1 and "close" in scans[0] and "open" not in scans[0] and "volume" not in scans[0]
    assert "symbol" not in executed(JOBS["pairwise_correlation"](spark, sf001))  # all sums use the saved returns


def test_action_check_looks_through_no_series_twice(spark, sf001):
    assert "unboundedfollowing" not in executed(JOBS["action_check"](spark, sf001)).lower()


def test_deliveries_are_dealt_before_they_are_sorted(spark, sf001):
    plan = executed(JOBS["latest_snapshot"](spark, sf001))
    assert "Sort" not in plan[plan.rindex("Exchange hashpartitioning(ticker") :]
