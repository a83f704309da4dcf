"""Laws the published results obey, whatever the data."""

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tickwise.operators.bars import universe_filter
from tickwise.operators.correlation import correlation_matrix, pairwise_correlation
from tickwise.plans.catalog import JOBS
from tickwise.plans.inputs import Inputs


def test_matrix_is_symmetric_with_unit_diagonal(spark, sf001):
    m = {(r.row_ticker, r.col_ticker): r.correlation for r in JOBS["correlation_matrix"](spark, sf001).collect()}
    k = len({a for a, _ in m})
    assert len(m) == k * k
    for (a, b), c in m.items():
        assert m[(b, a)] == c
        if a == b:
            assert c == 1.0
        elif c is not None:
            assert -1.0 <= c <= 1.0


def test_correlation_ignores_row_order_and_partitioning(spark, sf001):
    inp = Inputs(spark, sf001)
    bars = universe_filter(inp.bars, inp.watchlist)
    a = rows_of_spark(pairwise_correlation(bars, inp.watchlist))
    shuffled = bars.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    b = rows_of_spark(pairwise_correlation(shuffled, inp.watchlist.repartition(3), block_tickers=2))
    assert_same_rows(a, b)


def test_full_refresh_rerun_gives_identical_tables(spark, sf001):
    first = sorted(JOBS["full_refresh"](spark, sf001).collect())
    kpis_1 = rows_of_spark(spark.table("kpis"))
    corr_1 = rows_of_spark(spark.table("correlations"))
    second = sorted(JOBS["full_refresh"](spark, sf001).collect())
    assert first == second
    assert_same_rows(rows_of_spark(spark.table("kpis")), kpis_1)
    assert_same_rows(rows_of_spark(spark.table("correlations")), corr_1)
    counts = dict((r.table_name, r.row_count) for r in first)
    assert counts["kpis"] == counts["raw_bars"] == len(kpis_1)


def test_published_tables_hold_the_clean_outputs(spark, sf001):
    counts = {r.table_name: r.row_count for r in JOBS["publish_tables"](spark, sf001).collect()}
    clean = JOBS["transform_clean"](spark, sf001)
    assert counts["kpis"] == clean.count() == spark.table("kpis").count()
    assert_same_rows(rows_of_spark(spark.table("kpis").select(*clean.columns)), rows_of_spark(clean))


def test_wide_matrix_matches_long_form(spark, sf001):
    from tickwise.operators.correlation import correlation_matrix_wide
    from tickwise.plans.correlations import watchlist_tickers

    inp = Inputs(spark, sf001)
    long = JOBS["correlation_matrix"](spark, sf001)
    tickers = watchlist_tickers(inp.watchlist)
    wide = correlation_matrix_wide(long, tickers)
    assert wide.columns == ["ticker", *tickers]
    cells = {(r.row_ticker, r.col_ticker): r.correlation for r in long.collect()}
    for row in wide.collect():
        for t in tickers:
            assert row[t] == cells[(row.ticker, t)]
