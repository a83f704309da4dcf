"""Feed-quality reports and the bar-shaping steps of ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise import config
from tickwise.operators import bars as b
from tickwise.operators import quality as q
from tickwise.plans.inputs import Inputs
from tickwise.session import job_dir
from tickwise.sources import ingest_bars as _ingest
from tickwise.sources import write_layer, read_layer


def ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row in the bar schema, tagged with its ticker."""
    return _ingest(Inputs(spark, data_dir).feed)


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide index frame flattened to one bar per index and date."""
    return Inputs(spark, data_dir).index_rows


def union_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed bars and flattened index bars stacked, duplicates kept."""
    inp = Inputs(spark, data_dir)
    return b.union_bars(_ingest(inp.feed), inp.index_rows)


def lookback_filter(spark: SparkSession, data_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Bars within the 730 calendar days before ``as_of``."""
    return b.lookback_filter(Inputs(spark, data_dir).bars, as_of, config.LOOKBACK_DAYS)


def universe_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of watchlist tickers only."""
    return Inputs(spark, data_dir).tracked_bars


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantines unfit landed rows with the first rule each fails.

    The quarantine is written as its own table (``quarantine``) and the
    passing rows as ``passed`` under the job folder; the quarantine is
    returned as read back.
    """
    bad, good = q.validate_bars(Inputs(spark, data_dir).feed)
    root = job_dir(spark, data_dir, "validate_bars")
    write_layer(bad, f"{root}/quarantine")
    write_layer(good, f"{root}/passed")
    return read_layer(spark, f"{root}/quarantine")


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files whose rows were ingested more than once."""
    return q.duplicate_deliveries(Inputs(spark, data_dir).feed)


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose close was revised across deliveries."""
    return q.bar_revisions(Inputs(spark, data_dir).deliveries)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, bars first landed more than three days late and the worst delay."""
    return q.late_arrivals(Inputs(spark, data_dir).deliveries)


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading dates missing inside each ticker's history."""
    return q.calendar_gaps(Inputs(spark, data_dir).closes)


def benchmark_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which index frame and feed disagree on the benchmark close."""
    inp = Inputs(spark, data_dir)
    return q.benchmark_consistency(inp.bars, inp.index_frame)


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, the span of its bars and when data for it last landed."""
    return q.feed_freshness(Inputs(spark, data_dir).bars_with_delivery)


def watchlist_coverage(spark: SparkSession, data_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Bars per tracked ticker in the lookback window, index rows included."""
    inp = Inputs(spark, data_dir)
    days = config.LOOKBACK_DAYS
    combined = b.bars_over_index_rows(
        b.lookback_filter(inp.tracked_bars, as_of, days), b.lookback_filter(inp.index_rows, as_of, days), inp.index_tickers
    )
    return q.watchlist_coverage(combined, inp.watchlist, as_of, days)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landed, distinct rows, deduplicated bars and tickers."""
    inp = Inputs(spark, data_dir)
    return q.table_row_counts(inp.feed, inp.bars)
