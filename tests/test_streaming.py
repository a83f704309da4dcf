"""Streaming jobs end equal to the batch results, with the landed feed split
into files by landing time and a restart part-way through."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tickwise.plans import sql
from tickwise.plans.incremental import landing_bounds
from tickwise.sources import read_feed, read_view_requests, table_path
from tickwise.streaming import jobs



def split_by_landing(spark, df, column, parts, folder):
    """Writes ``df`` as one file per landing slice; returns the file folders in order."""
    bounds = landing_bounds(df.withColumnRenamed(column, "landed_at"), parts)
    lower = None
    out = []
    for i, upper in enumerate(bounds):
        cond = F.unix_micros(column) <= upper
        if lower is not None:
            cond = cond & (F.unix_micros(column) > lower)
        path = os.path.join(folder, f"slice_{i:03d}")
        df.where(cond).coalesce(1).write.parquet(path)
        out.append(path)
        lower = upper
    return out


def land(slices, landing):
    """Moves the written slice files into the landing folder, oldest first."""
    for path in slices:
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                os.replace(os.path.join(path, name), os.path.join(landing, f"{os.path.basename(path)}.parquet"))


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def run_with_restart(spark, sf001, job, table="bar_feed", column="landed_at"):
    scratch = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    reader = read_feed if table == "bar_feed" else read_view_requests
    slices = split_by_landing(spark, reader(spark, table_path(sf001, table)), column, 4, os.path.join(scratch, "slices"))
    root = os.path.join(scratch, "job")
    land(slices[:2], landing)
    job(spark, landing, root)
    land(slices[2:], landing)
    return job(spark, landing, root)


def test_request_stream_matches_batch(spark, sf001, con):
    df = run_with_restart(
        spark, sf001, lambda s, p, r: jobs.stream_request_counts(s, p, r, files_per_batch=1), "view_requests", "requested_at"
    )
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql.load("stream_request_counts"), df.columns))


def test_alert_stream_after_a_long_gap(spark):
    """Made-up feed: a ticker with a two-year gap, then a fix of the first
    bar after the gap; the alerts equal those of the final bars."""
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    from tests.edge_tables import FEED_TYPES
    from tickwise.operators.bars import latest_deliveries
    from tickwise.operators.indicators import kpi_table
    from tickwise.operators.views import rsi_zone_changes
    from tickwise.sources.feed import feed_deliveries

    days = list(range(0, 40)) + list(range(800, 830))
    base, landed = dt.datetime(2020, 1, 1), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    closes = [50 + (i * 5) % 11 for i in range(len(days))]
    first = [("G", base + dt.timedelta(days=d), None, None, None, float(c), 1, "g/backfill.parquet", landed) for d, c in zip(days, closes)]
    fix = [("G", base + dt.timedelta(days=800), None, None, None, 20.0, 1, "g/fix.parquet", landed + dt.timedelta(days=1))]
    scratch = tempfile.mkdtemp(prefix="gap-", dir="/tmp")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for name, rows in (("a.parquet", first), ("b.parquet", fix)):
        table = pa.Table.from_pylist([dict(zip(FEED_TYPES.names, r)) for r in rows], FEED_TYPES)
        pq.write_table(table, os.path.join(landing, name))
        got = jobs.stream_rsi_alerts(spark, landing, os.path.join(scratch, "job"), files_per_batch=1)
    feed = spark.read.parquet(landing)
    bars = latest_deliveries(feed_deliveries(feed))
    want = rsi_zone_changes(kpi_table(bars)).where(F.col("zone").isin("overbought", "oversold"))
    assert_same_rows(rows_of_spark(got), rows_of_spark(want.select(*got.columns)))
