"""Batched upserts and incremental refreshes equal the one-shot results,
also when a run stops part-way and a new run resumes it."""

import tempfile

from tests.compare import assert_same_rows, rows_of_spark
from tickwise.operators.bars import latest_deliveries
from tickwise.operators.indicators import kpi_table
from tickwise.plans.incremental import incremental_batches, upsert_batches
from tickwise.plans.inputs import Inputs
from tickwise.sources.kpi_store import KPI_SCHEMA


def test_upsert_in_batches_with_restart(spark, sf001):
    inp = Inputs(spark, sf001)
    root = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    upsert_batches(spark, inp.feed, root, batches=5, stop_after=2)
    store = upsert_batches(spark, inp.feed, root, batches=5)
    want = latest_deliveries(inp.deliveries, keep_delivery=True)
    assert_same_rows(rows_of_spark(store.bars()), rows_of_spark(want.select(*store.bars().columns)))


def test_upsert_replay_changes_nothing(spark, sf001):
    inp = Inputs(spark, sf001)
    root = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    store = upsert_batches(spark, inp.feed, root, batches=2)
    before = rows_of_spark(store.bars())
    store.merge(inp.deliveries.where("ticker = '^QXC'"))
    assert_same_rows(rows_of_spark(store.bars()), before)


def test_incremental_refresh_equals_full_recompute(spark, sf001):
    inp = Inputs(spark, sf001)
    root = tempfile.mkdtemp(prefix="incr-", dir="/tmp")
    incremental_batches(spark, inp.feed, root, batches=4, stop_after=1)
    kpis = incremental_batches(spark, inp.feed, root, batches=4).kpis()
    cols = [f.name for f in KPI_SCHEMA.fields]
    assert_same_rows(rows_of_spark(kpis), rows_of_spark(kpi_table(inp.bars).select(*cols)))


def test_tail_paths_append_fix_and_gap(spark):
    """Made-up deliveries: a backfill, an appended bar, a fix inside the
    recent year, a fix right after a two-year gap and a new ticker; after
    every batch the stored indicators equal a full recompute."""
    import datetime as dt

    from pyspark.sql import types as T

    from tickwise.plans.incremental import refresh_step
    from tickwise.sources.bar_store import BarStore
    from tickwise.sources.kpi_store import KpiStore

    schema = T.StructType(
        [
            T.StructField("ticker", T.StringType()),
            T.StructField("date", T.DateType()),
            T.StructField("open", T.DoubleType()),
            T.StructField("high", T.DoubleType()),
            T.StructField("low", T.DoubleType()),
            T.StructField("close", T.DoubleType()),
            T.StructField("volume", T.LongType()),
            T.StructField("landed_at", T.TimestampType()),
            T.StructField("source_file", T.StringType()),
        ]
    )
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

    def rows(ticker, days, closes, landed, name):
        base = dt.date(2020, 1, 1)
        return [
            (ticker, base + dt.timedelta(days=d), None, None, None, float(c), 1, t0 + dt.timedelta(hours=landed), name)
            for d, c in zip(days, closes)
        ]

    gap_days = list(range(0, 60)) + list(range(800, 840))
    batches = [
        rows("P", range(100), [100 + (i * 7) % 13 for i in range(100)], 1, "backfill_p")
        + rows("G", gap_days, [50 + (i * 5) % 11 for i in range(len(gap_days))], 1, "backfill_g"),
        rows("P", [100], [120.0], 2, "daily_p"),
        rows("P", [90], [80.0], 3, "fix_p"),
        rows("G", [800], [10.0], 4, "fix_g"),
        rows("N", range(5), [5.0, 6.0, 5.5, 7.0, 6.5], 5, "backfill_n"),
    ]
    root = tempfile.mkdtemp(prefix="tails-", dir="/tmp")
    bars, kpis = BarStore(spark, f"{root}/bars"), KpiStore(spark, f"{root}/kpis")
    step = refresh_step(bars, kpis)
    cols = [f.name for f in KPI_SCHEMA.fields]
    for batch in batches:
        step(spark.createDataFrame(batch, schema))
        want = kpi_table(bars.bars().select("ticker", "date", "open", "high", "low", "close", "volume"))
        assert_same_rows(rows_of_spark(kpis.kpis()), rows_of_spark(want.select(*cols)))
    seqs = kpis.read().where("ticker = 'G'").orderBy("date").select("seq").collect()
    assert [r.seq for r in seqs] == list(range(1, len(gap_days) + 1))
