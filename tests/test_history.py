"""States of bars, changes between refreshes, and stored versions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.test_stored_tables import landed
from tickwise.operators import history
from tickwise.operators.bars import latest_deliveries
from tickwise.plans import refresh
from tickwise.plans.catalog import JOBS
from tickwise.plans.history import quarterly_versions
from tickwise.plans.incremental import incremental_batches, upsert_batches
from tickwise.plans.inputs import Inputs
from tickwise.sources.feed import feed_deliveries

BAR = ["ticker", "date", "open", "high", "low", "close", "volume"]


def rows(df, *columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_any_past_state_is_one_filter(spark, sf001):
    deliveries = Inputs(spark, sf001).deliveries
    spans = history.bars_as_of(deliveries).cache()
    for moment in ("2017-05-04 03:02:01", "2021-11-30 12:00:00", "2030-01-01 00:00:00"):
        at = F.lit(f"{moment} UTC").cast("timestamp")
        known = spans.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        assert rows(known, *BAR) == rows(latest_deliveries(deliveries.where(F.col("landed_at") <= at)), *BAR)


def test_equal_values_begin_no_new_state(spark):
    feed = landed(spark, *[("A", 1, close, f"f{hour}", hour) for hour, close in enumerate([5.0, 5.0, 7.0, 7.0, 5.0])], ("A", 1, 9.0, "f", 0))
    got = history.bars_as_of(feed_deliveries(feed)).orderBy("valid_from").collect()
    assert [(r.valid_from.hour, r.valid_to and r.valid_to.hour, r.close) for r in got] == [(0, 2, 5.0), (2, 4, 7.0), (4, None, 5.0)]


def test_changes_turn_the_old_table_into_the_new(spark):
    old = spark.createDataFrame([("A", 1, 1.0, 1.0), ("A", 2, None, 2.0), ("A", 3, 3.0, 3.0), ("B", 1, 4.0, None)], "ticker string, date int, close double, rsi double")
    new = spark.createDataFrame([("A", 1, 1.0, 1.0 + 1e-12), ("A", 2, None, 2.5), ("B", 1, 4.0, 0.0), ("C", 1, None, None)], old.schema)
    got = {(r.ticker, r.date): (r.change, r.close, r.rsi) for r in history.table_changes(old, new, close=("rsi",)).collect()}
    assert got == {("A", 2): ("update", None, 2.5), ("A", 3): ("delete", None, None), ("B", 1): ("update", 4.0, 0.0), ("C", 1): ("insert", None, None)}


def test_changed_kpis_compare_what_each_run_published(spark, sf001, tmp_path):
    runs = dt.date(2025, 12, 1), dt.date(2026, 1, 1)
    tables = []
    for run in runs:  # a folder that holds only what had landed
        folder = tmp_path / str(run)
        folder.mkdir()
        for name in ("index_frames", "watchlist"):
            os.symlink(os.path.join(sf001, f"{name}.parquet"), folder / f"{name}.parquet")
        feed = spark.read.parquet(os.path.join(sf001, "bar_feed.parquet"))
        feed.where(F.col("landed_at") < F.lit(f"{run} 08:00:00 UTC").cast("timestamp")).write.parquet(str(folder / "bar_feed.parquet"))
        refresh.publish_tables(spark, str(folder), run)
        tables.append({(r.ticker, r.date): r for r in refresh.transform_clean(spark, str(folder), run).collect()})
    old, new = tables
    changes = {(r.ticker, r.date): r for r in JOBS["changed_kpis"](spark, sf001).collect()}
    kinds = {k: r.change for k, r in changes.items()}
    assert {k for k, c in kinds.items() if c == "insert"} == new.keys() - old.keys()
    assert {k for k, c in kinds.items() if c == "delete"} == old.keys() - new.keys()
    assert {k for k, c in kinds.items() if c == "update"} <= old.keys() & new.keys()
    assert "update" in kinds.values()
    for k in old.keys() & new.keys() - changes.keys():
        assert [x is None for x in old[k]] == [x is None for x in new[k]]
        assert [x for x in old[k][2:] if x is not None] == pytest.approx([x for x in new[k][2:] if x is not None], rel=2e-9, abs=2e-9)


def files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_expired_versions_leave_the_disk_and_kept_ones_stay_readable(spark, tmp_path):
    quarters = [dt.datetime(2024 + i // 4, 1 + i % 4 * 3, 5) for i in range(6)]
    feed = None
    for i, at in enumerate(quarters):
        part = landed(spark, ("A", -200, 10.0 + i, f"f{i}", 1), ("B", i, 5.0, f"f{i}", 1)).withColumn("landed_at", F.lit(at.replace(tzinfo=dt.timezone.utc)))
        feed = part if feed is None else feed.union(part)
    for _ in range(2):  # the second run has nothing new
        table = quarterly_versions(spark, feed, f"{tmp_path}/v", keep=2).table
        assert list(table.versions().values()) == ["2025-01-01", "2025-04-01"]
        closes = [sorted((r.ticker, r.close) for r in table.read(entry=e).collect()) for e in table.versions()]
        assert closes == [[("A", 14.0)] + [("B", 5.0)] * 5, [("A", 15.0)] + [("B", 5.0)] * 6]
        with pytest.raises(ValueError):
            table.read(entry=min(table.versions()) - 1)
        left = files(f"{tmp_path}/v/bars/data")
    # Two versions of A's year; B's year is shared or replaced with them.
    assert len(left) <= 4 and files(f"{tmp_path}/v/bars/data") == left


def test_disk_use_stays_level_and_repeated_rows_write_nothing(spark, tmp_path):
    feed = landed(spark, *[(s, d, 10.0 + d % 7, f"f{d}", 1) for s in "AB" for d in range(12)])
    feed = feed.withColumn("landed_at", F.col("bar_date").cast("timestamp") + F.expr("INTERVAL 1 DAY"))
    store = upsert_batches(spark, feed, f"{tmp_path}/u", batches=12)
    assert len(store.table.versions()) == 3
    assert len(files(f"{tmp_path}/u/bars/data")) <= 3 * 2
    before = files(f"{tmp_path}/u/bars")
    upsert_batches(spark, feed, f"{tmp_path}/u", batches=12)
    assert files(f"{tmp_path}/u/bars") == before
    incremental_batches(spark, feed, f"{tmp_path}/i", batches=2)
    before = files(f"{tmp_path}/i/kpis") | files(f"{tmp_path}/i/bars")
    again = feed.withColumn("source_file", F.lit("sent again")).where("bar_date > '2025-01-10'")
    incremental_batches(spark, feed.union(again), f"{tmp_path}/i", batches=1)
    assert files(f"{tmp_path}/i/kpis") == {f for f in before if "/kpis/" in f}


def test_data_sets_and_folders_keep_their_own_tables(spark, sf001):
    JOBS["publish_datasets"](spark, sf001)
    name = f"{refresh.schema_of(sf001, 'stocks')}.kpis"
    before = spark.table(name).count()
    folder = refresh.last_publication(spark, f"{refresh._root(spark, sf001, refresh.config.DEFAULT_AS_OF, 'datasets/stocks')}/tables")
    JOBS["publish_tables"](spark, sf001)
    assert spark.table(name).count() == before > 0
    assert spark.table("kpis").count() == spark.table(f"{refresh.schema_of(sf001)}.kpis").count() > before
    for _ in range(3):
        JOBS["publish_datasets"](spark, sf001)
    assert len(os.listdir(os.path.dirname(folder).removeprefix("file:"))) <= 4
