"""Stored tables after a stop at any point, and files that land in the same instant."""

import datetime as dt

import pytest

from tickwise.operators.indicators import kpi_table
from tickwise.plans import refresh
from tickwise.plans.incremental import incremental_batches, refresh_step, upsert_batches
from tickwise.sources import versions
from tickwise.sources.bar_store import BarStore
from tickwise.sources.feed import feed_deliveries
from tickwise.sources.kpi_store import KPI_SCHEMA, KpiStore

FEED = "symbol string, bar_date timestamp_ntz, open double, high double, low double, close double, volume bigint, source_file string, landed_at timestamp"


def landed(spark, *rows):
    """Made-up bars: symbol, day of 2025, close, file, hour of landing."""
    day = dt.datetime(2025, 1, 1)
    data = [(s, day + dt.timedelta(d), 1.0, c, 1.0, c, 5, f, dt.datetime(2025, 6, 1, h)) for s, d, c, f, h in rows]
    return spark.createDataFrame(data, FEED)


class Stopped(Exception):
    pass


@pytest.mark.parametrize("point", ["before the data", "before the log"])
def test_a_stopped_write_loses_nothing(spark, tmp_path, monkeypatch, point):
    store = BarStore(spark, f"{tmp_path}/bars")
    first = landed(spark, ("A", 1, 10.0, "f1", 1), ("A", 2, 11.0, "f1", 1), ("B", 1, 5.0, "f1", 1))
    second = landed(spark, ("A", 2, 12.0, "f2", 2), ("A", 3, 13.0, "f2", 2))
    store.merge(feed_deliveries(first))
    before = sorted(store.bars().collect())

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as m:
        if point == "before the data":
            m.setattr(store.table, "replace", stop)
        else:
            m.setattr(type(spark), "createDataFrame", stop)
        with pytest.raises(Stopped):
            store.merge(feed_deliveries(second))
    assert sorted(store.bars().collect()) == before
    for _ in range(2):
        store.merge(feed_deliveries(second))
        assert {(r.ticker, r.date.day, r.close) for r in store.bars().collect()} == {("A", 2, 10.0), ("A", 3, 12.0), ("A", 4, 13.0), ("B", 2, 5.0)}


def test_a_file_landing_at_the_last_bound_is_not_lost(spark, tmp_path):
    feed = landed(spark, ("A", 1, 10.0, "f1", 1), ("A", 2, 11.0, "f2", 2))
    upsert_batches(spark, feed, f"{tmp_path}/u", batches=2)
    late = feed.union(landed(spark, ("B", 1, 7.0, "f3", 2)))
    assert upsert_batches(spark, late, f"{tmp_path}/u", batches=2).bars().where("ticker = 'B'").count() == 1


def test_an_old_fix_beside_recent_bars(spark, tmp_path):
    rows = [(s, d, 10.0 + d % 7, "f1", 1) for s in "AB" for d in range(-900, 0, 9)]
    feed = landed(spark, *rows)
    incremental_batches(spark, feed, f"{tmp_path}/i", batches=1)
    feed = feed.union(landed(spark, ("A", -882, 99.0, "f2", 2), ("B", 1, 12.0, "f3", 2)))
    kpis = incremental_batches(spark, feed, f"{tmp_path}/i", batches=1).kpis()
    columns = [f.name for f in KPI_SCHEMA.fields]
    bars = BarStore(spark, f"{tmp_path}/i/bars").bars()
    want = {tuple(None if v is None else round(v, 6) if isinstance(v, float) else v for v in r) for r in kpi_table(bars).select(columns).collect()}
    got = {tuple(None if v is None else round(v, 6) if isinstance(v, float) else v for v in r) for r in kpis.select(columns).collect()}
    assert got == want and len(got) == 201


def test_readers_see_the_last_finished_publication(spark, sf001, monkeypatch):
    kpis, pairs = refresh.scan_kpis(spark, sf001).count(), refresh.scan_correlations(spark, sf001).count()
    assert kpis and pairs
    monkeypatch.setattr(refresh, "extract", None)  # a scan needs no new run
    assert refresh.scan_kpis(spark, sf001).count() == kpis
    assert "bar_feed" not in refresh.scan_kpis(spark, sf001)._jdf.queryExecution().toString()
    assert refresh.scan_kpis(spark, sf001, ticker="'; --").count() == 0


def test_a_large_partition_gets_layers_and_is_not_written_anew(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "LAYERED_FROM", 0)
    monkeypatch.setattr(versions, "LAYERS", 3)
    store = BarStore(spark, f"{tmp_path}/bars")
    written = []
    for hour in range(1, 6):  # each batch corrects one of the bars and adds one
        store.merge(feed_deliveries(landed(spark, *[("A", d, 10.0 * hour + d, f"f{hour}", hour) for d in ((0, 1, 2, 3, 4, 5) if hour == 1 else (0, 5 + hour))])))
        written.append(store.table._log()[-1])
        assert {(r.date.day - 1, r.close) for r in store.bars().collect()} >= {(0, 10.0 * hour), (5 + hour if hour > 1 else 5, 10.0 * hour + (5 + hour if hour > 1 else 5))}
        assert store.bars().count() == 5 + hour
    assert [r["on_top"] for r in written[1:]] == [True, True, False, True]
    before = store.table.versions()
    store.merge(feed_deliveries(landed(spark, ("A", 0, 1.0, "f0", 1))))  # older than the stored bar
    assert store.table.versions() == before


def test_first_indicators_are_written_without_a_copy_in_memory(spark, tmp_path, monkeypatch):
    bars, kpis = BarStore(spark, f"{tmp_path}/bars"), KpiStore(spark, f"{tmp_path}/kpis")
    kept, replace = [], kpis.table.replace
    monkeypatch.setattr(kpis.table, "replace", lambda rows, *rest: (kept.append(rows.storageLevel.useMemory), replace(rows, *rest)))
    feed = landed(spark, ("A", 1, 10.0, "f1", 1), ("A", 2, 11.0, "f1", 1), ("A", 400, 12.0, "f1", 1), ("B", 1, 5.0, "f1", 1))
    refresh_step(bars, kpis)(feed_deliveries(feed))
    assert kept == [False]
    assert sorted(kpis.kpis().collect()) == sorted(kpi_table(bars.bars().drop("landed_at", "source_file")).collect())
    assert kpis.table.sizes() == bars.table.sizes()


def test_stored_files_take_less_space_than_spark_gives_them(spark, tmp_path):
    # Made-up file names, as long as those of a vendor.
    rows = [(f"T{i % 40}", i // 40, 10.0 + i % 97, f"landing/vendor=made-up/day={i // 40}/T{i % 40}/daily_T{i % 40}_{i}.parquet", 1) for i in range(8_000)]
    store = BarStore(spark, f"{tmp_path}/bars", buckets=1)
    store.merge(feed_deliveries(landed(spark, *rows))).unpersist()
    store.bars().coalesce(1).write.parquet(f"{tmp_path}/plain")
    size = lambda folder: sum(f.stat().st_size for f in (tmp_path / folder).rglob("*.parquet"))
    assert size("bars/data") < 0.9 * size("plain")
