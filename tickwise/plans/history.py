"""What was known when: states of bars, changes between refreshes, and stored versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import history
from tickwise.operators.indicators import kpi_table
from tickwise.plans.incremental import ProgressLog, landed_between
from tickwise.plans.inputs import Inputs
from tickwise.plans.refresh import raw_bars
from tickwise.session import job_dir
from tickwise.sources.bar_store import BarStore
from tickwise.sources.feed import feed_deliveries


def bars_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each bar was ever in, with the time span in which it was the known one."""
    return history.bars_as_of(Inputs(spark, data_dir).deliveries)


def changed_kpis(
    spark: SparkSession, data_dir: str, old_run: dt.date = dt.date(2025, 12, 1), new_run: dt.date = dt.date(2026, 1, 1)
) -> DataFrame:
    """What to insert, update and delete in a copy of the ``kpis`` table of ``old_run`` to get that of ``new_run``.

    Each run sees the rows landed before 08:00 UTC on its date. Index frames carry no landing
    time and count as landed.
    """

    def published(run: dt.date) -> DataFrame:
        start = dt.datetime.combine(run, dt.time(8), dt.timezone.utc)
        return kpi_table(raw_bars(Inputs(spark, data_dir, landed_before=start), run))

    return history.table_changes(published(old_run), published(new_run))


def _utc_quarter(landed_at: str = "landed_at") -> F.Column:
    """First day of the calendar quarter, in UTC whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(landed_at) / 86_400_000_000).cast("int")), "quarter")


def _micros(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * 86_400_000_000


def quarterly_versions(spark: SparkSession, feed: DataFrame, root: str, keep: int) -> BarStore:
    """The bars table built in one batch for each calendar quarter of landings, ``keep`` versions of it kept.

    Versions are labelled with the first day of their quarter. A later run takes up where the
    last one ended, so with nothing new it writes and deletes nothing.
    """
    store, log = BarStore(spark, f"{root}/bars", kept_versions=keep), ProgressLog(spark, f"{root}/progress")
    done, mark = log.last()
    left = landed_between(feed, mark, None, with_lower=True)
    quarters = sorted(r[0] for r in left.select(_utc_quarter().alias("q")).distinct().collect())
    for n, quarter in enumerate(quarters, 1):
        after = (quarter.replace(day=1) + dt.timedelta(days=100)).replace(day=1)
        landed = landed_between(left, _micros(quarter) - 1, _micros(after) - 1)
        store.merge(feed_deliveries(landed), label=str(quarter)).unpersist()
        log.record(done + n, _micros(quarter))  # the last quarter may still grow
    store.table.expire(keep)
    return store


def expire_versions(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """Keep the newest ``keep`` quarterly versions of the bars table, delete the others, and report those left.

    Rows and volume are counted from what each version still holds.
    """
    store = quarterly_versions(spark, Inputs(spark, data_dir).feed, job_dir(spark, data_dir, f"expire_versions/{keep}"), keep)
    report = None
    for entry, quarter in store.table.versions().items():
        totals = store.table.read(entry=entry).agg(F.count(F.lit(1)).alias("bars"), F.sum("volume").alias("volume"))
        row = totals.select(F.lit(quarter).cast("date").alias("batch_quarter"), "bars", "volume")
        report = row if report is None else report.union(row)
    return spark.createDataFrame([], "batch_quarter date, bars long, volume long") if report is None else report
