"""Upserts and incremental indicator refreshes over landed batches.

The landed feed is processed in batches by ``landed_at``. After each batch
the upper ``landed_at`` bound is appended to a progress log; a later run resumes
at the last recorded bound, that instant included, since more files may have landed in it. A batch interrupted before its bound
was recorded is processed again, which changes nothing because every merge
keeps the latest delivery per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tickwise.operators.incremental import recompute_full, recompute_tail
from tickwise.plans.inputs import Inputs
from tickwise.session import job_dir
from tickwise.sources.bar_store import BarStore
from tickwise.sources.feed import feed_deliveries
from tickwise.sources.kpi_store import KpiStore

PROGRESS_SCHEMA = T.StructType(
    [T.StructField("batch", T.LongType(), False), T.StructField("landed_upto_micros", T.LongType(), False)]
)


class ProgressLog:
    """Append-only log of processed ``landed_at`` bounds."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def last(self) -> tuple[int, int | None]:
        """Last batch number and its ``landed_at`` bound (microseconds since epoch)."""
        try:
            row = self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.path).agg(
                F.max("batch").alias("b"), F.max("landed_upto_micros").alias("u")
            ).first()
        except AnalysisException:
            return -1, None
        return (-1 if row["b"] is None else int(row["b"])), row["u"]

    def record(self, batch: int, upto: int) -> None:
        self.spark.createDataFrame([(batch, upto)], PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.path
        )


def landing_bounds(feed: DataFrame, batches: int) -> list[int]:
    """Upper ``landed_at`` bounds splitting the feed into about ``batches`` batches.

    Bounds are approximate quantiles of ``landed_at`` (one small aggregate);
    the last bound is the latest landing, so every row falls in a batch.
    All rows of a landed file share ``landed_at``, so files are never split.
    """
    qs = [i / batches for i in range(1, batches)]
    micros = F.unix_micros("landed_at")
    row = feed.agg(
        F.percentile_approx(micros, qs, 10_000).alias("q") if qs else F.lit(None).alias("q"),
        F.max(micros).alias("m"),
    ).first()
    if row["m"] is None:
        return []
    return sorted(set([int(x) for x in (row["q"] or [])] + [int(row["m"])]))


def landed_between(feed: DataFrame, lower: int | None, upper: int | None, with_lower: bool = False) -> DataFrame:
    """Rows landed after ``lower``, or in that instant too, up to ``upper`` (microseconds since epoch).

    The bounds become timestamp literals, so the filter reaches the scan.
    """
    landed = F.col("landed_at")
    if upper is not None:
        feed = feed.where(landed <= F.timestamp_micros(F.lit(upper)))
    if lower is not None:
        after = F.timestamp_micros(F.lit(lower))
        feed = feed.where(landed >= after if with_lower else landed > after)
    return feed


def run_batches(spark: SparkSession, feed: DataFrame, log: ProgressLog, step, batches: int, stop_after: int | None = None) -> None:
    """Feeds each unprocessed landed batch to ``step(deliveries)`` and logs it."""
    done, mark = log.last()
    feed = landed_between(feed, mark, None, with_lower=True)
    mark = None
    for n, upper in enumerate(landing_bounds(feed, batches), 1):
        step(feed_deliveries(landed_between(feed, mark, upper)))
        log.record(done + n, upper)
        mark = upper
        if n == stop_after:
            return


def upsert_batches(spark: SparkSession, feed: DataFrame, root: str, batches: int = 4, stop_after: int | None = None) -> BarStore:
    store = BarStore(spark, f"{root}/bars")
    run_batches(spark, feed, ProgressLog(spark, f"{root}/progress"), store.merge, batches, stop_after)
    return store


def upsert_bars(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Merges every landed delivery into the stored bars table, batch by batch.

    Returns the stored table: one row per ``(ticker, date)`` with the latest
    delivery's values, ``landed_at`` and ``source_file``.
    """
    root = job_dir(spark, data_dir, "upsert_bars")
    return upsert_batches(spark, Inputs(spark, data_dir).feed, root, batches).bars()


def store_indicators(bar_store: BarStore, kpi_store: KpiStore, changes: DataFrame) -> None:
    """Recomputes the changed tickers' indicator rows; without stored ones to go on from, of their whole history.

    The first rows fill the partitions that the bars have, so they are written as they are
    computed, without a copy of the whole table in memory.
    """
    bars = bar_store.read()
    if not kpi_store.table.versions():
        sizes = bar_store.table.sizes()
        kpi_store.replace_tails(recompute_full(bars, changes.drop("bucket"), sum(sizes.values())), changes, sizes)
    else:
        kpi_store.replace_tails(recompute_tail(bars, kpi_store.read(), changes), changes)


def refresh_step(bar_store: BarStore, kpi_store: KpiStore):
    """One incremental step: upsert the batch, then recompute changed tails."""

    def step(deliveries: DataFrame) -> None:
        incoming = bar_store.merge(deliveries)
        changed = kpi_store.changed(incoming)  # compared with the indicators, so a stop after the merge loses nothing
        changes = changed.groupBy("ticker", "bucket").agg(F.min("date").alias("from_date")).cache()
        if not changes.isEmpty():
            store_indicators(bar_store, kpi_store, changes)
        changes.unpersist()
        incoming.unpersist()

    return step


def incremental_batches(spark: SparkSession, feed: DataFrame, root: str, batches: int = 4, stop_after: int | None = None) -> KpiStore:
    bars, kpis = BarStore(spark, f"{root}/bars"), KpiStore(spark, f"{root}/kpis")
    run_batches(spark, feed, ProgressLog(spark, f"{root}/progress"), refresh_step(bars, kpis), batches, stop_after)
    return kpis


def incremental_refresh(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Processes only newly landed rows and keeps the indicator table current.

    The final table equals the indicators recomputed over all bars.
    """
    root = job_dir(spark, data_dir, "incremental_refresh")
    return incremental_batches(spark, Inputs(spark, data_dir).feed, root, batches).kpis()
