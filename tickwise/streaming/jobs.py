"""Streaming jobs over the landed feed and the request log.

Exactly-once comes from two rules: the stream's offsets live in the
checkpoint folder, and every batch step is idempotent (upserts keep the
latest delivery per key, tail recomputes replace whole tails, per-batch
outputs overwrite their own batch partition), so replaying a batch that
failed half-way gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tickwise.functions import unix_day
from tickwise.operators.quality import FEED_COLUMNS, rejection_reason
from tickwise.operators.views import SNAPSHOT_COLUMNS, latest_rows, rsi_zone_changes
from tickwise.plans.incremental import refresh_step, store_indicators
from tickwise.session import ensure_checkpoint_dir
from tickwise.sources.bar_store import BarStore
from tickwise.sources.feed import feed_deliveries
from tickwise.sources.kpi_store import KpiStore
from tickwise.sources.versions import PARTITION_COLUMNS, VersionedTable, partitions_of
from tickwise.streaming.sources import feed_stream, request_stream

_MICROS_PER_DAY = 86_400_000_000


def _run(stream: DataFrame, checkpoint: str, batch_fn, continuous: bool = False):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    if continuous:
        return writer.start()
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q


class _TickerTable:
    """Small table keyed by ticker whose rows for given tickers are replaced."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, buckets: int = 16):
        self.buckets, self.table = buckets, VersionedTable(spark, path, schema)

    def rows(self) -> DataFrame:
        return self.table.read().select(*self.table.columns)

    def replace(self, tickers: DataFrame, rows: DataFrame, keep=None) -> None:
        """Rows of ``tickers`` (optionally only those matching ``keep``'s
        complement) become ``rows``. Partitioned by ticker bucket alone."""

        def keyed(df: DataFrame) -> DataFrame:
            return df.withColumns(
                {"year": F.lit(0), "bucket": F.pmod(F.xxhash64("ticker"), F.lit(self.buckets)).cast("int")}
            )

        t = tickers.select("ticker").distinct()
        parts = partitions_of(keyed(t))
        if parts:
            old = self.table.read(parts)
            kept = old.join(t, "ticker", "left_anti") if keep is None else keep(old)
            new = keyed(kept.select(*self.table.columns).unionByName(rows.select(*self.table.columns)))
            self.table.replace(new.hint("rebalance", *PARTITION_COLUMNS), parts)


def stream_upsert_bars(spark: SparkSession, feed_path: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Keeps the stored bars table current from the landed-file stream."""
    ensure_checkpoint_dir(spark)
    store = BarStore(spark, f"{root}/bars")
    def batch(df: DataFrame, _):
        store.merge(feed_deliveries(df)).unpersist()

    _run(feed_stream(spark, feed_path, files_per_batch), f"{root}/_stream", batch)
    return store.bars()


def stream_kpis(spark: SparkSession, feed_path: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Maintains the indicator table as bars stream in (tails recomputed)."""
    ensure_checkpoint_dir(spark)
    bars, kpis = BarStore(spark, f"{root}/bars"), KpiStore(spark, f"{root}/kpis")
    step = refresh_step(bars, kpis)
    _run(feed_stream(spark, feed_path, files_per_batch), f"{root}/_stream", lambda df, _: step(feed_deliveries(df)))
    return kpis.kpis()


SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("daily_return", T.DoubleType()),
        T.StructField("sharpe_ratio", T.DoubleType()),
        T.StructField("volatility_30d", T.DoubleType()),
        T.StructField("max_drawdown", T.DoubleType()),
    ]
)


def stream_latest_snapshot(spark: SparkSession, feed_path: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Keeps each ticker's latest snapshot current as bars stream in."""
    ensure_checkpoint_dir(spark)
    bars, kpis = BarStore(spark, f"{root}/bars"), KpiStore(spark, f"{root}/kpis")
    snap = _TickerTable(spark, f"{root}/snapshot", SNAPSHOT_SCHEMA)
    step = refresh_step(bars, kpis)

    def batch(df: DataFrame, _):
        d = feed_deliveries(df)
        step(d)
        touched = d.groupBy("ticker").agg(F.min("date").alias("date")).cache()  # a row for each ticker, never the batch
        first = touched.agg(F.min("date")).first()[0]
        # A changed ticker's latest row is at or after its earliest changed
        # date, so only the partitions from that year on are read.
        recent = kpis.read().where(F.col("year") >= first.year) if first is not None else kpis.read()
        fresh = latest_rows(recent.join(touched, "ticker", "left_semi")).select(*SNAPSHOT_COLUMNS)
        snap.replace(touched, fresh)
        touched.unpersist()

    _run(feed_stream(spark, feed_path, files_per_batch), f"{root}/_stream", batch)
    return snap.rows()


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("rsi", T.DoubleType()),
        T.StructField("zone", T.StringType()),
        T.StructField("previous_zone", T.StringType()),
    ]
)


def _series_from_changes(kpis: KpiStore, changes: DataFrame) -> DataFrame:
    """Stored indicator rows of the changed tickers, enough to find zone
    changes from each ``from_date`` on: the partitions from the year before
    the earliest change when they hold the row before ``from_date`` (or the
    series' first row), the whole history otherwise."""
    changes = changes.drop("bucket")
    first = changes.agg(F.min("from_date")).first()[0]
    store = kpis.read().join(changes.select("ticker"), "ticker", "left_semi")
    if first is None:
        return store
    recent = store.where(F.col("year") >= first.year - 1)
    seen = recent.join(changes, "ticker").groupBy("ticker").agg(
        F.max((F.col("date") < F.col("from_date")).cast("int")).alias("_before"), F.min("seq").alias("_min_seq")
    )
    ok = seen.where((F.col("_before") == 1) | (F.col("_min_seq") == 1)).select("ticker")
    rest = changes.select("ticker").join(ok, "ticker", "left_anti")
    out = recent.join(ok, "ticker", "left_semi")
    if rest.limit(1).count() > 0:
        out = out.unionByName(store.join(rest, "ticker", "left_semi"))
    return out


def stream_rsi_alerts(spark: SparkSession, feed_path: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Alerts for RSI entering overbought or oversold, restated on corrections.

    A batch changing a ticker from date ``d`` on retracts that ticker's
    alerts dated ``d`` or later and restates them from the new indicators.
    """
    ensure_checkpoint_dir(spark)
    bars, kpis = BarStore(spark, f"{root}/bars"), KpiStore(spark, f"{root}/kpis")
    alerts = _TickerTable(spark, f"{root}/alerts", ALERT_SCHEMA)

    def batch(df: DataFrame, _):
        incoming = bars.merge(feed_deliveries(df))
        changes = incoming.groupBy("ticker", "bucket").agg(F.min("date").alias("from_date")).cache()
        store_indicators(bars, kpis, changes)
        series = _series_from_changes(kpis, changes)
        fresh = (
            rsi_zone_changes(series)
            .where(F.col("zone").isin("overbought", "oversold"))
            .join(changes.drop("bucket"), "ticker")
            .where(F.col("date") >= F.col("from_date"))
        )
        c = changes.select(F.col("ticker").alias("_t"), "from_date")

        def keep(old: DataFrame) -> DataFrame:
            return old.join(c, (old["ticker"] == c["_t"]) & (old["date"] >= c["from_date"]), "left_anti")

        alerts.replace(changes, fresh, keep)
        changes.unpersist()
        incoming.unpersist()

    _run(feed_stream(spark, feed_path, files_per_batch), f"{root}/_stream", batch)
    return alerts.rows()


def stream_late_bar_filter(
    spark: SparkSession, feed_path: str, root: str, max_delay_days: int = 7, files_per_batch: int | None = None
) -> DataFrame:
    """Bars built from rows landed at most ``max_delay_days`` after their date.

    Late rows are dropped and counted per batch into ``late_counts`` (one
    partition per batch id, overwritten on replay).
    """
    ensure_checkpoint_dir(spark)
    store = BarStore(spark, f"{root}/bars")
    limit = (unix_day(F.to_date("bar_date")).cast("long") + F.lit(max_delay_days)) * F.lit(_MICROS_PER_DAY)
    on_time = F.unix_micros("landed_at") <= limit

    def batch(df: DataFrame, batch_id: int):
        tagged = df.withColumn("_on_time", on_time)  # read twice, as a copy in memory is larger than the files
        store.merge(feed_deliveries(tagged.where("_on_time"))).unpersist()
        (
            tagged.where(~F.col("_on_time"))
            .agg(F.count(F.lit(1)).alias("late_rows"))
            .withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(f"{root}/late_counts")
        )

    _run(feed_stream(spark, feed_path, files_per_batch), f"{root}/_stream", batch)
    return store.bars().select("ticker", "date", "open", "high", "low", "close", "volume")


def stream_validate_bars(spark: SparkSession, feed_path: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Quarantines unfit rows as they stream in, each with its first failed rule.

    The quarantine is a Parquet file sink: its commit log makes each batch's
    files appear exactly once, also across restarts.
    """
    tagged = feed_stream(spark, feed_path, files_per_batch).withColumn("reason", rejection_reason())
    bad = tagged.where(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")
    q = (
        bad.writeStream.format("parquet")
        .option("path", f"{root}/quarantine")
        .option("checkpointLocation", f"{root}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/quarantine")


def stream_request_counts(spark: SparkSession, requests_path: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Hourly requests and distinct sessions per page from the request stream.

    Each batch writes its counts per (hour, page, session) into a partition of its
    own, which a replay of the batch writes anew. The hourly totals are summed up
    from all batches, so a request counts however late it arrives.
    """
    path = f"{root}/session_counts"
    schema = "window_start timestamp, page string, session_id string, rows long, batch long"

    def batch(df: DataFrame, batch_id: int):
        hour = F.window("requested_at", "1 hour")["start"].alias("window_start")
        counts = df.groupBy(hour, "page", "session_id").agg(F.count(F.lit(1)).alias("rows"))
        counts.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    _run(request_stream(spark, requests_path, files_per_batch), f"{root}/_stream", batch)
    try:
        counts = spark.read.schema(schema).parquet(path)
    except AnalysisException:
        counts = spark.createDataFrame([], schema)
    return (
        counts.groupBy("window_start", "page", "session_id")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("window_start", "page")
        .agg(F.sum("rows").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("sessions"))
    )
