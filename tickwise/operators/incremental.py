"""Recomputing indicators from the earliest changed date of each ticker.

When bars of a ticker change from date ``d`` on, its indicators before ``d``
stay valid. Rows from ``d`` on are recomputed from the ``CONTEXT_ROWS`` rows
before ``d`` (the longest rolling window plus the lag) and the stored bars
from ``d`` on, with the running peak of all earlier rows carried in, so the
result equals a full recompute.

The stored indicator rows keep each row's running ``peak`` and its position
``seq`` in the series. That lets a batch take the context rows and the
prior peak from the stored indicators of the year before ``d`` onward, so a
daily batch reads only recent partitions. A ticker whose context does not
fit in that range (a long gap before ``d``, or no earlier rows found) is
recomputed from its whole stored history instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise import config
from tickwise.operators.indicators import kpi_table
from tickwise.sources.versions import BUCKETS, with_partition

# Rows before the first changed date that the windows can reach: the longest
# rolling window over returns (30) needs one more close for the first return.
CONTEXT_ROWS = max(config.MA_LONG_ROWS, config.VOLATILITY_ROWS, config.RSI_ROWS) + 1

# Parts that the tickers of a bucket are dealt into, and the rows from which a part is divided further.
PARTS = 8
PART_ROWS = 500_000

BAR_COLS = ["ticker", "date", "open", "high", "low", "close", "volume"]


def _tails(window_rows: DataFrame, buckets: int = BUCKETS, rows: int = 0) -> DataFrame:
    """Indicators over ``window_rows`` (bar columns, ``from_date``,
    ``_prior_peak``, ``_seq_base``), kept from ``from_date`` on, with the
    running ``peak`` and the series position ``seq``. ``rows`` tells about how many there are."""
    # Tickers are dealt by the bucket that stores them, so each task writes to few partitions.
    series = ["bucket", "_part", "ticker"]
    dealt = with_partition(window_rows.select(*BAR_COLS, "from_date", "_prior_peak", "_seq_base"), buckets).drop("year")
    dealt = dealt.withColumn("_part", F.pmod(F.hash("ticker"), F.lit(max(PARTS, rows // (buckets * PART_ROWS))))).repartition("bucket", "_part")
    w = Window.partitionBy(*series).orderBy("date")
    kpis = kpi_table(
        dealt,
        key=series,
        prior_peak="_prior_peak",
        peak_out="peak",
    ).withColumn("seq", (F.col("_seq_base") + F.row_number().over(w)).cast("long"))
    return kpis.where(F.col("date") >= F.col("from_date")).drop("from_date", "_seq_base", "bucket", "_part")


def recompute_full(bars: DataFrame, changes: DataFrame, rows: int = 0) -> DataFrame:
    """Tails of the changed tickers from their whole stored bar history, of about ``rows`` rows if known."""
    touched = bars.select(*BAR_COLS).join(F.broadcast(changes), "ticker")
    return _tails(touched.withColumns({"_prior_peak": F.lit(None).cast("double"), "_seq_base": F.lit(0)}), rows=rows)


def recompute_tail(bars: DataFrame, kpis: DataFrame, changes: DataFrame) -> DataFrame:
    """Indicator rows of each changed ticker from its ``from_date`` on.

    ``bars``: stored bars (with ``year`` and ``bucket``); ``kpis``: stored indicators
    with ``peak``, ``seq`` and ``year``; ``changes``: ``ticker, bucket, from_date``.

    A ticker whose change lies in the batch's last two years (daily bars and recent
    fixes) reads the stores from the year before on; only tickers changed further
    back read their whole history, from the buckets that hold them.
    """
    last = changes.agg(F.max("from_date")).first()[0]
    if last is None:
        return recompute_full(bars, changes.drop("bucket"))
    is_recent = F.year("from_date") >= last.year - 1
    recent, old = changes.where(is_recent), changes.where(~is_recent)
    tails = _recompute_recent(bars, kpis, recent, recent.agg(F.min("from_date")).first()[0].year)
    return tails.unionByName(_whole_history(bars, old))


def _whole_history(bars: DataFrame, changes: DataFrame) -> DataFrame:
    buckets = [r[0] for r in changes.select("bucket").distinct().collect()]
    return recompute_full(bars.where(F.col("bucket").isin(buckets)), changes.drop("bucket"))


def _recompute_recent(bars: DataFrame, kpis: DataFrame, changes: DataFrame, min_year: int) -> DataFrame:
    ch = changes.drop("bucket").withColumn("_y0", F.year("from_date") - 1)
    recent = kpis.where(F.col("year") >= min_year - 1)
    near = recent.join(F.broadcast(ch), "ticker").where((F.col("date") < F.col("from_date")) & (F.col("year") >= F.col("_y0")))
    newest_first = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    ctx = near.withColumn("_k", F.row_number().over(newest_first)).where(F.col("_k") <= CONTEXT_ROWS)
    status = ctx.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("seq").alias("_min_seq"),
        F.max_by("peak", "date").alias("_prior_peak"),
    )
    complete = status.where((F.col("_n") >= CONTEXT_ROWS) | (F.col("_min_seq") == 1))
    fast = changes.join(complete, "ticker", "inner")
    slow = changes.join(complete.select("ticker"), "ticker", "left_anti")

    new_bars = bars.where(F.col("year") >= min_year)
    after = new_bars.select(*BAR_COLS).join(F.broadcast(fast.select("ticker", "from_date")), "ticker").where(
        F.col("date") >= F.col("from_date")
    )
    ctx_rows = ctx.join(F.broadcast(fast.select("ticker")), "ticker", "left_semi").select(*BAR_COLS, "from_date")
    fast_rows = (
        ctx_rows.unionByName(after)
        .join(F.broadcast(fast.select("ticker", "_prior_peak", (F.col("_min_seq") - 1).alias("_seq_base"))), "ticker")
    )
    tails = _tails(fast_rows)
    return tails.unionByName(_whole_history(bars, slow))
