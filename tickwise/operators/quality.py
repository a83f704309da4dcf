"""Data-quality reports over the landed feed.

All of them are grouped aggregates or joins on keys with bounded groups:
``(ticker, date)`` (a few deliveries each, the hot benchmark key reduced by
map-side partial aggregation), ``source_file`` (one landed file) or the
trading calendar (one row per date, broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise import config
from tickwise.functions import nan_to_null, utc_date
from tickwise.operators.bars import lookback_filter

FEED_COLUMNS = ("symbol", "bar_date", "open", "high", "low", "close", "volume", "source_file", "landed_at")


def rejection_reason() -> F.Column:
    """First rule a landed row fails, or NULL when it is fit for the indicators."""
    close, high, low = F.col("close"), F.col("high"), F.col("low")
    return (
        F.when(close.isNull() | F.isnan(close), F.lit("missing_close"))
        .when(close <= 0, F.lit("nonpositive_close"))
        .when(high.isNotNull() & low.isNotNull() & (high < low), F.lit("high_below_low"))
    )


def validate_bars(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits landed rows into (quarantined with ``reason``, passed unchanged)."""
    tagged = feed.withColumn("reason", rejection_reason())
    bad = tagged.where(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")
    good = tagged.where(F.col("reason").isNull()).select(*FEED_COLUMNS)
    return bad, good


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Landed files in which some row occurs more than once.

    Grouping treats NaN as equal to NaN, as the file copies are.
    """
    copies = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        copies.groupBy("source_file")
        .agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.max("_n").alias("_max"),
        )
        .where(F.col("_max") > 1)
        .select("source_file", "rows", "distinct_rows")
    )


def bar_revisions(deliveries: DataFrame) -> DataFrame:
    """Bars whose close differs across deliveries: first and final value.

    ``deliveries`` is the landed feed in bar form (NaN already NULL). A file
    holds at most one bar per ticker and date, so rows equal in
    ``(ticker, date, source_file)`` are copies; the first aggregate keeps one
    per file, the second compares the files of each bar. A bar has more than
    one distinct close when its smallest and largest closes differ, or when
    NULL and non-NULL closes mix, so no distinct count is needed. Both
    aggregates combine map-side before their shuffles.
    """
    per_file = deliveries.groupBy("ticker", "date", "source_file").agg(
        F.max(F.struct("landed_at", "close")).alias("_f")
    ).select("ticker", "date", "source_file", F.col("_f.landed_at").alias("landed_at"), F.col("_f.close").alias("close"))
    revised = (F.col("_lo") < F.col("_hi")) | ((F.col("_with_close") > 0) & (F.col("_with_close") < F.col("deliveries")))
    return (
        per_file.groupBy("ticker", "date")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count("close").alias("_with_close"),
            F.min("close").alias("_lo"),
            F.max("close").alias("_hi"),
            F.min(F.struct("landed_at", "source_file", "close")).alias("_first"),
            F.max(F.struct("landed_at", "source_file", "close")).alias("_last"),
        )
        .where(revised)
        .select(
            "ticker",
            "date",
            "deliveries",
            F.col("_first.close").alias("first_close"),
            F.col("_last.close").alias("latest_close"),
        )
    )


def late_arrivals(deliveries: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per ticker: bars, bars first landed more than N days late, worst delay."""
    first = deliveries.groupBy("ticker", "date").agg(F.min("landed_at").alias("_first"))
    lag = F.datediff(utc_date("_first"), F.col("date"))
    return (
        first.withColumn("_lag", lag)
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("bars"),
            F.count_if(F.col("_lag") > late_after_days).alias("late_bars"),
            F.max("_lag").cast("int").alias("max_lag_days"),
        )
    )


def market_calendar(bars: DataFrame, benchmark: str = config.BENCHMARK_TICKER) -> DataFrame:
    """Trading dates: those on which the benchmark has a bar (one row each)."""
    return bars.where(F.col("ticker") == benchmark).select("date").distinct()


def calendar_gaps(bars: DataFrame, benchmark: str = config.BENCHMARK_TICKER) -> DataFrame:
    """Trading dates strictly inside each ticker's span on which it has no bar.

    The calendar holds one row per trading date (bounded by the span of
    years), so it is broadcast; each ticker's span is expanded to its days
    where the ticker's rows live.
    """
    cal = F.broadcast(market_calendar(bars, benchmark).withColumnRenamed("date", "missing_date"))
    spans = bars.groupBy("ticker").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    inside = spans.where(F.datediff("_last", "_first") > 1).select(
        "ticker",
        F.explode(F.sequence(F.date_add("_first", 1), F.date_sub("_last", 1))).alias("missing_date"),
    )
    trading = inside.join(cal, "missing_date", "left_semi")
    have = bars.select("ticker", F.col("date").alias("missing_date"))
    return trading.join(have, ["ticker", "missing_date"], "left_anti").select("ticker", "missing_date")


def benchmark_consistency(
    bars: DataFrame, index_frame: DataFrame, benchmark: str = config.BENCHMARK_TICKER
) -> DataFrame:
    """Dates on which the index frame and the feed disagree on the benchmark close.

    Both sides hold at most one row per date. NULL or absent differs from a
    value; two NULLs agree.
    """
    suffix = benchmark.lstrip("^").lower()
    frame = index_frame.select(
        F.to_date("date").alias("date"), nan_to_null(F.col(f"close_{suffix}")).alias("frame_close")
    )
    feed = bars.where(F.col("ticker") == benchmark).select("date", F.col("close").alias("feed_close"))
    return (
        frame.join(feed, "date", "full_outer")
        .where(~F.col("frame_close").eqNullSafe(F.col("feed_close")))
        .select("date", "frame_close", "feed_close")
    )


def feed_freshness(bars_with_delivery: DataFrame) -> DataFrame:
    """Per ticker: span of its bars, bar count and when data last landed.

    The chosen delivery of each bar is its latest, so the latest over a
    ticker's bars is the latest over all its landed rows.
    """
    return bars_with_delivery.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.max("landed_at").alias("last_landed_at"),
    )


def watchlist_coverage(bars: DataFrame, watchlist: DataFrame, as_of, days: int = config.LOOKBACK_DAYS) -> DataFrame:
    """Bars per tracked ticker in the lookback window, tickers without any included."""
    per = (
        lookback_filter(bars, as_of, days)
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("bars"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    )
    return watchlist.join(per, "ticker", "left").select(
        "ticker",
        "position",
        F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
        "first_date",
        "last_date",
    )


def table_row_counts(feed: DataFrame, bars: DataFrame) -> DataFrame:
    """Rows landed, distinct landed rows, bars and tickers, as one small table.

    Two passes: the landed rows grouped into copies give both landed and
    distinct counts; the bars give their count and their distinct tickers.
    """
    copies = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    landed = copies.agg(
        F.sum("_n").cast("bigint").alias("landed_rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )
    per_ticker = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("_n"))
    panel = per_ticker.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("bars"), F.count(F.lit(1)).cast("bigint").alias("tickers")
    )

    def unpivot(df: DataFrame, names: list[str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(n).alias("measure"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("value")) for n in names])
        return df.select(F.explode(pairs).alias("m")).select("m.measure", "m.value")

    return unpivot(landed, ["landed_rows", "distinct_rows"]).unionByName(unpivot(panel, ["bars", "tickers"]))
