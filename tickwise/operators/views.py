"""Dashboard views over the indicator table.

Per-ticker views filter on the ticker first; the filter is on the window's
partition key, so Catalyst pushes it below the windows and the dedup down to
the feed scan. "Latest row per ticker" is the row without a successor in the
ticker partitioning that the indicators already use, so it adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise import config
from tickwise.functions import rsi_zone_expr
from tickwise.operators.ranking import ordinal

SNAPSHOT_COLUMNS = ("ticker", "date", "close", "daily_return", "sharpe_ratio", "volatility_30d", "max_drawdown")


def ticker_history(kpis: DataFrame, ticker: str) -> DataFrame:
    """All indicator rows of one ticker with ``seq`` 1, 2, ... from the oldest."""
    w = Window.partitionBy("ticker").orderBy("date")
    return kpis.where(F.col("ticker") == F.lit(ticker)).withColumn("seq", F.row_number().over(w))


def price_trend_series(kpis: DataFrame, ticker: str) -> DataFrame:
    return ticker_history(kpis, ticker).select("date", "close", "ma7", "ma30", "seq")


def risk_series(kpis: DataFrame, ticker: str) -> DataFrame:
    return ticker_history(kpis, ticker).select("date", "rsi", "volatility_30d", "max_drawdown", "seq")


def latest_rows(kpis: DataFrame, key: str | list[str] = "ticker") -> DataFrame:
    """Each series' row with the latest date.

    The last row is the one without a successor in the series' own
    ``(key, date)`` order, so this reuses the sort of the indicator windows
    instead of sorting again by descending date. Dates are unique per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy("date")
    return kpis.withColumn("_next", F.lead("date").over(w)).where(F.col("_next").isNull()).drop("_next")


def latest_snapshot(kpis: DataFrame) -> DataFrame:
    """Latest close, return, Sharpe ratio, volatility and drawdown, unrounded."""
    return latest_rows(kpis).select(*SNAPSHOT_COLUMNS)


def with_zone(kpis: DataFrame) -> DataFrame:
    return kpis.withColumn("zone", rsi_zone_expr("rsi"))


def rsi_zone_counts(kpis: DataFrame) -> DataFrame:
    """Days per ticker in each RSI zone."""
    z = F.col("zone")
    return (
        with_zone(kpis)
        .groupBy("ticker")
        .agg(
            F.count_if(z == "overbought").alias("overbought"),
            F.count_if(z == "neutral").alias("neutral"),
            F.count_if(z == "oversold").alias("oversold"),
        )
    )


def rsi_zone_changes(kpis: DataFrame) -> DataFrame:
    """Rows whose zone differs from the ticker's previous row's zone."""
    w = Window.partitionBy("ticker").orderBy("date")
    return (
        with_zone(kpis)
        .withColumn("previous_zone", F.lag("zone").over(w))
        .where(F.col("previous_zone").isNotNull() & (F.col("zone") != F.col("previous_zone")))
        .select("ticker", "date", "rsi", "zone", "previous_zone")
    )


def ma_crossovers(kpis: DataFrame) -> DataFrame:
    """Days on which the short average crosses the long one.

    ``direction`` is 'up' (ma7 > ma30), 'down' (ma7 < ma30) or NULL; a row
    is a crossing when its direction differs from the last earlier non-NULL
    direction of the ticker.
    """
    short, long = f"ma{config.MA_SHORT_ROWS}", f"ma{config.MA_LONG_ROWS}"
    direction = F.when(F.col(short) > F.col(long), "up").when(F.col(short) < F.col(long), "down")
    before = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return (
        kpis.withColumn("direction", direction)
        .withColumn("_prev", F.last("direction", ignorenulls=True).over(before))
        .where(F.col("direction").isNotNull() & F.col("_prev").isNotNull() & (F.col("direction") != F.col("_prev")))
        .select("ticker", "date", "direction", short, long)
    )


def zone_alerts_latest(kpis: DataFrame) -> DataFrame:
    """Tickers whose latest RSI is overbought or oversold."""
    return (
        with_zone(latest_rows(kpis))
        .where(F.col("zone").isin("overbought", "oversold"))
        .select("ticker", "date", "rsi", "zone")
    )


def latest_sharpe_ranking(kpis: DataFrame) -> DataFrame:
    """Tickers ranked by their latest Sharpe ratio, best first, NULLs last."""
    latest = latest_rows(kpis).select("ticker", "date", "sharpe_ratio")
    return ordinal(latest, [F.col("sharpe_ratio").desc_nulls_last(), F.col("ticker").asc()], "rank")


def worst_drawdown(dd: DataFrame) -> DataFrame:
    """Lowest drawdown per ticker and the earliest date it was reached."""
    pick = F.min(F.when(F.col("max_drawdown").isNotNull(), F.struct("max_drawdown", "date")))
    return dd.groupBy("ticker").agg(pick.alias("w")).select(
        "ticker", F.col("w.max_drawdown").alias("worst_drawdown"), F.col("w.date").alias("worst_date")
    )


def drawdown_episodes(dd: DataFrame) -> DataFrame:
    """Periods below the running peak: start, trough and recovery dates.

    Rows with a NULL drawdown are skipped. Every run of remaining rows starts
    at a row at the peak (drawdown 0); the rows below the peak after it form
    the run's episode, which ends at the next run's first row.
    """
    rows = dd.where(F.col("max_drawdown").isNotNull())
    w = Window.partitionBy("ticker").orderBy("date")
    at_peak = F.col("max_drawdown") >= 0
    runs = rows.withColumn(
        "_run", F.sum(F.when(at_peak, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    below = F.col("max_drawdown") < 0
    per_run = runs.groupBy("ticker", "_run").agg(
        F.min(F.when(below, F.col("date"))).alias("start_date"),
        F.min(F.when(below, F.struct("max_drawdown", "date"))).alias("_trough"),
        F.min(F.when(at_peak, F.col("date"))).alias("_peak_date"),
    )
    nxt = Window.partitionBy("ticker").orderBy("_run")
    return (
        per_run.withColumn("end_date", F.lead("_peak_date").over(nxt))
        .where(F.col("start_date").isNotNull())
        .select(
            "ticker",
            "start_date",
            F.col("_trough.date").alias("trough_date"),
            F.col("_trough.max_drawdown").alias("trough_drawdown"),
            "end_date",
        )
    )


def drawdown_recovery_days(dd: DataFrame) -> DataFrame:
    """How many of its bars each drawdown episode took from trough to recovery.

    ``mean_recovery_days`` is the ticker's mean over its recovered episodes, and
    ``speed_rank`` its place among all tickers, fastest first; equal means share a
    place. Both are NULL for a ticker that never recovered.
    """
    places = dd.select("ticker", "date", F.row_number().over(Window.partitionBy("ticker").orderBy("date")).alias("place"))
    at = lambda column: places.select("ticker", F.col("date").alias(column), F.col("place").cast("long").alias(f"_{column}"))
    episodes = drawdown_episodes(dd).join(at("trough_date"), ["ticker", "trough_date"]).join(at("end_date"), ["ticker", "end_date"], "left")
    days = episodes.withColumn("recovery_days", F.col("_end_date") - F.col("_trough_date"))
    means = days.groupBy("ticker").agg(F.avg("recovery_days").alias("mean_recovery_days")).where("mean_recovery_days is not null")
    ranked = ordinal(means, [F.col("mean_recovery_days").asc(), F.col("ticker").asc()], "speed_rank")
    ranks = ranked.groupBy("mean_recovery_days").agg(F.min("speed_rank").cast("long").alias("speed_rank"))
    speeds = ranked.drop("speed_rank").join(ranks, "mean_recovery_days")
    return days.join(speeds, "ticker", "left").select(
        "ticker", "start_date", "trough_date", "end_date", "recovery_days", "mean_recovery_days", "speed_rank"
    )
