"""Dashboard traffic reports over the view requests.

Requests are skewed (a quarter name the benchmark), so every report
aggregates on ``(day, ...)`` keys with map-side partial aggregation before
any per-day ranking, and the request-time join with the indicators is an
equi-join on ``(ticker, day)``, never a per-ticker window over requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions import utc_date
from tickwise.operators.indicators import kpi_table


def with_day(requests: DataFrame) -> DataFrame:
    return requests.withColumn("day", utc_date("requested_at"))


def request_counts(requests: DataFrame) -> DataFrame:
    """Requests and distinct sessions per UTC day and page."""
    return (
        with_day(requests)
        .groupBy("day", "page")
        .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("session_id").alias("sessions"))
    )


def popular_tickers(requests: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most requested tickers of each day (ties by ticker)."""
    counts = (
        with_day(requests)
        .where(F.col("ticker").isNotNull())
        .groupBy("day", "ticker")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    w = Window.partitionBy("day").orderBy(F.col("requests").desc(), F.col("ticker").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("day", "ticker", "requests", "rank")
    )


def unknown_ticker_requests(requests: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Requests naming a ticker that is not on the watchlist (exact match)."""
    return (
        requests.where(F.col("ticker").isNotNull())
        .join(watchlist.select("ticker").distinct(), "ticker", "left_anti")
        .select("request_id", "requested_at", "ticker")
    )


def approx_distinct_sessions(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sessions per UTC day."""
    return (
        with_day(requests)
        .groupBy("day")
        .agg(F.approx_count_distinct("session_id", rsd).cast("bigint").alias("sessions"))
    )


def request_heavy_hitters(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tickers drawing at least ``min_share`` of all ticker requests.

    Counts are exact: the grouped count is combined map-side, so the
    shuffle carries one row per ticker per task, whatever the skew.
    """
    named = requests.where(F.col("ticker").isNotNull())
    total = named.count()
    counts = named.groupBy("ticker").agg(F.count(F.lit(1)).alias("requests"))
    return counts.where(F.col("requests") >= F.lit(min_share * total))


def as_of_lookup(kpis: DataFrame, first_day, last_day) -> DataFrame:
    """Maps each (ticker, day) to the ticker's latest indicator row before it.

    An indicator row dated ``d`` answers the days after ``d`` up to the next
    row's date (or ``last_day`` for the ticker's last row). Expanding the rows
    to the days they answer within ``[first_day, last_day]`` turns the as-of
    lookup into an equi-join on ``(ticker, day)``; the expanded table holds
    at most one row per ticker and day of that span.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    start = F.greatest(F.date_add("date", 1), lo)
    until = F.least(F.coalesce(F.lead("date").over(w), hi), hi)
    ranged = kpis.withColumn("_from", start).withColumn("_until", until).where(F.col("_from") <= F.col("_until"))
    return ranged.withColumn("day", F.explode(F.sequence("_from", "_until"))).drop("_from", "_until")


def request_snapshot(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """For each request naming a ticker, its indicators as of the day before.

    A ticker's indicators depend on its own bars only, so they are computed
    for requested tickers alone (a semi join on the distinct requested
    tickers, applied to the bars before the windows), then expanded over the
    days the requests span.
    """
    named = with_day(requests).where(F.col("ticker").isNotNull())
    span = named.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    cols = ["date", "close", "daily_return", "sharpe_ratio", "volatility_30d", "max_drawdown"]
    if span["hi"] is None:
        return named.select(
            "request_id", "ticker", *[F.lit(None).cast("date" if c == "date" else "double").alias(c) for c in cols]
        )
    requested = bars.join(named.select("ticker").distinct(), "ticker", "left_semi")
    wanted = kpi_table(requested).select("ticker", *cols)
    lookup = as_of_lookup(wanted, span["lo"], span["hi"])
    return named.join(lookup, ["ticker", "day"], "left").select("request_id", "ticker", *cols)


def slow_views(requests: DataFrame, timings: DataFrame, slow_ms: int = 1000) -> DataFrame:
    """Per day and page: requests, how many were timed, their median and 95th percentile, and slow ones.

    Both percentiles are times that were measured. They come from counts of each
    response time, so a busy page doesn't bring all its requests into one task.
    """
    timed = requests.join(timings.select("request_id", "response_ms"), "request_id", "left")
    counts = with_day(timed).groupBy("day", "page", "response_ms").agg(F.count(F.lit(1)).alias("n"))
    known = F.when(F.col("response_ms").isNotNull(), F.col("n")).otherwise(0)
    group = Window.partitionBy("day", "page")
    ranked = counts.withColumns({
        "_upto": F.sum(known).over(group.orderBy("response_ms")),
        "_timed": F.sum(known).over(group),
    })
    at = lambda percent: F.min(F.when(F.col("_upto") * 100 >= F.col("_timed") * percent, F.col("response_ms")))
    return ranked.groupBy("day", "page").agg(
        F.sum("n").alias("requests"), F.sum(known).alias("timed"), at(50).alias("median_ms"), at(95).alias("p95_ms"),
        F.sum(F.when(F.col("response_ms") > slow_ms, F.col("n")).otherwise(0)).alias("slow"),
    )
