"""Correlation of daily returns across tickers.

The correlation sees a dense date-by-ticker grid: the dates are those on
which any input ticker has a bar, and a missing or NULL return counts as 0.
Zero-filling means absent rows add nothing to any sum, so the grid is never
built; per group of dates (all dates, or one calendar year) only

* ``n``, the number of dates,
* per ticker ``s = sum r`` and ``q = sum r^2``,
* per pair ``p = sum r_a * r_b`` (blocked matrix products, see ``gram``)

are computed from returns that are saved once, and ``corr = (n p - s_a s_b) / sqrt((n q_a - s_a^2)(n q_b - s_b^2))``,
NULL when either series is constant (a factor under the root is not
positive), clamped to [-1, 1].
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise import config
from tickwise.operators.gram import pair_products
from tickwise.operators.indicators import with_daily_return
from tickwise.operators.ranking import ordered_pairs, ordinal
from tickwise.session import saved

# A variance this small relative to n * q is treated as zero (a constant series).
_CONSTANT_TOLERANCE = 1e-12


def ticker_pairs(watchlist: DataFrame) -> DataFrame:
    """Each unordered pair of watchlist tickers once, lower position first."""
    pairs = ordered_pairs(watchlist, "ticker", "position")
    return pairs.select("ticker1", "ticker2", "position1", "position2")


def series_returns(bars: DataFrame) -> DataFrame:
    """``ticker, date, daily_return`` of every bar, NULL kept."""
    return with_daily_return(bars.select("ticker", "date", "close")).select(
        "ticker", "date", "daily_return"
    )


def _corr(n: Column, p: Column, s1: Column, q1: Column, s2: Column, q2: Column) -> Column:
    v1 = n * q1 - s1 * s1
    v2 = n * q2 - s2 * s2
    ok = (v1 > F.lit(_CONSTANT_TOLERANCE) * n * q1) & (v2 > F.lit(_CONSTANT_TOLERANCE) * n * q2)
    raw = (n * p - s1 * s2) / F.sqrt(v1) / F.sqrt(v2)
    return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))


def grouped_correlation(
    returns: DataFrame,
    pairs: DataFrame,
    n_tickers: int,
    group_cols: list[str] | None = None,
    block_tickers: int = config.GRAM_BLOCK_TICKERS,
) -> DataFrame:
    """Zero-filled Pearson correlation per pair and group of dates.

    ``returns``: ``group_cols, ticker, date, daily_return`` (one row per bar,
    NULL returns included, since they still count as dates). ``pairs``:
    ``group_cols, ticker1, ticker2`` (every wanted pair in every group).
    Returns ``pairs`` with ``correlation``.
    """
    g = list(group_cols or [])
    gk = g or ["_g"]
    rets = returns if g else returns.withColumn("_g", F.lit(0))
    prs = pairs if g else pairs.withColumn("_g", F.lit(0))
    # One row per group of dates: bounded by the number of groups (years at most).
    n = rets.groupBy(*gk).agg(F.countDistinct("date").cast("double").alias("n"))
    r0 = F.coalesce(F.col("daily_return"), F.lit(0.0))
    sums = rets.groupBy(*gk, "ticker").agg(F.sum(r0).alias("s"), F.sum(r0 * r0).alias("q"))
    prod = pair_products(
        rets.select(*gk, "ticker", F.unix_date("date").alias("day"), F.col("daily_return").alias("r")),
        n_tickers,
        gk,
        block_tickers,
    )
    s1 = sums.select(*gk, F.col("ticker").alias("ticker1"), F.col("s").alias("s1"), F.col("q").alias("q1"))
    s2 = sums.select(*gk, F.col("ticker").alias("ticker2"), F.col("s").alias("s2"), F.col("q").alias("q2"))
    keyed = prs.withColumn("ticker_a", F.least("ticker1", "ticker2")).withColumn(
        "ticker_b", F.greatest("ticker1", "ticker2")
    )
    joined = (
        keyed.join(F.broadcast(n), gk, "left")
        .join(s1, [*gk, "ticker1"], "left")
        .join(s2, [*gk, "ticker2"], "left")
        .join(prod, [*gk, "ticker_a", "ticker_b"], "left")
    )
    corr = _corr(*[F.coalesce(F.col(c), F.lit(0.0)) for c in ("n", "p", "s1", "q1", "s2", "q2")])
    out_cols = [c for c in pairs.columns] + [corr.alias("correlation")]
    return joined.select(*out_cols)


def pairwise_correlation(
    watch_bars: DataFrame,
    watchlist: DataFrame,
    block_tickers: int = config.GRAM_BLOCK_TICKERS,
) -> DataFrame:
    """Whole-period correlation for every watchlist pair, lower position first.

    ``watch_bars`` are the bars of watchlist tickers; a listed ticker without
    bars gets NULL correlations.
    """
    pairs = ticker_pairs(watchlist).select("ticker1", "ticker2")
    k = watchlist.count()
    return grouped_correlation(saved(series_returns(watch_bars)), pairs, k, None, block_tickers)


def yearly_correlation(
    watch_bars: DataFrame,
    watchlist: DataFrame,
    block_tickers: int = config.GRAM_BLOCK_TICKERS,
) -> DataFrame:
    """Per calendar year, the correlation for every watchlist pair.

    Returns are computed on each whole series, then split by year.
    """
    rets = saved(series_returns(watch_bars)).withColumn("year", F.year("date"))
    years = sorted(r["year"] for r in rets.select("year").distinct().collect())
    pairs = ticker_pairs(watchlist).select("ticker1", "ticker2")
    by_year = pairs.select(
        F.explode(F.array(*[F.lit(y) for y in years]) if years else F.array().cast("array<int>")).alias("year"),
        "ticker1",
        "ticker2",
    )
    k = watchlist.count()
    out = grouped_correlation(rets, by_year, k, ["year"], block_tickers)
    return out.select(F.col("year").cast("int").alias("year"), "ticker1", "ticker2", "correlation")


def correlation_matrix(correlations: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Long symmetric matrix: both orientations of every pair plus a 1.0 diagonal."""
    c = correlations.select("ticker1", "ticker2", "correlation")
    return (
        c.select(F.col("ticker1").alias("row_ticker"), F.col("ticker2").alias("col_ticker"), "correlation")
        .unionByName(
            c.select(F.col("ticker2").alias("row_ticker"), F.col("ticker1").alias("col_ticker"), "correlation")
        )
        .unionByName(
            watchlist.select(
                F.col("ticker").alias("row_ticker"),
                F.col("ticker").alias("col_ticker"),
                F.lit(1.0).alias("correlation"),
            )
        )
    )


def correlation_ranking(correlations: DataFrame) -> DataFrame:
    """Every pair with ``rank`` by correlation (highest first, NULLs last),
    then ``ticker1``, ``ticker2``."""
    order = [F.col("correlation").desc_nulls_last(), F.col("ticker1").asc(), F.col("ticker2").asc()]
    return ordinal(correlations.select("ticker1", "ticker2", "correlation"), order, "rank")


def top_correlated_pairs(ranking: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-ranked pairs that have a correlation.

    NULLs rank last, so pairs with a value hold ranks 1, 2, ... already.
    """
    return ranking.where(F.col("correlation").isNotNull() & (F.col("rank") <= k))


def benchmark_correlation(bars: DataFrame, benchmark: str = config.BENCHMARK_TICKER) -> DataFrame:
    """Correlation of every ticker with the benchmark over the dates either trades.

    The benchmark series has at most one row per trading date, so it is
    broadcast; every other ticker is reduced with one grouped aggregate.
    """
    rets = series_returns(bars).select(
        "ticker", "date", F.coalesce("daily_return", F.lit(0.0)).alias("r")
    )
    bench = rets.where(F.col("ticker") == benchmark).select("date", F.col("r").alias("rb"))
    stats = bench.agg(
        F.count(F.lit(1)).alias("nb"), F.sum("rb").alias("sb"), F.sum(F.col("rb") * F.col("rb")).alias("qb")
    ).first()
    nb = float(stats["nb"] or 0)
    sb = float(stats["sb"] or 0.0)
    qb = float(stats["qb"] or 0.0)
    per = (
        rets.where(F.col("ticker") != benchmark)
        .join(F.broadcast(bench), "date", "left")
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("nt"),
            F.count("rb").alias("common"),
            F.sum("r").alias("s"),
            F.sum(F.col("r") * F.col("r")).alias("q"),
            F.sum(F.col("r") * F.coalesce("rb", F.lit(0.0))).alias("p"),
        )
    )
    n = (F.col("nt") + F.lit(nb) - F.col("common")).cast("double")
    corr = _corr(n, F.col("p"), F.col("s"), F.col("q"), F.lit(sb), F.lit(qb))
    return per.select("ticker", n.cast("bigint").alias("n_dates"), corr.alias("correlation"))


def correlated_groups(
    correlations: DataFrame,
    watchlist: DataFrame,
    min_correlation: float = config.GROUP_MIN_CORRELATION,
) -> DataFrame:
    """Connected components of the graph of strongly correlated pairs.

    Each ticker is labelled with the lowest ``(position, ticker)`` reachable
    through edges with correlation at least ``min_correlation``; labels are
    propagated by joins until none changes (each round is checkpointed, so
    the lineage stays short).
    """
    from tickwise.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(watchlist.sparkSession)
    e = correlations.where(F.col("correlation") >= F.lit(min_correlation)).select("ticker1", "ticker2")
    edges = e.select(F.col("ticker1").alias("src"), F.col("ticker2").alias("dst")).unionByName(
        e.select(F.col("ticker2").alias("src"), F.col("ticker1").alias("dst"))
    ).checkpoint()
    labels = watchlist.select(
        "ticker", F.struct("position", "ticker").alias("label")
    ).checkpoint()
    changed = 1
    while changed:
        offered = edges.join(labels.withColumnRenamed("ticker", "src"), "src").select(
            F.col("dst").alias("ticker"), "label"
        )
        new = (
            labels.unionByName(offered)
            .groupBy("ticker")
            .agg(F.min("label").alias("label"))
            .checkpoint()
        )
        changed = (
            new.join(labels.withColumnRenamed("label", "old"), "ticker")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = new
    return labels.select("ticker", F.col("label.ticker").alias("group_ticker"))


def returns_pivot(watch_bars: DataFrame, tickers: list[str]) -> DataFrame:
    """One row per date, one return column per ticker (in the given order)."""
    return (
        series_returns(watch_bars)
        .groupBy("date")
        .pivot("ticker", tickers)
        .agg(F.first("daily_return"))
    )


def returns_grid(watch_bars: DataFrame, tickers: list[str]) -> DataFrame:
    """Long date-by-ticker grid as the correlation sees it.

    Every date with a bar of any input ticker times every listed ticker;
    ``daily_return`` is 0 where NULL or absent and ``present`` tells whether
    the ticker has a bar that date. The ticker list is the (small) watchlist,
    exploded per date, so the grid is generated where the dates live.
    """
    rets = series_returns(watch_bars)
    dates = rets.select("date").distinct()
    names = F.array(*[F.lit(t) for t in tickers]) if tickers else F.array().cast("array<string>")
    grid = dates.select("date", F.explode(names).alias("ticker"))
    found = rets.withColumn("_present", F.lit(True))
    return grid.join(found, ["date", "ticker"], "left").select(
        "date",
        "ticker",
        F.coalesce("daily_return", F.lit(0.0)).alias("daily_return"),
        F.coalesce("_present", F.lit(False)).alias("present"),
    )


def correlation_matrix_wide(matrix: DataFrame, tickers: list[str]) -> DataFrame:
    """The long matrix pivoted to one row per ticker and one column per ticker,
    in the given order (for small universes, such as a heatmap)."""
    return (
        matrix.groupBy("row_ticker")
        .pivot("col_ticker", tickers)
        .agg(F.first("correlation"))
        .withColumnRenamed("row_ticker", "ticker")
    )
