"""Return distributions, common factors and risk clusters.

Quantiles use Spark's ``percentile_approx`` (a mergeable sketch per group, so
partial results combine map-side). The factor model and the clustering use
Spark ML: ``PCA`` reduces the covariance over the cluster and only
decomposes the K x K covariance of the (small) watchlist on the driver;
``KMeans`` runs its iterations as distributed jobs.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import config
from tickwise.operators.correlation import returns_grid, series_returns
from tickwise.operators.indicators import rows_window, with_drawdown, with_volatility
from tickwise.session import saved


def return_quantiles(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each ticker's returns.

    The rank error is at most ``n / accuracy`` (about 0.01 % of the returns).
    """
    r = series_returns(bars).where(F.col("daily_return").isNotNull())
    q = F.percentile_approx("daily_return", [0.05, 0.5, 0.95], accuracy)
    return (
        r.groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("ticker", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))
    )


FACTOR_SCHEMA = T.StructType(
    [
        T.StructField("factor", T.IntegerType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("loading", T.DoubleType()),
        T.StructField("explained_variance", T.DoubleType()),
    ]
)


def return_factors(watch_bars: DataFrame, tickers: list[str], k: int = 3) -> DataFrame:
    """Leading principal components of the watchlist's zero-filled daily returns.

    Rows are dates, features the tickers; returns one row per factor and
    ticker with its loading and the factor's share of the variance.
    """
    spark = watch_bars.sparkSession
    if not tickers:
        return spark.createDataFrame([], FACTOR_SCHEMA)
    k = max(1, min(k, len(tickers)))
    grid = returns_grid(watch_bars, tickers)
    cols = [f"_r{i}" for i in range(len(tickers))]
    wide = grid.groupBy("date").pivot("ticker", tickers).agg(F.first("daily_return"))
    wide = wide.toDF("date", *cols).na.fill(0.0, subset=cols)
    vectors = VectorAssembler(inputCols=cols, outputCol="x").transform(wide).select("x")
    model = PCA(k=k, inputCol="x", outputCol="f").fit(vectors)
    pc = model.pc.toArray()
    share = model.explainedVariance.toArray()
    rows = [
        (j + 1, tickers[i], float(pc[i, j]), float(share[j])) for j in range(k) for i in range(len(tickers))
    ]
    return spark.createDataFrame(rows, FACTOR_SCHEMA)


def risk_profile(bars: DataFrame) -> DataFrame:
    """Per ticker: mean daily return, return deviation and deepest drawdown."""
    r = series_returns(bars)
    dd = with_drawdown(bars.select("ticker", "date", "close")).groupBy("ticker").agg(
        F.min("max_drawdown").alias("worst_drawdown")
    )
    stats = r.groupBy("ticker").agg(
        F.avg("daily_return").alias("mean_return"), F.stddev_samp("daily_return").alias("volatility")
    )
    return stats.join(dd, "ticker", "full_outer")


def risk_clusters(bars: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Clusters tickers by return, volatility and drawdown profile (KMeans on
    standardized features). Tickers whose profile is incomplete keep a NULL
    cluster instead of being dropped."""
    prof = saved(risk_profile(bars))  # one row per ticker, read by every step below
    feats = ["mean_return", "volatility", "worst_drawdown"]
    complete = prof.dropna(subset=feats)
    n = complete.count()
    if n == 0:
        return prof.withColumn("cluster", F.lit(None).cast("int")).select("ticker", "cluster", *feats)
    assembled = VectorAssembler(inputCols=feats, outputCol="raw").transform(complete)
    scaled = StandardScaler(inputCol="raw", outputCol="x", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="x", predictionCol="cluster").fit(scaled)
    labels = model.transform(scaled).select("ticker", F.col("cluster").cast("int"))
    return prof.join(labels, "ticker", "left").select("ticker", "cluster", *feats)


def _deviation_of_months(months: int) -> Column:
    """Sample deviation of the returns in the last ``months`` windows of ``VOLATILITY_ROWS`` rows together.

    It is put together from the ``_n``, ``_mean`` and ``volatility_30d`` of each, which costs the
    same however many there are.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    past = [{c: F.lag(c, i * config.VOLATILITY_ROWS).over(by_date) for c in ("_n", "_mean", "volatility_30d")} for i in range(months)]
    known = lambda value: F.coalesce(value, F.lit(0.0))
    n = sum((known(p["_n"]) for p in past), F.lit(0.0))
    mean = sum((known(p["_n"] * p["_mean"]) for p in past), F.lit(0.0)) / F.nullif(n, F.lit(0.0))
    squares = sum((known((p["_n"] - 1) * p["volatility_30d"] ** 2) + known(p["_n"] * (p["_mean"] - mean) ** 2) for p in past), F.lit(0.0))
    return F.when(n > 1, F.sqrt(squares / F.nullif(n - 1, F.lit(0.0))))


def volatility_forecast(bars: DataFrame, split: str = "2025-01-01", ahead: int = config.VOLATILITY_ROWS, prior: float = 100.0) -> DataFrame:
    """Forecasts each ticker's volatility over its next ``ahead`` bars, from ``split`` on.

    Volatility tends back to its long-run level. So the forecast moves from the current
    volatility towards those of the last 120 and of all bars so far, by weights learned
    from bars before ``split`` alone. ``actual`` is what the volatility then was, NULL
    where unknown. ``prior`` is how many rows the assumption of no change is worth: the
    fewer rows there are to learn from, the closer the forecast stays to the current volatility.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    past = ["_half_year", "_ever"]
    month = rows_window(config.VOLATILITY_ROWS)
    returns = with_volatility(series_returns(bars)).withColumns(
        {"_n": F.count("daily_return").over(month), "_mean": F.avg("daily_return").over(month)}
    )
    rows = returns.withColumns(
        {
            "_half_year": _deviation_of_months(4),
            "_ever": F.stddev_samp("daily_return").over(by_date.rowsBetween(Window.unboundedPreceding, 0)),
            "actual": F.lead("volatility_30d", ahead).over(by_date),
            "_known": F.lead("date", ahead).over(by_date),
        }
    ).where(F.col("volatility_30d").isNotNull())
    rows = saved(rows.select("ticker", "date", "volatility_30d", *past, "actual", "_known"))  # read to learn and to forecast
    distance = lambda c: F.col(c) - F.col("volatility_30d")
    known = rows.where((F.col("_known") < F.lit(split).cast("date")) & F.col("actual").isNotNull())
    learned = known.select(*[distance(c).alias(c) for c in (*past, "actual")])
    n, weights = learned.count(), [0.0] * len(past)
    if n:
        vectors = VectorAssembler(inputCols=past, outputCol="_x").transform(learned)
        model = LinearRegression(featuresCol="_x", labelCol="actual", regParam=prior / n, fitIntercept=False).fit(vectors)
        weights = [float(w) for w in model.coefficients]
    linear = sum((distance(c) * w for c, w in zip(past, weights)), F.col("volatility_30d"))
    return rows.where(F.col("date") >= F.lit(split).cast("date")).select(
        "ticker", "date", "volatility_30d", F.greatest(F.lit(0.0), linear).alias("forecast"), "actual"
    )
