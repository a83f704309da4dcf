"""Risk and activity signals beside the core indicators.

* ``rolling_beta``: sensitivity of a ticker's daily returns to the
  benchmark's over the ticker's last 30 rows,
  ``covar_samp(r, r_b) / var_samp(r_b)`` over the rows where both returns
  exist. The benchmark series has one row per trading date, so it is
  broadcast to the tickers' rows.
* ``volume_spikes``: days on which volume reaches a multiple of the median
  volume of the ticker's previous 30 rows.
* ``rsi_trades``: what buying oversold and selling overbought tickers would
  have earned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise import config
from tickwise.operators.correlation import series_returns
from tickwise.operators.indicators import rows_window


def rolling_beta(
    bars: DataFrame, rows: int = config.VOLATILITY_ROWS, benchmark: str = config.BENCHMARK_TICKER
) -> DataFrame:
    """``ticker, date, daily_return, beta`` for every bar of every ticker but the benchmark."""
    rets = series_returns(bars)
    bench = rets.where(F.col("ticker") == benchmark).select("date", F.col("daily_return").alias("_rb"))
    joined = rets.where(F.col("ticker") != benchmark).join(F.broadcast(bench), "date", "left")
    both = F.col("daily_return").isNotNull() & F.col("_rb").isNotNull()
    w = rows_window(rows)
    cov = F.covar_samp(F.when(both, F.col("daily_return")), F.when(both, F.col("_rb"))).over(w)
    var = F.var_samp(F.when(both, F.col("_rb"))).over(w)
    return joined.select("ticker", "date", "daily_return", F.try_divide(cov, var).alias("beta"))


def _array_median(sorted_values: F.Column) -> F.Column:
    """Median of a sorted array (mean of the two middle values when even)."""
    n = F.size(sorted_values)
    lo = F.element_at(sorted_values, F.floor((n + 1) / 2).cast("int")).cast("double")
    hi = F.element_at(sorted_values, F.floor(n / 2 + 1).cast("int")).cast("double")
    return F.when(n > 0, (lo + hi) / 2)


def volume_spikes(bars: DataFrame, rows: int = 30, multiple: float = 3.0) -> DataFrame:
    """Bars whose volume is at least ``multiple`` times the median volume of
    the previous ``rows`` rows of the ticker (rows without volume ignored)."""
    before = Window.partitionBy("ticker").orderBy("date").rowsBetween(-rows, -1)
    window_volumes = F.array_sort(F.collect_list("volume").over(before))
    out = bars.select("ticker", "date", "volume", window_volumes.alias("_v")).withColumn(
        "median_volume", _array_median(F.col("_v"))
    ).drop("_v")
    return out.where(
        F.col("volume").isNotNull() & (F.col("median_volume") > 0) & (F.col("volume") >= F.lit(multiple) * F.col("median_volume"))
    ).withColumn("ratio", F.col("volume") / F.col("median_volume"))


def rsi_trades(kpis: DataFrame, oversold: float = config.RSI_OVERSOLD, overbought: float = config.RSI_OVERBOUGHT) -> DataFrame:
    """One row per purchase: bought when oversold, held until first overbought.

    Rows without a positive close can't trade. Only the first of several equal signals
    in a row counts, so trades never overlap. The sale and the return are NULL while a
    ticker is still held.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    buys = F.when(F.col("rsi") < oversold, True).when(F.col("rsi") > overbought, False)
    signals = kpis.where(F.col("close") > 0).select("ticker", "date", "close", buys.alias("_buys")).where(F.col("_buys").isNotNull())
    turns = signals.withColumn("_before", F.lag("_buys").over(by_date)).where(~F.col("_buys").eqNullSafe(F.col("_before")))
    after = turns.withColumns({"sell_date": F.lead("date").over(by_date), "sell_close": F.lead("close").over(by_date)})
    return after.where("_buys").select(
        "ticker",
        F.col("date").alias("buy_date"),
        F.col("close").alias("buy_close"),
        "sell_date",
        "sell_close",
        (100 * (F.col("sell_close") - F.col("close")) / F.col("close")).alias("trade_return"),
    )
