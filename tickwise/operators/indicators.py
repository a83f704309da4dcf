"""Per-ticker price indicators as window functions.

Every indicator partitions by ticker and orders by date; an ``n``-row window
ends at the current row and counts rows, not calendar days, with no warm-up
(the first rows use what they have). Each function appends columns and keeps
the row count, so they compose with ``DataFrame.transform``; ``kpi_table``
applies all of them over one shuffle and one sort.

Scale: a ticker's series holds at most one row per trading day once the
deliveries are deduplicated, so every window partition is bounded by the
calendar, whatever the total data size.

Semantics kept on purpose:

* returns are percentages against the previous row, gaps not filled;
* volatility is the sample deviation of the non-NULL returns, not annualized;
* the Sharpe ratio subtracts a daily rate that is a fraction from percent
  returns and is not annualized;
* ``max_drawdown`` is the current drawdown from the running peak, back to 0
  at each new high;
* RSI uses simple 14-row means of percentage gains and losses, and the
  ``loss == 0`` test comes first, so first rows and flat series score 100.

Zero or NULL divisors give NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwise import config
from tickwise.functions import rsi_zone_expr, safe_divide

KPI_COLUMNS = (
    "daily_return",
    "ma7",
    "ma30",
    "volatility_30d",
    "sharpe_ratio",
    "max_drawdown",
    "rsi",
)


def series_window(key: str | list[str] = "ticker", order: str = "date") -> WindowSpec:
    """One series per ``key`` (a column or a list of them), ordered by ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(order)


def rows_window(n: int, key: str | list[str] = "ticker", order: str = "date") -> WindowSpec:
    """The ``n`` rows ending at the current one."""
    return series_window(key, order).rowsBetween(-(n - 1), Window.currentRow)


def daily_return_expr(price: str = "close", key: str | list[str] = "ticker", order: str = "date") -> Column:
    prev = F.lag(price).over(series_window(key, order))
    return safe_divide(F.col(price) - prev, prev) * F.lit(100.0)


def with_daily_return(df: DataFrame, price: str = "close", key: str | list[str] = "ticker", order: str = "date") -> DataFrame:
    """``daily_return = (close - previous close) / previous close * 100``."""
    return df.withColumn("daily_return", daily_return_expr(price, key, order))


def with_moving_averages(
    df: DataFrame,
    short: int = config.MA_SHORT_ROWS,
    long: int = config.MA_LONG_ROWS,
    price: str = "close",
    key: str | list[str] = "ticker",
    order: str = "date",
) -> DataFrame:
    """``ma7``/``ma30``: means of the non-NULL closes among the last rows."""
    return df.withColumns(
        {
            f"ma{short}": F.avg(price).over(rows_window(short, key, order)),
            f"ma{long}": F.avg(price).over(rows_window(long, key, order)),
        }
    )


def with_volatility(
    df: DataFrame, rows: int = config.VOLATILITY_ROWS, key: str | list[str] = "ticker", order: str = "date"
) -> DataFrame:
    """``volatility_30d``: sample deviation of the returns in the window."""
    return df.withColumn(
        "volatility_30d", F.stddev_samp("daily_return").over(rows_window(rows, key, order))
    )


def daily_risk_free(annual_rate: float = config.ANNUAL_RISK_FREE_RATE, days: int = config.TRADING_DAYS_PER_YEAR) -> float:
    return annual_rate / days


def with_sharpe(
    df: DataFrame,
    rows: int = config.VOLATILITY_ROWS,
    annual_rate: float = config.ANNUAL_RISK_FREE_RATE,
    days: int = config.TRADING_DAYS_PER_YEAR,
    key: str | list[str] = "ticker",
    order: str = "date",
) -> DataFrame:
    """``sharpe_ratio = (mean return - daily rate) / deviation`` over the window.

    Reuses ``volatility_30d`` when the frame already has it.
    """
    w = rows_window(rows, key, order)
    dev = F.col("volatility_30d") if "volatility_30d" in df.columns else F.stddev_samp("daily_return").over(w)
    mean = F.avg("daily_return").over(w)
    return df.withColumn(
        "sharpe_ratio", safe_divide(mean - F.lit(daily_risk_free(annual_rate, days)), dev)
    )


def with_drawdown(
    df: DataFrame,
    price: str = "close",
    key: str | list[str] = "ticker",
    order: str = "date",
    prior_peak: str | None = None,
    peak_out: str | None = None,
) -> DataFrame:
    """``max_drawdown = (close - peak) / peak * 100``, peak the running max close.

    ``prior_peak`` names a column holding the peak of earlier rows that are
    not in ``df`` (used when only the tail of a series is recomputed);
    ``peak_out`` names a column to keep the running peak in.
    """
    peak = F.max(price).over(
        series_window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    if prior_peak is not None:
        peak = F.greatest(peak, F.col(prior_peak))
    out = df.withColumn("max_drawdown", safe_divide(F.col(price) - peak, peak) * F.lit(100.0))
    if peak_out is not None:
        out = out.withColumn(peak_out, peak)
    return out


def rsi_expr(gain_mean: Column, loss_mean: Column) -> Column:
    return (
        F.when(loss_mean == 0, F.lit(100.0))
        .when(gain_mean == 0, F.lit(0.0))
        .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain_mean / loss_mean))
    )


def gain_expr(r: Column) -> Column:
    """The return when positive, else 0 (NULL gives 0)."""
    return F.when(r > 0, r).otherwise(F.lit(0.0))


def loss_expr(r: Column) -> Column:
    """The return's magnitude when negative, else 0 (NULL gives 0)."""
    return F.when(r < 0, -r).otherwise(F.lit(0.0))


def with_gain_loss(df: DataFrame) -> DataFrame:
    """``gain`` and ``loss`` columns from ``daily_return``."""
    r = F.col("daily_return")
    return df.withColumns({"gain": gain_expr(r), "loss": loss_expr(r)})


def with_rsi(df: DataFrame, rows: int = config.RSI_ROWS, key: str | list[str] = "ticker", order: str = "date") -> DataFrame:
    """``rsi`` from the simple means of gains and losses over the window.

    A gain is the return when positive, a loss its magnitude when negative,
    and a NULL return counts as 0 for both.
    """
    r = F.col("daily_return")
    gain, loss = gain_expr(r), loss_expr(r)
    w = rows_window(rows, key, order)
    return df.withColumn("rsi", rsi_expr(F.avg(gain).over(w), F.avg(loss).over(w)))


def with_rsi_zone(df: DataFrame, overbought: float = config.RSI_OVERBOUGHT, oversold: float = config.RSI_OVERSOLD) -> DataFrame:
    return df.withColumn("zone", rsi_zone_expr("rsi", overbought, oversold))


def kpi_table(
    bars: DataFrame,
    key: str | list[str] = "ticker",
    order: str = "date",
    prior_peak: str | None = None,
    peak_out: str | None = None,
) -> DataFrame:
    """Bars with the seven indicator columns appended, in the published order.

    One hash shuffle by ticker and one sort by date feed two Window layers:
    the lag for returns, then every rolling frame over close and returns.
    """
    out = (
        bars.transform(with_daily_return, key=key, order=order)
        .transform(with_moving_averages, key=key, order=order)
        .transform(with_volatility, key=key, order=order)
        .transform(with_sharpe, key=key, order=order)
        .transform(with_drawdown, key=key, order=order, prior_peak=prior_peak, peak_out=peak_out)
        .transform(with_rsi, key=key, order=order)
    )
    base = [c for c in bars.columns if c not in KPI_COLUMNS and c != prior_peak]
    extra = [peak_out] if peak_out is not None else []
    return out.select(*base, *KPI_COLUMNS, *extra)
