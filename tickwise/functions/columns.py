"""Small, JVM-side Column expressions.

Everything here is a plain ``pyspark.sql.functions`` composition, so the
expressions stay inside whole-stage codegen and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise import config

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass unchanged.

    NaN sorts above every number in Spark and poisons ``max``/``avg``, so
    prices are cleaned once at ingest.
    """
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """``num / den``, NULL when the divisor is NULL or zero (never raises)."""
    return F.try_divide(_col(num), _col(den))


def utc_date(ts: str | Column) -> Column:
    """Calendar date in UTC of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def unix_day(d: str | Column) -> Column:
    """Days since 1970-01-01 of a date, as an int."""
    return F.unix_date(_col(d))


def rsi_zone_expr(
    rsi: str | Column = "rsi",
    overbought: float = config.RSI_OVERBOUGHT,
    oversold: float = config.RSI_OVERSOLD,
) -> Column:
    """'overbought' above the upper threshold, 'oversold' below the lower one,
    'neutral' in between with both thresholds included; NULL stays NULL."""
    r = _col(rsi)
    return (
        F.when(r > F.lit(overbought), F.lit("overbought"))
        .when(r < F.lit(oversold), F.lit("oversold"))
        .when(r.isNotNull(), F.lit("neutral"))
    )
