"""Bars of weeks and months, made from daily bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions import safe_divide


def weekly_monthly_bars(bars: DataFrame) -> DataFrame:
    """One bar per ticker and week (from Monday) and per ticker and month.

    Open and close are the first and the last that are known in the period.
    ``period_return`` compares the close with that of the ticker's previous period
    of the same kind, however long ago, in percent.
    """
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("start")) for p in ("week", "month")])
    known = lambda value: F.when(F.col(value).isNotNull(), F.col("date"))
    each = bars.withColumn("_p", F.explode(starts)).groupBy("ticker", F.col("_p.period").alias("period"), F.col("_p.start").alias("period_start"))
    out = each.agg(
        F.min_by("open", known("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", known("close")).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )
    before: Column = F.lag("close").over(Window.partitionBy("ticker", "period").orderBy("period_start"))
    return out.withColumn("period_return", 100 * safe_divide(F.col("close") - before, before))
