"""What past returns would have promised, beside what then happened.

* ``momentum_deciles``: tickers sorted each month by their past year's return, and
  what each tenth earned in the month;
* ``value_at_risk``: the daily loss that a ticker's past year rarely exceeded, and
  how often later days did.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.ranking import ordinal


def momentum_deciles(bars: DataFrame, months: int = 12, parts: int = 10) -> DataFrame:
    """Mean return in each month of each tenth of the tickers by momentum, and the level it reached.

    Momentum in a month is the return over the ``months`` up to the end of the month
    before. Tickers need a positive close at both ends, and earn 0 in a month without
    one. Tenth 1 has the highest momentum; equal tickers go by name.
    """
    number = (F.year("date") * 12 + F.month("date")).alias("_m")
    last = F.max_by("close", F.when(F.col("close").isNotNull(), F.col("date"))).alias("close")
    closes = bars.groupBy("ticker", number).agg(last, F.trunc(F.min("date"), "month").alias("_start")).where("close > 0")
    by_month = Window.partitionBy("ticker").orderBy("_m")
    shifted = lambda by: F.max("close").over(by_month.rangeBetween(by, by))
    past, following = shifted(-months), shifted(1)
    traded = closes.select(F.add_months("_start", -1).alias("_start")).distinct()  # one row per month
    rows = closes.select(
        "ticker",
        "_start",
        (100 * (F.col("close") / past - 1)).alias("momentum"),
        F.coalesce(100 * (following / F.col("close") - 1), F.lit(0.0)).alias("earned"),
    )
    taking_part = rows.where("momentum is not null").join(F.broadcast(traded), "_start", "left_semi")
    ranked = ordinal(taking_part, [F.col("_start").asc(), F.col("momentum").desc(), F.col("ticker").asc()], "_rank")
    groups = ranked.groupBy("_start").agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_n"))  # one row per month
    tenth = (1 + F.floor(parts * (F.col("_rank") - F.col("_first")) / F.col("_n"))).cast("int")
    earned = (
        ranked.join(F.broadcast(groups), "_start")
        .groupBy(F.add_months("_start", 1).alias("month"), tenth.alias("decile"))
        .agg(F.count(F.lit(1)).alias("tickers"), F.avg("momentum").alias("mean_momentum"), F.avg("earned").alias("mean_return"))
    )
    so_far = F.collect_list("mean_return").over(Window.partitionBy("decile").orderBy("month"))
    return earned.withColumn("level", F.aggregate(so_far, F.lit(100.0), lambda level, r: level * (1 + r / 100)))


def value_at_risk(returns: DataFrame, rows: int = 252, worst: int = 3) -> DataFrame:
    """Each return beside the ``worst``-lowest of the ``rows`` returns before it, and the mean of those.

    Missing returns don't count, and a ticker starts once it has ``rows`` returns.
    ``breach`` tells that a return was lower still, ``breach_share`` how often the
    ticker's were.
    """

    def lowest(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        returns = series["daily_return"].to_numpy()
        low = np.zeros((0, worst))
        if len(returns) > rows:
            before = np.lib.stride_tricks.sliding_window_view(returns, rows)[:-1]
            low = np.sort(np.partition(before, worst - 1)[:, :worst])
        return series.slice(rows).append_column("value_at_risk", pa.array(low[:, -1])).append_column("_mean", pa.array(sum(low.T) / worst))

    known = returns.where(F.col("daily_return").isNotNull()).select("ticker", "date", "daily_return")
    limits = known.groupBy("ticker").applyInArrow(lowest, "ticker string, date date, daily_return double, value_at_risk double, _mean double")
    # The mean of equal returns may round above them.
    limits = limits.withColumn("expected_shortfall", F.least("_mean", "value_at_risk"))
    tested = limits.drop("_mean").withColumn("breach", F.col("daily_return") < F.col("value_at_risk"))
    return tested.withColumn("breach_share", F.avg(F.col("breach").cast("int")).over(Window.partitionBy("ticker")))
