"""Splits and dividends: adjusted price histories, and whether a feed reflects each action."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions import nan_to_null


def action_factors(actions: DataFrame, raw: DataFrame) -> DataFrame:
    """``action_id, ticker, ex_date, kind, factor`` of every action that holds.

    Of several announcements the last one counts. A dividend's factor follows from the last close
    before its ``ex_date``; an action that gives no price above 0 is left out. ``raw`` has one row
    per ``ticker`` and ``date``.
    """
    values = ("announced_at", "action_id", "ratio", "amount")
    last = actions.groupBy("ticker", "ex_date", "kind").agg(F.max(F.struct(*values)).alias("a"))
    last = last.select("ticker", F.col("ex_date").alias("date"), "kind", "a.action_id", nan_to_null("a.ratio").alias("ratio"), nan_to_null("a.amount").alias("amount"))
    both = last.withColumn("_price", F.lit(False)).unionByName(raw.select("ticker", "date", "close", F.lit(True).alias("_price")), allowMissingColumns=True)
    before = F.last("close", ignorenulls=True).over(Window.partitionBy("ticker").orderBy("date", "_price"))
    known = both.withColumn("_before", before).where(~F.col("_price"))
    dividend = F.when((F.col("amount") > 0) & (F.col("_before") > F.col("amount")), 1 - F.col("amount") / F.col("_before"))
    factor = F.when(F.col("kind") == "split", F.when(F.col("ratio") > 0, 1 / F.col("ratio"))).when(F.col("kind") == "dividend", dividend)
    return known.select("action_id", "ticker", F.col("date").alias("ex_date"), "kind", factor.alias("factor")).where("factor IS NOT NULL")


def adjusted_closes(raw: DataFrame, factors: DataFrame, feed: DataFrame) -> DataFrame:
    """``raw_close``, the close adjusted for all later actions, and the feed's own adjusted close.

    A close of the ``ex_date`` itself is already in new terms. Each ticker has one row a trading day
    and few actions, so one task holds its series.
    """
    prices = raw.select("ticker", "date", F.col("close").alias("raw_close"), F.lit(False).alias("_action"), F.lit(1.0).alias("factor"))
    events = factors.select("ticker", F.col("ex_date").alias("date"), F.lit(None).cast("double").alias("raw_close"), F.lit(True).alias("_action"), "factor")
    later = Window.partitionBy("ticker").orderBy(F.desc("date"), "_action").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    adjusted = prices.unionByName(events).withColumn("_later", F.product("factor").over(later)).where(~F.col("_action"))
    found = adjusted.select("ticker", "date", "raw_close", (F.col("raw_close") * F.col("_later")).alias("adjusted_close"))
    return found.join(feed.select("ticker", "date", F.col("close").alias("feed_close")), ["ticker", "date"], "left")


def action_check(closes: DataFrame, factors: DataFrame) -> DataFrame:
    """For each action, the returns across its ``ex_date``, and whether the feed's is the adjusted one.

    Days count if both closes are above 0. Returns are in percent, NULL if there is no such day
    on one side.
    """
    usable = closes.where((F.col("raw_close") > 0) & (F.col("feed_close") > 0))
    prices = usable.select("ticker", "date", F.struct("date", "raw_close", "adjusted_close", "feed_close").alias("_price"))
    events = factors.select("action_id", "ticker", F.col("ex_date").alias("date"), "kind")
    both = events.unionByName(prices, allowMissingColumns=True)
    # Each side is the last price so far in its own direction, so no row looks through the rest of its series.
    series, is_price = Window.partitionBy("ticker"), F.col("_price").isNotNull()
    so_far = lambda *order: F.last("_price", ignorenulls=True).over(series.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sides = both.withColumns({
        "_before": so_far(F.asc("date"), is_price.asc()),
        "_after": so_far(F.desc("date"), is_price.desc()),
    }).where(F.col("action_id").isNotNull())

    def change(name: str) -> Column:
        return (F.col(f"_after.{name}") / F.col(f"_before.{name}") - 1) * 100

    raw, expected, feed = change("raw_close"), change("adjusted_close"), change("feed_close")
    return sides.select(
        "action_id", "ticker", F.col("date").alias("ex_date"), "kind",
        F.col("_before.date").alias("before_date"), F.col("_after.date").alias("after_date"),
        raw.alias("raw_return"), expected.alias("expected_return"), feed.alias("feed_return"),
        (F.abs(feed - expected) < F.abs(feed - raw)).alias("reflected"),
    )
