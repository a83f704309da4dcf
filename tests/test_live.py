"""Live indicators equal the batch ones for bars that land in order."""

import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.test_stored_tables import FEED
from tickwise.operators.bars import latest_deliveries
from tickwise.operators.indicators import KPI_COLUMNS, kpi_table
from tickwise.sources.feed import feed_deliveries
from tickwise.streaming import live
from tickwise.streaming.live import live_indicators


def test_live_indicators_equal_the_batch_table(spark, tmp_path):
    rng = random.Random(9)
    start, rows = dt.datetime(2025, 1, 1), []
    for ticker in "ABC":
        close = 100.0
        for d in range(90):
            close *= 1 + rng.gauss(0, 0.02)
            value = {3: None, 40: float("nan"), 41: 0.0, 60: close}.get(d, close) if ticker == "A" else 5.0 if ticker == "B" else close
            day = start + dt.timedelta(d)
            rows += [(ticker, day, 1.0, 1.0, 1.0, value, 5, f"{d:03d}", day + dt.timedelta(1))] * (1 + (d % 5 == 0))
            rows.append((ticker, day, 1.0, 1.0, 1.0, 1.0, 5, "", day + dt.timedelta(1)))  # an earlier file of the same landing
    landing, root = f"{tmp_path}/landing", f"{tmp_path}/job"
    feed = spark.createDataFrame(rows, FEED)
    for low, high in ((0, 1), (1, 35), (35, 36), (36, 90)):
        between = (F.col("bar_date") >= F.lit(start + dt.timedelta(low))) & (F.col("bar_date") < F.lit(start + dt.timedelta(high)))
        feed.where(between).coalesce(1).write.mode("append").parquet(landing)
        got = live_indicators(spark, landing, root)  # each call resumes from the stored state
    late = spark.createDataFrame([("A", start + dt.timedelta(5), 1.0, 1.0, 1.0, 7.0, 5, "late", start + dt.timedelta(200))], FEED)
    late.write.mode("append").parquet(landing)
    got = live_indicators(spark, landing, root)
    want = kpi_table(latest_deliveries(feed_deliveries(feed)))
    pairs = [sorted(x.select("ticker", "date", "close", *KPI_COLUMNS).collect(), key=lambda r: (r.ticker, r.date)) for x in (got, want)]
    assert len(pairs[0]) == len(pairs[1]) == 270
    for a, b in zip(*pairs):
        assert a[:2] == b[:2]
        for name, x, y in zip(["close", *KPI_COLUMNS], a[2:], b[2:]):
            assert (x is None) == (y is None) and (x is None or (not math.isnan(x) and x == pytest.approx(y, rel=1e-9, abs=1e-9))), (a, b, name)


def test_repeats_of_a_bar_are_dropped_before_its_ticker_is_gathered():
    # Made-up deliveries of one benchmark bar by many files, and one of another ticker.
    rows = pd.DataFrame({"ticker": ["^B"] * 50 + ["A"], "date": dt.date(2025, 1, 2), "landed_at": [*range(50), 3], "source_file": "f", "close": [*map(float, range(50)), 7.0]})
    got = pd.concat(live.latest_of_each_part(iter([rows[:20], rows[20:]])))
    assert sorted(zip(got["ticker"], got["close"])) == [("A", 7.0), ("^B", 49.0)]
