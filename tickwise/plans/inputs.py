"""Lazily built inputs shared by the jobs: landed tables and the bar panel."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions import nan_to_null
from tickwise.operators.bars import (
    bars_over_index_rows,
    flatten_index_frames,
    latest_deliveries,
    universe_filter,
)
from tickwise.operators.indicators import kpi_table
from tickwise.sources import (
    feed_deliveries,
    read_feed,
    read_index_frames,
    read_view_requests,
    read_watchlist,
    table_path,
)


class Inputs:
    """The landed tables of one input folder and what every job derives first.

    Nothing is read until a property is used; each property is a lazy
    DataFrame, so Catalyst still sees (and prunes) the whole plan. With
    ``landed_before``, feed rows that landed at that moment or later are not seen.
    """

    def __init__(self, spark: SparkSession, data_dir: str, landed_before: dt.datetime | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.landed_before = landed_before

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    @cached_property
    def feed(self) -> DataFrame:
        """Landed vendor rows, as delivered."""
        feed = read_feed(self.spark, self.path("bar_feed"))
        return feed if self.landed_before is None else feed.where(F.col("landed_at") < F.lit(self.landed_before))

    @cached_property
    def deliveries(self) -> DataFrame:
        """Landed rows in the bar schema with their delivery columns."""
        return feed_deliveries(self.feed)

    @cached_property
    def bars(self) -> DataFrame:
        """One bar per (ticker, date): the latest delivery, NaN as NULL."""
        return latest_deliveries(self.deliveries)

    @cached_property
    def closes(self) -> DataFrame:
        """Bars with their close alone, for reports that need no other value."""
        return latest_deliveries(self.deliveries, values=("close",))

    @cached_property
    def tracked_bars(self) -> DataFrame:
        """Bars of watchlist tickers; other tickers are dropped before the feed is shuffled."""
        return latest_deliveries(universe_filter(self.deliveries, self.watchlist))

    @cached_property
    def tracked_closes(self) -> DataFrame:
        """Closes of watchlist tickers, read without the other values."""
        return latest_deliveries(universe_filter(self.deliveries, self.watchlist), values=("close",))

    @cached_property
    def bars_with_delivery(self) -> DataFrame:
        """Bars with the chosen delivery's ``landed_at`` and ``source_file``."""
        return latest_deliveries(self.deliveries, keep_delivery=True)

    @cached_property
    def _frame(self):
        return read_index_frames(self.spark, self.path("index_frames"))

    @property
    def index_frame(self) -> DataFrame:
        return self._frame[0]

    @property
    def index_tickers(self) -> list[str]:
        return ["^" + x.upper() for x in self._frame[1]]

    @cached_property
    def index_rows(self) -> DataFrame:
        """The wide index frame flattened to long bars."""
        frame, indices = self._frame
        return flatten_index_frames(frame, indices)

    @cached_property
    def bars_and_index(self) -> DataFrame:
        """Bars plus index rows for keys the feed lacks (feed bars win)."""
        return bars_over_index_rows(self.bars, self.index_rows, self.index_tickers)

    @cached_property
    def watchlist(self) -> DataFrame:
        return read_watchlist(self.spark, self.path("watchlist"))

    @cached_property
    def requests(self) -> DataFrame:
        return read_view_requests(self.spark, self.path("view_requests"))

    @cached_property
    def timings(self) -> DataFrame:
        """Response times of timed requests."""
        return self.spark.read.schema("request_id long, response_ms long").parquet(self.path("view_timings"))

    @cached_property
    def raw_closes(self) -> DataFrame:
        """Closes as traded, one per ticker and date, NaN as NULL."""
        rows = self.spark.read.schema("ticker string, date date, close double").parquet(self.path("raw_closes"))
        return rows.withColumn("close", nan_to_null("close")).dropDuplicates(["ticker", "date"])

    @cached_property
    def corporate_actions(self) -> DataFrame:
        """Announced splits and dividends, repeated announcements included."""
        schema = "action_id long, ticker string, ex_date date, kind string, ratio double, amount double, announced_at timestamp"
        return self.spark.read.schema(schema).parquet(self.path("corporate_actions"))

    @cached_property
    def kpis(self) -> DataFrame:
        """Bars of all tickers with the seven indicators."""
        return kpi_table(self.bars)
