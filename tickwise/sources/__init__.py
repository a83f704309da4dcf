"""Readers for the landed tables and the layers the jobs write."""

from tickwise.sources.feed import FEED_SCHEMA, read_feed, ingest_bars, feed_deliveries
from tickwise.sources.frames import read_index_frames, index_columns
from tickwise.sources.watchlist import WATCHLIST_SCHEMA, read_watchlist
from tickwise.sources.requests import REQUESTS_SCHEMA, read_view_requests
from tickwise.sources.layers import (
    BAR_SCHEMA,
    table_path,
    write_layer,
    read_layer,
    publish_tables,
)

__all__ = [
    "FEED_SCHEMA",
    "read_feed",
    "ingest_bars",
    "feed_deliveries",
    "read_index_frames",
    "index_columns",
    "WATCHLIST_SCHEMA",
    "read_watchlist",
    "REQUESTS_SCHEMA",
    "read_view_requests",
    "BAR_SCHEMA",
    "table_path",
    "write_layer",
    "read_layer",
    "publish_tables",
]
