"""Landed vendor bar files.

Each daily run lands one small file per ticker; backfills and fixes land
later. The landed rows are read with a declared schema (never inferred), so a
file with reordered or extra columns, or an empty folder, still yields the
same column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions import nan_to_null

FEED_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("bar_date", T.TimestampNTZType(), True),
        T.StructField("open", T.DoubleType(), True),
        T.StructField("high", T.DoubleType(), True),
        T.StructField("low", T.DoubleType(), True),
        T.StructField("close", T.DoubleType(), True),
        T.StructField("volume", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)

PRICE_COLUMNS = ("open", "high", "low", "close")


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """All landed bar rows under ``path`` (a file, a folder or a glob).

    ``fmt`` is any batch source Spark can read with a schema, such as
    ``parquet`` or ``csv`` (pass ``header="true"`` for CSV files).
    """
    return spark.read.schema(FEED_SCHEMA).options(**options).format(fmt).load(path)


def feed_deliveries(feed: DataFrame) -> DataFrame:
    """Landed rows in the bar schema, keeping the delivery columns.

    ``ticker`` is the symbol as delivered, ``date`` the calendar date of the
    bar (its time of day dropped), NaN prices become NULL.
    """
    return feed.select(
        F.col("symbol").alias("ticker"),
        F.to_date("bar_date").alias("date"),
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        F.col("volume"),
        F.col("landed_at"),
        F.col("source_file"),
    )


def tag_ticker(df: DataFrame, ticker: str) -> DataFrame:
    """Adds the ticker of a single-ticker vendor file as a column."""
    return df.withColumn("ticker", F.lit(ticker))


def ticker_from_path(path: str | F.Column = "source_file") -> F.Column:
    """Ticker named by a landed file's folder (``.../<TICKER>/<file>``), for
    vendor files that carry no symbol column; use with
    ``F.col("_metadata.file_path")`` when reading such files."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"/([^/]+)/[^/]+$", 1)


def ingest_bars(feed: DataFrame) -> DataFrame:
    """Every landed row as a bar, duplicates and re-deliveries all kept."""
    return feed_deliveries(feed).select(
        "ticker", "date", "open", "high", "low", "close", "volume"
    )
