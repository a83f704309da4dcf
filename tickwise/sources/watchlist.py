"""The ordered list of tracked tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WATCHLIST_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType(), True),
        T.StructField("position", T.LongType(), True),
    ]
)


def read_watchlist(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Tracked tickers with their list position (lower comes first)."""
    return spark.read.schema(WATCHLIST_SCHEMA).format(fmt).load(path)
