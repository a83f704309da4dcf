"""Dashboard view requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("session_id", T.StringType(), True),
        T.StructField("page", T.StringType(), True),
        T.StructField("ticker", T.StringType(), True),
    ]
)


def read_view_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One row per dashboard request."""
    return spark.read.schema(REQUESTS_SCHEMA).format(fmt).load(path)
