"""Streaming readers for the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.sources.feed import FEED_SCHEMA
from tickwise.sources.requests import REQUESTS_SCHEMA


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as
    an exact-name glob in its folder (the source lists folders only)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{p.getParent().toString()}/{{{p.getName()}}}"
    return path


def feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed bar rows as a stream, oldest landed files first."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, path))


def request_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Dashboard requests as a stream."""
    reader = spark.readStream.schema(REQUESTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, path))
