"""Streaming jobs over an input folder, each run until the landed data is consumed.

Progress and state live under the job's folder in the shared checkpoint
location, so calling a job again resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.session import job_dir
from tickwise.sources import table_path
from tickwise.streaming import jobs, live


def _feed(data_dir: str) -> str:
    return table_path(data_dir, "bar_feed")


def stream_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars kept current from the landed-file stream."""
    return jobs.stream_upsert_bars(spark, _feed(data_dir), job_dir(spark, data_dir, "stream_upsert_bars"))


def stream_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator table maintained as bars stream in."""
    return jobs.stream_kpis(spark, _feed(data_dir), job_dir(spark, data_dir, "stream_kpis"))


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's latest snapshot kept current as bars stream in."""
    return jobs.stream_latest_snapshot(spark, _feed(data_dir), job_dir(spark, data_dir, "stream_latest_snapshot"))


def stream_rsi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI zone-entry alerts, restated when late or corrected bars arrive."""
    return jobs.stream_rsi_alerts(spark, _feed(data_dir), job_dir(spark, data_dir, "stream_rsi_alerts"))


def stream_late_bar_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars from rows landed at most seven days after their trading date."""
    return jobs.stream_late_bar_filter(spark, _feed(data_dir), job_dir(spark, data_dir, "stream_late_bar_filter"))


def stream_validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of unfit landed rows, written as they stream in."""
    return jobs.stream_validate_bars(spark, _feed(data_dir), job_dir(spark, data_dir, "stream_validate_bars"))


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly requests and distinct sessions per page from the request stream."""
    return jobs.stream_request_counts(
        spark, table_path(data_dir, "view_requests"), job_dir(spark, data_dir, "stream_request_counts")
    )


def live_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new bar's indicators, computed from a small state as it streams in."""
    return live.live_indicators(spark, _feed(data_dir), job_dir(spark, data_dir, "live_indicators"))
