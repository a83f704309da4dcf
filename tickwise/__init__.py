"""tickwise: daily market time-series analytics on Spark.

The library turns landed vendor bar files into a clean panel of daily bars
(one row per ticker and date), adds the classic price indicators with
window functions, correlates returns across tickers, and serves the
dashboard's views and the feed's data-quality reports as Spark DataFrames.

Layout:

* ``sources``   -- declared-schema readers for the landed tables and the
  raw/clean/published layers the jobs write.
* ``functions`` -- small Column-expression helpers (NaN handling, safe
  division, UTC calendar dates, zone labels).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks: delivery
  dedup, indicators, correlation, views, quality and traffic reports.
* ``plans``     -- the jobs and reports a user runs, each a function of
  ``(spark, data_dir)`` that reads the landed tables and returns a DataFrame.
* ``streaming`` -- Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
