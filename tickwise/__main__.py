"""Run one job or report: ``python -m tickwise NAME DATA_DIR [OUT_DIR]``.

Without ``OUT_DIR`` the first rows are shown; with it the full result is
written there as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tickwise.plans.catalog import JOBS


def main() -> None:
    parser = argparse.ArgumentParser(prog="tickwise", description=__doc__)
    parser.add_argument("name", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding bar_feed.parquet, index_frames.parquet, ...")
    parser.add_argument("out_dir", nargs="?", help="write the result here as Parquet")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"tickwise-{args.name}").config("spark.ui.enabled", "false").getOrCreate()
    df = JOBS[args.name](spark, args.data_dir)
    if args.out_dir:
        df.write.mode("overwrite").parquet(args.out_dir)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
