"""Landed files of other shapes still produce the bar schema."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tickwise.operators.bars import flatten_index_frames
from tickwise.sources import ingest_bars, read_feed, read_index_frames
from tickwise.sources.feed import tag_ticker, ticker_from_path


def test_csv_landing_with_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    # Made-up vendor rows; columns in file order, a NaN close and an empty volume.
    with open(os.path.join(folder, "daily_ABC.csv"), "w") as f:
        f.write("symbol,bar_date,open,high,low,close,volume,source_file,landed_at\n")
        f.write("ABC,2024-03-01 00:00:00,1.0,2.0,0.5,1.5,100,land/ABC/daily.csv,2024-03-02T08:00:00Z\n")
        f.write("ABC,2024-03-04 05:00:00,1.5,2.5,1.0,NaN,,land/ABC/daily.csv,2024-03-05T08:00:00Z\n")
    rows = ingest_bars(read_feed(spark, folder, fmt="csv", header="true")).orderBy("date").collect()
    assert [r.date.isoformat() for r in rows] == ["2024-03-01", "2024-03-04"]
    assert rows[1].close is None and rows[1].volume is None and rows[0].close == 1.5


def test_ticker_from_landed_folder(spark):
    root = tempfile.mkdtemp(prefix="vendor-", dir="/tmp")
    for t in ("XYZ", "BRK.B"):
        os.makedirs(os.path.join(root, t))
        pq.write_table(
            pa.table({"bar_date": pa.array([0, 86_400_000_000], pa.timestamp("us")), "close": [1.0, 2.0]}),
            os.path.join(root, t, "backfill.parquet"),
        )
    df = spark.read.parquet(os.path.join(root, "*")).withColumn("ticker", ticker_from_path(F.col("_metadata.file_path")))
    assert sorted({r.ticker for r in df.collect()}) == ["BRK.B", "XYZ"]
    assert tag_ticker(df.drop("ticker"), "ONE").select("ticker").distinct().collect()[0].ticker == "ONE"


def test_index_frame_columns_matched_by_name(spark):
    folder = tempfile.mkdtemp(prefix="frame-", dir="/tmp")
    pq.write_table(
        pa.table(
            {
                "volume_qxa": [0.0, float("nan")],
                "date": pa.array([0, 86_400_000_000], pa.timestamp("us")),
                "close_qxa": [10.0, float("nan")],
                "low_qxa": [9.0, float("nan")],
                "open_qxa": [9.5, float("nan")],
                "high_qxa": [10.5, float("nan")],
            }
        ),
        os.path.join(folder, "frame.parquet"),
    )
    frame, indices = read_index_frames(spark, os.path.join(folder, "frame.parquet"))
    rows = flatten_index_frames(frame, indices).collect()
    assert indices == ["qxa"] and len(rows) == 1
    assert (rows[0].ticker, rows[0].open, rows[0].close, rows[0].volume) == ("^QXA", 9.5, 10.0, 0)
