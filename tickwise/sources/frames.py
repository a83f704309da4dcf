"""Wide multi-ticker vendor frames for market indices.

One row per trading date with one column per field and index, named
``<field>_<x>`` where the index ticker is ``^`` followed by ``x`` upper-cased
(``close_qxc`` is the close of ``^QXC``). Columns are matched by name, so
their order in the file does not matter.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FIELDS = ("open", "high", "low", "close", "volume")
_FIELD_COLUMN = re.compile(r"^(open|high|low|close|volume)_([a-z0-9]+)$")


def index_columns(columns: list[str]) -> list[str]:
    """Index suffixes ``x`` with any field column, in first-seen order."""
    found = [m.group(2) for name in columns if (m := _FIELD_COLUMN.match(name.lower()))]
    return list(dict.fromkeys(found))


def frame_schema(indices: list[str]) -> T.StructType:
    """Declared schema of a wide frame holding the given index suffixes; a field the file lacks reads as NULL."""
    fields = [T.StructField("date", T.TimestampNTZType(), True)]
    for f in FIELDS:
        for x in indices:
            fields.append(T.StructField(f"{f}_{x}", T.DoubleType(), True))
    return T.StructType(fields)


def read_index_frames(
    spark: SparkSession, path: str, indices: list[str] | None = None, fmt: str = "parquet"
) -> tuple[DataFrame, list[str]]:
    """The wide frame read with a declared schema, and its index suffixes.

    Without ``indices`` the suffixes are taken from the file's column names
    (footer metadata only, no data is read for it).
    """
    if indices is None:
        indices = index_columns(spark.read.format(fmt).load(path).columns)
    df = spark.read.schema(frame_schema(indices)).format(fmt).load(path)
    return df, list(indices)
