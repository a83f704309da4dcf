"""The raw, clean and published layers the batch jobs write.

A layer is a Parquet folder replaced as a whole on every run (overwrite mode),
so a rerun, also after a failed run, leaves the same files. Published tables
are catalog tables copied from the clean layer.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BAR_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("open", T.DoubleType(), True),
        T.StructField("high", T.DoubleType(), True),
        T.StructField("low", T.DoubleType(), True),
        T.StructField("close", T.DoubleType(), True),
        T.StructField("volume", T.LongType(), True),
    ]
)


#: The last publication, the next one, and one for readers that began before the last.
PUBLICATIONS = 3
PUBLICATION_SCHEMA = "at long, folder string"


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table ``name`` in an input folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def write_layer(df: DataFrame, path: str, name: str | None = None) -> int:
    """Replaces the layer at ``path`` with ``df``; returns the rows written.

    The count is observed during the write itself, so it costs no extra scan.
    """
    obs = Observation(name or "rows_written")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def read_layer(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads a layer back, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def publish_tables(spark: SparkSession, sources: dict[str, str], location_root: str, schema: str) -> dict[str, int]:
    """Creates or replaces each table of the catalog's ``schema`` from its clean Parquet folder.

    ``sources`` maps table name to clean folder. Each publication copies the tables
    to the oldest of PUBLICATIONS folders below ``location_root`` and registers them under
    their names; its log entry comes last, so a stop in between leaves the publication before
    it as the last one, and readers of that one finish undisturbed. Returns the rows now in
    each table.
    """
    root = location_root.rstrip("/")
    folder = f"{root}/{len(_publications(spark, root)) % PUBLICATIONS}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    counts: dict[str, int] = {}
    for name, path in sources.items():
        obs = Observation(f"published_{name}")
        (
            spark.read.parquet(path)
            .observe(obs, F.count(F.lit(1)).alias("rows"))
            .write.mode("overwrite")
            .option("path", f"{folder}/{name}")
            .saveAsTable(f"`{schema}`.`{name}`")
        )
        counts[name] = int(obs.get["rows"])
    entry = spark.createDataFrame([(time.time_ns(), folder)], PUBLICATION_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{root}/log")
    return counts


def show_as(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Make the published tables in ``folder`` those of the current schema, too."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        spark.catalog.createTable(name, path=f"{folder}/{name}", source="parquet")


def _publications(spark: SparkSession, root: str) -> list[Row]:
    try:
        return sorted(spark.read.schema(PUBLICATION_SCHEMA).parquet(f"{root}/log").collect())
    except AnalysisException:
        return []


def last_publication(spark: SparkSession, location_root: str) -> str | None:
    """Folder of the last finished publication, or None."""
    finished = _publications(spark, location_root.rstrip("/"))
    return finished[-1]["folder"] if finished else None
