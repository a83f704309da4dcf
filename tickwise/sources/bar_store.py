"""A stored bars table kept current by upserts keyed by ``(ticker, date)``.

A merge keeps, per key, the delivery with the greatest ``(landed_at, source_file)``
among the stored row and the incoming rows, so merging the same rows again, in any
batches or order, changes nothing. It writes only to the partitions its rows fall in
(a daily batch touches the current year), all at once.

Rows are dealt over tasks once, by partition and day, which serves both the choice of
the latest delivery and the write.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.bars import latest_deliveries
from tickwise.sources.versions import BUCKETS, KEPT_VERSIONS, PARTITION_COLUMNS, VersionedTable, in_partitions, partitions_of, with_partition

STORED_BAR_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("open", T.DoubleType(), True),
        T.StructField("high", T.DoubleType(), True),
        T.StructField("low", T.DoubleType(), True),
        T.StructField("close", T.DoubleType(), True),
        T.StructField("volume", T.LongType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("source_file", T.StringType(), True),
    ]
)


def _latest(deliveries: DataFrame) -> DataFrame:
    """The latest delivery per ticker and date, dealt so that each task writes to few partitions."""
    place = [*PARTITION_COLUMNS, "_day"]
    dealt = deliveries.withColumn("_day", F.dayofyear("date") % 4)
    return latest_deliveries(dealt, keep_delivery=True, key=(*place, "ticker", "date"), deal_by=place).drop("_day")


class BarStore:
    """Upsertable bars table at ``path``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS, kept_versions: int = KEPT_VERSIONS):
        self.buckets, self.kept_versions = buckets, kept_versions
        self.table = VersionedTable(spark, path, STORED_BAR_SCHEMA)

    def read(self) -> DataFrame:
        """Stored bars (with the ``year`` and ``bucket`` partition columns)."""
        return self.table.read()

    def bars(self) -> DataFrame:
        return self.read().select(*self.table.columns)

    def merge(self, deliveries: DataFrame, label: str | None = None) -> DataFrame:
        """Upserts delivered rows; returns the incoming rows, one per
        ``(ticker, date)`` (cached; the caller may ``unpersist`` it).

        ``deliveries`` has the bar columns plus ``landed_at`` and ``source_file``. Only
        partitions with a delivery later than the stored one are written, so rows that
        come again leave no new version. ``label`` names the version in the table's log.
        """
        incoming = _latest(with_partition(deliveries, self.buckets)).cache()
        parts, new = partitions_of(incoming), incoming
        if parts and not self._lands_after_all(incoming, parts):
            known = self.table.read(parts).select("ticker", "date", F.struct("landed_at", "source_file").alias("_known"))
            new = incoming.join(known, ["ticker", "date"], "left").where(
                F.col("_known").isNull() | (F.struct("landed_at", "source_file") > F.col("_known"))
            ).drop("_known")
            parts = partitions_of(new)
        if parts:
            whole = self.table.to_write_whole(parts)
            rows = new
            if whole:
                both = self.table.read(whole).unionByName(new.where(in_partitions(whole)))
                rows = _latest(both).unionByName(new.where(~in_partitions(whole)))
            self.table.replace(rows, parts, label, whole)
            self.table.expire(self.kept_versions)
        return incoming

    def _lands_after_all(self, incoming: DataFrame, parts: Iterable[tuple[int, int]]) -> bool:
        """Whether every row landed later than all that the partitions hold, so that none need be compared."""
        stored = self.table.all_layers(parts).agg(F.max("landed_at")).first()[0]
        return stored is None or incoming.agg(F.min("landed_at") > F.lit(stored)).first()[0]
