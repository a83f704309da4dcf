"""A stored indicator table whose per-ticker tails are replaced.

Same layout as the bar store (``year`` and ticker ``bucket`` partitions).
Replacing the rows of a ticker from a date on writes only to the partitions
holding those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.indicators import KPI_COLUMNS
from tickwise.sources.layers import BAR_SCHEMA
from tickwise.sources.versions import BUCKETS, KEPT_VERSIONS, PARTITION_COLUMNS, VersionedTable, in_partitions, partitions_of, with_partition

KPI_SCHEMA = T.StructType(BAR_SCHEMA.fields + [T.StructField(c, T.DoubleType(), True) for c in KPI_COLUMNS])

# Kept with each stored row so a later batch can resume the series from any
# date: the running peak through the row and the row's position in its series.
RESUME_FIELDS = [T.StructField("peak", T.DoubleType(), True), T.StructField("seq", T.LongType(), True)]


class KpiStore:
    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.buckets = buckets
        self.table = VersionedTable(spark, path, T.StructType(KPI_SCHEMA.fields + RESUME_FIELDS))

    def read(self) -> DataFrame:
        return self.table.read()

    def kpis(self) -> DataFrame:
        return self.read().select(*[f.name for f in KPI_SCHEMA.fields])

    def changed(self, bars: DataFrame) -> DataFrame:
        """Those of ``bars`` (with their partition columns) that the stored rows don't hold with the same values."""
        if not self.table.versions():
            return bars
        values = [f.name for f in BAR_SCHEMA.fields if f.name not in ("ticker", "date")]
        stored = self.table.read(partitions_of(bars)).select("ticker", "date", F.struct(*values).alias("_stored"))
        return bars.join(stored, ["ticker", "date"], "left").where(~F.col("_stored").eqNullSafe(F.struct(*values))).drop("_stored")

    def replace_tails(self, recomputed: DataFrame, changes: DataFrame, partitions: dict[tuple[int, int], int] | None = None) -> None:
        """Rows of each changed ticker dated ``from_date`` or later become ``recomputed``.

        ``recomputed`` covers every stored bar of the ticker from that date,
        so the partitions it touches are all that change. A caller who knows these and
        their rows gives them as ``partitions``; otherwise they are counted in a copy in memory.
        """
        fresh, parts = with_partition(recomputed.select(*self.table.columns), self.buckets), partitions
        if parts is None:
            parts = partitions_of(fresh.cache())
        if parts:
            whole = self.table.to_write_whole(parts)
            rows = fresh
            if whole:
                old = self.table.read(whole)
                c = changes.select(F.col("ticker").alias("_t"), "from_date")
                kept = old.join(c, (old["ticker"] == c["_t"]) & (old["date"] >= c["from_date"]), "left_anti")
                anew = kept.unionByName(fresh.where(in_partitions(whole))).hint("rebalance", *PARTITION_COLUMNS)
                rows = anew.unionByName(fresh.where(~in_partitions(whole)))
            self.table.replace(rows, parts, None, whole)
            self.table.expire(KEPT_VERSIONS)
        fresh.unpersist()
