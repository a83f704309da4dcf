"""Stored tables whose partitions are replaced together and never in place.

A table is partitioned by ``year`` and a hash ``bucket`` of the ticker. Each write
puts its partitions into a folder of their own. Then one small file, appended to
the table's log, says that these partitions now count. Readers follow the log, so
a write that stops at any point leaves the table as it was, and a write may read
the partitions that it replaces.

A large partition isn't written anew for each batch: the changed rows are put on top of
it as a layer, and readers take the newest row of each ticker and date. After LAYERS
layers it is written whole again.

Each write leaves a version of the whole table, which can be read later until it
expires. Expiry deletes the partitions that only expired versions hold.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

#: Versions that stay readable while batches follow each other.
KEPT_VERSIONS = 3
#: Layers of a partition before it is written whole, and the rows from which it has any.
LAYERS = 12
LAYERED_FROM = 1_000
#: Buckets of tickers in each year, unless a store is given another number.
BUCKETS = 16
PARTITION_COLUMNS = ("year", "bucket")
PARTITION_FIELDS = [T.StructField("year", T.IntegerType()), T.StructField("bucket", T.IntegerType())]
LOG_SCHEMA = T.StructType(
    [
        T.StructField("entry", T.LongType()),
        T.StructField("version", T.StringType()),
        *PARTITION_FIELDS,
        T.StructField("label", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("on_top", T.BooleanType()),
    ]
)
EXPIRED_SCHEMA = "oldest long"


def with_partition(df: DataFrame, buckets: int, key: str = "ticker", date_col: str = "date") -> DataFrame:
    return df.withColumns({"year": F.year(date_col), "bucket": F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")})


def partitions_of(df: DataFrame) -> dict[tuple[int, int], int]:
    """The partitions that ``df`` has rows in, and how many."""
    return {(r["year"], r["bucket"]): r["rows"] for r in df.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows")).collect()}


def in_partitions(partitions: Iterable[tuple[int, int]]) -> Column:
    return _place(*PARTITION_COLUMNS).isin([f"{y}/{b}" for y, b in partitions])


def _place(*columns: str) -> Column:
    return F.concat_ws("/", *[F.col(c).cast("string") for c in columns])


def _layers_of(log: Iterable[Row]) -> dict[tuple[int, int], list[Row]]:
    layers: dict[tuple[int, int], list[Row]] = {}
    for r in log:
        place = (r["year"], r["bucket"])
        layers[place] = [*layers.get(place, []), r] if r["on_top"] else [r]
    return layers


class VersionedTable:
    """A table at ``path`` with the columns of ``schema`` and the partition columns."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema
        self.columns = [f.name for f in schema.fields]
        self._written: set[tuple[str, int, int]] = set()

    def _rows(self, name: str, schema: T.StructType | str) -> list[Row]:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}").collect()
        except AnalysisException:
            return []

    def _log(self) -> list[Row]:
        return sorted(self._rows("log", LOG_SCHEMA), key=lambda r: r["entry"])

    def versions(self) -> dict[int, str | None]:
        """The log entry of each version that can still be read, oldest first, and its label."""
        oldest = max((r["oldest"] for r in self._rows("expired", EXPIRED_SCHEMA)), default=0)
        return {r["entry"]: r["label"] for r in self._log() if r["entry"] >= oldest}

    def read(self, partitions: Iterable[tuple[int, int]] | None = None, entry: int | None = None) -> DataFrame:
        """Stored rows with their partition columns, of all partitions or of those given.

        Other partitions are left out before their files are opened. ``entry`` picks an
        earlier version.
        """
        if entry is not None and entry not in self.versions():
            raise ValueError(f"version {entry} of {self.path} has expired or never was")
        chosen = self._chosen(partitions, entry)
        plain = {p: layers for p, layers in chosen.items() if len(layers) == 1}
        rows = self._layers(plain).drop("version")
        if len(plain) == len(chosen):
            return rows
        layered = self._layers({p: layers for p, layers in chosen.items() if p not in plain})
        # The number of the write is in the name of its folder.
        layered = layered.withColumn("_layer", F.substring("version", 2, 10).cast("int")).drop("version")
        newest = F.max("_layer").over(Window.partitionBy(*PARTITION_COLUMNS, "ticker", "date"))
        layered = layered.withColumn("_newest", newest).where("_layer = _newest").drop("_layer", "_newest")
        return rows.unionByName(layered) if plain else layered

    def all_layers(self, partitions: Iterable[tuple[int, int]]) -> DataFrame:
        """The rows of the given partitions and those that they replaced since each was last written whole."""
        return self._layers(self._chosen(partitions)).drop("version")

    def sizes(self) -> dict[tuple[int, int], int]:
        """About how many rows each stored partition has."""
        return {p: sum(r["rows"] for r in layers) for p, layers in self._chosen().items()}

    def _chosen(self, partitions: Iterable[tuple[int, int]] | None = None, entry: int | None = None) -> dict[tuple[int, int], list[Row]]:
        """The log rows of the layers that each partition consists of."""
        current = _layers_of(r for r in self._log() if entry is None or r["entry"] <= entry)
        return current if partitions is None else {p: current[p] for p in partitions if p in current}

    def _layers(self, chosen: dict[tuple[int, int], list[Row]]) -> DataFrame:
        stored = T.StructType([*self.schema.fields, *PARTITION_FIELDS, T.StructField("version", T.StringType())])
        if not chosen:
            return self.spark.createDataFrame([], stored)
        places = sorted((r["version"], y, b) for (y, b), layers in chosen.items() for r in layers)
        folders = [f"{self.path}/data/version={v}" for v in sorted({v for v, _, _ in places})]
        rows = self.spark.read.schema(stored).option("basePath", f"{self.path}/data").parquet(*folders)
        return rows.where(_place("version", *PARTITION_COLUMNS).isin(["/".join(map(str, p)) for p in places]))

    def to_write_whole(self, partitions: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
        """Those of the stored ``partitions`` that get no further layer, as they are small or have enough."""
        stored = self._chosen(partitions)
        return [p for p, layers in stored.items() if len(layers) >= LAYERS or sum(r["rows"] for r in layers) < LAYERED_FROM]

    def replace(self, rows: DataFrame, partitions: dict[tuple[int, int], int], label: str | None = None, whole: Iterable[tuple[int, int]] | None = None) -> None:
        """``rows`` become all that the given partitions hold, or only those in ``whole`` if that is given.

        In the others each of the rows replaces the one of its ticker and date. ``partitions``
        tells about how many rows are new in each. ``rows`` are written as they are dealt.
        """
        log, held = self._log(), self._chosen(partitions)
        entry = max((r["entry"] for r in log), default=-1) + 1
        version = f"v{entry:010d}{uuid.uuid4().hex}"
        files = rows.select(*self.columns, *PARTITION_COLUMNS).write.partitionBy(*PARTITION_COLUMNS)
        files.parquet(f"{self.path}/data/version={version}", compression="zstd")
        self._written.update((version, y, b) for y, b in partitions)
        on_top = set() if whole is None else set(partitions) - set(whole)
        before = lambda p: 0 if whole is None or p in on_top else sum(r["rows"] for r in held.get(p, []))
        entries = [(entry, version, *p, label, n + before(p), p in on_top) for p, n in partitions.items()]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def expire(self, keep: int) -> None:
        """Keep the newest ``keep`` versions readable and delete what only older ones hold.

        A reader of a kept version loses nothing. Only files that this object wrote are
        deleted; those of earlier runs stay, but nothing refers to them.
        """
        log = self._log()
        entries = sorted({r["entry"] for r in log})
        if len(entries) <= keep:
            return
        first = entries[-keep]
        needed = {id(r) for layers in _layers_of(r for r in log if r["entry"] <= first).values() for r in layers}
        gone = [r for r in log if r["entry"] < first and id(r) not in needed]
        if first > max((r["oldest"] for r in self._rows("expired", EXPIRED_SCHEMA)), default=0):
            # Said first, so that nobody starts to read a version that is about to go.
            self.spark.createDataFrame([(first,)], EXPIRED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/expired")
        for place in {(r["version"], r["year"], r["bucket"]) for r in gone} & self._written:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path("{}/data/version={}/year={}/bucket={}".format(self.path, *place))
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            self._written.discard(place)
