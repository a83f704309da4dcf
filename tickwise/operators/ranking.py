"""Global ranks and ordered pairs without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
``ordinal`` instead range-partitions by the sort key, numbers rows inside
each partition, and adds the row count of all earlier partitions (one small
aggregate of one row per partition, broadcast back). Work and memory stay
spread over the cluster; the order must be total (ties broken by a unique
key) for the ranks to be deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import ensure_checkpoint_dir


def ordinal(df: DataFrame, order: list[Column], name: str = "rank", start: int = 1) -> DataFrame:
    """``df`` with ``name`` = position of each row in ``order`` (from ``start``).

    The range-partitioned rows are checkpointed once, so the partition sizes
    and the numbering inside partitions come from the same materialized
    partitioning (and ``df`` is computed once).
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_off"),
    )
    local = ranged.withColumn("_r", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    out = local.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_off") + F.col("_r") - F.lit(1) + F.lit(start)).cast("int")
    )
    return out.drop("_pid", "_r", "_off")


def ordered_pairs(items: DataFrame, key: str, order: str) -> DataFrame:
    """Each unordered pair of distinct items once, the first one lower in ``order``.

    Items get ordinals 0..K-1; item ``i`` is paired with ordinals ``i+1..K-1``
    by an explode and an equi-join on the ordinal, so the work is the
    K(K-1)/2 output rows, spread over the cluster, with no nested-loop join.
    Returns ``<key>1, <order>1, <key>2, <order>2``.
    """
    k = items.select(key, order).distinct()
    idx = ordinal(k, [F.col(order).asc(), F.col(key).asc()], name="_i", start=0)
    last = idx.count() - 1
    left = idx.where(F.col("_i") < F.lit(last)).select(
        F.col(key).alias(f"{key}1"),
        F.col(order).alias(f"{order}1"),
        F.explode(F.sequence(F.col("_i") + 1, F.lit(last))).alias("_j"),
    )
    right = idx.select(
        F.col(key).alias(f"{key}2"), F.col(order).alias(f"{order}2"), F.col("_i").alias("_j")
    )
    return left.join(right, "_j").drop("_j")
