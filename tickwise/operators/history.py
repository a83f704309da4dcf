"""What was known when: bars with validity spans, and the changes between two tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.bars import VALUE_COLUMNS
from tickwise.operators.indicators import KPI_COLUMNS


def _state_changes(states: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose ``state`` differs from the one before it in ``key``, by landing."""
    order = Window.partitionBy(*key).orderBy("valid_from")
    before = states.withColumn("_before", F.lag(F.struct("state")).over(order))
    return before.where(F.col("_before").isNull() | ~F.col("_before.state").eqNullSafe(F.col("state"))).drop("_before")


def bars_as_of(deliveries: DataFrame) -> DataFrame:
    """Every state a bar was ever in, from ``valid_from`` until before ``valid_to`` (NULL: it still is).

    The bars known at a moment ``t`` are the rows with ``valid_from <= t`` and ``valid_to`` NULL or
    later than ``t``. Of files that landed together the greatest ``source_file`` counts. A
    delivery that repeats the values known begins no new span.

    Repeats are first removed within each landing day, so a bar that very many files carry
    is dealt over many tasks, and only its real changes meet in one.
    """
    day = F.floor(F.unix_micros("landed_at") / 86_400_000_000).alias("_day")
    latest = F.max(F.struct("source_file", F.struct(*VALUE_COLUMNS).alias("state")))["state"]
    landed = deliveries.groupBy("ticker", "date", day, F.col("landed_at").alias("valid_from")).agg(latest.alias("state"))
    changes = _state_changes(_state_changes(landed, ["ticker", "date", "_day"]), ["ticker", "date"])
    until = F.lead("valid_from").over(Window.partitionBy("ticker", "date").orderBy("valid_from"))
    return changes.select("ticker", "date", "valid_from", until.alias("valid_to"), "state.*")


def _differs(name: str, tolerance: float | None) -> Column:
    old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
    if tolerance is None:
        return ~old.eqNullSafe(new)
    far = F.abs(new - old) > tolerance * F.greatest(F.lit(1.0), F.abs(old))
    return F.coalesce(far, old.isNull() != new.isNull())


def table_changes(old: DataFrame, new: DataFrame, key: tuple[str, ...] = ("ticker", "date"), close: tuple[str, ...] = KPI_COLUMNS, tolerance: float = 1e-9) -> DataFrame:
    """The rows to ``insert``, ``update`` and ``delete`` in ``old`` to make it ``new``.

    Both have the same columns and one row per ``key``. ``change`` says what to do; the other
    columns hold the new values, NULL for a deletion. Columns in ``close`` are equal within
    ``tolerance`` of the old value, or of 1 if that is smaller; all others must match exactly. Two
    NULLs are equal.
    """
    values = [c for c in new.columns if c not in key]
    side = lambda df, name: df.select(*key, F.struct(*values).alias(name))
    both = side(old, "old").join(side(new, "new"), list(key), "full")
    differs = reduce(lambda a, b: a | b, [_differs(v, tolerance if v in close else None) for v in values])
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(differs, "update")
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(*key, "change", "new.*")
