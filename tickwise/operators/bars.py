"""From landed deliveries to one clean bar per ticker and date.

The feed re-delivers bars (fixes, benchmark rows carried by many files, whole
files ingested twice), so the panel keeps, per ``(ticker, date)``, the
delivery that landed last, ties broken by the greatest ``source_file``.

Scale: the pick is a grouped ``max`` over a struct ordered by
``(landed_at, source_file)``, for which Spark sorts the rows. They are dealt by
``(ticker, date)`` first, never by the ticker alone, so a task sorts one shuffle
partition and not all that it reads from a large file. The benchmark index, which
many files carry, is spread by its dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions import nan_to_null
from tickwise.sources.frames import FIELDS

BAR_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume")
VALUE_COLUMNS = ("open", "high", "low", "close", "volume")


def latest_deliveries(
    deliveries: DataFrame,
    keep_delivery: bool = False,
    values: tuple[str, ...] = VALUE_COLUMNS,
    key: Sequence[str] = ("ticker", "date"),
    deal_by: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the latest landed delivery's values.

    ``deliveries`` has the bar columns plus ``landed_at`` and ``source_file``
    (see ``sources.feed_deliveries``). With ``keep_delivery`` the chosen
    row's ``landed_at`` and ``source_file`` are kept as well. Only the columns
    ``values`` are read and moved. ``deal_by`` names the columns of ``key`` by which rows
    are dealt over tasks, all by default.
    """
    pick = F.max(
        F.struct("landed_at", "source_file", *values)
    ).alias("pick")
    needed = dict.fromkeys([*key, "landed_at", "source_file", *values])
    out = deliveries.select(*needed).repartition(*(deal_by or key)).groupBy(*key).agg(pick)
    cols = [F.col(k) for k in key] + [F.col(f"pick.{c}").alias(c) for c in values]
    if keep_delivery:
        cols += [F.col("pick.landed_at").alias("landed_at"), F.col("pick.source_file").alias("source_file")]
    return out.select(*cols)


def flatten_index_frames(frame: DataFrame, indices: list[str]) -> DataFrame:
    """Wide index frame to long bars: one row per date and index with a bar.

    An index has a bar on a date when any of its five fields is present
    (NaN counts as absent). Volume becomes a whole number.
    """
    rows = [
        F.struct(
            F.lit("^" + x.upper()).alias("ticker"),
            *[nan_to_null(F.col(f"{f}_{x}")).alias(f) for f in FIELDS],
        )
        for x in indices
    ]
    long = frame.select(
        F.to_date("date").alias("date"), F.explode(F.array(*rows)).alias("r")
    ).select(
        F.col("r.ticker").alias("ticker"),
        "date",
        F.col("r.open").alias("open"),
        F.col("r.high").alias("high"),
        F.col("r.low").alias("low"),
        F.col("r.close").alias("close"),
        F.round(F.col("r.volume")).cast("bigint").alias("volume"),
    )
    present = F.col(FIELDS[0]).isNotNull()
    for f in FIELDS[1:]:
        present = present | F.col(f).isNotNull()
    return long.where(present)


def union_bars(*frames: DataFrame) -> DataFrame:
    """Stacks bar sets by column name, keeping every row."""
    out = frames[0].select(*BAR_COLUMNS)
    for f in frames[1:]:
        out = out.unionByName(f.select(*BAR_COLUMNS))
    return out


def bars_over_index_rows(bars: DataFrame, index_rows: DataFrame, index_tickers: list[str]) -> DataFrame:
    """Bars plus the index rows for ``(ticker, date)`` keys the bars lack.

    Only bars of index tickers can collide, so the anti join reads those
    alone (the ticker filter reaches the feed scan).
    """
    taken = bars.where(F.col("ticker").isin(index_tickers)).select("ticker", "date")
    extra = index_rows.join(taken, ["ticker", "date"], "left_anti")
    return union_bars(bars, extra)


def lookback_filter(df: DataFrame, as_of, days: int, date_col: str = "date") -> DataFrame:
    """Rows with ``as_of - days <= date < as_of``."""
    as_of_c = F.lit(as_of).cast("date")
    d = F.col(date_col)
    return df.where((d >= F.date_sub(as_of_c, days)) & (d < as_of_c))


def universe_filter(df: DataFrame, watchlist: DataFrame, key: str = "ticker") -> DataFrame:
    """Rows whose ticker equals a watchlist ticker exactly.

    A semi join: Spark broadcasts the watchlist when its measured size is
    under the broadcast threshold and shuffles both sides otherwise.
    """
    return df.join(watchlist.select(F.col("ticker").alias(key)).distinct(), key, "left_semi")
