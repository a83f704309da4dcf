"""Past periods whose returns took the same shape as a ticker's latest ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a period, and how many rows later its outcome is read.
ROWS = 30
PATTERN_SCHEMA = "ticker string, start_date date, shape array<double>"
MATCH_SCHEMA = "ticker string, match_ticker string, start_date date, end_date date, distance double, next_return double"
MATCHES = pa.schema([*[(c, pa.string()) for c in ("ticker", "match_ticker")], *[(c, pa.date32()) for c in ("start_date", "end_date")], *[(c, pa.float64()) for c in ("distance", "next_return")]])
#: Periods compared at once, from few to many, and patterns compared with them.
FIRST_PERIODS, MOST_PERIODS, PATTERNS = 64, 4096, 512


def shapes(returns: np.ndarray, rows: int = ROWS) -> tuple[np.ndarray, np.ndarray]:
    """The last row of each period, and its returns with mean 0 and deviation 1.

    Periods with a missing return, or in which all are equal, are left out.
    """
    if len(returns) < rows:
        return np.zeros(0, int), np.zeros((0, rows))
    windows = np.lib.stride_tricks.sliding_window_view(returns, rows)
    good = ~np.isnan(windows).any(1)
    good[good] = windows[good].max(1) > windows[good].min(1)
    found = windows[good] - windows[good].mean(1, keepdims=True)
    return np.flatnonzero(good) + rows - 1, found / found.std(1, keepdims=True)


def _latest(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("date", ignore_index=True)
    ends, found = shapes(rows["daily_return"].to_numpy(float))
    last = [(rows["ticker"][0], rows["date"][ends[-1] - ROWS + 1], found[-1])] if len(ends) else []
    return pd.DataFrame(last, columns=["ticker", "start_date", "shape"])


def _whole_series(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows of one or more whole tickers at a time, and a number for each row's ticker."""
    rest = None
    for batch in batches:
        if batch.num_rows:
            new = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, new]) if rest else new
            series = _numbered(rows)
            cut = int(np.argmax(series == series[-1]))
            if cut:
                yield rows.slice(0, cut), series[:cut]
            rest = rows.slice(cut)
    if rest:
        yield rest, _numbered(rest)


def _numbered(rows: pa.Table) -> np.ndarray:
    return rows["ticker"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()


def _matches(patterns: pd.DataFrame, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds the best matches of each pattern among all series of a task.

    Only periods as near as the ``limit`` best ones so far are looked at closely.
    """
    wanted = np.stack(patterns["shape"].to_list()) if len(patterns) else np.zeros((0, ROWS))
    first = patterns["start_date"].to_numpy("datetime64[D]")
    rough = wanted.astype(np.float32)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, bound = None, np.full(len(wanted), np.inf)
        size = FIRST_PERIODS  # few periods at first, while there is no bound
        for rows, series in _whole_series(batches):
            ends, found = shapes(rows["daily_return"].to_numpy())
            one = series[ends] == series[ends - ROWS + 1]
            ends, found = ends[one], found[one]
            dates, close, later = (rows[c].to_numpy() for c in ("date", "close", "_later"))
            at = 0
            while at < len(ends):
                part, near = slice(at, at + size), []
                at, size = at + size, min(2 * size, MOST_PERIODS)
                periods = found[part].astype(np.float32)
                for i in range(0, len(wanted), PATTERNS):
                    # Both shapes have a squared length of ROWS. The margin is far above the rounding error.
                    least = ROWS - bound[i : i + PATTERNS] ** 2 / 2 - 0.001
                    period, pattern = np.nonzero(periods @ rough[i : i + PATTERNS].T >= least.astype(np.float32))
                    past = dates[ends[part][period]] < first[i + pattern]
                    near.append((period[past], i + pattern[past]))
                period, pattern = (np.concatenate(x) for x in zip(*near)) if near else (np.zeros(0, int),) * 2
                distance = np.sqrt(((found[part][period] - wanted[pattern]) ** 2).sum(1))
                kept = distance <= bound[pattern]
                end, pattern, distance = ends[part][period[kept]], pattern[kept], distance[kept]
                if not len(end):
                    continue
                outcome = np.divide(100 * (later[end] - close[end]), close[end], out=np.full(len(end), np.nan), where=close[end] != 0)
                new = pd.DataFrame({"pattern": pattern, "match_ticker": rows["ticker"].take(pa.array(end)).to_pandas(), "start_date": dates[end - ROWS + 1], "end_date": dates[end], "distance": distance, "next_return": outcome})
                best = new if best is None else pd.concat((best, new))
                best = best.sort_values(["distance", "match_ticker"]).drop_duplicates(["pattern", "end_date"])
                best = best.sort_values(["pattern", "distance", "end_date"]).groupby("pattern").head(limit)
                last = best.groupby("pattern")["distance"].agg(["size", "max"])
                last = last[last["size"] == limit]
                bound[last.index] = last["max"]
        if best is not None:
            best.insert(0, "ticker", patterns["ticker"].to_numpy()[best.pop("pattern")])
            yield pa.RecordBatch.from_pandas(best, MATCHES, preserve_index=False)

    return of_task


def similar_periods(tracked: DataFrame, returns: DataFrame, limit: int = 10) -> DataFrame:
    """For each ticker of ``tracked``, the ``limit`` past periods most like its latest one.

    Both tables hold ``ticker, date, close, daily_return``. Periods of all tickers in ``returns``
    that ended before the latest one began are compared by the distance of their shapes. Of
    periods with the same last date only the nearest counts. ``next_return`` is what followed within
    as many rows. Every pattern is compared with every period. Each task keeps its own best ones
    alone, which always include those among the overall best, so only few rows are shuffled.
    """
    patterns = tracked.groupBy("ticker").applyInPandas(_latest, PATTERN_SCHEMA).toPandas()  # one short row per tracked ticker
    # The window brings the rows of each ticker together, in order.
    later = F.lead("close", ROWS).over(Window.partitionBy("ticker").orderBy("date"))
    series = returns.select("ticker", "date", "close", "daily_return", later.alias("_later")).sortWithinPartitions("ticker", "date")
    found = series.mapInArrow(_matches(patterns, limit), MATCH_SCHEMA)
    found = found.withColumn("next_return", F.nanvl("next_return", F.lit(None)))
    same_end = Window.partitionBy("ticker", "end_date").orderBy("distance", "match_ticker")
    nearest = found.withColumn("_k", F.row_number().over(same_end)).where("_k = 1")
    ranked = nearest.withColumn("rank", F.row_number().over(Window.partitionBy("ticker").orderBy("distance", "end_date")))
    return ranked.where(F.col("rank") <= limit).select("ticker", "rank", "match_ticker", "start_date", "end_date", "distance", "next_return")
