"""A small landed folder with the awkward cases the jobs must handle.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc
NAN = math.nan

FEED_TYPES = pa.schema(
    [
        ("symbol", pa.string()),
        ("bar_date", pa.timestamp("us")),
        ("open", pa.float64()),
        ("high", pa.float64()),
        ("low", pa.float64()),
        ("close", pa.float64()),
        ("volume", pa.int64()),
        ("source_file", pa.string()),
        ("landed_at", pa.timestamp("us", tz="UTC")),
    ]
)


def _day(i: int) -> dt.datetime:
    return dt.datetime(2023, 12, 20) + dt.timedelta(days=i)


def feed_rows() -> list[tuple]:
    rows = []

    def add(sym, i, close, file, landed, open_=None, high=None, low=None, volume=100, hour=0):
        bar = _day(i) + dt.timedelta(hours=hour)
        rows.append((sym, bar, open_, high, low, close, volume, file, landed))

    def land(i, h=8):
        return dt.datetime(2023, 12, 20, h, tzinfo=UTC) + dt.timedelta(days=i)

    # AAA: a backfill with a NaN close and a zero close, then a fix of the zero.
    for i in range(12):
        close = [10, 11, 10.5, NAN, 11.5, 12, 0.0, 12.5, 13, 12, 12, 14][i]
        add("AAA", i, close, "land/AAA/backfill_1.parquet", land(13), open_=close, high=close + 1, low=close - 1)
    add("AAA", 6, 12.2, "land/AAA/fix_1.parquet", land(20))
    # BRK.B: dotted ticker, bars at 05:00, a file ingested twice, a NULL close.
    for i in range(0, 12, 2):
        add("BRK.B", i, 50 + i, f"land/BRK.B/daily_{i}.parquet", land(i + 1), hour=5)
    add("BRK.B", 4, 54, "land/BRK.B/daily_4.parquet", land(5), hour=5)
    add("BRK.B", 12, None, "land/BRK.B/daily_12.parquet", land(13), hour=5)
    # ^QXC: carried by many files; two land in the same second (source_file breaks the tie);
    # one file carries the previous day's value.
    for i in range(14):
        add("^QXC", i, 4000 + 10 * i, f"land/AAA/daily_{i}_a.parquet", land(i + 1))
        add("^QXC", i, 4000 + 10 * i + 1, f"land/AAA/daily_{i}_b.parquet", land(i + 1))
    add("^QXC", 3, 4020.0, "land/BRK.B/daily_3_c.parquet", land(2))
    # FLAT: constant close; high below low on one row.
    for i in range(6):
        add("FLAT", i, 7.0, "land/FLAT/backfill.parquet", land(40), open_=7.0, high=6.5 if i == 2 else 7.5, low=7.0)
    # LONE: trades only after the others stopped (no common date with BRK.B's last bars).
    for i in range(20, 26):
        add("LONE", i, 30 + (i % 3), f"land/LONE/daily_{i}.parquet", land(i + 9))
    # Lookback edges for as_of 2026-01-01: -731, -730, -1 and 0 days.
    for d, close in ((dt.datetime(2024, 1, 1), 1.0), (dt.datetime(2024, 1, 2), 2.0), (dt.datetime(2025, 12, 31), 3.0), (dt.datetime(2026, 1, 1), 4.0)):
        rows.append(("EDGE", d, None, None, None, close, 1, "land/EDGE/backfill.parquet", dt.datetime(2026, 1, 2, tzinfo=UTC)))
    return rows


def write_tables(folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist([dict(zip(FEED_TYPES.names, r)) for r in feed_rows()], FEED_TYPES), f"{folder}/bar_feed.parquet")
    # Index frame with its columns in a different order and an index that skips a date.
    dates = [_day(i) for i in range(14)] + [dt.datetime(2025, 12, 30)]
    cols = {"date": pa.array(dates, pa.timestamp("us"))}
    for x in ("qxm", "qxc"):
        for f in ("close", "volume", "open", "low", "high"):
            base = {"qxc": 4000.0, "qxm": 3000.0}[x]
            vals = [base + 10 * i + (0.5 if f == "close" and x == "qxc" and i == 5 else 0) for i in range(len(dates))]
            if f == "volume":
                vals = [0.0] * len(dates)
            if x == "qxm":
                vals[4] = NAN
            cols[f"{f}_{x}"] = pa.array(vals, pa.float64())
    for x in ("qxv", "qxs", "qxt"):
        for f in ("low", "open", "volume", "high", "close"):
            cols[f"{f}_{x}"] = pa.array([NAN] * len(dates), pa.float64())
    pq.write_table(pa.table(cols), f"{folder}/index_frames.parquet")
    wl = [("^QXC", 30), ("BRK.B", 10), ("AAA", 20), ("EMPTY", 25), ("FLAT", 40), ("^QXM", 5), ("LONE", 50), ("EDGE", 60)]
    pq.write_table(
        pa.table({"ticker": [t for t, _ in wl], "position": pa.array([p for _, p in wl], pa.int64())}),
        f"{folder}/watchlist.parquet",
    )
    t0 = dt.datetime(2023, 12, 25, 23, 30, tzinfo=UTC)
    reqs = []
    for k in range(40):
        ticker = ["^QXC", "^QXC", "AAA", None, "aaa", "BRK.B", "NOPE", "^QXC"][k % 8]
        reqs.append((k, t0 + dt.timedelta(minutes=37 * k), f"{k % 5:016x}", ["overview", "risk", "price_trend", "correlation"][k % 4], ticker))
    pq.write_table(
        pa.table(
            {
                "request_id": pa.array([r[0] for r in reqs], pa.int64()),
                "requested_at": pa.array([r[1] for r in reqs], pa.timestamp("us", tz="UTC")),
                "session_id": [r[2] for r in reqs],
                "page": [r[3] for r in reqs],
                "ticker": [r[4] for r in reqs],
            }
        ),
        f"{folder}/view_requests.parquet",
    )
    timings = {"request_id": pa.array(range(0, 40, 3), pa.int64()), "response_ms": pa.array([100 * (k % 7) for k in range(0, 40, 3)], pa.int64())}
    pq.write_table(pa.table(timings), f"{folder}/view_timings.parquet")
    days = [dt.date(2023, 12, 26) + dt.timedelta(k) for k in range(3)]
    closes = {"ticker": ["AAA"] * 3, "date": pa.array(days, pa.date32()), "close": [24.4, NAN, 12.5]}
    pq.write_table(pa.table(closes), f"{folder}/raw_closes.parquet")
    action = {
        "action_id": pa.array([1], pa.int64()),
        "ticker": ["AAA"],
        "ex_date": pa.array(days[1:2], pa.date32()),
        "kind": ["split"],
        "ratio": [2.0],
        "amount": pa.array([None], pa.float64()),
        "announced_at": pa.array([t0], pa.timestamp("us", tz="UTC")),
    }
    pq.write_table(pa.table(action), f"{folder}/corporate_actions.parquet")
    return folder
