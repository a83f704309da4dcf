"""The daily batch refresh: extract, transform, publish.

Layers (all replaced as a whole on each run):

* ``raw_bars``: latest delivered bars of tracked tickers in the lookback,
  index-frame bars filling the keys the feed lacks;
* ``clean/kpis`` and ``clean/correlations``: indicators and pair
  correlations computed on the raw bars only;
* catalog tables ``kpis`` and ``correlations``, copied from the clean layer
  only once both clean outputs are written. Each input folder and data set has a
  schema of its own, so none replaces another's tables. Readers of a publication
  see both tables of the last one that finished.

Each step reads the previous step's written layer, so a step can be rerun on
its own, and a rerun after a failure rewrites the same files.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import config
from tickwise.operators import bars as b
from tickwise.operators import correlation as corr
from tickwise.operators import portfolio
from tickwise.operators import views as v
from tickwise.operators.indicators import kpi_table
from tickwise.plans.inputs import Inputs
from tickwise.session import job_dir, saved
from tickwise.sources import BAR_SCHEMA, publish_tables as _publish, read_layer, write_layer
from tickwise.sources.layers import last_publication, show_as

COUNT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


def raw_bars(inp: Inputs, as_of=config.DEFAULT_AS_OF, days: int = config.LOOKBACK_DAYS) -> DataFrame:
    """Tracked tickers' bars (feed first, index frames for missing keys) in the lookback.

    The lookback is applied to both sources before they are combined, so
    every feed scan, the one that decides which index rows the feed already
    covers included, reads only the window's dates.
    """
    feed_bars = b.lookback_filter(inp.tracked_bars, as_of, days)
    index_bars = b.lookback_filter(inp.index_rows, as_of, days)
    combined = b.bars_over_index_rows(feed_bars, index_bars, inp.index_tickers)
    return b.universe_filter(combined, inp.watchlist).select(*b.BAR_COLUMNS)


def _as_of_tag(as_of) -> str:
    return dt.date.fromisoformat(str(as_of)).isoformat()


def extract(inp: Inputs, as_of, root: str) -> tuple[str, int]:
    """Writes the raw bars layer; returns its folder and the rows written."""
    path = f"{root}/raw_bars"
    return path, write_layer(raw_bars(inp, as_of), path, "raw_bars")


def transform(spark: SparkSession, raw_path: str, watchlist: DataFrame, root: str) -> dict[str, tuple[str, int]]:
    """Reads the raw layer, writes clean kpis and correlations; returns folders and rows."""
    raw = read_layer(spark, raw_path, BAR_SCHEMA)
    kpis_path, corr_path = f"{root}/clean/kpis", f"{root}/clean/correlations"
    n_kpis = write_layer(kpi_table(raw), kpis_path, "clean_kpis")
    n_corr = write_layer(corr.pairwise_correlation(raw, watchlist), corr_path, "clean_correlations")
    return {"kpis": (kpis_path, n_kpis), "correlations": (corr_path, n_corr)}


def _counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def _root(spark: SparkSession, data_dir: str, as_of, job: str = "refresh") -> str:
    return job_dir(spark, data_dir, f"{job}/{_as_of_tag(as_of)}")


def extract_bars(spark: SparkSession, data_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Extraction job: writes the raw bars layer and returns it as read back."""
    path, _ = extract(Inputs(spark, data_dir), as_of, _root(spark, data_dir, as_of))
    return read_layer(spark, path, BAR_SCHEMA)


def transform_clean(spark: SparkSession, data_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Transformation job: raw layer to clean kpis and correlations; returns the kpis."""
    root, inp = _root(spark, data_dir, as_of), Inputs(spark, data_dir)
    raw_path, _ = extract(inp, as_of, root)
    return spark.read.parquet(transform(spark, raw_path, inp.watchlist, root)["kpis"][0])


def schema_of(data_dir: str, dataset: str = "all") -> str:
    """The catalog schema that holds the tables of one data set of an input folder."""
    return f"{dataset}_{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def refresh(inp: Inputs, as_of, root: str, schema: str) -> dict[str, int]:
    """Extracts, transforms and publishes; returns the rows written, by table.

    The steps run in order and stop at the first failure; both clean outputs are
    complete before either table is replaced.
    """
    raw_path, n_raw = extract(inp, as_of, root)
    out = transform(inp.spark, raw_path, inp.watchlist, root)
    published = _publish(inp.spark, {name: path for name, (path, _) in out.items()}, f"{root}/tables", schema)
    return {"raw_bars": n_raw, **published}


def _refresh_all(spark: SparkSession, data_dir: str, as_of, job: str) -> dict[str, int]:
    """A refresh of all tracked tickers, whose tables are also those of the current schema."""
    root = _root(spark, data_dir, as_of, job)
    rows = refresh(Inputs(spark, data_dir), as_of, root, schema_of(data_dir))
    show_as(spark, last_publication(spark, f"{root}/tables"), ["kpis", "correlations"])
    return rows


def publish_tables(spark: SparkSession, data_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Loading job: replaces tables ``kpis`` and ``correlations`` from the clean outputs."""
    rows = _refresh_all(spark, data_dir, as_of, "refresh")
    return _counts(spark, [(name, rows[name]) for name in ("kpis", "correlations")])


def full_refresh(spark: SparkSession, data_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Daily end-to-end job: landed files to published tables.

    Returns the rows written to ``raw_bars`` and now in the ``kpis`` and ``correlations`` tables.
    """
    return _counts(spark, [*_refresh_all(spark, data_dir, as_of, "full_refresh").items()])


def publish_datasets(spark: SparkSession, data_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Publishes indices and stocks apart, each as tables ``kpis`` and ``correlations`` of its own schema.

    Indices are the tracked tickers that start with ``^``. Reports each table as read back by name.
    """
    is_index = F.col("ticker").startswith("^")
    datasets = {"indices": is_index, "stocks": ~is_index}
    for dataset, chosen in datasets.items():
        inp = Inputs(spark, data_dir)
        inp.watchlist = inp.watchlist.where(chosen)
        refresh(inp, as_of, _root(spark, data_dir, as_of, f"datasets/{dataset}"), schema_of(data_dir, dataset))
    report = None
    for dataset in datasets:
        for name, tickers in (("kpis", F.array("ticker")), ("correlations", F.array("ticker1", "ticker2"))):
            table = spark.table(f"{schema_of(data_dir, dataset)}.{name}")
            held = table.select(F.explode(tickers).alias("ticker")).agg(F.count_distinct("ticker").alias("tickers"))
            row = table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(dataset).alias("dataset"), F.lit(name).alias("table_name"), "row_count", held.scalar().alias("tickers"))
            report = row if report is None else report.union(row)
    return report


def portfolio_kpis(spark: SparkSession, data_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Indicators of all tracked tickers held in equal parts over the lookback."""
    return portfolio.portfolio_kpis(raw_bars(Inputs(spark, data_dir), as_of))


def minimum_variance_weights(spark: SparkSession, data_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """The mix of tracked tickers with the lowest volatility over the last year, beside equal parts."""
    return portfolio.minimum_variance_weights(saved(raw_bars(Inputs(spark, data_dir), as_of).select("ticker", "date", "close")))


def month_starts(year: int) -> list[dt.date]:
    return [dt.date(year, m, 1) for m in range(1, 13)]


def dashboard_snapshot_history(
    spark: SparkSession, data_dir: str, as_of_dates: list[dt.date] | None = None, days: int = config.LOOKBACK_DAYS
) -> DataFrame:
    """The latest-snapshot tiles after each monthly refresh, each from its own lookback.

    Instead of running one refresh per ``as_of``, every raw bar is copied to
    the refreshes whose window holds it (at most one copy per ``as_of``) and
    the indicators run once, partitioned by ``(as_of, ticker)``.
    """
    as_of_dates = as_of_dates or month_starts(2025)
    inp = Inputs(spark, data_dir)
    # All windows together span [earliest as_of - days, latest as_of).
    first, last = min(as_of_dates), max(as_of_dates)
    span = days + (last - first).days
    feed_bars = b.lookback_filter(inp.tracked_bars, last, span)
    index_bars = b.lookback_filter(inp.index_rows, last, span)
    combined = b.bars_over_index_rows(feed_bars, index_bars, inp.index_tickers)
    tracked = b.universe_filter(combined, inp.watchlist).select(*b.BAR_COLUMNS)
    refreshes = F.array(*[F.lit(d) for d in as_of_dates])
    copies = tracked.withColumn(
        "as_of",
        F.explode(
            F.filter(
                refreshes,
                lambda a: (F.col("date") >= F.date_sub(a, days)) & (F.col("date") < a),
            )
        ),
    )
    kpis = kpi_table(copies, key=["as_of", "ticker"])
    return v.latest_rows(kpis, ["as_of", "ticker"]).select("as_of", *v.SNAPSHOT_COLUMNS)


def _published(spark: SparkSession, data_dir: str, name: str, as_of) -> DataFrame:
    root = f"{_root(spark, data_dir, as_of)}/tables"
    if last_publication(spark, root) is None:
        publish_tables(spark, data_dir, as_of)
    return spark.read.parquet(f"{last_publication(spark, root)}/{name}")


def scan_correlations(spark: SparkSession, data_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """The ``correlations`` table as last published, as the correlation page reads it.

    Publishes first only if these inputs never were.
    """
    return _published(spark, data_dir, "correlations", as_of)


def scan_kpis(spark: SparkSession, data_dir: str, ticker: str = config.BENCHMARK_TICKER, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """One ticker's rows of the ``kpis`` table as last published, oldest first.

    Reads the published table only; landed data is read only if these inputs were
    never published.
    """
    return _published(spark, data_dir, "kpis", as_of).where(F.col("ticker") == F.lit(ticker)).orderBy("date")


def refresh_restatements(
    spark: SparkSession, data_dir: str, as_of_dates: list[dt.date] | None = None, days: int = config.LOOKBACK_DAYS
) -> DataFrame:
    """What each monthly refresh published from the data landed by then, beside today's values.

    A refresh runs at 08:00 UTC on its ``as_of``. Index frames carry no landing time and
    count as landed. Every delivery is copied to the refreshes whose window holds
    it, once as known then and once as known now, and all indicators run together.
    ``missing_bars`` counts bars that landed later, ``revised_bars`` closes that changed.
    """
    as_of_dates = as_of_dates or month_starts(2025)
    inp = Inputs(spark, data_dir)
    runs = F.array(*[F.struct(F.lit(d).alias("as_of"), F.lit(f"{d} 08:00:00 UTC").cast("timestamp").alias("at")) for d in as_of_dates])
    key = ["as_of", "final", "ticker"]

    def copies(rows: DataFrame, landed: Column) -> DataFrame:
        in_window = lambda r: (F.col("date") >= F.date_sub(r["as_of"], days)) & (F.col("date") < r["as_of"])
        held = rows.withColumn("_run", F.explode(F.filter(runs, in_window)))
        both = held.withColumn("final", F.explode(F.when(landed, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(True)))))
        return both.withColumn("as_of", F.col("_run.as_of")).drop("_run")

    feed = copies(b.universe_filter(inp.deliveries, inp.watchlist), F.col("landed_at") < F.col("_run.at"))
    bars = b.latest_deliveries(feed, values=("close",), key=[*key, "date"])
    index = copies(b.universe_filter(inp.index_rows, inp.watchlist), F.lit(True)).select(*key, "date", "close")
    taken = bars.where(F.col("ticker").isin(inp.index_tickers)).select(*key, "date")
    rows = kpi_table(bars.unionByName(index.join(taken, [*key, "date"], "left_anti")), key=key)

    values = ["close", "daily_return", "sharpe_ratio", "volatility_30d", "max_drawdown"]
    version = lambda final, name: F.max(F.when(F.col("final") == final, F.struct(*values))).alias(name)
    dates = rows.groupBy("as_of", "ticker", "date").agg(version(False, "known"), version(True, "now"))
    known = F.col("known").isNotNull()
    tiles = dates.groupBy("as_of", "ticker").agg(
        F.max(F.when(known, F.struct("date", "known", "now"))).alias("tile"),
        F.count_if(~known).alias("missing_bars"),
        F.count_if(known & ~F.col("known.close").eqNullSafe(F.col("now.close"))).alias("revised_bars"),
    )
    return tiles.where(F.col("tile").isNotNull()).select(
        "as_of", "ticker", "tile.date",
        *[F.col(f"tile.known.{v}").alias(v) for v in values],
        *[F.col(f"tile.now.{v}").alias(f"final_{v}") for v in values],
        "missing_bars", "revised_bars",
    )
