"""Boilerplate lines: drop lines that occur on a large share of their host's pages.

Copies of a page are no evidence that its lines are boilerplate. So pages with the
same text count as one, and so do near copies: pages whose lines are repeated by
their host but for a few, and those few are repeated lines with some words changed.
A page with a long menu and a short text of its own is none, and neither is a page
that consists of repeated lines alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import WORD_SPACE, bound, fields, stored, words

#: Of the 3-word windows of a near copy's other lines, at most this share is new. One changed word in
#: a line of ten renews three of eight.
NEW_WINDOWS = 0.5
#: Or the new windows are this few for each word of the page, as where copies bear different dates.
OWN_WINDOWS = 0.02


def _line_key(line: Column) -> Column:
    """Lines are compared without surrounding white space, by a 64-bit hash."""
    return F.xxhash64(F.trim(F.translate(line, WORD_SPACE, " " * len(WORD_SPACE))))


def _windows(lines: Column) -> Column:
    """Hashes of the 3-word windows of all ``lines``; a shorter line is one window."""

    def of_words(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - 3, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    return F.flatten(F.transform(lines, lambda x: bound(words(x), of_words)))


def _frequent(counts: DataFrame, totals: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """The rows of ``counts`` whose line is on enough of its host's pages."""
    hosts = totals.select(F.col("_host").alias("_of"), "_pages")
    often = counts.where(F.col("_on") >= min_pages).join(hosts, F.col("_host").eqNullSafe(F.col("_of")))
    return often.where(F.col("_on") > max_share * F.col("_pages")).drop("_of", "_pages")


def _near_copies(pages: DataFrame, frequent: DataFrame) -> DataFrame:
    """``(_host, _page, _keys)``: pages whose other lines vary ``frequent`` ones, and all their lines."""
    lines = F.split("_text", "\n")
    seen = frequent.groupBy(F.col("_host").alias("_of"), F.col("_seen").alias("_at")).agg(F.collect_list("_line").alias("_known"))
    holders = pages.join(stored(seen), F.col("_host").eqNullSafe(F.col("_of")) & (F.col("_page") == F.col("_at")))
    texts = holders.select("_of", F.explode(_windows(F.filter(lines, lambda x: F.array_contains("_known", _line_key(x))))).alias("_window"))
    windows = texts.groupBy("_of").agg(F.collect_set("_window").alias("_windows"))
    known = frequent.groupBy(F.col("_host").alias("_like")).agg(F.collect_list("_line").alias("_known"))
    hosts = stored(windows.join(known, F.col("_of").eqNullSafe(F.col("_like"))).drop("_like"))
    keyed = pages.join(hosts, F.col("_host").eqNullSafe(F.col("_of"))).withColumn("_keys", F.array_distinct(F.transform(lines, _line_key)))
    is_other = lambda key: ~F.array_contains("_known", key) & (key != _line_key(F.lit("")))
    other = F.filter(lines, lambda x: bound(_line_key(x), is_other))

    def varied(windows: Column) -> Column:
        few = lambda new: (new <= NEW_WINDOWS * F.size(windows)) | (new <= OWN_WINDOWS * F.size(words(F.col("_text"))))
        return (F.size(windows) > 0) & bound(F.size(F.array_except(windows, "_windows")), few)

    # Bound, as a filter computes an expression anew wherever it is used.
    near = keyed.where(F.arrays_overlap("_keys", "_known")).where(bound(_windows(other), varied))
    return near.select("_host", "_page", "_keys").dropDuplicates(["_host", "_page"])


def boilerplate_lines(docs: DataFrame, host: str, text: str, max_share: float, min_pages: int) -> DataFrame:
    """Per host, the hashes of its boilerplate lines as one array.

    An array stays small whatever the size of the host: each of its lines is on
    more than ``max_share`` of the pages, so there are at most ``1 / max_share``
    times as many as distinct lines on an average page.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    pages = docs.select(F.col(host).alias("_host"), whole.alias("_text"), F.xxhash64(whole).alias("_page"))
    lines = pages.select("_host", "_page", F.explode(F.transform(F.split("_text", "\n"), _line_key)).alias("_line"))
    on = lines.where(F.col("_line") != _line_key(F.lit(""))).distinct().groupBy("_host", "_line")
    counts = stored(on.agg(F.count(F.lit(1)).alias("_on"), F.max("_page").alias("_seen")).where("_on > 1"))
    totals = stored(pages.select("_host", "_page").distinct().groupBy("_host").agg(F.count(F.lit(1)).alias("_pages")))
    left = totals
    while True:
        # Half the share, since the share of the other lines grows when near copies count as one page.
        before = left
        copies = stored(_near_copies(pages, _frequent(counts, before, max_share / 2, 2)))
        fewer = copies.groupBy("_host").agg((1 - F.count(F.lit(1))).alias("_pages"))
        left = stored(totals.union(fewer).groupBy("_host").agg(F.sum("_pages").alias("_pages")))
        old = before.toDF("_of", "_before")
        if left.join(old, F.col("_host").eqNullSafe(F.col("_of"))).where("2 * _pages < _before").isEmpty():
            break
    fewer = copies.select("_host", F.explode("_keys").alias("_line")).groupBy("_host", "_line").agg((1 - F.count(F.lit(1))).alias("_on"))
    counted = counts.select("_host", "_line", "_on").union(fewer).groupBy("_host", "_line").agg(F.sum("_on").alias("_on"))
    return _frequent(counted, left, max_share, min_pages).groupBy("_host").agg(F.collect_list("_line").alias("_boilerplate"))


def drop_boilerplate_lines(
    docs: DataFrame, host: str = "source", text: str = "text", max_share: float = 0.02, min_pages: int = 3
) -> DataFrame:
    """``docs`` with boilerplate lines removed from ``text``, and ``n_dropped_lines``.

    A line is boilerplate when it occurs on at least ``min_pages`` pages and on
    more than ``max_share`` of all pages of its host. Pages with the same text count
    as one, and so do all near copies of a host. Blank lines stay. Every row
    stays, with an empty text if all its lines go; a NULL text stays NULL. Rows
    without a host form a host of their own. A column ``n_dropped_lines`` of ``docs``
    is replaced.
    """
    known = stored(boilerplate_lines(docs, host, text, max_share, min_pages))
    joined = docs.select(F.struct("*").alias("row")).join(known, F.col("row")[host].eqNullSafe(F.col("_host")), "left")
    whole = F.col("row")[text]

    def cut(lines: Column) -> Column:
        kept = F.filter(lines, lambda x: ~F.array_contains(F.col("_boilerplate"), _line_key(x)))
        return bound(kept, lambda k: F.struct(F.array_join(k, "\n").alias("text"), (F.size(lines) - F.size(k)).alias("dropped")))

    # NULL where there is nothing to drop or no text.
    rest = F.when(F.col("_boilerplate").isNotNull() & whole.isNotNull(), bound(F.split(whole, "\n"), cut))
    names = [c for c in docs.columns if c != "n_dropped_lines"]
    columns = [F.col("left").alias(text) if c == text else column for c, column in zip(names, fields("row", names))]
    cleaned = joined.select("row", rest.alias("rest")).select(
        "row", F.coalesce("rest.text", whole).alias("left"), F.coalesce("rest.dropped", F.lit(0)).cast("long").alias("dropped")
    )
    return cleaned.select(*columns, F.col("dropped").alias("n_dropped_lines"))
