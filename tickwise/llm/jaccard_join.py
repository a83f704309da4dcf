"""Exact Jaccard similarity join of texts, by pivots and the triangle inequality.

Two texts link when their word-shingle sets have a Jaccard similarity of at least a
threshold, that is, a distance of at most ``1 - threshold``. Most distances are
exactly 1, where pivots alone can't tell documents apart. So each document first
enters a cell for each shingle of its prefix: the few that come first in a common
order, so chosen that two linked sets share at least one. The smallest set of a cell
is its pivot, and all documents of a pivot's cells form its region. Linked documents
therefore always meet in a region.

In a region, documents within reach of the pivot link to it and need no comparison
with each other, since they are connected already. Only documents outside that
reach remain, with those near enough to its boundary to link to one of them; these
are joined exactly, and the triangle inequality rules out most of their pairs.
Large regions are split over tasks in both steps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.shingles import mixed, shingle_set
from tickwise.llm.text import saved

#: Shingle counters: a fixed number, whatever the size of the corpus.
COUNTERS, COUNTERS_IN_ROW = 1 << 22, 1 << 12
#: Hash ranges of a profile, those of a set of LONG or more shingles, and the largest region whose profiles are compared.
PROFILE, FINE_PROFILE, LONG, PROFILED_SETS = 64, 512, 2000, 2000
#: Shingles of the sets that a task joins at once; larger regions are split.
REGION_SHINGLES = 1 << 21
#: Sets that a task takes from one cell; larger cells are split.
CELL_SETS = 1 << 20
#: A cell is named by the upper bits of its shingle; the others number the parts of a split one.
PART = np.uint64(0xFFFF)


@dataclass(frozen=True)
class Measure:
    """Shingle width and threshold; the latter as a fraction, to compare exactly."""

    width: int = 4
    part: int = 85
    whole: int = 100

    def links(self, shared: np.ndarray, union: np.ndarray) -> np.ndarray:
        return self.whole * shared >= self.part * union

    @property
    def reach(self) -> float:
        return 1 - self.part / self.whole

    def prefix(self, size: int) -> int:
        """Two linked sets share one of their first ``prefix`` shingles."""
        return size - -(-self.part * size // self.whole) + 1


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit identity of a shingle set."""
    return int(mixed(np.array([mixed(shingles ^ np.uint64(0x5BF03635)).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].view(np.int64))


def profile(shingles: np.ndarray) -> np.ndarray:
    """How many shingles are in each of equal ranges of hashes."""
    parts = FINE_PROFILE if len(shingles) >= LONG else PROFILE
    return np.bincount(shingles >> np.uint64(65 - parts.bit_length()), minlength=parts).astype(np.uint16)


def describe_sets(docs: DataFrame, key: str, text: str, measure: Measure) -> tuple[DataFrame, np.ndarray]:
    """``(key, set, n_shingles, profile)`` of every document, and a number for each counter.

    That is 0 for rare shingles, else the parts into which the counter's cells are split.
    Each task counts shingles in ``COUNTERS`` counters, which are then added up.
    Frequent shingles come last in the order that cells follow, so passages that
    many documents share don't throw these into one cell. The order affects the
    work only, not the result.
    """
    schema = "key long, set long, n_shingles long, profile binary, row int, counts binary"
    names = ["key", "set", "n_shingles", "profile", "row", "counts"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.binary()]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for b in batches:
            sets = [shingle_set(t, measure.width) for t in b.column(1).to_pylist()]
            for s in sets:
                counts[s >> np.uint64(42)] += np.uint32(1)  # a repeated counter within a set counts once
            sizes = [len(s) for s in sets]
            profiles = [profile(s).tobytes() if 0 < len(s) < 1 << 16 else None for s in sets]
            columns = [b.column(0), [set_id(s) if len(s) else None for s in sets], sizes, profiles, [None] * len(sets), [None] * len(sets)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) if isinstance(c, list) else c for c, t in zip(columns, types)], names)
        rows = counts.reshape(-1, COUNTERS_IN_ROW)
        used = np.flatnonzero(rows.any(1))
        for at in range(0, len(used), 256):
            part = used[at : at + 256]
            empty = [None] * len(part)
            columns = [empty, empty, empty, empty, part.tolist(), [zlib.compress(rows[r].tobytes(), 1) for r in part]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for b in batches:
            for r, c in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                sums[r] = sums.get(r, 0) + np.frombuffer(zlib.decompress(c), np.uint32).astype(np.int64)
        if sums:
            parts = [np.where(x > often, 1 + (x - often) // CELL_SETS, 0).clip(0, int(PART)) for x in sums.values()]
            packed = [zlib.compress(x.astype(np.uint16).tobytes(), 1) for x in parts]
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(packed, pa.binary())], ["row", "parts"])

    found = saved(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(describe, schema))
    sets = found.where(F.col("row").isNull()).select("key", "set", "n_shingles", "profile")
    mean = (sets.agg(F.sum("n_shingles")).first()[0] or 0) / COUNTERS
    often = mean + 6 * mean**0.5 + 8
    frequent = np.zeros((COUNTERS // COUNTERS_IN_ROW, COUNTERS_IN_ROW), np.uint16)
    counted = found.where(F.col("row").isNotNull()).select("row", "counts").repartition("row")
    for r in counted.mapInArrow(add_up, "row int, parts binary").collect():  # 8 MB at most in all
        frequent[r.row] = np.frombuffer(zlib.decompress(r.parts), np.uint16)
    return sets, frequent.reshape(-1)


def regions(docs: DataFrame, text: str, frequent: np.ndarray, measure: Measure) -> DataFrame:
    """``(pivot, set)``: which sets are in the regions of other sets, the pivots.

    A cell's sets are taken by size and cut where the next is too large to link to
    the one before; the first of each part is the pivot of the others. Large cells are
    dealt over several tasks, whose pivots then go through the same steps.
    """
    marks = docs.sparkSession.sparkContext.broadcast(frequent)  # COUNTERS small numbers

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # the task's own sets: copies add nothing
        for b in batches:
            ids, sizes, first = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)]
            for t in b.column(0).to_pylist():
                s = shingle_set(t, measure.width)
                if len(s) and (own := set_id(s)) not in seen:
                    seen.add(own)
                    parts = marks.value[s >> np.uint64(42)].astype(np.uint64)
                    n, rare = measure.prefix(len(s)), parts == 0
                    s = (s & ~PART) | (np.uint64(own & int(PART)) % np.maximum(parts, np.uint64(1)))
                    first.append(np.concatenate((s[rare][:n], s[~rare][: max(0, n - rare.sum())])))
                    ids.append(np.full(n, own))
                    sizes.append(np.full(n, len(s), np.int32))
            columns = [np.concatenate(first).view(np.int64), np.concatenate(sizes), np.concatenate(ids)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cell", "size", "set"])

    def members(batches: Iterator[pa.RecordBatch], split: bool = True) -> Iterator[pa.RecordBatch]:
        """``split``: also report the pivots of split cells, with cell and size."""
        last = np.zeros((4, 0), np.int64)  # the row before: cell, size, set, pivot
        for b in batches:
            if not b.num_rows:
                continue
            rows = [np.concatenate((x, c.to_numpy())) for x, c in zip(last, b.columns)]
            cell, size, sets = rows
            begins = np.ones(len(cell), bool)
            begins[1:] = (cell[1:] != cell[:-1]) | (measure.part * size[1:] > measure.whole * size[:-1])
            heads = sets.copy()
            heads[:1] = last[3] if last.size else sets[:1]
            pivot = heads[np.maximum.accumulate(np.where(begins, np.arange(len(cell)), 0))]
            fresh = np.arange(len(cell)) >= last.shape[1]
            last = np.array([[cell[-1]], [size[-1]], [sets[-1]], [pivot[-1]]])
            if split:
                new = np.flatnonzero(fresh & (pivot != sets))
                whole = np.full(len(new), None)
                yield pa.RecordBatch.from_arrays([pa.array(pivot[new]), pa.array(sets[new]), pa.array(whole, pa.int64()), pa.array(whole, pa.int32())], names)
                sizes_change = np.ones(len(cell), bool)
                sizes_change[1:] = begins[1:] | (size[1:] != size[:-1])
                shingle = cell.view(np.uint64)
                some = np.flatnonzero(fresh & sizes_change & (marks.value[shingle >> np.uint64(42)] > 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pivot[some]), pa.array(pivot[some]), pa.array((shingle[some] & ~PART).view(np.int64)), pa.array(size[some].astype(np.int32))], names
                )
            else:
                yield pa.RecordBatch.from_arrays([pa.array(pivot[fresh]), pa.array(sets[fresh])], names[:2])

    def in_order(rows: DataFrame) -> DataFrame:
        return rows.repartition("cell").sortWithinPartitions("cell", "size", "set")

    names = ["pivot", "set", "cell", "size"]
    rows = docs.select(text).mapInArrow(cells, "cell long, size int, set long")
    found = saved(in_order(rows).mapInArrow(members, "pivot long, set long, cell long, size int").distinct())
    plain = found.where(F.col("cell").isNull()).select("pivot", "set")
    parts = found.where(F.col("cell").isNotNull()).select("cell", "size", "set")
    if parts.isEmpty():
        return plain
    # A split cell's first pivot takes over what its other pivots hold.
    above = in_order(parts).mapInArrow(lambda b: members(b, False), "pivot long, set long").distinct().toDF("above", "pivot")
    moved = plain.join(above, "pivot", "left").select(F.coalesce("above", "pivot").alias("pivot"), "set")
    return moved.union(above.select("above", "pivot")).where("pivot <> set").distinct()


def possible_members(members: DataFrame, sets: DataFrame, measure: Measure) -> DataFrame:
    """``(pivot, set, size)`` of the sets, pivots included, that may link to another in their region.

    Two sets share at most the sum of the lesser counts of their profiles. Regions that
    hold a set without a profile or more than ``PROFILED_SETS`` stay whole; the latter
    never come together in one task. The smallest set that remains becomes the pivot.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby((r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))), key=lambda r: r[0]):
            rows = list(rows)
            if all(r[3] for r in rows):
                profiles = [np.frombuffer(r[3], np.uint16).astype(np.int64) for r in rows]
                counts = np.array([p.reshape(PROFILE, -1).sum(1) for p in profiles])
                long = np.flatnonzero([len(p) > PROFILE for p in profiles])
                fine = np.array([profiles[i] for i in long])
                size = counts.sum(1)
                kept = []
                for i, r in enumerate(rows):
                    most = np.minimum(counts, counts[i]).sum(1)
                    if len(profiles[i]) > PROFILE:
                        most[long] = np.minimum(fine, profiles[i]).sum(1)
                    may = measure.links(most, size + size[i] - most)
                    may[i] = False
                    if may.any():
                        kept.append(r)
                rows = kept
            if rows:
                _, ids, sizes, _ = zip(*rows)
                columns = [[min(ids)] * len(ids), ids, sizes]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["pivot", "set", "size"])

    each = sets.groupBy("set").agg(F.max("n_shingles").alias("size"), F.max("profile").alias("profile"))
    rows = members.select("pivot", "set").union(members.select("pivot", F.col("pivot").alias("set")).distinct())
    held = rows.groupBy("pivot").agg(F.count(F.lit(1)).alias("held"), F.min("set").alias("least"))
    dealt = rows.join(held, "pivot").join(each, "set")
    large = dealt.where(F.col("held") > PROFILED_SETS).select(F.col("least").alias("pivot"), "set", F.col("size").cast("long"))
    small = dealt.where(F.col("held") <= PROFILED_SETS).select("pivot", "set", "size", "profile").repartition("pivot").sortWithinPartitions("pivot")
    return small.mapInArrow(compare, "pivot long, set long, size long").union(large).distinct()


class Region:
    """Sets that are held together, with fast overlaps of one with all."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.concatenate(([0], self.sizes.cumsum()[:-1]))
        distinct, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.marks = np.zeros(len(distinct), bool)

    def compare(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Sizes of the intersections and unions of set ``i`` with every set."""
        own = self.codes[self.starts[i] : self.starts[i] + self.sizes[i]]
        self.marks[own] = True
        shared = np.add.reduceat(self.marks[self.codes], self.starts, dtype=np.int64)
        self.marks[own] = False
        return shared, self.sizes + self.sizes[i] - shared


def join_region(sets: list[np.ndarray], measure: Measure, sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links between positions of ``sets`` that connect all that are linked at all.

    Each set in turn is the pivot of those not yet connected to it. The distances
    to the first pivot rule out pairs by the triangle inequality. With ``sides``,
    only sets of different sides are compared.
    """
    region, group, links = Region(sets), np.arange(len(sets)), []
    shared, union = region.compare(0)
    away = 1 - shared / union
    for i in range(len(sets)):
        near = (group != group[i]) & (np.abs(away - away[i]) <= measure.reach + 1e-9)
        near &= (measure.part * region.sizes <= measure.whole * region.sizes[i]) & (measure.part * region.sizes[i] <= measure.whole * region.sizes)
        if sides is not None:
            near &= sides != sides[i]
        if near.any():
            shared, union = region.compare(i)
            for j in np.flatnonzero(near & measure.links(shared, union)).tolist():
                if group[j] != group[i]:
                    links.append((i, j))
                    group[group == group[j]] = group[i]
    return links


def _with_texts(rows: DataFrame, sets: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """``rows`` with the text of one document of each ``set``."""
    chosen = sets.groupBy("set").agg(F.min("key").alias("key"))
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return texts.join(rows.join(chosen, "set").hint("merge"), "key").drop("key")


def _by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Rows that follow each other with the same first two values."""
    return groupby((r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))), key=lambda r: r[:2])


def region_links(members: DataFrame, sets: DataFrame, docs: DataFrame, key: str, text: str, measure: Measure) -> DataFrame:
    """Links ``(a, b)`` between sets that connect all linked members of each region."""
    names, schema = ["a", "b", "distance", "linked"], "a long, b long, distance double, linked boolean"

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.float64(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    def around_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (pivot, _), rows in _by_group(batches):
            ids, held, out, centre = [], [], [], None
            for _, _, _, s, parts, t in rows:
                shingles = shingle_set(t, measure.width)
                if parts == 1:
                    ids.append(s)
                    held.append(shingles)
                elif centre is None:
                    centre = shingles
                else:
                    shared = len(np.intersect1d(centre, shingles, assume_unique=True))
                    union = len(centre) + len(shingles) - shared
                    out.append((pivot, s, 1 - shared / union, bool(measure.links(shared, union))))
                    if len(out) == 10_000:
                        yield batch(out)
                        out = []
            if ids:
                out = [(ids[i], ids[j], None, True) for i, j in join_region(held, measure)]
            if out:
                yield batch(out)

    def among_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _by_group(batches):
            _, _, ids, sides, texts = zip(*rows)
            same = len(set(sides)) == 1
            links = join_region([shingle_set(t, measure.width) for t in texts], measure, None if same else np.array(sides))
            if links:
                yield batch([(ids[i], ids[j], None, True) for i, j in links])

    def parts(size: str) -> Column:
        return F.ceil(F.sum(size) / REGION_SHINGLES).cast("int").alias("parts")

    split = members.groupBy("pivot").agg(parts("size"))
    rows = members.join(split, "pivot").where("set <> pivot").select(
        "pivot", F.pmod(F.hash("set"), F.col("parts")).alias("part"), F.lit(1).alias("place"), "set", "parts"
    )
    pivots = split.select("pivot", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("place"), F.col("pivot").alias("set"), "parts")
    order = ["pivot", "part", "place", "set", "parts", "text"]
    dealt = _with_texts(rows.union(pivots), sets, docs, key, text).select(order).repartition("pivot", "part")
    found = saved(dealt.sortWithinPartitions("pivot", "part", "place").mapInArrow(around_pivots, schema))
    links = found.where("linked").select("a", "b")

    # What large regions leave: sets out of their pivot's reach, and those near enough to link to one.
    measured = found.where(F.col("distance").isNotNull())
    if measured.isEmpty():
        return links
    outside = measured.where("not linked").groupBy("a").agg(F.min("distance").alias("nearest"))
    rest = measured.join(outside, "a").where(~F.col("linked") | (F.col("distance") >= F.col("nearest") - measure.reach - 1e-9))
    sized = rest.select(F.col("a").alias("pivot"), F.col("b").alias("set")).join(members, ["pivot", "set"])
    split = sized.groupBy("pivot").agg(parts("size"))
    own = F.pmod(F.hash("set"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.concat_ws("-", F.least(x, own), F.greatest(x, own)))
    rows = sized.join(split, "pivot").select("pivot", F.explode(pairs).alias("part"), "set", own.alias("side"))
    dealt = _with_texts(rows, sets, docs, key, text).select("pivot", "part", "set", "side", "text").repartition("pivot", "part")
    return links.union(dealt.sortWithinPartitions("pivot", "part").mapInArrow(among_rest, schema).select("a", "b"))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", measure: Measure = Measure()) -> DataFrame:
    """``(key, n_shingles, component_id)`` of every document.

    Words are separated by white space, and A-Z count as a-z. ``component_id`` is the
    smallest key that a document reaches by links, itself included. Texts that are
    NULL or have no words have no shingles and link to nothing; nor do rows without
    a key, whose component is NULL. Keys are integers; rows that repeat a key are kept.
    Sets are compared by 64-bit hashes.
    """
    described, frequent = describe_sets(docs, key, text, measure)
    sets, docs = described.where("key is not null"), docs.where(F.col(key).isNotNull())
    members = saved(possible_members(regions(docs, text, frequent, measure), sets, measure))
    groups = connected_components(region_links(members, sets, docs, key, text, measure))
    grouped = sets.join(groups, sets["set"] == groups["node"], "left").select(
        "key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set")).alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("key").alias("smallest"))
    lone = described.where("key is null").select(F.lit(None).cast("long").alias("component"), "key", "n_shingles", F.col("key").alias("smallest"))
    return grouped.join(smallest, "component", "left").select("component", "key", "n_shingles", "smallest").union(lone).select(
        F.col("key").cast(docs.schema[key].dataType).alias(key),
        F.col("n_shingles"),
        F.coalesce("smallest", "key").alias("component_id"),
    )
