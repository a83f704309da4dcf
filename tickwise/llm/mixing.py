"""Mix overlapping sources to target weights by min-cost flow.

Documents are first summed up by membership pattern, the set of sources they
belong to. A flow then routes the patterns' words to the sources' quotas. Each
further repetition of a pattern costs more than the one before, so documents are
repeated only where a quota can't be met otherwise. Last, every pattern takes its
words from its documents in a seeded random order, and shorter documents fill what
the first one that is too long leaves open.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.text import saved, words

#: Hash buckets by which a pattern's documents are ordered in parallel.
ORDER_BUCKETS = 4096


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: float) -> list[float]:
    """Split ``total`` by weight, no part above ``max_repeats`` times its size.

    What a full part can't take is shared again by weight among the others.
    """
    caps = [max_repeats * s for s in sizes]
    targets, open_parts, left = [0.0] * len(caps), set(range(len(caps))), float(total)
    while open_parts and left > 0:
        weight = sum(weights[i] for i in open_parts)
        full = {i for i in open_parts if left * weights[i] >= caps[i] * weight}
        if not full:
            for i in open_parts:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = caps[i]
        left -= sum(caps[i] for i in full)
        open_parts -= full
    return targets


def route(patterns: Sequence[tuple[Sequence[int], int]], quotas: Sequence[int], repeats: int) -> list[int]:
    """Words taken from each pattern ``(sources, size)`` by the cheapest largest flow.

    The k-th copy of a pattern costs k per word. Sources that share no documents, not
    even through others, are solved apart, so many separate sources take no longer
    than their number.
    """
    group = list(range(len(quotas)))

    def root(s: int) -> int:
        while group[s] != s:
            group[s] = s = group[group[s]]
        return s

    for members, _ in patterns:
        for s in members[1:]:
            group[root(s)] = root(members[0])
    apart = defaultdict(list)
    for p, (members, _) in enumerate(patterns):
        if members:
            apart[root(members[0])].append(p)
    taken = [0] * len(patterns)
    for own in apart.values():
        sources = {s: i for i, s in enumerate(sorted({s for p in own for s in patterns[p][0]}))}
        part = [([sources[s] for s in patterns[p][0]], patterns[p][1]) for p in own]
        for p, words_taken in zip(own, _flow(part, [quotas[s] for s in sources], repeats)):
            taken[p] = words_taken
    return taken


def _flow(patterns: Sequence[tuple[Sequence[int], int]], quotas: Sequence[int], repeats: int) -> list[int]:
    """The flow of connected sources. Augments along cheapest paths, one for each exhausted edge, not for each word."""
    start, end = 0, 1 + len(patterns) + len(quotas)
    edges: list[list[int]] = []  # to, capacity, cost; the reverse edge follows
    out: list[list[int]] = [[] for _ in range(end + 1)]

    def connect(a: int, b: int, capacity: int, cost: int) -> None:
        for x, edge in ((a, [b, capacity, cost]), (b, [a, 0, -cost])):
            out[x].append(len(edges))
            edges.append(edge)

    for p, (members, size) in enumerate(patterns):
        for k in range(1, repeats + 1):
            connect(start, 1 + p, size, k)
        for s in members:
            connect(1 + p, 1 + len(patterns) + s, repeats * size, 0)
    for s, quota in enumerate(quotas):
        connect(1 + len(patterns) + s, end, quota, 0)

    while True:
        cost, via, queue = {start: 0}, {}, deque([start])
        while queue:
            x = queue.popleft()
            for e in out[x]:
                to, capacity, price = edges[e]
                if capacity > 0 and cost[x] + price < cost.get(to, float("inf")):
                    cost[to], via[to] = cost[x] + price, e
                    queue.append(to)
        if end not in cost:
            break
        path, x = [], end
        while x != start:
            path.append(via[x])
            x = edges[via[x] ^ 1][0]
        flow = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= flow
            edges[e ^ 1][1] += flow
    return [sum(edges[e][1] for e in out[1 + p] if edges[e][0] == start) for p in range(len(patterns))]


def fill(sizes: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each size come closest to filling a gap, longest first.

    ``sizes`` has a row for each distinct ``size`` with its number ``n`` of documents,
    and the ``gap`` in words on every row. One document may go beyond the gap where
    that leaves less of a difference.
    """
    sizes = sizes.sort_values("size", ascending=False, ignore_index=True)
    left, counts, shortest = int(sizes["gap"].iloc[0]), [], None
    for i, (size, n) in enumerate(zip(sizes["size"], sizes["n"])):
        counts.append(min(n, left // size))
        left -= counts[-1] * size
        if counts[-1] < n:
            shortest = i
    if shortest is not None and sizes["size"][shortest] < 2 * left:
        counts[shortest] += 1
    return sizes[["_plan", "size"]].assign(_budget=[c * s for c, s in zip(counts, sizes["size"])])


def _with_ends(docs: DataFrame, by: list[str], key: str) -> DataFrame:
    """``docs`` with ``_end``, the words up to and with each one in the seeded order of its group."""
    sums = docs.groupBy(*by, "_bucket").agg(F.sum("size").alias("_sum"))
    earlier = F.sum("_sum").over(Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    before = sums.select(*by, "_bucket", F.coalesce(earlier, F.lit(0)).alias("_before"))
    within = Window.partitionBy(*by, "_bucket").orderBy("_order", key, "size").rowsBetween(Window.unboundedPreceding, 0)
    return docs.join(before, [*by, "_bucket"]).withColumn("_end", F.col("_before") + F.sum("size").over(within)).drop("_before")


def mix(
    docs: DataFrame, key: str, sources: Column, text: str = "text", weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5, max_repeats: int = 2, seed: int = 0,
) -> DataFrame:
    """One row per document: its size in words and how many words the mix takes of it.

    ``sources`` is the array of sources that a document belongs to. Sources are
    ordered by code point, NULL last, and weigh ``weights``, repeating. Together
    they are to give ``share`` times all words, none more than ``max_repeats``
    times its own. Documents are taken whole, 0 to ``max_repeats`` times, so a
    pattern misses its share of the flow by less than its shortest document that is
    left over. NULL and empty texts have size 0 and are never taken, nor are documents
    without sources. Only one row for each pattern reaches the driver.
    """
    spark = docs.sparkSession
    listed = F.coalesce(sources, F.array().cast("array<string>"))
    members = F.transform(F.array_distinct(listed), lambda s: F.struct(s.isNull().alias("last"), s.alias("name")))
    sized = saved(
        docs.select(F.col(key), F.sort_array(members).alias("_pattern"), F.size(words(F.col(text))).cast("long").alias("size"))
    )
    patterns = [(tuple(map(tuple, r["_pattern"])), r["n"]) for r in sized.groupBy("_pattern").agg(F.sum("size").alias("n")).collect()]
    names = sorted({m for p, _ in patterns for m in p}, key=lambda m: (m[0], (m[1] or "").encode()))
    place = {m: i for i, m in enumerate(names)}
    patterns.sort(key=lambda p: [place[m] for m in p[0]])
    sizes = [0] * len(names)
    for p, n in patterns:
        for m in p:
            sizes[place[m]] += n
    total = sum(n for _, n in patterns)
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], share * total, max_repeats)
    taken = route([([place[m] for m in p], n) for p, n in patterns], [round(t) for t in targets], max_repeats)

    member = "array<struct<last:boolean,name:string>>"
    plan = spark.createDataFrame(
        [
            (i, [{"last": a, "name": b} for a, b in p], t // n if n else 0, t % n if n else 0, [sizes[place[m]] for m in p], [float(targets[place[m]]) for m in p])
            for i, ((p, n), t) in enumerate(zip(patterns, taken))
        ],
        f"_plan long, _pattern {member}, _copies long, _rest long, source_sizes array<long>, targets array<double>",
    )
    plan = F.broadcast(plan)  # the driver already holds its rows
    order = F.xxhash64(F.lit(seed), F.col(key))
    placed = sized.join(plan.select("_plan", "_pattern", "_rest"), "_pattern").withColumn("_order", order)
    placed = placed.withColumns({"_bucket": F.pmod("_order", F.lit(ORDER_BUCKETS))}).drop("_pattern")
    first = saved(_with_ends(placed, ["_plan"], key).withColumn("_first", F.col("_end") <= F.col("_rest")).drop("_end"))

    gaps = first.groupBy("_plan", "_rest").agg(F.coalesce(F.sum(F.when(F.col("_first"), F.col("size"))), F.lit(0)).alias("_sum"))
    gaps = gaps.select("_plan", (F.col("_rest") - F.col("_sum")).alias("gap")).where("gap > 0")
    over = first.where("not _first and size > 0").groupBy("_plan", "size").agg(F.count(F.lit(1)).alias("n"))
    open_sizes = over.join(F.broadcast(gaps), "_plan").where("size < 2 * gap")  # no more rows than words in the longest document
    budgets = open_sizes.groupBy("_plan").applyInPandas(fill, "_plan long, size long, _budget long").where("_budget > 0")

    rest = first.join(budgets, ["_plan", "size"], "left")
    fits = F.coalesce(F.col("_budget"), F.lit(0)) > 0
    filled = _with_ends(rest.where(~F.col("_first") & fits), ["_plan", "size"], key).select(key, "_plan", "size", (F.col("_end") <= F.col("_budget")).alias("_once"))
    chosen = rest.where(F.col("_first") | ~fits).select(key, "_plan", "size", F.col("_first").alias("_once")).union(filled)
    copies = F.when(F.col("size") == 0, 0).otherwise(F.col("_copies") + F.col("_once").cast("int"))
    return chosen.join(plan, "_plan").select(
        key, F.col("_pattern.name").alias("sources"), "size", "source_sizes", "targets", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
