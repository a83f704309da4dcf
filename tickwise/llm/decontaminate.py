"""Find benchmark items in training documents with BM25 and block-max WAND.

Test items are indexed once; every passage of every document is a query. An
item's BM25 score is divided by the score of its own text, so one threshold fits
short and long items. Two upper bounds skip work without losing a result: sums of
each word's best score in ranges of items rule out most passages, and WAND with
per-block bounds rules out most items of the other ranges. Retrieved items count as leaked only if the
passage also overlaps their question and their answer.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
ORDER = 3
#: Ranges of items for which an index keeps each word's best score in one matrix.
RANGES = 64


def tokens(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _sequences(words: list[str], order: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[i:] for i in range(order))))


@dataclass
class Postings:
    items: list[int]
    scores: list[float]
    #: Last item and best score of each block.
    block_ends: list[int]
    block_best: list[float]
    best: float


@dataclass
class ItemIndex:
    """A block-max inverted index of test items.

    ``items``: (id, question words, answer words). ``frequency`` and ``mean`` are
    taken over all items, also when an index holds only some of them.
    """

    items: list[tuple[int, list[str], list[str]]]
    frequency: dict[str, int]
    total: int
    mean: float
    block: int = 16
    k1: float = 1.2
    b: float = 0.75
    postings: dict[str, Postings] = field(default_factory=dict)

    def __post_init__(self) -> None:
        rows: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for i, (_, question, answer) in enumerate(self.items):
            counts = Counter(question + answer)
            size = self.k1 * (1 - self.b + self.b * sum(counts.values()) / self.mean)
            own = {w: self._rarity(w) * n * (self.k1 + 1) / (n + size) for w, n in counts.items()}
            whole = sum(own.values())
            for w, s in own.items():
                rows[w].append((i, s / whole))
        for w, found in rows.items():
            blocks = [found[k : k + self.block] for k in range(0, len(found), self.block)]
            best = [max(s for _, s in x) for x in blocks]
            self.postings[w] = Postings([i for i, _ in found], [s for _, s in found], [x[-1][0] for x in blocks], best, max(best))
        self.longest = max((len(q) + len(a) for _, q, a in self.items), default=1)
        self.parts = [[_sequences(x, min(ORDER, len(x))) for x in (q, a)] for _, q, a in self.items]
        self.span = -(-len(self.items) // RANGES)
        self.place = {w: i for i, w in enumerate(self.postings)}
        self.bounds = np.zeros((len(self.place), RANGES), np.float32)
        for i, p in enumerate(self.postings.values()):
            np.maximum.at(self.bounds[i], np.array(p.items) // self.span, p.scores)

    def _rarity(self, word: str) -> float:
        n = self.frequency[word]
        return math.log(1 + (self.total - n + 0.5) / (n + 0.5))

    def search(self, words: set[str], threshold: float, first: int = 0, end: int | None = None) -> list[tuple[int, float]]:
        """Every item from ``first`` to before ``end`` whose score for ``words`` reaches ``threshold``."""
        end = len(self.items) if end is None else end
        found = []

        def move(cursor: list, item: int) -> bool:
            at = bisect_left(cursor[2].items, item, cursor[1])
            if at == len(cursor[2].items):
                return False
            cursor[0], cursor[1] = cursor[2].items[at], at
            return cursor[0] < end

        cursors = [c for w in sorted(words) if (p := self.postings.get(w)) and move(c := [0, 0, p], first)]
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for k, c in enumerate(cursors):
                bound += c[2].best
                if bound >= threshold:
                    pivot = k
                    break
            if pivot is None:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            ahead = cursors[: pivot + 1]
            places = [(p := c[2], bisect_left(p.block_ends, item)) for c in ahead]
            best = sum(p.block_best[k] for p, k in places if k < len(p.block_ends))
            if best < threshold:
                # No item can qualify before the first of these blocks ends or another word joins.
                after = min(p.block_ends[k] for p, k in places if k < len(p.block_ends)) + 1
                if pivot + 1 < len(cursors):
                    after = min(after, cursors[pivot + 1][0])
                goal = max(after, item + 1)
            elif ahead[0][0] == item:
                score = sum(c[2].scores[c[1]] for c in ahead)
                if score >= threshold:
                    found.append((item, score))
                goal = item + 1
            else:
                goal = item
            cursors = [c for c in ahead if c[0] >= goal or move(c, goal)] + cursors[pivot + 1 :]
        return found

    def leaks(self, text: str | None, threshold: float, overlap: float) -> dict[int, tuple[float, float, float]]:
        """Item id -> best (score, question overlap, answer overlap) over the text's passages.

        Passages are twice as long as the longest item and start every half, so each
        copied item lies whole in one.
        """
        words = tokens(text)
        step, limit = self.longest, threshold - 1e-4  # the bounds have single precision
        ids = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        known = np.flatnonzero(ids >= 0)
        starts = np.arange(0, max(1, len(words) - step), step)
        sums = np.zeros((len(known) + 1, RANGES), np.float32)
        np.cumsum(self.bounds[ids[known]], axis=0, out=sums[1:])
        likely = sums[np.searchsorted(known, starts + 2 * step)] - sums[np.searchsorted(known, starts)] >= limit
        found: dict[int, tuple[float, float, float]] = {}
        for at in starts[likely.any(1)].tolist():
            passage = words[at : at + 2 * step]
            distinct = np.unique(ids[at : at + 2 * step])
            best = self.bounds[distinct[distinct >= 0]].sum(0)
            ranges = np.flatnonzero(best >= limit).tolist()
            hits = [x for r in ranges for x in self.search(set(passage), threshold, r * self.span, (r + 1) * self.span)]
            have = set().union(*(_sequences(passage, n) for n in range(1, ORDER + 1))) if hits else set()
            for i, score in hits:
                shares = [len(part & have) / len(part) if part else 1.0 for part in self.parts[i]]
                if min(shares) >= overlap:
                    row = (score, *shares)
                    found[self.items[i][0]] = max(found.get(self.items[i][0], row), row)
        return found


def item_indexes(items: list[tuple[int, str | None, str | None]], words_per_index: int = 500_000) -> Iterator[ItemIndex]:
    """Indexes over all ``(id, question, answer)``, each of a bounded number of words.

    Items without words are left out.
    """
    rows = [(i, tokens(q), tokens(a)) for i, q, a in items]
    rows = [r for r in rows if r[1] or r[2]]
    frequency = Counter(w for _, q, a in rows for w in {*q, *a})
    mean = sum(len(q) + len(a) for _, q, a in rows) / max(1, len(rows))
    part, size = [], 0
    for r in rows:
        part.append(r)
        size += len(r[1]) + len(r[2])
        if size >= words_per_index:
            yield ItemIndex(part, {w: frequency[w] for _, q, a in part for w in q + a}, len(rows), mean)
            part, size = [], 0
    if part:
        yield ItemIndex(part, {w: frequency[w] for _, q, a in part for w in q + a}, len(rows), mean)


def split_items(benchmark: DataFrame, key: str = "item_id", text: str = "text") -> list[tuple[int, str, str]]:
    """Items as ``(id, question, answer)``: the last sentence answers what precedes it.

    A text of one sentence is all question. The test set is read to the driver; it
    doesn't grow with the corpus.
    """
    rows = benchmark.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(key, text).distinct().orderBy(key, text).collect()
    parts = [(r[0], re.split(r"(?<=[.!?])\s+(?=\S+[^.!?]*[.!?]?\s*$)", r[1].strip(), maxsplit=1)) for r in rows]
    return [(i, p[0], p[1] if len(p) > 1 else "") for i, p in parts]


def find_leaks(
    spark: SparkSession, docs: DataFrame, items: list[tuple[int, str, str]], key: str = "doc_id", text: str = "text",
    threshold: float = 0.5, overlap: float = 0.5,
) -> DataFrame:
    """One row per document and benchmark item that it contains.

    Columns: ``key``, ``item_id``, ``score`` (share of the item's own BM25 score),
    ``question_overlap`` and ``answer_overlap`` (shares of their 3-word sequences
    found in the passage; of the whole part if it is shorter). NULL and empty texts contain nothing; without items the
    result is empty.
    """
    rows = docs.select(F.col(key), F.col(text))
    schema = rows.select(key).schema.add("item_id", "long")
    for name in ("score", "question_overlap", "answer_overlap"):
        schema = schema.add(name, "double")
    result = None
    for index in item_indexes(items):
        shared = spark.sparkContext.broadcast(index)  # bounded by words_per_index

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for b in batches:
                found = [(r, i, *x) for r, t in enumerate(b.column(1).to_pylist()) for i, x in shared.value.leaks(t, threshold, overlap).items()]
                if found:
                    at, ids, *scores = zip(*found)
                    columns = [b.column(0).take(pa.array(at)), pa.array(ids, pa.int64()), *[pa.array(x, pa.float64()) for x in scores]]
                    yield pa.RecordBatch.from_arrays(columns, schema.names)

        part = rows.mapInArrow(search, schema)
        result = part if result is None else result.union(part)
    return spark.createDataFrame([], schema) if result is None else result
