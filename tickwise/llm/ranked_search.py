"""Ranked word search over a corpus with Block-Max MaxScore.

``build_index`` turns the documents into shards, one row each, that are written once and
searched often. A shard lists, for each of its words, the documents that hold it, in
blocks of 256 neighbouring documents: one byte for the document's place in its block, one for
the occurrences. Each block also keeps its most occurrences and its shortest document, which
bound any score in it.

A search scores a shard word by word, from the word with the highest bound down. As soon as all
words left could not lift a new document into the best, they become non-essential: only
documents found by then can still qualify. The blocks' bounds then rule out most of these before
the postings are read. The best of all shards are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.shingles import word_hashes
from tickwise.llm.text import stored
from tickwise.llm.token_alignment import ranges

#: Words of a shard's documents; a longer document has a shard of its own.
SHARD_WORDS = 1 << 19
#: Different words of the queries searched in one pass over the index.
QUERY_WORDS = 1 << 18
BLOCK = 256
#: Occurrences from here on are listed apart.
MANY = 255
SCALE = 1_000_000_000

#: Letters and digits of ASCII, and all characters beyond it.
TERM_BYTES = np.array([x >= 128 or chr(x).isalnum() for x in range(256)])

ARRAYS = {
    "lengths": np.int32, "terms": np.uint64, "list_starts": np.int32, "blocks": np.int32, "block_starts": np.int32,
    "most": np.int32, "shortest": np.int32, "places": np.uint8, "times": np.uint8, "many_at": np.int32, "many": np.int32,
}


def term_hashes(text: bytes | str | None) -> np.ndarray:
    """A 64-bit hash of each term of the text, in order; A-Z and a-z are alike."""
    return word_hashes(text, TERM_BYTES)


def _shard(documents: list[np.ndarray]) -> dict[str, np.ndarray]:
    """The arrays of a shard over documents given by the hashes of their terms."""
    lengths = np.array([*map(len, documents)], np.int64)
    terms, number = np.unique(np.concatenate(documents), return_inverse=True)
    held, times = np.unique(number * len(documents) + np.repeat(np.arange(len(documents)), lengths), return_counts=True)
    term, document = held // len(documents), held % len(documents)
    block = document // BLOCK
    first = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(block, prepend=-1))  # of each block of each list
    many = np.flatnonzero(times >= MANY)
    return {
        "lengths": lengths, "terms": terms, "list_starts": np.searchsorted(term[first], np.arange(len(terms) + 1)),
        "blocks": block[first], "block_starts": np.append(first, len(held)),
        "most": np.maximum.reduceat(times, first), "shortest": np.minimum.reduceat(lengths[document], first),
        "places": document % BLOCK, "times": np.minimum(times, MANY), "many_at": many, "many": times[many],
    }


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The shards of an index over all ``docs``: ``keys``, the counts ``n_docs`` and ``n_terms``, and the ARRAYS.

    Documents without terms (NULL and empty texts among them) are not listed. Rows that repeat a
    key are documents of their own. Write the result once and pass what you read back to ``search``.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = rows.select(F.array("key").alias("keys"), F.lit(0).cast("long").alias("n_docs"), F.lit(0).cast("long").alias("n_terms")).schema
    for name in ARRAYS:
        schema = schema.add(name, "binary")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, documents, size = [], [], 0

        def row() -> pa.RecordBatch:
            # Equal scores rank by key, so places in a shard follow the keys, NULL last.
            order = sorted(range(len(keys)), key=lambda i: (keys[i] is None, keys[i]))
            arrays = _shard([documents[i] for i in order])
            values = [[[keys[i] for i in order]], [len(keys)], [size], *[[arrays[n].astype(t).tobytes()] for n, t in ARRAYS.items()]]
            types = [pa.list_(key_type), pa.int64(), pa.int64(), *[pa.binary()] * len(ARRAYS)]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], schema.names)

        for batch in batches:
            key_type = batch.column(0).type
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                terms = term_hashes(t.as_py())
                if len(terms):
                    if keys and size + len(terms) > SHARD_WORDS:
                        yield row()
                        keys, documents, size = [], [], 0
                    keys.append(k)
                    documents.append(terms)
                    size += len(terms)
        if keys:
            yield row()

    return rows.mapInArrow(shards, schema)


@dataclass
class Corpus:
    """What scores depend on besides the document: documents, terms, and the weight of each query term."""

    documents: int
    terms: int
    weights: dict[int, int]

    def scores(self, weight: int, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A term's score in documents of ``lengths`` terms that hold it ``times`` times."""
        times, lengths = times.astype(np.int64), lengths.astype(np.int64)
        if len(lengths) and 90 * int(lengths.max()) * self.documents >= 1 << 63:
            share = np.array([90 * n * self.documents // self.terms for n in lengths.tolist()], np.int64)
        else:
            share = 90 * lengths * self.documents // self.terms
        return weight * (SCALE * times // (1000 * times + 8 * (10 + share)))


@dataclass
class Shard:
    """One shard while it is searched."""

    arrays: dict[str, np.ndarray]
    corpus: Corpus
    read: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def blocks(self, at: int) -> slice:
        return slice(*self.arrays["list_starts"][at : at + 2])

    def postings(self, blocks: np.ndarray, weight: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents in some blocks of a list, and the term's scores there."""
        a = self.arrays
        starts = a["block_starts"][blocks]
        sizes = a["block_starts"][blocks + 1] - starts
        at = ranges(starts, sizes)
        documents = np.repeat(a["blocks"][blocks].astype(np.int64) * BLOCK, sizes) + a["places"][at]
        times = a["times"][at].astype(np.int32)
        many = np.flatnonzero(times == MANY)
        times[many] = a["many"][np.searchsorted(a["many_at"], at[many])]
        return documents, self.corpus.scores(weight, times, a["lengths"][documents])

    def best(self, terms: np.ndarray, limit: int, floor: int) -> list[tuple[int, int]]:
        """``(score, document)`` of the ``limit`` best documents, those below ``floor`` left out."""
        a = self.arrays
        at = np.searchsorted(a["terms"], terms)
        lists = []
        for i, term in zip(at.tolist(), terms.tolist()):
            if i < len(a["terms"]) and int(a["terms"][i]) == term and self.corpus.weights[term]:
                blocks, weight = self.blocks(i), self.corpus.weights[term]
                bounds = self.corpus.scores(weight, a["most"][blocks], a["shortest"][blocks])
                lists.append((int(bounds.max()), i, weight, bounds))
        lists.sort(key=lambda x: x[:2], reverse=True)
        left = sum(x[0] for x in lists)

        total = np.zeros(len(a["lengths"]), np.int64)
        essential = 0
        for bound, i, weight, _ in lists:
            if left < floor:
                break
            if i not in self.read:  # queries share their frequent words
                self.read[i] = self.postings(np.arange(self.blocks(i).start, self.blocks(i).stop), weight)
            documents, scores = self.read[i]
            total[documents] += scores
            left -= bound
            essential += 1
            if len(total) > limit:
                floor = max(floor, int(np.partition(total, -limit)[-limit]))
        found = np.flatnonzero((total > 0) & (total + left >= floor))

        rest = []
        for _, i, weight, bounds in lists[essential:]:
            blocks = a["blocks"][self.blocks(i)]
            place = np.minimum(np.searchsorted(blocks, found // BLOCK), len(blocks) - 1)
            rest.append((i, weight, place, np.where(blocks[place] == found // BLOCK, bounds[place], 0)))
        above = sum((x[3] for x in rest), np.zeros(len(found), np.int64))
        for i, weight, place, bounds in rest:
            likely = total[found] + above >= floor
            above -= bounds
            held = np.unique(place[likely & (bounds > 0)])
            if len(held):
                documents, scores = self.postings(held + self.blocks(i).start, weight)
                total[documents] += scores
        # A document that was ruled out lacks some scores, but it was below the floor with them.
        found = found[total[found] >= max(floor, 1)]
        order = np.lexsort((found, -total[found]))[:limit]
        return [(int(total[d]), int(d)) for d in found[order]]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, dict[str, np.ndarray]]]:
    for batch in batches:
        for i in range(len(batch)):
            arrays = {n: np.frombuffer(batch.column(n)[i].as_buffer(), t) for n, t in ARRAYS.items() if n in batch.schema.names}
            yield batch.column("keys")[i] if "keys" in batch.schema.names else None, arrays


def _term_documents(index: DataFrame, terms: np.ndarray) -> dict[int, int]:
    """How many documents hold each of ``terms``."""
    shared = index.sparkSession.sparkContext.broadcast(terms)  # at most QUERY_WORDS and one query's

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for _, a in _shards(batches):
            at = np.minimum(np.searchsorted(a["terms"], shared.value), len(a["terms"]) - 1)
            held = a["terms"][at] == shared.value
            total += held * (a["block_starts"][a["list_starts"][at + 1]] - a["block_starts"][a["list_starts"][at]])
        known = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(total[known])], ["term", "n"])

    counts = index.select("terms", "list_starts", "block_starts").mapInArrow(count, "term long, n long")
    return {int(terms[r.term]): r.n for r in counts.groupBy("term").agg(F.sum("n").alias("n")).collect()}


def _passes(queries: DataFrame, query: str, text: str) -> Iterator[list[tuple[object, np.ndarray]]]:
    """All queries with their terms, in parts of about QUERY_WORDS."""
    part, size = [], 0
    for r in queries.select(query, text).distinct().toLocalIterator():
        part.append((r[0], np.unique(term_hashes(r[1]))))
        size += len(part[-1][1])
        if size >= QUERY_WORDS:
            yield part
            part, size = [], 0
    if part:
        yield part


def search(index: DataFrame, queries: DataFrame, query: str = "item_id", text: str = "text", key: str = "doc_id", limit: int = 10) -> DataFrame:
    """The ``limit`` documents of ``index`` that score highest for each query.

    Columns: ``query``, ``rank`` from 1, ``key`` and ``score``, which is above 0. Equal scores
    rank by key. Terms are runs of ASCII letters, digits and characters beyond ASCII. With N
    documents that hold ``L`` terms in all, a term in ``df`` of them weighs ``w = floor(1000 ln((2N + 2) / (2df + 1)))``
    and adds ``w * (10**9 tf // (1000 tf + 8m))`` where it occurs ``tf`` times among ``n`` terms, with
    ``m = 10 + 90 n N // L``. Queries without terms (NULL texts too) have no rows. Repeated queries count
    once; two texts under one ``query`` share its ranks.
    """
    result = queries.select(query).where("false").select(query, F.lit(0).alias("rank"), F.lit(None).alias(key), F.lit(0).cast("long").alias("score"))
    key_type = index.schema["keys"].dataType.elementType
    result = result.withColumn(key, F.col(key).cast(key_type))
    totals = index.agg(F.sum("n_docs").alias("documents"), F.sum("n_terms").alias("terms")).first()
    for part in _passes(queries, query, text) if totals.documents else ():
        terms = np.unique(np.concatenate([t for _, t in part]))
        held = _term_documents(index, terms)
        rarity = np.array([*held.values()], np.int64)
        weights = np.floor(1000 * np.log((2 * totals.documents + 2) / (2 * rarity + 1))).astype(np.int64)
        corpus = Corpus(totals.documents, totals.terms, dict(zip(held, weights.tolist())))
        wanted = [np.array([t for t in ts.tolist() if t in held], np.uint64) for _, ts in part]
        shared = index.sparkSession.sparkContext.broadcast((corpus, wanted))  # at most QUERY_WORDS and one query's

        def best(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            corpus, wanted = shared.value
            heaps = [[] for _ in wanted]
            key_type = None
            for keys, arrays in _shards(batches):
                key_type = keys.type.value_type
                shard = Shard(arrays, corpus)
                for i, terms in enumerate(wanted):
                    floor = heaps[i][-1][0] if len(heaps[i]) == limit else 0
                    found = [(score, keys.values[d].as_py()) for score, d in shard.best(terms, limit, floor)]
                    heaps[i] = sorted(heaps[i] + found, key=lambda x: (-x[0], x[1] is None, x[1]))[:limit]
            rows = [(i, *x) for i, heap in enumerate(heaps) for x in heap]
            if rows:
                at, scores, keys = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(keys, key_type), pa.array(scores, pa.int64())], ["at", key, "score"])

        schema = index.select(F.lit(0).cast("long").alias("at"), F.get("keys", F.lit(0)).alias(key), F.lit(0).cast("long").alias("score")).schema
        names = queries.sparkSession.createDataFrame([(i, q) for i, (q, _) in enumerate(part)], queries.select(F.lit(0).cast("long").alias("at"), query).schema)
        found = index.select("keys", *ARRAYS).mapInArrow(best, schema).join(names, "at")
        order = Window.partitionBy(query).orderBy(F.desc("score"), F.asc_nulls_last(key))
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
        result = result.union(ranked.select(query, "rank", key, "score"))
    return result


def search_documents(docs: DataFrame, queries: DataFrame, limit: int = 10) -> DataFrame:
    """``search`` over an index of ``docs`` that is written to the shared folder first."""
    return search(stored(build_index(docs)), queries, limit=limit)
