"""Align the tokens of two tokenizers over a corpus, and count how often they meet.

Both tokenizers encode the same bytes. Places where a token of both ends cut a text into
groups, and each token of a group is linked with each token that the other tokenizer has
there. A pair's count is the number of documents that hold it linked.

A first pass over the documents gathers the linked pairs of each task. The distinct pairs
get numbers from a minimal perfect hash, so their counts are plain vectors, which are summed
in a tree. A second pass aligns the documents again and looks the counts up by these
numbers, comparing the pair stored with each. Pairs are dealt over slices of bounded size, so
no task, group or broadcast grows with the corpus.

No token holds a space behind another character, so texts are cut there and each distinct
word is encoded once in a while instead of every time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickwise.llm.perfect_hash import PerfectHash, slice_bits
from tickwise.llm.text import stored

#: A slice has at most this many pairs, as the sizes of the vocabularies bound them.
SLICE_PAIRS = 1 << 22
#: Vectors that are summed at once.
FAN = 32
#: Characters of text handled at a time, and of distinct words remembered.
BLOCK = 1 << 20
REMEMBERED = 1 << 24
#: White space by Unicode, and the mark that stands for a space in pieces.
SPACES = "\t-\r \x85\xa0  -     　▁"
WORD_START = re.compile(f" (?<=[^{SPACES}] )(?=.)", re.DOTALL)

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


@dataclass(frozen=True)
class Tokenizers:
    """Files of a byte-level BPE (``a``) and a sentence-piece BPE (``b``), in ``folder`` on every machine.

    ``folder`` defaults to the environment variable TOKENIZER_DIR of each process.
    """

    a: str = "byte_bpe_50k.json"
    b: str = "piece_bpe_32k.model"
    folder: str | None = None

    def path(self, name: str) -> str:
        return os.path.join(self.folder or os.environ["TOKENIZER_DIR"], name)


@cache
def vocabularies(files: Tokenizers) -> tuple[Tokenizer, SentencePieceProcessor, list[bytes], list[bytes]]:
    """Both tokenizers, and the bytes of each of their tokens."""
    a = Tokenizer.from_file(files.path(files.a))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=files.path(files.b))
    # Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [x for x in range(256) if x not in printable]
    byte_of = {chr(x): x for x in printable} | {chr(0x100 + i): x for i, x in enumerate(others)}
    special = a.get_added_tokens_decoder()
    names = [a.id_to_token(i) for i in range(a.get_vocab_size())]
    of_a = [n.encode() if i in special else bytes(map(byte_of.__getitem__, n)) for i, n in enumerate(names)]
    pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    of_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return a, b, of_a, of_b


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


@dataclass
class PairCounts:
    """The document counts of some slices' pairs, and the highest count of each token of ``a``."""

    slices: int
    numbers: PerfectHash
    pairs: np.ndarray
    counts: np.ndarray
    highest: np.ndarray

    def of(self, codes: np.ndarray) -> np.ndarray:
        """The count of each pair; 0 for pairs of other slices."""
        slices, pairs = codes % self.slices, codes // self.slices
        at = self.numbers.numbers(slices, pairs)
        known = at >= 0
        known[known] = self.pairs[at[known]] == pairs[known]
        found = np.zeros(len(codes), np.int64)
        found[known] = self.counts[at[known]]
        return found


class Aligner:
    """Aligns words, and remembers those it has met lately.

    ``measures`` has a row per word: whether both tokenizers give back its bytes, COUNTS, and
    with ``counts`` the number of best links and the sum of all links' counts. The links of word
    ``i`` are ``links[starts[i]:starts[i + 1]]``, as ``a * size of b + b``.
    """

    def __init__(self, files: Tokenizers, counts: PairCounts | None = None) -> None:
        self.a, self.b, self.bytes_a, self.bytes_b = vocabularies(files)
        self.sizes_a, self.sizes_b = (np.array([*map(len, x)]) for x in (self.bytes_a, self.bytes_b))
        self.counts = counts
        self.signs = [f"{i}{sign}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for sign in ",|;"] if counts else []
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.size = 0
        self.measures = np.zeros((0, 7), np.int64)
        self.links = np.zeros(0, np.int64)
        self.starts = np.zeros(1, np.int64)

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # A word with white space at its end stood at the end of its text, so it ends a text here too.
        ends = [i + 1 for i, w in enumerate(words) if w[-1:].isspace() or w[-1:] == "▁"]
        texts = [" ".join(["", *words[i:j]]) for i, j in zip([0, *ends], [*ends, len(words)])]
        a = chain.from_iterable(x.ids for x in self.a.encode_batch_fast(texts, add_special_tokens=False))
        return np.fromiter(a, np.int64), np.fromiter(chain.from_iterable(self.b.encode(words, num_threads=1)), np.int64)

    def _lossless(self, words: list[str], encoded: tuple[np.ndarray, np.ndarray]) -> bool:
        """Whether both tokenizers give back the bytes of ``words``."""
        text = " ".join(["", *words]).encode()
        return all(b"".join(map(t.__getitem__, ids.tolist())) == text for t, ids in zip((self.bytes_a, self.bytes_b), encoded))

    def _lossy(self, words: list[str]) -> list[str]:
        """Those of ``words`` that one of the tokenizers does not give back byte by byte."""
        if self._lossless(words, self._encoded(words)):
            return []
        half = len(words) // 2
        return self._lossy(words[:half]) + self._lossy(words[half:]) if half else words

    def learn(self, words: list[str]) -> None:
        encoded = self._encoded(words)
        lossy = set() if self._lossless(words, encoded) else set(self._lossy(words))
        whole = np.array([w not in lossy for w in words])
        kept = [w for w in words if w not in lossy]
        if lossy:
            encoded = self._encoded(kept)
        measures = np.zeros((len(words), 7), np.int64)
        groups, sizes, links = [""] * len(words), np.zeros(len(words), np.int64), np.zeros(0, np.int64)
        if kept:
            measures[whole], links, found = self._aligned(kept, *encoded)
            sizes[whole] = measures[whole, 4]
            for i, text in zip(np.flatnonzero(whole).tolist(), found):
                groups[i] = text
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.groups += groups
        self.size += sum(map(len, words)) + 32 * len(words)
        self.measures = np.concatenate((self.measures, measures))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(sizes)))
        self.links = np.concatenate((self.links, links))

    def _aligned(self, words: list[str], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """The measures, links and groups of ``words``, aligned as one text."""
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        last = np.searchsorted(cuts, word_ends)  # each word's last group
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        in_a, in_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
        first_b = np.cumsum(in_b) - in_b
        partners = in_b[group_a]
        links = np.repeat(a, partners) * len(self.bytes_b) + b[ranges(first_b[group_a], partners)]

        upto = lambda values: np.diff(np.cumsum(values)[last], prepend=0)  # sums by word
        sums = [np.ones(len(words), np.int64), upto(in_a), upto(in_b), np.diff(last, prepend=-1), upto(in_a * in_b)]
        if not self.counts:
            return np.stack([*sums, 0 * sums[0], 0 * sums[0]], 1), links, []
        counts = self.counts.of(links)
        best = (counts > 0) & (counts == self.counts.highest[links // len(self.bytes_b)])
        ends = np.cumsum(sums[4])
        by_link = lambda values: np.diff(np.concatenate(([0], np.cumsum(values)))[ends], prepend=0)
        return np.stack([*sums, by_link(best), by_link(counts)], 1), links, self._written(a, b, group_a, group_b, in_a, in_b, last)

    def _written(self, a, b, group_a, group_b, in_a, in_b, last) -> list[str]:
        """Each word's groups as ``a1,a2|b1;a3|b2,b3;``."""
        ends_a, ends_b = np.cumsum(in_a), np.cumsum(in_b)
        signs = np.zeros(len(a) + len(b), np.int64)
        signs[np.arange(len(a)) + (ends_b - in_b)[group_a]] = 3 * a
        signs[np.arange(len(b)) + ends_a[group_b]] = 3 * b
        signs[ends_a + ends_b - in_b - 1] += 1
        signs[ends_a + ends_b - 1] += 2
        written = [*map(self.signs.__getitem__, signs.tolist())]
        ends = (ends_a + ends_b)[last].tolist()
        return ["".join(written[i:j]) for i, j in zip([0, *ends], ends)]

    def words(self, texts: list[str], distinct: bool = False) -> list[np.ndarray]:
        """The numbers of each text's words in order, or of its ``distinct`` words in any order."""
        if self.size > REMEMBERED:
            self.forget()
        split = [WORD_START.split(t) if t else [] for t in texts]
        if distinct:
            split = [*map(set, split)]
        new = set().union(*split) - self.known.keys()
        if new:
            self.learn(sorted(new))
        return [np.fromiter(map(self.known.__getitem__, w), np.int64, len(w)) for w in split]


def _blocks(texts: list[str | None]) -> Iterator[list[str]]:
    block, size = [], 0
    for t in texts:
        block.append(t or "")
        size += len(block[-1])
        if size >= BLOCK:
            yield block
            block, size = [], 0
    yield block


def _distinct(codes: np.ndarray) -> np.ndarray:
    """Distinct ``codes`` in order; for many of them a sort is faster than the hash table of ``np.unique``."""
    codes = np.sort(codes)
    return codes[np.diff(codes, prepend=-1) > 0]


def _merged(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``codes`` in order, and their summed counts."""
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts


def _links_by_document(aligner: Aligner, texts: list[str]) -> np.ndarray:
    """The distinct links of each text, one text after the other."""
    rows = aligner.words(texts, distinct=True)
    whole = [len(w) > 0 and bool(aligner.measures[w, 0].all()) for w in rows]
    distinct = [w for w, ok in zip(rows, whole) if ok]
    if not distinct:
        return np.zeros(0, np.int64)
    words = np.concatenate(distinct)
    sizes = np.diff(aligner.starts)[words]
    links = aligner.links[ranges(aligner.starts[words], sizes)]
    every = len(aligner.bytes_a) * len(aligner.bytes_b)
    return _distinct(np.repeat(np.repeat(np.arange(len(distinct)), [*map(len, distinct)]), sizes) * every + links) % every


def _slices(files: Tokenizers) -> int:
    """How many slices the pairs are dealt over; odd, so that they fill evenly."""
    _, _, a, b = vocabularies(files)
    return len(a) * len(b) // SLICE_PAIRS + 1 | 1


RUNS = "slice int, run int, pairs binary, counts binary"


def _task_pairs(docs: DataFrame, text: str, files: Tokenizers) -> DataFrame:
    """RUNS: the linked pairs of each task's documents, by slice, and how many documents hold them."""
    slices = _slices(files)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, run = Aligner(files), TaskContext.get().partitionId()
        codes, counts, waiting, size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0

        def rows() -> pa.RecordBatch:
            order = np.argsort(codes % slices, kind="stable")
            which, first = np.unique(codes[order] % slices, return_index=True)
            parts = [np.split(x[order], first[1:]) for x in (codes // slices, counts)]
            columns = [[x.astype(t).tobytes() for x in p] for p, t in zip(parts, (np.uint32, np.int64))]
            return pa.RecordBatch.from_arrays(
                [pa.array(which, pa.int32()), pa.array(np.full(len(which), run), pa.int32()), *[pa.array(c, pa.binary()) for c in columns]],
                ["slice", "run", "pairs", "counts"],
            )

        for batch in batches:
            for block in _blocks(batch.column(0).to_pylist()):
                waiting.append(_links_by_document(aligner, block))
                size += len(waiting[-1])
                if size > SLICE_PAIRS:
                    new = np.concatenate(waiting)
                    codes, counts = _merged(np.concatenate((codes, new)), np.concatenate((counts, np.ones(len(new), np.int64))))
                    waiting, size = [], 0
                    if len(codes) > SLICE_PAIRS:
                        yield rows()
                        codes, counts = codes[:0], counts[:0]
        new = np.concatenate([np.zeros(0, np.int64), *waiting])
        codes, counts = _merged(np.concatenate((codes, new)), np.concatenate((counts, np.ones(len(new), np.int64))))
        if len(codes):
            yield rows()

    return docs.select(text).mapInArrow(gather, RUNS)


def _array(value: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(value, kind)


def _tree(parts: DataFrame, merge: Callable[[pd.DataFrame], dict[str, bytes]], schema: str) -> DataFrame:
    """Merge each slice's rows, FAN runs at a time, until one is left."""

    def merged(key: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{"slice": key[0], "run": key[1], **merge(rows)}])

    last = parts.agg(F.max("run")).first()[0] or 0
    while True:
        parts = parts.groupBy("slice", F.floor(F.col("run") / FAN).cast("int").alias("run")).applyInPandas(merged, f"slice int, run int, {schema}")
        last //= FAN
        if not last:
            return parts


def _union(rows: pd.DataFrame) -> dict[str, bytes]:
    return {"pairs": np.unique(np.concatenate([_array(x, np.uint32) for x in rows["pairs"]])).tobytes()}


def _hashed(slices: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add each slice's perfect hash, and put its pairs in the order of their numbers."""
    for rows in slices:
        for r in rows.itertuples():
            pairs = _array(r.pairs, np.uint32)
            words, sizes = slice_bits(pairs)
            ordered = np.zeros_like(pairs)
            ordered[PerfectHash.join(1, [(0, words, sizes)]).numbers(np.zeros(len(pairs), np.int64), pairs)] = pairs
            yield pd.DataFrame([{"slice": r.slice, "words": words.tobytes(), "sizes": sizes.tobytes(), "ordered": ordered.tobytes()}])


def _dense(rows: pd.DataFrame) -> dict[str, bytes]:
    """The runs' counts summed as one vector, indexed by the numbers of the pairs."""
    words, sizes = _array(rows["words"][0], np.uint64), _array(rows["sizes"][0], np.int64)
    numbers = PerfectHash.join(1, [(0, words, sizes)])
    total = np.zeros(int(np.bitwise_count(words).sum()), np.int64)
    for pairs, counts in zip(rows["pairs"], rows["counts"]):
        keys = _array(pairs, np.uint32)
        total[numbers.numbers(np.zeros(len(keys), np.int64), keys)] += _array(counts, np.int64)
    return {"counts": total.tobytes()}


def _sum(rows: pd.DataFrame) -> dict[str, bytes]:
    return {"counts": np.sum([_array(x, np.int64) for x in rows["counts"]], 0).tobytes()}


def pair_vectors(docs: DataFrame, text: str = "text", files: Tokenizers = Tokenizers()) -> DataFrame:
    """One row per slice of pairs: its perfect hash, its pairs in their order, and their document counts."""
    runs = stored(_task_pairs(docs, text, files))
    hashes = stored(_tree(runs.drop("counts"), _union, "pairs binary").mapInPandas(_hashed, "slice int, words binary, sizes binary, ordered binary"))
    # The first level turns sparse runs into vectors; those above add vectors.
    leaves = runs.join(hashes.drop("ordered"), "slice").groupBy("slice", F.floor(F.col("run") / FAN).cast("int").alias("run"))
    dense = leaves.applyInPandas(lambda key, rows: pd.DataFrame([{"slice": key[0], "run": key[1], **_dense(rows)}]), "slice int, run int, counts binary")
    return stored(hashes.join(_tree(stored(dense), _sum, "counts binary").drop("run"), "slice"))


def pair_counts(vectors: DataFrame, files: Tokenizers = Tokenizers()) -> DataFrame:
    """``(a, b, n_docs)`` for every pair of token ids that some document holds linked."""
    slices, size_b = _slices(files), len(vocabularies(files)[3])

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                codes = _array(r.ordered, np.uint32).astype(np.int64) * slices + r.slice
                yield pd.DataFrame({"a": codes // size_b, "b": codes % size_b, "n_docs": _array(r.counts, np.int64)})

    return vectors.select("slice", "ordered", "counts").mapInPandas(rows, "a int, b int, n_docs long")


def _parts(vectors: DataFrame) -> Iterator[list[int]]:
    """Slices in parts of at most SLICE_PAIRS pairs, or one slice."""
    part, size = [], 0
    for number, pairs in vectors.select("slice", (F.length("ordered") / 4).cast("long")).orderBy("slice").collect():
        if part and size + pairs > SLICE_PAIRS:
            yield part
            part, size = [], 0
        part.append(number)
        size += pairs
    yield part


def align_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text", files: Tokenizers = Tokenizers()) -> DataFrame:
    """The aligned tokens of each document, with the counts of their links.

    Texts are encoded behind one space, without special tokens. Columns: ``key``, COUNTS
    (tokens of both, groups, links), ``n_best`` (links with the highest count of their token of
    ``a``), ``count_sum`` (over all links) and ``groups``, such as ``a1,a2|b1;a3|b2,b3`` with
    token ids. A text that is NULL or empty, or that one of the tokenizers does not give back
    byte by byte, has no tokens: zeros and empty groups, and it counts for no pair. Every row
    has one of its own, repeated ones too.
    """
    vectors = pair_vectors(docs, text, files)
    slices, size_a = _slices(files), len(vocabularies(files)[2])
    highest = np.zeros(size_a, np.int64)
    for a, n in pair_counts(vectors, files).groupBy("a").agg(F.max("n_docs")).collect():  # at most one row per token
        highest[a] = n
    names = [*COUNTS, "n_best", "count_sum", "groups"]
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    parts = list(_parts(vectors))
    for i, part in enumerate(parts):
        rows = vectors.where(F.col("slice").isin(part)).orderBy("slice").collect()
        numbers = PerfectHash.join(slices, [(r.slice, _array(r.words, np.uint64), _array(r.sizes, np.int64)) for r in rows])
        pairs, counts = (np.concatenate([np.zeros(0, t), *[_array(r[c], t) for r in rows]]) for c, t in (("ordered", np.uint32), ("counts", np.int64)))
        shared = docs.sparkSession.sparkContext.broadcast(PairCounts(slices, numbers, pairs, counts, highest))  # at most SLICE_PAIRS pairs
        kept = ["key"] if i + 1 == len(parts) else ["key", "text"]
        schema = found.select(kept)
        for name in names:
            schema = schema.withColumn(name, F.lit("") if name == "groups" else F.lit(0).cast("long"))

        def measure(batches: Iterator[pa.RecordBatch], shared=shared, kept=kept) -> Iterator[pa.RecordBatch]:
            aligner = Aligner(files, shared.value)
            for batch in batches:
                at = 0
                for block in _blocks(batch.column("text").to_pylist()):
                    rows = aligner.words(block)
                    measures = [aligner.measures[w] for w in rows]
                    sums = np.array([m[:, 1:].sum(0) if len(m) and m[:, 0].all() else np.zeros(6, np.int64) for m in measures], np.int64).reshape(-1, 6)
                    groups = ["".join(map(aligner.groups.__getitem__, w.tolist()))[:-1] if n else "" for w, n in zip(rows, sums[:, 0])]
                    now = batch.slice(at, len(block))
                    sums[:, 4] += now.column("n_best").to_numpy()
                    sums[:, 5] += now.column("count_sum").to_numpy()
                    yield pa.RecordBatch.from_arrays([*[now.column(c) for c in kept], *map(pa.array, sums.T), pa.array(groups, pa.string())], kept + names)
                    at += len(block)

        found = found.mapInArrow(measure, schema.schema)
        if i + 1 < len(parts):
            found = stored(found)
    return found.withColumnRenamed("key", key)
