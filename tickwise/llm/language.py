"""Language identification with string kernels.

The kernel of two texts counts the 1- to 3-letter n-grams that both contain
(presence, not frequency), divided by the geometric mean of their n-gram counts.
A Nyström map over landmark texts turns it into features, and kernel ridge
regression learns one score per language against the rest. N-grams are hashed to
``BUCKETS`` presence bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 1 << 16
#: Letters hashed at a time, so that very long texts need little memory.
CHUNK = 1 << 20
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def presence(text: str | None) -> np.ndarray | None:
    """The text's n-gram presence bits, or None if it has no letters.

    Upper and lower case are alike, and runs of other characters count as one space.
    """
    bits, seen = np.zeros(BUCKETS, bool), False
    text = text or ""
    for at in range(0, len(text), CHUNK):
        codes = np.frombuffer(text[max(0, at - 2) : at + CHUNK].lower().encode("utf-32-le"), np.uint32)
        letter = _letters()[codes]
        if not letter.any():
            continue
        seen = True
        codes = np.where(letter, codes, np.uint32(32))
        codes = np.concatenate(([np.uint32(32)], codes[letter | np.roll(letter, 1)], [np.uint32(32)])).astype(np.uint32)
        gram = codes * np.uint32(2654435761)
        bits[gram >> np.uint32(16)] = True
        for n in (1, 2):
            gram = (gram[:-1] ^ codes[n:]) * np.uint32(2246822519) + np.uint32(n)
            bits[gram >> np.uint32(16)] = True
    return bits if seen else None


@dataclass
class LanguageModel:
    """``weights``: the kernel with all landmarks and the regression, as one matrix."""

    languages: list[str]
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, packed: list[bytes], languages: list[str], landmarks: int = 256, ridge: float = 1e-2) -> LanguageModel:
        """Fit on packed presence bits; every k-th text serves as a landmark."""
        names = sorted(set(languages))
        if not names:
            return cls([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))

        def unit(rows: list[bytes]) -> np.ndarray:
            bits = np.unpackbits(np.frombuffer(b"".join(rows), np.uint8)).reshape(-1, BUCKETS)
            return bits / np.sqrt(bits.sum(1, keepdims=True, dtype=np.float32))

        marks = unit(packed[:: -(-len(packed) // landmarks)])
        values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
        good = values > 1e-6 * values[-1]
        nystrom = vectors[:, good] / np.sqrt(values[good])
        kernel = np.concatenate([unit(packed[at : at + 64]) @ marks.T for at in range(0, len(packed), 64)])
        features = kernel @ nystrom
        wanted = np.array([[x == n for n in names] for x in languages], float)
        offsets = wanted.mean(0)
        gram = features.T @ features + ridge * len(packed) / len(marks) * np.eye(features.shape[1])
        solved = np.linalg.solve(gram, features.T @ (wanted - offsets))
        return cls(names, marks.T @ (nystrom @ solved).astype(np.float32), offsets)

    def scores(self, bits: np.ndarray) -> np.ndarray:
        return (bits.astype(np.float32) @ self.weights) / np.sqrt(bits.sum(1, keepdims=True)) + self.offsets

    def predict(self, texts: list[str | None], batch: int = 128) -> tuple[np.ndarray, np.ndarray]:
        """The best language of each text, and its score."""
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for at in range(0, len(texts) if self.languages else 0, batch):
            rows = [(i, b) for i, t in enumerate(texts[at : at + batch], at) if (b := presence(t)) is not None]
            if rows:
                found = self.scores(np.stack([b for _, b in rows]))
                where = [i for i, _ in rows]
                names[where] = np.array(self.languages, object)[found.argmax(1)]
                scores[where] = found.max(1).clip(0, 1)
        return names, scores


def train(labelled: DataFrame, key: str, text: str = "text", lang: str = "lang", per_language: int = 500, seed: int = 0) -> LanguageModel:
    """Fit on about ``per_language`` random documents of each language.

    That bound keeps the driver's work and memory fixed: it receives 8 KB for each
    of these documents. Rows without a language or without letters are left out.
    """
    labelled = labelled.where(F.col(lang).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    if not counts:
        return LanguageModel.fit([], [])
    span = 1 << 30
    part = F.lit(0)
    for name, n in sorted(counts.items()):
        part = F.when(F.col(lang) == name, int(span * min(1, per_language / n))).otherwise(part)
    drawn = labelled.where(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(span)) < part)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [(k, y, np.packbits(x).tobytes()) for k, y, t in b.itertuples(index=False) if (x := presence(t)) is not None]
            yield pd.DataFrame(rows, columns=["key", "lang", "bits"])

    rows = drawn.select(F.xxhash64(F.lit(seed), key).alias("key"), lang, text).mapInPandas(pack, "key long, lang string, bits binary").collect()
    rows.sort(key=lambda r: (r.key, r.lang, bytes(r.bits)))
    return LanguageModel.fit([bytes(r.bits) for r in rows], [r.lang for r in rows])


def identify(docs: DataFrame, model: LanguageModel, keep: list[str | Column], text: str = "text") -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    ``und`` with score 0 stands for texts that are NULL or have no letters, and for
    every text if the model learned no language. Columns of ``keep`` that have one of
    these two names are replaced.
    """
    kept = [(i, f) for i, f in enumerate(docs.select(*keep).schema) if f.name not in ("lang_pred", "score")]
    schema = StructType([f for _, f in kept]).add("lang_pred", "string").add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names, scores = model.predict(b.column(1).to_pylist())
            own = b.column(0).flatten()
            yield pa.RecordBatch.from_arrays([*[own[i] for i, _ in kept], pa.array(names, pa.string()), pa.array(scores)], schema.names)

    return docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text")).mapInArrow(score, schema)
