"""Toxicity severity by cumulative-link ordinal regression.

P(grade > k) = sigmoid(w . x - threshold_k): one weight per word, shared by all
ordered thresholds. ``x`` marks which words and word beginnings a text contains. The expected
severity is the sum of these probabilities over k.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> set[str]:
    """The text's distinct lower-case words and word beginnings, the latter marked by a hyphen."""
    words = set(WORD.findall((text or "").lower()))
    return words | {f"{w[:n]}-" for w in words for n in (4, 5, 6) if len(w) > n}


@dataclass
class SeverityModel:
    weights: dict[str, float]
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls, texts: list[set[str]], grades: np.ndarray, share: np.ndarray, levels: int,
        min_texts: int = 10, penalty: float = 0.0005, steps: int = 400,
    ) -> SeverityModel:
        """Proximal gradient fit with an L1 penalty, so that few words get a weight.

        ``share``: how many documents each text stands for. Words in fewer than
        ``min_texts`` texts are left out.
        """
        count: dict[str, int] = {}
        for words in texts:
            for w in words:
                count[w] = count.get(w, 0) + 1
        vocabulary = {w: i for i, w in enumerate(sorted(w for w, n in count.items() if n >= min_texts))}
        found = [np.array(sorted(vocabulary[w] for w in words if w in vocabulary), int) for words in texts]
        row = np.repeat(np.arange(len(texts)), [len(f) for f in found])
        column = np.concatenate([*found, np.zeros(0, int)])
        total = share.sum()
        above = np.array([share[grades > k].sum() for k in range(levels - 1)])
        cut = np.log((total - above + 0.5) / (above + 0.5))
        w, speed, square = np.zeros(len(vocabulary)), np.zeros(len(vocabulary)), np.zeros(len(vocabulary))
        p = share / max(total, 1)
        for step in range(1, steps + 1 if len(texts) else 1):
            z = np.bincount(row, w[column], len(texts))
            # Slopes of the log-likelihood of each text's grade, by its upper and lower threshold.
            edges = np.concatenate(([np.inf], -cut, [-np.inf]))
            high = 1 / (1 + np.exp(-np.clip(edges[grades] + z, -35, 35)))
            low = 1 / (1 + np.exp(-np.clip(edges[grades + 1] + z, -35, 35)))
            high, low = np.where(grades == 0, 1, high), np.where(grades == levels - 1, 0, low)
            chance = np.maximum(high - low, 1e-12)
            up, down = high * (1 - high), low * (1 - low)
            slope = p * (up - down) / chance
            gradient = np.bincount(column, slope[row], len(w))
            speed = 0.9 * speed + 0.1 * gradient
            square = np.maximum(0.999 * square, gradient**2)
            rate = 0.1 / (np.sqrt(square) + 1e-4)
            w = w + rate * speed
            w = np.sign(w) * np.maximum(np.abs(w) - rate * penalty, 0)
            for k in range(levels - 1):
                cut[k] -= 2 * ((p * up / chance)[grades == k + 1].sum() - (p * down / chance)[grades == k].sum())
            cut = np.maximum.accumulate(cut)
        return cls({x: float(w[i]) for x, i in vocabulary.items() if w[i]}, cut)

    def severity(self, text: str | None) -> float:
        """Expected grade; empty and NULL texts have 0."""
        found = self.weights.keys() & features(text)
        if not (text or "").strip():
            return 0.0
        z = sum(self.weights[w] for w in sorted(found))
        return float((1 / (1 + np.exp(np.clip(self.thresholds - z, -35, 35)))).sum())


def severity_grades(labels: DataFrame, toxic: str = "toxic", quality: str = "quality") -> DataFrame:
    """0: not toxic; 1: toxic in an otherwise good text; 2: toxic in a bad text."""
    return labels.withColumn("grade", F.when(F.col(toxic) == 0, 0).when(F.col(quality) == 1, 1).when(F.col(toxic) == 1, 2))


def train(docs: DataFrame, grades: DataFrame, key: str = "doc_id", text: str = "text", per_grade: int = 2000, seed: int = 0) -> SeverityModel:
    """Fit on about ``per_grade`` random labelled documents of each grade.

    That bound keeps the driver's work fixed; the drawn documents are weighted to
    stand for all labelled ones. ``grades`` holds ``key`` and ``grade`` (0, 1, ...);
    rows with a NULL in either are left out, and of several grades of one key the
    highest counts.
    """
    known = grades.where(F.col(key).isNotNull() & F.col("grade").isNotNull()).groupBy(key).agg(F.max("grade").alias("grade"))
    counts = {r[0]: r[1] for r in known.groupBy("grade").count().collect()}
    levels, span, part = max([1, *counts]) + 1, 1 << 30, F.lit(0)
    for grade, n in counts.items():
        part = F.when(F.col("grade") == grade, int(span * min(1, per_grade / n))).otherwise(part)
    drawn = known.where(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(span)) < part)

    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"key": b["key"], "grade": b["grade"], "words": [" ".join(sorted(features(t))) for t in b["text"]]})

    # Broadcast: ``per_grade`` bounds the drawn rows.
    texts = docs.select(F.col(key), F.col(text).alias("text")).join(F.broadcast(drawn), key).select(F.col(key).cast("string").alias("key"), "grade", "text")
    rows = sorted(texts.mapInPandas(distinct, "key string, grade int, words string").collect())
    grade = np.array([r.grade for r in rows], int)
    drawn_counts = np.bincount(grade, minlength=levels)
    share = np.array([counts[g] / drawn_counts[g] for g in grade], float)
    return SeverityModel.fit([set(r.words.split()) for r in rows], grade, share, levels)


def score(docs: DataFrame, model: SeverityModel, key: str = "doc_id", text: str = "text", limit: float = 0.5) -> DataFrame:
    """``key``, expected ``severity`` and ``is_toxic`` (severity of ``limit`` or more) for every row."""

    rows = docs.select(F.col(key), F.col(text))
    schema = rows.select(key).schema.add("severity", "double").add("is_toxic", "boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([model.severity(t) for t in b.column(1).to_pylist()], float)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found), pa.array(found >= limit)], schema.names)

    return rows.mapInArrow(run, schema)
