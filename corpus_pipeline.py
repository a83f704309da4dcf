"""Prepare a text corpus for training, stage by stage.

Each stage takes all documents that the one before kept and writes what it keeps
itself, so a stopped run loses one stage at most. Rows that repeat a ``doc_id`` count
as one document: they stay or go together, and the mix takes them equally often. So do
rows without a ``doc_id``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import decontaminate, jaccard_join, jobs, language, line_dedup, mixing
from tickwise.session import checkpoint_root


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognized."""
    model = language.train(docs.where(~jobs.held_out(F.col("doc_id"))), "doc_id")
    found = language.identify(docs, model, [F.struct("*").alias("row")])
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that a source repeats on many of its pages."""
    cleaned = line_dedup.drop_boilerplate_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies: texts that share 80 % of their 5-word shingles."""
    groups = jaccard_join.similar_groups(docs, measure=jaccard_join.Measure(width=5, part=80))
    first = groups.where("doc_id <=> component_id").select("doc_id").distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["doc_id"]), "left_semi")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = decontaminate.split_items(jobs.table(spark, sf_dir, "benchmark"))
    leaks = decontaminate.find_leaks(spark, docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How often the weighted mix of sources takes each document."""
    mixed = mixing.mix(docs, "doc_id", F.array("source")).where("copies > 0")
    taken = mixed.groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("copies"), F.max("taken").alias("taken"))
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in ("copies", "taken")]).alias("row"))
    return rows.join(taken, F.col("row")["doc_id"].eqNullSafe(F.col("mixed_id"))).select("row.*", "copies", "taken")


STAGES = [
    ("language", keep_identified),
    ("lines", drop_boilerplate),
    ("near copies", drop_near_copies),
    ("benchmarks", drop_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed corpus made from the ``documents`` of a data folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = jobs.table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
