"""The text operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)`` and returns a DataFrame over all rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (
    decontaminate, jaccard_join, language, line_dedup, mixing, quality_rules, ranked_search, secret_scan, surrogates, token_alignment, toxicity, warc,
)
from tickwise.llm.text import stored
from tickwise.session import checkpoint_root


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(key: Column) -> Column:
    """A third of all documents, by checksum of the id, that no language model may learn from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind each verdict."""
    return quality_rules.apply_quality_rules(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out of training."""
    docs = table(spark, data_dir, "documents")
    model = language.train(docs.where(~held_out(F.col("doc_id"))), "doc_id")
    return language.identify(docs, model, ["doc_id", held_out(F.col("doc_id")).alias("held_out")])


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats on many pages."""
    return line_dedup.drop_boilerplate_lines(table(spark, data_dir, "documents").select("doc_id", "source", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    mixed = mixing.mix(table(spark, data_dir, "documents"), "doc_id", F.array("source"))
    return mixed.select(
        "doc_id", "size", F.get("source_sizes", F.lit(0)).alias("source_size"), F.get("targets", F.lit(0)).alias("target"), "taken"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity severity of every document."""
    docs = table(spark, data_dir, "documents")
    grades = toxicity.severity_grades(table(spark, data_dir, "labels"))
    return toxicity.score(docs, toxicity.train(docs, grades))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    items = decontaminate.split_items(table(spark, data_dir, "benchmark"))
    return decontaminate.find_leaks(spark, table(spark, data_dir, "documents"), items)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report every record read back from the archives.

    Gaps in the archives are logged beside them, in the folder with the ending ``-gaps``.
    """
    folder = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(table(spark, data_dir, "pages"), folder, "page_id", "url", "html")
    found = stored(warc.read_archives(spark, folder).drop("payload"))
    warc.log_gaps(found, f"{folder}-gaps")
    return warc.page_records(found)


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced.

    The secret key is read from the session setting ``tickwise.surrogate.key``; where
    that is unset, each run draws a new one.
    """
    key = spark.conf.get("tickwise.surrogate.key", None) or uuid.uuid4().hex
    return surrogates.replace_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"), key)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.similar_groups(table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets stand in every document, and how many of each known form."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labelled = lambda strings, secret: strings.select("value", F.lit(secret).alias("secret"))
    samples = labelled(secret_scan.ordinary_strings(docs), False).union(labelled(secret_scan.random_strings(spark), True))
    found = secret_scan.find_secrets(docs, secret_scan.train(samples))
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2(written(of_kind(*secret_scan.KINDS)), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    aligned = token_alignment.align_tokens(table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", *token_alignment.COUNTS, "n_best", "count_sum", digest.alias("groups_sha256"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
