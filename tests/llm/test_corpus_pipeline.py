"""The corpus pipeline on a small data folder."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_pass_documents_on(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, counts = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = spark.createDataFrame(stage(spark, before, folder).toPandas(), docs.schema)
        assert after.join(before, "doc_id", "left_anti").count() == 0
        counts.append(after.count())
        before = after
    assert 0.7 * docs.count() < counts[-1] < docs.count()
    mixed = corpus_pipeline.run(spark, folder)
    assert {*docs.columns, "copies"} <= {*mixed.columns}
    assert mixed.join(before, "doc_id", "left_anti").count() == 0


def test_near_copies_share_four_fifths_of_their_shingles(spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles
    changed = lambda n: " ".join(words[: len(words) - n] + [f"x{i}" for i in range(n)])
    docs = spark.createDataFrame([(1, changed(0)), (2, changed(10)), (3, " ".join(f"y{w}" for w in words))], "doc_id long, text string")
    assert 0.8 < 90 / 110 < 0.85  # similarity of the first two
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {1, 3}


def test_one_of_many_copies_keeps_its_text(spark):
    text = lambda i: "\n".join(" ".join(f"w{i}x{k}x{j}" for j in range(12)) for k in range(4))
    rows = [(i, text(max(0, i - 19)), "x", 0) for i in range(60)]  # the first 20 are copies
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_copies(spark, corpus_pipeline.drop_boilerplate(spark, docs, ""), "")
    mixed = {r.doc_id: r.text for r in corpus_pipeline.mix_sources(spark, kept, "").collect()}
    assert mixed == {i: t for i, t, _, _ in rows if i == 0 or i > 19}


def test_mix_keeps_repeated_rows_as_they_are(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (2, "d e", "x"), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").groupBy("doc_id").count()
    assert {r.doc_id: r["count"] for r in mixed.collect()}[1] == 2


def test_stages_keep_odd_rows_and_columns(spark, tmp_path):
    text = lambda i: " ".join(f"word{chr(97 + i)}{k}" for k in range(30))
    rows = [(i, text(i // 2), "en", "x", 0) for i in range(8)] + [(None, text(9), None, None, None), (None, text(10), None, None, None), (9, None, "en", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    own = ["lang_pred", "score", "row", "_boilerplate", "component_id", "mixed_id", "size"]
    docs.select("*", *[F.lit("own").alias(c) for c in own], F.lit(5).alias("copies")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    before = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, str(tmp_path))
        assert after.columns == before.columns
        before = after
    kept = before.select("doc_id", *own).collect()
    assert sorted((r[0] is None, r[0] or 0) for r in kept) == [(False, 0), (False, 2), (False, 4), (False, 6), (True, 0), (True, 0)]
    assert {tuple(r[1:]) for r in kept} == {("own",) * len(own)}
    assert corpus_pipeline.mix_sources(spark, before, "").where("copies = 5").count() == 0
