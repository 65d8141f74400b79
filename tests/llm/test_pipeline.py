from __future__ import annotations

import corpus_pipeline
from equiscreen.llm import simhash
from equiscreen.llm.decontaminate import leaks
from equiscreen.llm.quality import quality_scores


def test_each_stage_takes_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir).checkpoint()
        assert kept.columns == columns, name
        ids = sorted(r.doc_id for r in kept.select("doc_id").collect())
        before = [r.doc_id for r in docs.select("doc_id").collect()]
        if name == "quality classifier":
            scores = quality_scores(docs, spark.read.parquet(f"{small_dir}/labels.parquet"))
            gone = {r.doc_id for r in scores.where("predicted = 0").collect()}
        elif name == "near-duplicate documents":
            gone = {r.doc_id for r in simhash.near_duplicates(docs).where("doc_id <> component_id").collect()}
        elif name == "benchmark decontamination":
            gone = {r.doc_id for r in leaks(docs, spark.read.parquet(f"{small_dir}/benchmark.parquet")).collect()}
        else:
            gone = set()
            assert kept.where("n_chars <> length(text)").count() == 0
        assert ids == sorted(i for i in before if i not in gone), name
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).collect()
    assert sorted(r.doc_id for r in packed if r.piece == 0) == ids and all(len(r.ids) == 4 * r.length for r in packed)


def test_odd_rows(spark, odd_documents, odd_rows, small_dir, tmp_path):
    docs = odd_documents.select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Of the blank texts and of the copies, repeated rows and rows without an id among them, one stays each.
    assert sorted(r.doc_id for r in packed if r.piece == 0) == [0, 3, 5, 6, 7]


def test_repeated_ids_with_other_texts_stay(spark, prose, small_dir, tmp_path):
    rows = [(i // 3, prose(i, 50)) for i in range(30)] + [(None, prose(i, 50)) for i in range(25, 35)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.one_of_each_group(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), small_dir)
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([i for i, _ in rows[:30]] + [None] * 5, key=str)
