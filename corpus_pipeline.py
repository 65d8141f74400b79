"""Turn a raw document table into packed training sequences.

``run(spark, data_dir)`` applies the stages to ``documents`` in order.  Each stage
reads what the one before it wrote, so a failed stage can be repeated alone and
a lost executor costs only part of one stage.

Ids may repeat or be missing, so stages that drop documents tell rows apart by
their place in the written input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscreen.llm import decontaminate, line_dedup, packing, quality, simhash
from equiscreen.llm.common import read_table, staged


ROW = "place_in_input"


def by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with each row's place in the input as its ``doc_id``, and the own id as ``known_id``."""
    return docs.select(F.monotonically_increasing_id().alias("doc_id"), F.col("doc_id").alias("known_id"), "text")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose place isn't a ``doc_id`` of ``rejected``."""
    gone = staged(rejected.select(F.col("doc_id").alias("rejected_row")).distinct(), "rejected")
    return (docs.withColumn(ROW, F.monotonically_increasing_id())
            .join(gone, F.col(ROW) == F.col("rejected_row"), "left_anti").drop(ROW))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scores = quality.quality_scores(docs, read_table(spark, data_dir, "labels"), row=F.monotonically_increasing_id())
    return without(docs, scores.where("predicted = 0").select(F.col("row").alias("doc_id")))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; ``n_chars`` follows the text."""
    cut = line_dedup.cut_repeats(docs).select(*docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    rows = by_row(docs)
    groups = simhash.near_duplicates(rows, shingle_words=3, max_distance=3).select("doc_id", "component_id")
    # In a group of several rows, one with an id stays, if there is one.
    copies = staged(groups.groupBy("component_id").count().where("count > 1").select("component_id"), "groups-of-copies")
    members = staged(groups.join(copies, "component_id").join(rows.select("doc_id", "known_id"), "doc_id"), "copies")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("known_id").isNull().alias("unknown"), "known_id", "doc_id")).alias("first"))
    return without(docs, members.join(first, "component_id").where("doc_id <> first.doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain benchmark items."""
    return without(docs, decontaminate.leaks(by_row(docs), read_table(spark, data_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document with their place in sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, path, keep_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate documents", one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences of the documents that pass every stage."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
