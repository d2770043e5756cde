"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbook.llm.blocks import decided, landed
from kursbook.llm.contamination import find_items
from kursbook.llm.near_duplicates import group_near_duplicates
from kursbook.llm.packing import pack_documents
from kursbook.llm.quality import apply_quality_rules, toxic_documents, trusted_documents
from kursbook.llm.repeated_lines import drop_shared_lines


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return apply_quality_rules(docs, trusted_documents(spark, data_dir), unwanted=toxic_documents(spark, data_dir)).filter("kept").select(*docs.columns)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; ``n_chars`` follows the text."""
    return drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Of rows with the same id one stays.  A row without an id stays if no other row has its text; of several such rows with one text, one does.
    """
    others = decided(spark, lambda: group_near_duplicates(docs).filter("doc_id <> group_id").select("doc_id").distinct(), "near-duplicates")
    with_id, digest = docs.filter("doc_id IS NOT NULL"), F.sha2("text", 256)
    repeated = with_id.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    kept = with_id.join(others, "doc_id", "left_anti")
    one_of_each = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    lone = docs.filter("doc_id IS NULL").dropDuplicates(["text"]).withColumn("digest", digest).join(with_id.select(digest.alias("digest")), "digest", "left_anti")
    parts = [kept.join(repeated, "doc_id", "left_anti"), one_of_each, lone]
    return reduce(DataFrame.unionByName, [part.select(*docs.columns) for part in parts])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; rows without an id stay."""
    leaks = decided(spark, lambda: find_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id").distinct(), "benchmark-leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of neighbouring documents."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_shared_lines),
    ("near-duplicate dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences of all documents in ``data_dir`` that pass every stage; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = landed(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, data_dir)
