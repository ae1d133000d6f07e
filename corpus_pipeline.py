"""From raw documents to token files: the corpus pipeline in five stages.

A stage is a function of (spark, docs, sf_dir) that works on all documents
its predecessor kept. ``run`` writes what each stage returns as Parquet to the
shared folder and reads it back for the next one. ``sf_dir`` holds the tables
``documents``, ``labels`` and ``benchmark``.

Documents are told apart by ``doc_id`` and text, so those without an id or with
a repeated one go on as well; of rows equal in both a single one does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import decontamination, jobs, mixing, quality, simhash
from shoplake.llm.storage import stored
from shoplake.sources.tables import read_table


def row_key() -> Column:
    """A number for each document, also where ``doc_id`` is null or repeated."""
    return F.xxhash64("doc_id", "text")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.co_train(docs, read_table(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model).filter("kept").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id.

    One without an id is kept only where none of its group has one.
    """
    keyed = docs.withColumn("row_key", row_key())
    groups = simhash.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("member"), "component_id")
    ids = keyed.select("row_key", "doc_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = stored(groups.join(ids, F.col("member") == F.col("row_key")).groupBy("component_id").agg(
        F.min(order)["row_key"].alias("kept_key")).select("kept_key").distinct(), "kept-documents")
    return keyed.join(first, F.col("row_key") == F.col("kept_key"), "left_semi").dropDuplicates(
        ["row_key", "doc_id"]).select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark."""
    found = decontamination.find_items(docs.select(row_key().alias("doc_id"), "text"),
                                       read_table(spark, sf_dir, "benchmark"))
    leaked = stored(found.select(F.col("doc_id").alias("leaked_key")).distinct(), "leaked-documents")
    return docs.join(leaked, row_key() == F.col("leaked_key"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from every source the words that its weight asks for, some twice, some not at all."""
    placed = stored(mixing.place(docs), "placed")
    return mixing.mixed_documents(docs, mixing.mix(placed))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return the index of the documents in them."""
    return jobs.encode_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_items),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the index of the token files."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
