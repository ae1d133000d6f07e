"""Corpus jobs over the tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.

Each job reads whole tables below ``tables_dir``, runs one corpus operator on
them and returns its result per document, page or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (decontamination, exact_dedup, language_id, language_model, line_dedup, mixing, nearest,
                          quality, resampling, simhash, token_files, warc)
from shoplake.llm.storage import new_folder, stored
from shoplake.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def _fold(doc_id: str, folds: int) -> Column:
    """Stable fold of a document: CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document, learned on four of five folds of labelled texts."""
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "held_out", F.coalesce(_fold("doc_id", 5) == 0, F.lit(False)))
    names, table = language_id.learn_languages(docs.filter("not held_out"))
    found = language_id.identify_languages(docs, names, table)
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a word-pair model of six of seven folds."""
    docs = read_table(spark, tables_dir, "documents").withColumn("trained", _fold("doc_id", 7) != 2)
    return language_model.score_texts(docs).select(
        "doc_id", F.coalesce(_fold("doc_id", 7) == 2, F.lit(False)).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.co_train(docs, read_table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, model, keep_text=False).select("doc_id", "quality_score", "kept")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    placed = stored(mixing.place(read_table(spark, tables_dir, "documents")), "placed")
    return mixing.words_taken(placed, mixing.mix(placed)).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the place."""
    return decontamination.find_items(read_table(spark, tables_dir, "documents"),
                                      read_table(spark, tables_dir, "benchmark"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def documents_without_common_lines(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Digest of every document once lines that many documents share are dropped.

    The documents enter in ``batches`` ranges of ids, as deliveries would;
    those without an id come with the first.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    if low is None:
        parts = [docs]
    else:
        edges = [low + (high + 1 - low) * i // batches for i in range(1, batches)]
        bounds = list(zip([None, *edges], [*edges, None]))
        parts = [docs.filter((F.lit(True) if a is None else F.col("doc_id") >= a)
                             & (F.lit(True) if b is None else F.col("doc_id") < b)
                             | (F.lit(a is None) & F.col("doc_id").isNull())) for a, b in bounds]
    return line_dedup.drop_common_lines(parts).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files and return where each document lies in them.

    ``tokenizer_dir`` holds the tokenizer's definition; by default it is the
    folder that the environment variable TOKENIZER_DIR names.
    """
    return encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_dir)


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and return their index."""
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "tokens")
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_files.write_token_files(docs, folder, file, END_ID)
    return token_files.read_token_index(spark.read.schema(token_files.BLOCK_FIELDS).parquet(folder))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives without repeated payloads and return their records."""
    folder = new_folder(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, searched among all."""
    return nearest.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its weight, and the tenth drawn for resembling the benchmark's texts."""
    return resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
