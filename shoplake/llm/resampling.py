"""Importance resampling: draw the documents that resemble a target collection.

Texts are described by hashed features: single words and, if asked for, pairs
of neighbouring words. The hash is CRC-32, which can be continued: the hash of
``a b`` follows from that of ``a``. Words here are runs of ASCII letters,
digits and characters beyond ASCII; A-Z are lower-cased.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice, pairwise
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import stored

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Words and pairs with at least this share of all are frequent: every task knows their hashes beforehand.
# So there are at most 20,000 of them, of up to HEAD_BYTES bytes.
HEAD_SHARE = 1 / 20_000
HEAD_BYTES = 64
COUNTED_AT_ONCE = 500_000
FEATURES_AT_ONCE = 1 << 20


def words(text: bytes | None) -> Iterator[bytes]:
    """The words of a text in UTF-8, one after the other."""
    return map(itemgetter(0), WORD.finditer((text or b"").lower()))


class WordHashes(dict):
    """Hashes of frequent words; that of any other word is worked out on request."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class PairBuckets(dict):
    """Buckets of frequent pairs; that of any other pair continues the hash of its first word."""

    def __init__(self, known: dict, hashes: WordHashes, buckets: int):
        super().__init__(known)
        self.hashes, self.buckets = hashes, buckets

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.hashes[pair[0]]) % self.buckets


class Features:
    """Turns a text into numbers that are its features' buckets once reduced by their count.

    ``head`` lists frequent words and pairs, pairs with a space between.
    """

    def __init__(self, head: list[bytes], max_words: int, buckets: int):
        self.max_words, self.buckets = max_words, buckets
        self.hashes = WordHashes({entry: crc32(entry) for entry in head if b" " not in entry})
        self.pairs = PairBuckets({tuple(entry.split(b" ")): crc32(entry) % buckets for entry in head if b" " in entry},
                                 self.hashes, buckets)

    def of(self, text: bytes | None) -> Iterator[int]:
        hashed = map(self.hashes.__getitem__, words(text))
        if self.max_words == 1:
            return hashed
        return chain(hashed, map(self.pairs.__getitem__, pairwise(words(text))))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes | None]:
    for batch in batches:
        for text in batch.column("text"):
            yield text.as_py()


def frequent_features(texts: DataFrame, max_words: int) -> list[bytes]:
    """Words, and pairs if asked for, with at least ``HEAD_SHARE`` of all occurrences."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            head = {entry: n for entry, n in counts.items() if len(entry) <= HEAD_BYTES}
            head[b""] = counts.total()  # all occurrences, under a name that no word has
            return pa.RecordBatch.from_arrays([pa.array(head.keys(), pa.binary()), pa.array(head.values(), pa.int64())],
                                              names=["entry", "n"])

        for text in _texts(batches):
            counts.update(words(text))
            if max_words > 1:
                counts.update(map(b" ".join, pairwise(words(text))))
            if len(counts) > COUNTED_AT_ONCE:
                yield flush()
                counts.clear()
        yield flush()

    totals = stored(texts.mapInArrow(counted, "entry binary, n long").groupBy("entry").agg(F.sum("n").alias("n")).filter(
        "n > 1"), "frequent")
    every = totals.filter(F.octet_length("entry") == 0).first()
    least = HEAD_SHARE * every.n if every else 0
    return [bytes(row.entry) for row in totals.filter((F.octet_length("entry") > 0) & (F.col("n") >= least)).collect()]


def bucket_totals(texts: DataFrame, features: Features) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        found = chain.from_iterable(map(features.of, _texts(batches)))
        while (part := np.fromiter(islice(found, FEATURES_AT_ONCE), np.int64)).size:
            counts += np.bincount(part % features.buckets, minlength=features.buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(counts[held])], names=["bucket", "n"])

    counts = np.zeros(features.buckets, np.int64)
    for row in texts.mapInArrow(totals, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how many thousandths a feature of each bucket speaks for the target, in logarithms.

    Every bucket counts once more than it was seen, in both collections.
    """
    buckets, of_corpus, of_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (of_corpus + buckets) / ((s + 1.0) * (of_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def ranked(rows: DataFrame) -> DataFrame:
    """Number the rows from 1 by falling ``score`` and rising ``doc_id``.

    The rows are dealt to tasks by ranges of that order; each task numbers its
    own and starts where the ranges before it end.
    """
    ranges = stored(rows.repartitionByRange(F.desc("score"), F.asc("doc_id")).withColumn("part", F.spark_partition_id()),
                    "ranked")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("part").agg(F.count("*").alias("n")).select(
        F.col("part").alias("of_part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("score"), F.asc("doc_id")))
    return ranges.withColumn("own", own).join(starts, F.col("part") == F.col("of_part")).withColumn(
        "rank", F.col("start") + F.col("own")).drop("part", "of_part", "own", "start")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, max_words: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw the documents whose words are likelier in ``target`` than in ``docs``.

    A feature's gain is the logarithm of how much more often its bucket occurs
    in the target, and a document's ``weight`` is the sum of the gains of its
    features. Gumbel noise that depends on ``seed`` and ``doc_id`` alone is
    added to it, so that taking the highest scores is a draw without
    replacement by importance. Of the documents with ``min_words`` words or
    more, ``percent`` in a hundred are drawn.

    Frequent words and pairs are known to all tasks with their hashes; the
    rest is hashed where it occurs. Both count exactly.

    Returns one row per row of ``docs``: ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank``, the place in the draw, null if not drawn. A null text
    has no words and weighs 0; a null id is hashed like an empty one. An empty
    target makes all features of a bucket weigh by their rarity. Other columns
    are ignored; an empty table gives an empty result.
    """
    if max_words not in (1, 2):
        raise ValueError("features are single words (1) or also pairs of words (2)")
    as_bytes = F.col("text").cast("binary").alias("text")
    texts, wanted = docs.select(as_bytes), target.select(as_bytes)
    features = Features(frequent_features(texts, max_words), max_words, buckets)
    gains = bucket_gains(bucket_totals(texts, features), bucket_totals(wanted, features))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.fromiter(features.of(text), np.int64) for text in _texts(iter([batch]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(f) for f in found], pa.int64()),
                 pa.array([int(gains[f % buckets].sum()) for f in found], pa.int64())], names=["doc_id", "n_features", "weight"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    hashed = F.conv(F.substring(F.sha2(F.concat(
        F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((hashed + 0.5) / F.lit(float(1 << 32)))))
    scored = stored(docs.select("doc_id", as_bytes).mapInArrow(
        weighed, f"doc_id {ids}, n_features long, weight long").withColumn("score", F.col("weight") + noise), "weighed")

    long_enough = F.floor((F.col("n_features") + max_words - 1) / max_words) >= min_words
    drawn = scored.filter(long_enough).count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return ranked(scored.filter(long_enough)).withColumn("rank", rank).unionByName(
        scored.filter(~long_enough).withColumn("rank", F.lit(None).cast("long"))).select(
        "doc_id", "n_features", "weight", "score", "rank")
