"""SimHash fingerprints and near-duplicates by a self-join of their binary trie."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import connected_components
from shoplake.llm.storage import stored
from shoplake.llm.text import words_of

BITS = 64
# Node pairs that one step of the traversal looks at; more are put aside for later.
PAIRS_AT_ONCE = 1 << 18


def majority_bits(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the 64-bit hashes; 0 for none."""
    rows = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(rows.sum(axis=0, dtype=np.int64) * 2 > len(hashes)).tobytes(), "big")


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text over its word shingles, repeats included.

    A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = words_of(text)
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
    shingles = map(b" ".join, zip(*runs))
    return majority_bits(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64))


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long with the 64 bits) of every document."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def trie_pairs(left: np.ndarray, right: np.ndarray, depth: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of one value of each sorted array that differ in at most ``budget`` bits.

    Both arrays are binary tries over 64-bit values: a node is the range of
    values with a common prefix, and its children are split by the next bit.
    The walk starts at two nodes of ``depth`` bits and goes down both tries
    together. Whenever it takes different bits the budget of that node pair
    shrinks, and pairs without budget are pruned. Two single values are
    compared at once.
    """
    def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(a ^ b)

    def below(values: np.ndarray, low: np.ndarray, high: np.ndarray, prefix: np.ndarray, bit: int) -> np.ndarray:
        return np.clip(np.searchsorted(values, prefix | np.uint64(1 << bit)), low, high)

    first = differing(left[:1] >> np.uint64(BITS - depth), right[:1] >> np.uint64(BITS - depth)) if depth else [0]
    waiting = [(depth, np.array([[0, len(left), 0, len(right), first[0]]], np.int64))]
    while waiting:
        level, nodes = waiting.pop()
        nodes = nodes[(nodes[:, 1] > nodes[:, 0]) & (nodes[:, 3] > nodes[:, 2]) & (nodes[:, 4] <= budget)]
        single = (nodes[:, 1] - nodes[:, 0] == 1) & (nodes[:, 3] - nodes[:, 2] == 1) | (level == BITS)
        a, b = left[nodes[single, 0]], right[nodes[single, 2]]
        close = differing(a, b) <= budget
        if close.any():
            yield a[close], b[close]
        nodes = nodes[~single]
        if not len(nodes):
            continue
        if len(nodes) > PAIRS_AT_ONCE:
            waiting += [(level, part) for part in np.array_split(nodes, -(-len(nodes) // PAIRS_AT_ONCE))]
            continue
        bit = BITS - level - 1
        clear = np.uint64(((1 << BITS) - 1) ^ ((1 << (bit + 1)) - 1))
        a0, a1, b0, b1, spent = nodes.T
        am = below(left, a0, a1, left[a0] & clear, bit)
        bm = below(right, b0, b1, right[b0] & clear, bit)
        waiting.append((level + 1, np.concatenate([
            np.stack(columns, axis=1) for columns in (
                (a0, am, b0, bm, spent), (am, a1, bm, b1, spent),
                (a0, am, bm, b1, spent + 1), (am, a1, b0, bm, spent + 1))])))


def close_fingerprints(distinct: DataFrame, max_bits: int, subtree_bits: int) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct fingerprints at most ``max_bits`` bits apart.

    ``distinct`` has one column ``fingerprint``. The trie is cut into subtrees
    of ``subtree_bits`` leading bits. Subtree pairs whose prefixes already
    differ in more bits are never formed; the others are walked by one group
    each (``trie_pairs``), for which a fingerprint is copied to every subtree
    near its own.
    """
    masks = [0]
    for _ in range(max_bits):
        masks = sorted({m ^ (1 << i) for m in masks for i in range(subtree_bits)} | set(masks))
    prefix = F.shiftrightunsigned("fingerprint", BITS - subtree_bits) if subtree_bits else F.lit(0).cast("long")
    near = distinct.select("fingerprint", prefix.alias("own")).select(
        "fingerprint", "own", F.explode(F.array(*(F.lit(m).cast("long") for m in masks))).alias("mask"))
    other = F.col("own").bitwiseXOR(F.col("mask"))
    sides = near.select("fingerprint", F.least("own", other).alias("low"), F.greatest("own", other).alias("high"),
                        (F.col("own") > other).alias("right"))

    def joined(key: tuple, rows: pa.Table) -> pa.Table:
        values = rows.column("fingerprint").to_numpy().view(np.uint64)
        right = rows.column("right").to_numpy()
        same = key[0].as_py() == key[1].as_py()
        a = np.sort(values if same else values[~right])
        b = a if same else np.sort(values[right])
        found = list(trie_pairs(a, b, subtree_bits, max_bits)) if len(a) and len(b) else []
        x = np.concatenate([p[0] for p in found] or [a[:0]]).view(np.int64)
        y = np.concatenate([p[1] for p in found] or [a[:0]]).view(np.int64)
        keep = x < y if same else slice(None)
        return pa.table({"a": np.minimum(x, y)[keep], "b": np.maximum(x, y)[keep]})

    return sides.groupBy("low", "high").applyInArrow(joined, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    subtree_values: int = 8192) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Documents with equal fingerprints are folded into one value first, so a
    large group of copies costs no more than a single text. The number of
    subtrees follows the number of distinct fingerprints, ``subtree_values``
    each on average.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` that can be reached. Null and
    empty texts have fingerprint 0 and are linked like any other. An empty
    input gives an empty result; other columns are ignored.
    """
    hashed = stored(fingerprints(docs, shingle_words), "fingerprints")
    values = stored(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    subtree_bits = max(0, (values.count() // subtree_values).bit_length())
    links = close_fingerprints(values.select("fingerprint"), max_bits, subtree_bits)
    groups = connected_components(links, values.select(F.col("fingerprint").alias("node"),
                                                       F.col("first_doc").alias("label")))
    return hashed.join(groups, F.col("fingerprint") == F.col("node")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"))
