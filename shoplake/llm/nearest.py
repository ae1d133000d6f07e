"""Nearest neighbours by inner product over blocks of vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import stored

LEVELS = 127
ROWS_AT_ONCE = 2048
NUMBERS_AT_ONCE = 1 << 22
# Relative room for rounding in the error bound itself.
ROUNDING = 1e-9


class Coded(NamedTuple):
    """Vectors as 8-bit integers times a scale each.

    ``coded`` is the length of a decoded vector and ``rest`` that of what the
    code leaves out.
    """

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    coded: np.ndarray
    rest: np.ndarray

    def part(self, start: int) -> Coded:
        return Coded(*(column[start:start + ROWS_AT_ONCE] for column in self))


def encode(ids: np.ndarray, vectors: np.ndarray) -> Coded:
    """Round every vector to integers between -127 and 127 of its own scale."""
    scale = np.maximum(np.abs(vectors).max(axis=1), np.finfo(float).tiny) / LEVELS
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    decoded = codes * scale[:, None]
    return Coded(ids, vectors, codes, scale, np.linalg.norm(decoded, axis=1), np.linalg.norm(vectors - decoded, axis=1))


def _integer_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of 8-bit rows; the floating type is wide enough to hold them exactly."""
    wide = np.float32 if a.shape[1] * LEVELS ** 2 < 1 << 24 else np.float64
    return (a.astype(wide) @ b.astype(wide).T).astype(np.float64)


def _exact_products(queries: np.ndarray, candidates: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> Iterator[np.ndarray]:
    step = max(1, NUMBERS_AT_ONCE // queries.shape[1])
    for at in range(0, len(rows), step):
        yield (queries[rows[at:at + step]] * candidates[cols[at:at + step]]).sum(axis=1)


def search_tile(queries: Coded, candidates: Coded, k: int) -> Iterator[tuple[int, list[tuple[float, int]]]]:
    """The ``k`` candidates with the largest inner product for every query of a tile.

    The product of the codes is off by no more than the product of the
    vectors' lengths with what their codes leave out. A pair is computed in
    double precision only if its product could, within that error, be among
    the ``k`` largest. A heap per query keeps the best so far, and its smallest
    entry is the bar for the candidates that follow.
    """
    for first in range(0, len(queries.ids), ROWS_AT_ONCE):
        q = queries.part(first)
        heaps: list[list[tuple[float, int]]] = [[] for _ in q.ids]
        bar = np.full(len(q.ids), -np.inf)
        for second in range(0, len(candidates.ids), ROWS_AT_ONCE):
            c = candidates.part(second)
            about = _integer_products(q.codes, c.codes) * q.scale[:, None] * c.scale
            error = ((q.coded + q.rest)[:, None] * c.rest + q.rest[:, None] * c.coded) * (1 + ROUNDING)
            error += ROUNDING * q.coded[:, None] * c.coded
            _, own_row, own_col = np.intersect1d(q.ids, c.ids, assume_unique=True, return_indices=True)
            about[own_row, own_col] = -np.inf
            if len(c.ids) >= k and np.isinf(bar).any():
                bar = np.maximum(bar, np.partition(about - error, -k, axis=1)[:, -k])
            rows, cols = np.nonzero((about + error >= bar[:, None]) & (about > -np.inf))
            at = 0
            for scores in _exact_products(q.vectors, c.vectors, rows, cols):
                there = slice(at, at := at + len(scores))
                for row, score, vec_id in zip(rows[there].tolist(), scores.tolist(), c.ids[cols[there]].tolist()):
                    heap, entry = heaps[row], (score, -vec_id)
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    elif entry > heap[0]:
                        heapq.heapreplace(heap, entry)
            full = [i for i, heap in enumerate(heaps) if len(heap) == k]
            bar[full] = np.maximum(bar[full], [heaps[i][0][0] for i in full])
        yield from zip(q.ids.tolist(), heaps)


def _read(table: pa.Table) -> Coded:
    vectors = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return encode(table.column("vec_id").to_numpy(), vectors.reshape(table.num_rows, -1))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", block_rows: int = 16384) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row, itself left out.

    ``is_query`` is a condition on the column ``vec_id``. Queries and candidates
    are dealt to blocks of about ``block_rows`` rows by a hash of their ids, and
    each pair of blocks is one task's tile, whatever the size of the table.
    Of equal vectors only the ``k + 1`` smallest ids can be among the nearest,
    so a group of copies is cut to these before the blocks are formed.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller id. A query has fewer
    rows if there are fewer candidates. Vectors that are null, empty, all zero
    or hold a null or non-finite number take no part, nor do rows without an
    id. Only vectors of equal length are compared. Rows that share an id count
    as one, with the smallest vector. Other columns are ignored; an empty table
    gives an empty result.
    """
    vector = F.col(vector_col)
    usable = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0) & F.col(id_col).isNotNull())
    clean = stored(vectors.filter(usable).groupBy(F.col(id_col).cast("long").alias("vec_id")).agg(
        F.min(vector).alias("vector")), "vectors")
    queries = clean.filter(is_query)
    copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    candidates = clean.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)

    query_blocks = queries.count() // block_rows + 1
    candidate_blocks = clean.count() // block_rows + 1
    tile = ["length", "query_block", "candidate_block"]

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.select(
            "vec_id", "vector", F.size("vector").alias("length"),
            F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other)).groupBy(*tile)

    def nearest_of(left: pa.Table, right: pa.Table) -> pa.Table:
        found = search_tile(_read(left), _read(right), k) if left.num_rows and right.num_rows else ()
        rows = [(query, -negative, score) for query, heap in found for score, negative in heap]
        columns = list(zip(*rows)) or [[], [], []]
        return pa.table({name: pa.array(column, kind) for name, column, kind in zip(
            ("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})

    found = dealt(queries, "query_block", query_blocks, "candidate_block", candidate_blocks).cogroup(
        dealt(candidates, "candidate_block", candidate_blocks, "query_block", query_blocks)).applyInArrow(
        nearest_of, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
