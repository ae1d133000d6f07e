"""Nearest neighbours against a full search in double precision."""

import numpy as np
from pyspark.sql import functions as F

from shoplake.llm import nearest
from shoplake.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string, score string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "other", "x") for i, v in vectors], SCHEMA)


def full_search(vectors, k, every):
    usable = {i: np.array(v, np.float32).astype(float) for i, v in vectors
              if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    found = {}
    for query, own in usable.items():
        if query % every == 0:
            scores = sorted((-float((own * other).sum()), i) for i, other in usable.items()
                            if i != query and len(other) == len(own))
            found[query] = [(i, -score) for score, i in scores[:k]]
    return found


def as_lists(rows):
    found = {}
    for row in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(found[row.query_id])
    return found


def test_all_nearest_are_found(spark, monkeypatch):
    monkeypatch.setattr(nearest, "ROWS_AT_ONCE", 40)
    draw = np.random.default_rng(5)
    rows = draw.normal(size=(300, 12)).round(3)
    rows[50:120] = rows[50]
    rows[120:160] = rows[50] + draw.normal(size=(40, 12)) * 1e-5
    rows[200:205] *= 1e20
    rows[205:210] *= 1e-20
    vectors = list(enumerate(rows.astype(np.float32).tolist()))
    assert as_lists(nearest_neighbours(table(spark, vectors), F.col("vec_id") % 5 == 0, 7, block_rows=100).collect()) == \
        full_search(vectors, 7, 5)


def test_unusable_vectors_take_no_part(spark):
    vectors = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [None, 1.0]),
               (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, [2.0, 2.0]), (9, [2.0, -2.0]), (10, [1.0, 1.0, 1.0]),
               (None, [9.0, 9.0])]
    found = as_lists(nearest_neighbours(table(spark, vectors), F.col("vec_id") % 2 == 0, 20).collect())
    assert found == {0: [(8, 2.0), (9, 2.0), (1, 1.0)], 8: [(1, 4.0), (0, 2.0), (9, 0.0)]}


def test_repeated_rows_and_empty_table(spark):
    vectors = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [3.0, 0.0]), (1, [2.0, 0.0])]
    assert as_lists(nearest_neighbours(table(spark, vectors), F.col("vec_id") == 0, 3).collect()) == {0: [(1, 2.0)]}
    assert nearest_neighbours(table(spark, []), F.col("vec_id") == 0).isEmpty()
