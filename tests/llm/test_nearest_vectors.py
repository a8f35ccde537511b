"""Neighbours against all inner products."""

import math

import pytest
from pyspark.sql import functions as F

from quarry.llm.nearest_vectors import embedding_neighbours, nearest


def direct(rows, is_query, k=5):
    held = lambda x: max(-2 ** 63, min(2 ** 63 - 1, x))
    whole = {i: [held(math.floor(256 * x)) for x in v] for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in filter(is_query, whole):
        found = sorted((-held(sum(a * b for a, b in zip(whole[q], v))), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        out |= {(q, n, i, -s) for n, (s, i) in enumerate(found[:k], 1)}
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    assert {tuple(r) for r in embedding_neighbours(spark, root).collect()} == direct(rows, lambda i: i % 50 == 0)


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None), (4, [None, 1.0]), (5, [math.nan, 1.0]), (6, [math.inf, 1.0]),
            (7, [-3.0, 900.0]), (8, [0.5]), (9, []), (None, [5.0, 5.0]), (50, [0.0, 0.0]), (100, [0.1])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")
    for k in (1, 2, 5):
        assert {tuple(r) for r in nearest(frame, F.col("vec_id") % 50 == 0, k).collect()} == direct(rows, lambda i: i % 50 == 0, k)
    assert nearest(frame.limit(0), F.lit(True)).count() == 0


def test_large_components_and_copies(spark):
    """Scores beyond 64 bits, one huge vector among small ones, and more copies than results."""
    rows = [(0, [1e8, -2.0]), (1, [1e8, 1e8]), (2, [-1e8, 3.0]), (3, [4e18, 1.0]), (50, [0.25, 0.5])]
    rows += [(i, [0.5, 0.5]) for i in range(100, 140)] + [(i, [0.5, i / 1000]) for i in range(201, 290)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {tuple(r) for r in nearest(frame, F.col("vec_id") % 50 == 0).collect()} == direct(rows, lambda i: i % 50 == 0)
