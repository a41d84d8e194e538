"""Nearest neighbours against brute force."""

import numpy as np
import pytest

from shelfwise.llm.neighbours import chi_square_bound, nearest_neighbours
from pyspark.sql import functions as F


def brute(rows, queries, k):
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    out = {}
    for q in queries:
        s = (unit @ unit[np.flatnonzero(ids == q)[0]]).round(12)
        out[q] = [int(ids[i]) for i in np.lexsort((ids, -s)) if ids[i] != q][:k]
    return out


@pytest.mark.parametrize("spread", [0.2, 3.0])
def test_recall(spark, spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 32))
    x = centres[rng.integers(0, 12, 4000)] + spread * rng.normal(size=(4000, 32))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = {}
    for r in nearest_neighbours(df, F.col("vec_id") % 50 == 0, block_rows=1500).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    want = brute(rows, range(0, 4000, 50), 5)
    assert got.keys() == want.keys() and all(len(v) == 5 for v in got.values())
    assert np.mean([len({*got[q]} & {*want[q]}) / 5 for q in want]) >= 0.9


@pytest.mark.parametrize("size", [1.0, 1e200])
def test_none_is_missed_among_equal_directions(spark, size):
    rng = np.random.default_rng(6)
    x = rng.integers(0, 3, (3000, 8)) * rng.choice([1, 2, 3, 8], (3000, 1))
    x[:, 0] += x.max(1) == 0
    df = spark.createDataFrame([(i, (size * v).tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    got = {}
    for r in nearest_neighbours(df, F.col("vec_id") % 50 == 0, block_rows=1500).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == brute(list(enumerate(x)), range(0, 3000, 50), 5)


def test_odd_rows_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (50, [1.0, 0.0]), (50, [1.0, 0.0]), (100, None), (150, [0.0, 0.0]), (200, [nan, 1.0]), (250, [inf, 1.0]),
            (300, [None, 1.0]), (None, [1.0, 1.0]), (350, []), *((n, [1.0, 0.0]) for n in range(9, 2, -1)), (400, [1.0, 2.0, 3.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<double>, rank int")
    got = sorted(map(tuple, nearest_neighbours(df, F.col("vec_id") % 50 == 0, block_rows=4).collect()))
    assert got == [(0, r, v, 1.0) for r, v in enumerate((3, 4, 5, 6, 7), 1)] + [(50, r, v, 1.0) for r, v in enumerate((0, 3, 4, 5, 6), 1)]
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_chi_square_bound():
    assert chi_square_bound(0.95) == pytest.approx(15.507, abs=0.01)
