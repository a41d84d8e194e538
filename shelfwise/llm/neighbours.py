"""Nearest neighbours by stable random projections and a kd-tree.

Gaussian projections to a few dimensions keep distances in distribution: the
squared projected distance over the squared true one follows a chi-square law.
Each block of vectors has a kd-tree over its projections.  A query visits
leaves in order of projected distance and scores their vectors, until the next
leaf is so far that, by a chi-square test, no closer vector is left.  An exact
check follows: a leaf counts as done only if the ball around its vectors lies
farther away than what was found, so neither the test nor equal scores cost a
neighbour.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.rows import among_first

_DIMENSIONS = 8
_LEAF = 32
#: Numbers multiplied together when pairs are scored.
_SCORED = 2_000_000


def chi_square_bound(confidence: float, dimensions: int = _DIMENSIONS) -> float:
    """The value a chi-square variable of an even number of dimensions stays below with this probability."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 4
        inside = 1 - math.exp(-x) * sum(x ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (low, 2 * x) if inside > confidence else (2 * x, high)
    return high


class ProjectedTree:
    """A kd-tree over the projections of unit vectors; all leaves hold about the same number."""

    def __init__(self, units: np.ndarray) -> None:
        self.units = units
        self.axes = np.random.default_rng(29).normal(size=(units.shape[1], _DIMENSIONS))
        projected = units @ self.axes
        parts = [np.arange(len(units))]
        while len(parts[0]) > _LEAF:
            halves = []
            for part in parts:
                along = projected[part, np.ptp(projected[part], axis=0).argmax()]
                order = part[np.argpartition(along, len(part) // 2)]
                halves += [order[:len(part) // 2], order[len(part) // 2:]]
            parts = halves
        self.low = np.stack([projected[p].min(0) for p in parts])
        self.high = np.stack([projected[p].max(0) for p in parts])
        self.centres = np.stack([units[p].mean(0) for p in parts])
        self.radii = np.array([np.linalg.norm(units[p] - c, axis=1).max() for p, c in zip(parts, self.centres)])
        most = max(map(len, parts))
        #: (leaf, place) -> row; -1 fills up shorter leaves.
        self.leaves = np.stack([np.r_[p, np.full(most - len(p), -1)] for p in parts])

    def reached(self, queries: np.ndarray, k: int, bound: float) -> np.ndarray:
        """A cosine that ``k`` vectors reach for each unit query, about the largest such; minus infinity if there are fewer."""
        place = queries @ self.axes
        gap = np.zeros((len(queries), len(self.leaves)))
        for d in range(_DIMENSIONS):
            p = place[:, d, None]
            gap += np.maximum(np.maximum(self.low[:, d] - p, p - self.high[:, d]), 0) ** 2
        order = gap.argsort(1)
        scores = np.full((len(queries), k), -np.inf)
        active = np.arange(len(queries))
        for step in range(len(self.leaves)):
            leaf = order[active, step]
            # Squared distance of unit vectors is 2 - 2 cosine.
            active = active[gap[active, leaf] <= bound * np.maximum(2 - 2 * scores[active, -1], 1e-9)]
            if not len(active):
                break
            own = self.leaves[order[active, step]]
            found = np.einsum("qld,qd->ql", self.units[own], queries[active])
            found[own < 0] = -np.inf
            scores[active] = -np.sort(-np.c_[scores[active], found], axis=1)[:, :k]
        return scores[:, -1]

    def near(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, row) of all vectors whose cosine with a unit query is at least its ``least``, but for rounding."""
        apart = np.sqrt(np.maximum(1 + (self.centres ** 2).sum(1) - 2 * queries @ self.centres.T, 0))
        # The square roots of rounding errors stay below the last number.
        reach = apart - self.radii <= np.sqrt(np.maximum(2 - 2 * least, 0))[:, None] + 1e-7
        found = [(np.zeros(0, int),) * 2]
        for leaf in np.flatnonzero(reach.any(0)):
            some, own = np.flatnonzero(reach[:, leaf]), self.leaves[leaf]
            own = own[own >= 0]
            q, r = np.nonzero(queries[some] @ self.units[own].T >= least[some, None] - 1e-12)
            found.append((some[q], own[r]))
        q, r = map(np.concatenate, zip(*found))
        return q, r


def _cosines(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of pairs of rows, summed in more than double precision so that rounding parts no equal ones."""
    out, step = np.empty(len(a)), max(1, _SCORED // x.shape[1])
    for i in range(0, len(a), step):
        v, w = x[a[i:i + step]].astype(np.longdouble), y[b[i:i + step]].astype(np.longdouble)
        out[i:i + step] = (v * w).sum(1) / np.sqrt((v * v).sum(1) * (w * w).sum(1))
    return out


def _search(queries: pa.Table, block: pa.Table, k: int, bound: float) -> pa.Table:
    """The ``k`` nearest vectors of one block for each query of one block."""
    def matrix(table: pa.Table) -> np.ndarray:
        x = np.asarray(table.column("vector").combine_chunks().flatten()).reshape(table.num_rows, -1)
        # A power of two changes no cosine, and squares of what is left can't overflow.
        return np.ldexp(x, -np.frexp(np.abs(x).max(1, keepdims=True))[1])

    def units(x: np.ndarray) -> np.ndarray:
        return x / np.linalg.norm(x, axis=1)[:, None]

    names = ["query_id", "query", "vec_id", "score"]
    out = [pa.table([pa.array([], pa.int64())] * 3 + [pa.array([], pa.float64())], names)]
    if queries.num_rows and block.num_rows:
        vectors, ids = matrix(block), np.asarray(block.column("vec_id"))
        order = np.lexsort((ids, *vectors.T))
        vectors, ids = vectors[order], ids[order]
        # Equal vectors are one point of the tree; of their ids only the smallest can be returned.
        new = np.r_[True, (vectors[1:] != vectors[:-1]).any(1)]
        kept = new | np.r_[True, ids[1:] != ids[:-1]]
        vectors, ids, heads = vectors[kept], ids[kept], np.flatnonzero(new[kept])
        sizes = np.minimum(np.diff(np.r_[heads, len(ids)]), k + 1)
        points = vectors[heads]
        tree = ProjectedTree(units(points))
        asked, asked_ids, keys = matrix(queries), np.asarray(queries.column("vec_id")), np.asarray(queries.column("query"))
        for i in range(0, len(asked), 512):
            some = units(asked[i:i + 512])
            q, point = tree.near(some, tree.reached(some, k + 1, bound))
            q += i
            score = _cosines(asked, points, q, point)
            order = np.lexsort((ids[heads[point]], -score, q))
            order = order[among_first(q[order], k + 1)]
            # From points to their ids.
            n = sizes[point[order]]
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            q, score, found = np.repeat(q[order], n), np.repeat(score[order], n), ids[np.repeat(heads[point[order]], n) + place]
            order = np.lexsort((found, -score, q))
            order = order[found[order] != asked_ids[q[order]]]
            order = order[among_first(q[order], k)]
            out.append(pa.table([asked_ids[q[order]], keys[q[order]], found[order], score[order]], names))
    return pa.concat_tables(out)


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 5, confidence: float = 0.98, block_rows: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where ``is_query`` holds, the ``k`` nearest other rows.

    Nearness is the largest cosine in double precision; equal ones go to the
    smaller id.  Every row is indexed, in blocks of about ``block_rows``
    vectors, and every block of queries meets every block of vectors in a task
    of its own.  ``confidence`` is the chance with which each true neighbour
    passes the stopping test; it changes only how much is left to the exact
    check.  Rows take no part if their id or vector is
    null, or if the vector is zero or holds null or non-finite numbers;
    vectors meet only those of equal length.  Rows that share an id are never
    neighbours of each other; repeated rows count once.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), vector.alias("vector"), is_query.alias("asks")).where(
        F.col("vec_id").isNotNull() & usable).withColumn("query", F.xxhash64("vec_id", "vector"))
    total = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = (max(1, -(-n // block_rows)) for n in total)

    def block(n: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("query", F.lit(salt)), F.lit(n))

    def every(n: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    length = F.size("vector").alias("length")
    indexed = rows.select("vec_id", "vector", length, block(blocks, 1).alias("block"), every(query_blocks, "query_block"))
    asked = rows.where("asks").dropDuplicates(["query"]).select(
        "vec_id", "vector", "query", length, every(blocks, "block"), block(query_blocks, 2).alias("query_block"))
    keys = ("length", "block", "query_block")
    bound = chi_square_bound(confidence)
    found = asked.groupBy(*keys).cogroup(indexed.groupBy(*keys)).applyInArrow(
        lambda queries, candidates: _search(queries, candidates, k, bound), "query_id bigint, query bigint, vec_id bigint, score double")
    # Each block has returned at most k rows for a query.
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id"))
    return found.dropDuplicates(["query_id", "query", "vec_id"]).withColumn("rank", rank).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
