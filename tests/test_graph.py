"""Connected components against a plain union-find."""

import random

import pytest

from shelfwise.operators.graph import connected_components


def expected(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def found(spark, edges):
    df = connected_components(spark.createDataFrame(edges, "src bigint, dst bigint"))
    return {r.id: r.component for r in df.collect()}


def test_long_chain_is_one_component(spark):
    """A chain in shuffled order, far longer than any sensible number of rounds."""
    ids = list(range(10_000))
    random.Random(5).shuffle(ids)
    assert set(found(spark, list(zip(ids, ids[1:]))).values()) == {0}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(180)]
    edges += [(7, 7), (None, 3), (4, None), edges[0], (999, 999)] + [(-300, n) for n in range(60, 90)]
    assert found(spark, edges) == expected(edges)


def test_no_edges(spark):
    assert found(spark, []) == {}
