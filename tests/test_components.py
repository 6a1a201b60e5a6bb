"""Connected components against a union-find, with a long chain and odd edges."""

from __future__ import annotations

import random

from chatlens.functions.components import connected_components


def brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {x: find(x) for x in parent}


def test_long_chain_and_random_edges(spark):
    draw = random.Random(3)
    order = list(range(1500))
    draw.shuffle(order)
    edges = list(zip(order, order[1:]))
    edges += [(draw.randrange(2000, 2300), draw.randrange(2000, 2300)) for _ in range(150)]
    edges += [(5000, 5000), (None, 1), (7, None), (order[0], order[1])]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert len(found) == len({r["vertex"] for r in found})
    assert {r["vertex"]: r["component"] for r in found} == brute(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []
