"""Connected components against a union-find over small graphs."""

import random

from placeloom.operators.components import component_labels


def brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = sorted((find(a), find(b)))
            parent[b] = a
    return {x: find(x) for x in parent}


def test_long_chain_is_one_component(spark):
    edges = [(i, i + 1) for i in range(300)]
    random.Random(3).shuffle(edges)
    got = {r.node: r.label for r in component_labels(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(301)}


def test_random_graph_with_odd_edges(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(7, 7), (None, 3), (999, None)] * 2
    got = {r.node: r.label for r in component_labels(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == brute(edges)


def test_no_edges(spark):
    assert component_labels(spark.createDataFrame([], "a string, b string")).count() == 0
