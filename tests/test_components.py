"""Connected components against a union of sets, on chains, stars and random links."""

import random

import pytest

from pickstar.operators.graph import bipartite_components, connected_components


def by_hand(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


@pytest.mark.parametrize("shape", ["chain", "shuffled chain", "star", "random"])
def test_components(spark, shape):
    rng = random.Random(5)
    names = list(range(300))
    if shape != "chain":
        rng.shuffle(names)
    links = {"star": [(names[0], x) for x in names[1:]],
             "random": [(rng.choice(names), rng.choice(names)) for _ in range(200)]}.get(
        shape, list(zip(names, names[1:])))
    links = [x for x in links if x[0] != x[1]]
    found = connected_components(spark.createDataFrame(links + links[:5] + [(7, 7)], "a long, b long"), "a", "b")
    assert dict(found.collect()) == by_hand(links)
    assert found.count() == len(by_hand(links))


def test_no_links(spark):
    empty = spark.createDataFrame([(None, 1), (2, 2)], "a long, b long")
    assert connected_components(empty, "a", "b").collect() == []


def test_long_picker_chain(spark):
    rows = [(k, f"C{k + d}") for k in range(200) for d in (0, 1)] + [(900, "X"), (901, None), (None, "X")]
    found = {r[0]: (r[1], r[2]) for r in
             bipartite_components(spark.createDataFrame(rows, "p long, c string"), "p", "c").collect()}
    assert found == {k: (0, 200) for k in range(200)} | {900: (900, 1), 901: (901, 1)}
