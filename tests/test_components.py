"""Connected components against a plain search, with chains, hubs and odd edges."""

from __future__ import annotations

import random

from kerbside.operators.components import connected_components


def reachable(edges):
    near = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            at = todo.pop()
            if at not in found:
                found[at] = start
                todo += near[at]
    return found


def test_components_match_a_plain_search(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(300)]  # a long chain
    edges += [(5000, 5000 + i) for i in range(1, 400)]  # a hub
    edges += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)]
    edges += [(None, 3), (9, None), (7, 7), (2000, 2000), (1, 0)]
    rng.shuffle(edges)
    got = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r.node: r.component for r in got} == reachable(edges)
    assert len(got) == len({r.node for r in got})


def test_no_edges_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0
