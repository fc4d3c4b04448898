"""Groups, rankings and profiles of accounts against brute force on small graphs:
examples, chains, hubs, cycles and random graphs."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from conftest import edge_df
from edgeweave.operators import components
from edgeweave.plans.iterate import materialize


def random_edges(n, m, seed):
    rng = random.Random(seed)
    return [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]


def shuffled(edges, seed=5):
    """The same graph under other ids, so that ids do not rise along chains."""
    ids = sorted({x for e in edges for x in e})
    names = random.Random(seed).sample(range(10 * len(ids)), len(ids))
    return [(names[ids.index(a)], names[ids.index(b)]) for a, b in edges]


CHAIN = [(i, i + 1) for i in range(14)]
SHAPES = [
    [(1, 2), (2, 3), (3, 2), (3, 4)],
    [(5, 3), (7, 5), (9, 9), (5, 3), (5, 5)],
    CHAIN,
    [*CHAIN, (14, 0)],
    [*CHAIN, *((i + 2, i) for i in range(0, 12, 4))],
    [(0, i) for i in range(1, 90)] + [(i, 0) for i in range(1, 90, 2)],
    random_edges(40, 45, 1),
    random_edges(30, 250, 2),
]
# All shapes side by side in one graph.
GRAPH = shuffled([(1000 * k + a, 1000 * k + b) for k, shape in enumerate(SHAPES) for a, b in shape])


def reached(edges):
    """The accounts that each account reaches, itself included, by distance."""
    following = defaultdict(set)
    for a, b in edges:
        following[a].add(b)
    out = {}
    for start in {x for e in edges for x in e}:
        distance, border = {start: 0}, {start}
        while border:
            border = {y for x in border for y in following[x]} - distance.keys()
            distance |= dict.fromkeys(border, max(distance.values()) + 1)
        out[start] = distance
    return out


def both_ways(edges):
    return list(edges) + [(b, a) for a, b in edges]


def adjacent(edges):
    out = defaultdict(set)
    for a, b in edges:
        if a != b:
            out[a].add(b)
            out[b].add(a)
    return out


def votes(edges, rounds):
    friends = defaultdict(set)
    for a, b in set(edges):
        if a != b and (b, a) in set(edges):
            friends[a].add(b)
    label = {v: v for v in friends}
    for _ in range(rounds):
        label = {v: min((-n, x) for x, n in Counter([label[v], *(label[w] for w in friends[v])]).items())[1]
                 for v in friends}
    sizes = Counter(label.values())
    return {(v, x, sizes[x]) for v, x in label.items()}


def test_links_of_a_hub_are_not_sorted_to_find_its_component(spark, monkeypatch):
    plans = []

    def stored(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(components, "materialize", stored)
    links = edge_df(spark, [(5, a) for a in range(6, 300)] + [(299, 3), (400, 401)])
    found = {r.id: r.component for r in components.connected_components(links).collect()}
    assert found == {a: 3 for a in (3, *range(5, 300))} | {400: 400, 401: 400}
    assert any("ShuffledHashJoin" in p for p in plans) and not any("SortMergeJoin" in p for p in plans)
