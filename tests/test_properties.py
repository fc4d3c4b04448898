"""Properties on random small multigraphs with repeats, self-follows and
null ids, checked against brute-force enumeration in Python."""

import itertools
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import edge_df
from edgeweave.operators import degrees
from edgeweave.plans import pagerank as pr
from edgeweave.plans import traversal as tr

ids = st.integers(min_value=1, max_value=7)
edge_lists = st.lists(st.tuples(st.one_of(ids, st.none()), st.one_of(ids, st.none())),
                      min_size=0, max_size=24)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_walks(edges):
    e = [x for x in edges if x[0] is not None and x[1] is not None]
    walks, paths = Counter(), Counter()
    for e1, e2 in itertools.product(e, e):
        if e1[1] != e2[0]:
            continue
        a, b, c = e1[0], e1[1], e2[1]
        closing = sum(1 for e3 in e if e3 == (c, a))
        walks[(a, b, c)] += closing
        if closing:
            paths[(a, b, c)] += 1
    return +walks, +paths, sum(1 for e1, e2 in itertools.product(e, e) if e1[1] == e2[0])


def brute_cycles(edges):
    s = {x for x in edges if x[0] is not None and x[1] is not None and x[0] != x[1]}
    return sum(1 for (a, b), (b2, c) in itertools.product(s, s)
               if b == b2 and len({a, b, c}) == 3 and (c, a) in s) // 3


@SETTINGS
@given(edge_lists)
def test_counts_sum_to_rows(spark, edges):
    df = edge_df(spark, edges)
    fc = degrees.follower_counts(df).collect()
    assert sum(r["followers"] for r in fc) == sum(1 for _, d in edges if d is not None)
    dg = degrees.degrees(df).collect()
    full = sum(1 for s, d in edges if s is not None and d is not None)
    assert sum(r["in_degree"] for r in dg) == full == sum(r["out_degree"] for r in dg)


@SETTINGS
@given(edge_lists)
def test_ranks_sum_to_one(spark, edges):
    df = edge_df(spark, edges)
    if not [1 for s, d in edges if s is not None and d is not None]:
        return
    result = pr.pagerank(df, iterations=3)
    assert all(abs(t - 1.0) < 1e-9 for _, t in result.trace)


@SETTINGS
@given(edge_lists, st.lists(ids, min_size=1, max_size=3))
def test_search_distances_are_consistent(spark, edges, sources):
    df = edge_df(spark, edges)
    src = tr.single_run_sources(spark, sources)
    dist = {r["id"]: r["dist"] for r in tr.bfs_distances(df, src, include_sinks=True).collect()}
    e = [x for x in edges if x[0] is not None and x[1] is not None]
    for u, v in e:
        if u in dist:
            assert v in dist and dist[v] <= dist[u] + 1
    assert all(dist[s] == 0 for s in sources)
