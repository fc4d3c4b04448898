"""Hand-checkable cases: line parsing, paths and triangles, search modes,
PageRank on chains and integer k-means."""

import math
from collections import Counter

import pytest

from conftest import edge_df
from edgeweave.operators import degrees, edges as ed
from edgeweave.plans import kmeans as km
from edgeweave.plans import pagerank as pr
from edgeweave.plans import traversal as tr
from edgeweave.sources.edges import (
    BadEdgeLineError,
    chain_graph,
    parse_edge_lines,
    read_edges_csv,
    validate_edge_lines,
)


def lines_df(spark, lines):
    return spark.createDataFrame([(i, "f", i, s) for i, s in enumerate(lines)],
                                 "line_id long, file_name string, line_no int, line string")


def test_line_rules(spark):
    cases = {
        "1,2": ("ok", 1, 2), "01,2": ("ok", 1, 2), "1, 2": ("ok", 1, 2),
        " 1 ,\t2  ": ("ok", 1, 2), "7,8,": ("ok", 7, 8), "7,8,,,": ("ok", 7, 8),
        "5,6\r": ("ok", 5, 6), "+3,-4": ("ok", 3, -4),
        "3": ("wrong_field_count", None, None), "4,5,6": ("wrong_field_count", None, None),
        "": ("wrong_field_count", None, None), "12,": ("wrong_field_count", None, None),
        "7,8,\r": ("wrong_field_count", None, None),
        "a,b": ("bad_id", None, None), ",9": ("bad_id", None, None),
        "NaN,5": ("bad_id", None, None), "12,1e5": ("bad_id", None, None),
        "1, 2": ("bad_id", None, None), "﻿1,2": ("bad_id", None, None),
        "１,2": ("bad_id", None, None), "١,2": ("bad_id", None, None),
        "1;2": ("wrong_field_count", None, None), "1\t2": ("wrong_field_count", None, None),
        "1,2 # note": ("bad_id", None, None),
        "1234567890123456789012345,1": ("bad_id", None, None),
        "9223372036854775807,-9223372036854775808": ("ok", 9223372036854775807, -9223372036854775808),
        "9223372036854775808,1": ("bad_id", None, None),
        "follower,followed": ("bad_id", None, None),
    }
    got = {r["line"]: (r["status"], r["src"], r["dst"])
           for r in validate_edge_lines(lines_df(spark, list(cases))).collect()}
    assert got == cases


def test_strict_mode_fails_and_drop_mode_skips(spark):
    df = lines_df(spark, ["1,2", "a,b", "3"])
    with pytest.raises(BadEdgeLineError):
        parse_edge_lines(df, on_bad_id="fail")
    assert [tuple(r) for r in parse_edge_lines(df, on_bad_id="drop").collect()] == [(1, 2)]


def test_permissive_csv(spark):
    df = lines_df(spark, ["7,8,", "4,5,6", "3", "a,b", ""])
    got = sorted(read_edges_csv(df).collect(), key=str)
    assert sorted([tuple(r) for r in got], key=str) == sorted(
        [(7, 8), (4, 5), (3, None), (None, None)], key=str)


CYCLE = [(1, 2), (2, 3), (3, 1)]
TRIANGLE_CASES = [
    # edges, two-hop paths, closed walks, closed paths, triangles inner, semi
    (CYCLE, 3, 3, 3, 1, 1),
    ([(1, 2), (2, 3), (1, 3)], 1, 0, 0, 0, 0),
    (CYCLE + [(2, 1), (3, 2), (1, 3)], 12, 6, 6, 2, 2),
    ([(1, 2), (2, 1)], 2, 0, 0, 0, 0),
    (CYCLE + [(1, 2)], 5, 6, 5, 2, 1),
    ([(1, 1), (1, 2), (2, 1)], 5, 4, 4, 1, 1),
    ([], 0, 0, 0, 0, 0),
]


STRATEGY_CASES = ([pytest.param(*c, "auto", id=f"auto-{i}") for i, c in enumerate(TRIANGLE_CASES)]
                  + [pytest.param(*TRIANGLE_CASES[i], s, id=f"{s}-{i}")
                     for i in (4, 5) for s in ("shuffle", "broadcast")])


def test_max_filter_and_counts(spark):
    cyc = edge_df(spark, CYCLE)
    assert [tuple(r) for r in ed.max_filter(cyc, 3).collect()] == [(1, 2)]
    dup = edge_df(spark, CYCLE + [(1, 2)])
    assert dict(degrees.follower_counts(dup).collect()) == {2: 2, 1: 1, 3: 1}


BFS_EDGES = [(3, 5), (5, 6), (41, 6), (6, 3), (6, 7), (8, 9)]


def test_search_modes(spark):
    e = edge_df(spark, BFS_EDGES)
    src = tr.single_run_sources(spark, [3, 41, 41])
    default = {(r["id"], r["dist"]) for r in tr.bfs_distances(e, src).collect()}
    assert default == {(3, 0), (41, 0), (5, 1), (6, 1)}
    sinks = {(r["id"], r["dist"]) for r in tr.bfs_distances(e, src, include_sinks=True).collect()}
    assert sinks == default | {(7, 2)}
    est = {(r["include_sinks"], r["diameter"]) for r in tr.estimate_diameter(e, src).collect()}
    assert est == {(False, 1), (True, 2)}


def test_diameter_edge_cases(spark):
    empty = edge_df(spark, [])
    src = tr.single_run_sources(spark, [3, 41])
    assert {r["diameter"] for r in tr.estimate_diameter(empty, src).collect()} == {-1}
    no_out = edge_df(spark, [(5, 3), (7, 41)])
    assert {r["diameter"] for r in tr.estimate_diameter(no_out, src).collect()} == {0}


def chain_rank(k, t, vid):
    p = (vid - 1) % k + 1
    g = 1 + 1 / k
    return (g ** t if p > t else g ** t - g ** (t - p)) / k ** 2


@pytest.mark.parametrize("k,t", [(3, 1), (3, 2), (10, 4)])
def test_pagerank_on_chains(spark, k, t):
    result = pr.pagerank(chain_graph(spark, k), iterations=t, dummy_id=0)
    ranks = dict(result.ranks.collect())
    assert len(ranks) == k * k
    for vid, rank in ranks.items():
        assert math.isclose(rank, chain_rank(k, t, vid), rel_tol=1e-12)
    assert all(math.isclose(total, 1.0, rel_tol=1e-12) for _, total in result.trace)


def test_pagerank_top_breaks_ties_by_id(spark):
    ranks = pr.pagerank(chain_graph(spark, 20), iterations=10, dummy_id=0).ranks
    top = [r["id"] for r in pr.top_ranked(ranks, 5).collect()]
    assert top == [11, 12, 13, 14, 15]


def test_repeated_edge_carries_twice_the_share(spark):
    ranks = dict(pr.pagerank(edge_df(spark, [(1, 2), (1, 2), (1, 3)]), iterations=1).ranks.collect())
    # 1 sends 2/3 of its rank to 2 and 1/3 to 3; 2 and 3 are dangling
    n = 3
    assert math.isclose(ranks[2] - ranks[3], (1 / n) * (2 / 3 - 1 / 3), rel_tol=1e-12)


KMEANS_CASES = [
    ([1, 2, 3, 10, 11, 13], [1, 2], [2, 11], [267, 66, 7, 7]),
    ([2, 3, 4], [2, 4], [2, 4], [1, 1]),
    ([1, 2, 3], [2, 100], [2], [2, 2]),
    ([5, 9], [5, 9], [5, 9], [0]),
    ([1, 2, 2], [2], [1], [1, 2, 2]),
    ([2000000000, 2000000000], [2000000000], [2000000000], [0]),
]


@pytest.mark.parametrize("values,start,final,sse", KMEANS_CASES)
def test_kmeans_rounds(spark, values, start, final, sse):
    points = spark.createDataFrame([(i, v) for i, v in enumerate(values)],
                                   "user_id long, followers long")
    initial = [(f"c{i + 1}", v) for i, v in enumerate(start)]
    result = km.kmeans(points, "followers", initial=initial)
    assert sorted(v for _, v, _ in result.centroids) == final
    assert result.sse == sse


def test_equal_centroids_merge_under_smaller_name(spark):
    points = spark.createDataFrame([(1, 4), (2, 6)], "user_id long, followers long")
    out = km.assign(points, "followers", [("c2", 5), ("c1", 5), ("c3", 50)]).collect()
    assert {(r["cluster"], r["centroid"]) for r in out} == {("c1", 5)}


def test_seeding_is_repeatable_and_fails_clearly(spark):
    values = spark.createDataFrame([(v,) for v in range(1, 200)], "x long")
    first = km.init_centroids(values, "x", k=4, seed=42)
    assert first == km.init_centroids(values, "x", k=4, seed=42)
    assert [name for name, _ in first] == ["c1", "c2", "c3", "c4"]
    assert [v for _, v in first] == sorted(v for _, v in first)
    with pytest.raises(km.NoCentroidError):
        km.init_centroids(values, "x", k=4, seed=42, p=0.0)


def test_reciprocity_and_mutual(spark):
    df = edge_df(spark, [(1, 2), (2, 1), (2, 1), (1, 3), (4, 4), (None, 5)])
    assert [tuple(r) for r in ed.mutual_follows(df).collect()] == [(1, 2)]
    assert tuple(ed.reciprocity(df).first()) == (3, 2, 2 / 3)
    assert ed.reciprocity(edge_df(spark, [(4, 4)])).first()["ratio"] is None


def test_degree_counters_keep_repeats_and_loops(spark):
    df = edge_df(spark, [(1, 1), (1, 2), (1, 2), (None, 2), (3, None)])
    got = {r["id"]: (r["in_degree"], r["out_degree"]) for r in degrees.degrees(df).collect()}
    assert got == {1: (1, 3), 2: (2, 0)}
    assert dict(degrees.follower_counts(df).collect()) == {1: 1, 2: 3}
    assert Counter(dict(degrees.following_counts(df).collect())) == Counter({1: 3, 3: 1})


def python_pagerank(edges, rounds):
    """Undamped PageRank by the definition, in plain Python."""
    e = [(s, d) for s, d in edges if s is not None and d is not None]
    vertices = sorted({v for pair in e for v in pair})
    out = Counter(s for s, _ in e)
    rank = {v: 1 / len(vertices) for v in vertices}
    for _ in range(rounds):
        dangling = sum(rank[v] for v in vertices if out[v] == 0)
        new = {v: dangling / len(vertices) for v in vertices}
        for s, d in e:
            new[d] += rank[s] / out[s]
        rank = new
    return rank


def python_bfs(edges, sources):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
    dist = {s: 0 for s in sources}
    frontier = list(dict.fromkeys(sources))
    while frontier:
        nxt = []
        for u in frontier:
            for v in sorted(adj.get(u, ())):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    return dist


def skewed_graph():
    """Account 1 follows 600 accounts (most of all rows), plus a sparse ring."""
    hub = [(1, i) for i in range(2, 602)]
    ring = [(i, i + 1) for i in range(2, 80)] + [(80, 1), (5, 5), (7, 3), (7, 3)]
    return hub + ring


def test_pagerank_with_a_salted_hub_matches_definition(spark):
    edges = skewed_graph()
    got = dict(pr.pagerank(edge_df(spark, edges), iterations=6).ranks.collect())
    want = python_pagerank(edges, 6)
    assert got.keys() == want.keys()
    assert all(math.isclose(got[v], want[v], rel_tol=1e-9) for v in want)


def test_search_with_a_salted_hub_matches_definition(spark):
    edges = skewed_graph()
    src = tr.single_run_sources(spark, [80])
    got = {r["id"]: r["dist"] for r in tr.bfs_distances(edge_df(spark, edges), src, True).collect()}
    assert got == python_bfs(edges, [80])


def test_top_hundred_with_dummy_row(spark):
    ranks = pr.pagerank(chain_graph(spark, 100), iterations=10, dummy_id=0).ranks
    top = [(r["id"], r["rank"]) for r in pr.top_ranked(ranks, 100, dummy_id=0).collect()]
    assert len(top) == 101 and top[0] == (0, 0.0)
    assert [i for i, _ in top[1:]] == list(range(11, 101)) + list(range(111, 121))
    assert math.isclose(top[1][1], 1.1046221254e-4, rel_tol=1e-9)


def test_double_sweep_bounds(spark):
    # 9 -> 1 -> 2 -> 3 -> 4 and 10 -> 9: from 2 the first sweep reaches 4 at
    # distance 2; from 4 nothing is reached, so the bound stays 2.
    edges = [(9, 1), (1, 2), (2, 3), (3, 4), (10, 9)]
    src = tr.single_run_sources(spark, [2])
    row = tr.double_sweep(edge_df(spark, edges), src).first()
    assert (row["first_sweep"], row["farthest"], row["second_sweep"], row["diameter"]) == (2, 4, 0, 2)
    # a cycle 1 -> 2 -> 3 -> 4 -> 1 seen from 1: farthest 4 at 3, then 3 again
    cyc = [(1, 2), (2, 3), (3, 4), (4, 1)]
    row = tr.double_sweep(edge_df(spark, cyc), tr.single_run_sources(spark, [1])).first()
    assert (row["first_sweep"], row["farthest"], row["second_sweep"], row["diameter"]) == (3, 4, 3, 3)


def test_double_sweep_on_tables_matches_python(spark, data_dir):
    import os
    from edgeweave.sources import tables as tb
    tables = os.path.join(data_dir, "sf0.001")
    edges = [tuple(r) for r in tb.edges(spark, tables).collect()]
    runs = {}
    for r in tb.bfs_sources(spark, tables).collect():
        runs.setdefault(r["run_id"], []).append(r["user_id"])
    sources = spark.createDataFrame([(k, v) for k, vs in runs.items() for v in vs],
                                    "run_id int, id bigint")
    got = {r["run_id"]: tuple(r)[1:] for r in tr.double_sweep(tb.edges(spark, tables), sources).collect()}
    for run, ids in runs.items():
        first = python_bfs(edges, ids)
        top = max(first.values())
        far = min(v for v, d in first.items() if d == top)
        second = max(python_bfs(edges, [far]).values())
        assert got[run] == (top, far, second, max(top, second)), run


def test_early_stop_stops_when_change_is_small(spark):
    edges = edge_df(spark, skewed_graph())
    exact = dict(pr.pagerank(edges, iterations=10).ranks.collect())
    early = pr.pagerank_until(edges, tolerance=0.5, max_iterations=10)
    assert 1 <= len(early.trace) < 10
    loose = dict(early.ranks.collect())
    assert loose.keys() == exact.keys()
    assert abs(sum(loose.values()) - 1.0) < 1e-9
    full = pr.pagerank_until(edges, tolerance=0.0, max_iterations=10)
    assert len(full.trace) == 10
    assert all(math.isclose(v, exact[k], rel_tol=1e-9) for k, v in full.ranks.collect())


@pytest.mark.parametrize("k", [3, 40])
def test_assignment_matches_brute_force(spark, k):
    values = list(range(0, 400, 3)) + [7, 7, 1000, 5]
    cents = [(f"c{i + 1}", (i * 37) % 401) for i in range(k)] + [("c0", 74)]
    points = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "user_id long, followers long")
    got = {r["user_id"]: (r["cluster"], r["centroid"]) for r in km.assign(points, "followers", cents).collect()}
    merged = km.merge_named(cents)
    for i, v in enumerate(values):
        best = min(merged, key=lambda c: (abs(c[1] - v), c[1]))
        assert got[i] == best, (v, got[i], best)
    hist = km.histogram(points, "followers")
    stats, sse = km.round_stats(hist, cents)
    by_name = {}
    for v in values:
        name, c = min(merged, key=lambda c: (abs(c[1] - v), c[1]))
        by_name.setdefault(name, []).append(v)
    assert sse == sum((min(merged, key=lambda c: (abs(c[1] - v), c[1]))[1] - v) ** 2 for v in values)
    assert {name: (size, total) for name, _, size, total in stats} == {
        n: (len(vs), sum(vs)) for n, vs in by_name.items()}


@pytest.mark.parametrize("k", [33, 12_000])
def test_kmeans_takes_any_number_of_centroids(spark, k):
    start = [(f"c{i}", 3 * i) for i in range(k)]
    points = spark.range(-5, 3 * k + 5).withColumnRenamed("id", "x")
    got = {r["x"]: (r["cluster"], r["centroid"]) for r in km.assign(points, "x", start).collect()}
    for x, (name, value) in got.items():
        nearest = min(max((x + 1) // 3, 0), k - 1)   # no ties at a spacing of three
        assert (name, value) == (f"c{nearest}", 3 * nearest)
    tied = km.assign(spark.createDataFrame([(1,), (-3,)], "x long"), "x",
                     [(f"t{i}", 2 * i) for i in range(-k, k)])
    assert sorted(r["centroid"] for r in tied.collect()) == [-4, 0]
    result = km.kmeans(points, "x", initial=start, max_iter=1)
    assert len(result.centroids) == k and sum(s for *_, s in result.centroids) == 3 * k + 10


def test_histograms_by_hand(spark):
    """Account 1 has one follower row, 4 has two (one follower unknown), 2 has three
    (one repeated, one its own).  Accounts 1 and 2 follow in two rows, 3 and 5 in one."""
    edges = spark.createDataFrame([(1, 2), (1, 2), (2, 2), (3, 1), (2, 4), (None, 4), (5, None)],
                                  "src long, dst long")
    assert {tuple(r) for r in degrees.follower_histogram(edges).collect()} == {(1, 1), (2, 1), (3, 1)}
    assert {tuple(r) for r in degrees.following_histogram(edges).collect()} == {(1, 2), (2, 2)}


def test_runs_that_arrive_together_share_rows(spark, monkeypatch):
    """70 runs from one account of a ring, and one from another, need more than one row of bits."""
    stored = []
    real = tr.bucketed_table
    monkeypatch.setattr(tr, "bucketed_table", lambda *a, **k: stored.append(real(*a, **k)) or stored[-1])
    edges = edge_df(spark, [(i, (i + 1) % 5) for i in range(5)])
    sources = spark.createDataFrame([(run, 0) for run in range(70)] + [(99, 3)], "run_id int, id bigint")
    found = tr.search(tr.prepare(edges), sources)
    assert sorted(map(tuple, found.collect())) == sorted(
        (run, i, (i - start) % 5) for run, start in [*((r, 0) for r in range(70)), (99, 3)] for i in range(5))
    assert spark.read.parquet(stored[-1].path).count() == 15
