"""Approximate queries stay within their stated error bounds, checked
against exact values computed on the same tables."""

import os

import pytest

from edgeweave.operators import approx, degrees
from edgeweave.queries import approx as aq
from edgeweave.queries import ranking
from edgeweave.sources import tables as tb


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_quantiles_rank_error(spark, tables):
    counts = sorted(r["followers"] for r in degrees.follower_counts(tb.follow_edges(spark, tables)).collect())
    n = len(counts)
    got = aq.approx_follower_quantiles(spark, tables).collect()
    assert [r["q"] for r in got] == [0.5, 0.9, 0.99, 0.999]
    for r in got:
        below = sum(1 for v in counts if v < r["followers"])
        upto = sum(1 for v in counts if v <= r["followers"])
        assert r["followers"] in counts
        assert below <= r["q"] * n + 0.001 * n and upto >= r["q"] * n - 0.001 * n
    values = [r["followers"] for r in got]
    assert values == sorted(values)


def test_distinct_accounts_within_two_percent(spark, tables):
    e = tb.follow_edges(spark, tables)
    ids = {v for r in e.select("src", "dst").collect() for v in r if v is not None}
    est = aq.approx_distinct_accounts(spark, tables).first()["accounts"]
    assert abs(est - len(ids)) <= 0.02 * len(ids)


def test_distinct_followers_within_five_percent(spark, tables):
    exact = dict(degrees.distinct_follower_counts(tb.follow_edges(spark, tables)).collect())
    est = dict(aq.approx_distinct_followers(spark, tables).collect())
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())


def test_heavy_followed_accounts_bounds(spark, tables):
    counts = dict(degrees.follower_counts(tb.follow_edges(spark, tables)).collect())
    m = sum(counts.values())
    got = dict(aq.heavy_followed_accounts(spark, tables).collect())
    assert {k for k, v in counts.items() if v >= 0.001 * m} <= set(got)
    assert all(counts[k] >= 0.0009 * m for k in got)
    assert all(abs(got[k] - counts[k]) <= 0.0001 * m for k in got)


def test_heavy_hitters_with_tiny_summaries(spark):
    # 40 counters per task for 1,000 distinct accounts: the bound still holds
    rows = [(i, 1 + (i % 7 == 0) * 50 + (i == 3) * 400) for i in range(1000)]
    edges = spark.createDataFrame([(0, u) for u, n in rows for _ in range(n)], "src long, dst long")
    m = sum(n for _, n in rows)
    got = dict(approx.heavy_followed(edges.repartition(4), share=0.01, counters=40).collect())
    eps = 1 / 41
    truth = dict(rows)
    assert {u for u, n in rows if n >= 0.01 * m} <= set(got)
    assert all(truth[u] >= (0.01 - eps) * m for u in got)
    assert all(abs(got[u] - truth[u]) <= eps * m for u in got)


def test_two_hop_reach_within_five_percent(spark, tables):
    edges = tb.edges(spark, tables)
    pairs = [tuple(r) for r in edges.distinct().collect()]
    out = {}
    for s, d in pairs:
        out.setdefault(s, set()).add(d)
    exact = {}
    for a, mids in out.items():
        reach = set()
        for m in mids:
            reach |= out.get(m, set())
        if reach:
            exact[a] = len(reach)
    est = dict(aq.approx_two_hop_reach(spark, tables).collect())
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())


def test_early_stopped_ranks_sum_to_one(spark, tables):
    ranks = ranking.approx_pagerank(spark, tables).collect()
    assert abs(sum(r["rank"] for r in ranks) - 1.0) < 1e-9
