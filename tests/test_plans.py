"""Physical-plan checks: strategies take effect, counts avoid joins, filters
reach the scan, and no plan runs row-at-a-time Python."""

import os

from conftest import edge_df
from edgeweave.operators import degrees
from edgeweave.operators.edges import max_filter
from edgeweave.plans import pagerank
from edgeweave.queries import counts, motifs as mq
from edgeweave.sources import tables as tb


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_two_hop_count_has_no_join(spark, data_dir):
    p = plan(counts.two_hop_count(spark, os.path.join(data_dir, "sf0.001")))
    assert "Join" not in p


def test_cap_is_pushed_to_the_scan(spark, data_dir):
    df = max_filter(tb.follow_edges(spark, os.path.join(data_dir, "sf0.001")), 40000)
    p = plan(df)
    assert "PushedFilters" in p and "LessThan(src,40000)" in p and "LessThan(dst,40000)" in p
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in p


def test_no_python_udf_in_query_plans(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    for df in [mq.triangle_count(spark, tables), mq.two_hop_reach(spark, tables),
               counts.edge_quality_report(spark, tables), degrees.degrees(tb.edges(spark, tables))]:
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_hot_keys_are_bounded_and_salting_spreads_them(spark):
    from pyspark.sql import functions as F
    from edgeweave.operators.skew import SALT, fan_out, hot_keys, salt_rows
    from edgeweave.plans.iterate import bucket_count
    rows = [(1, i) for i in range(300)] + [(i, i + 1) for i in range(2, 102)]
    df = spark.createDataFrame(rows, "src long, dst long")
    hot = hot_keys(df, "src", 0.25)
    assert hot == [1]
    salted = salt_rows(df, "src", hot, 4, "dst")
    spread = {r[SALT] for r in salted.where(F.col("src") == 1).select(SALT).collect()}
    assert len(spread) == 4
    assert {r[SALT] for r in salted.where(F.col("src") != 1).select(SALT).collect()} == {0}
    ranks = spark.createDataFrame([(1, 0.5), (2, 0.5)], "src long, rank double")
    fanned = fan_out(ranks, "src", hot, 4).groupBy("src").count().collect()
    assert dict((r["src"], r["count"]) for r in fanned) == {1: 4, 2: 1}
    # every salted row meets exactly one copy of its key on the other side
    assert salted.join(fan_out(ranks, "src", hot, 4), ["src", SALT]).count() == 301
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert 1 <= bucket_count(spark, 10) <= parts
    assert bucket_count(spark, 50 * 10**6) == 50 > parts


def test_iterative_jobs_leave_no_table_in_the_catalog(spark):
    from edgeweave.plans import pagerank as pr, traversal as tr
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (4, 1), (4, 5)], "src long, dst long")
    ranks = pr.pagerank(edges, 3).ranks
    found = tr.bfs_distances(edges, tr.single_run_sources(spark, [1]))
    with_sinks = tr.bfs_distances(edges, tr.single_run_sources(spark, [1]), include_sinks=True)
    sweep = tr.double_sweep(edges, tr.single_run_sources(spark, [1]))
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("edgeweave_")]
    assert ranks.count() == 5
    assert {(r["id"], r["dist"]) for r in found.collect()} == {(1, 0), (2, 1), (3, 2), (4, 3)}
    assert with_sinks.where("id = 5 AND dist = 4").count() == 1
    assert sweep.first()["diameter"] == 4


def test_small_frontiers_are_pushed_to_sorted_edges(spark, monkeypatch):
    from edgeweave.plans import traversal as tr
    edges = spark.createDataFrame([(i, i + 1) for i in range(12)] + [(0, i) for i in range(5, 9)],
                                  "src long, dst long")
    sources = tr.single_run_sources(spark, [0, 77])

    def distances():
        return sorted(map(tuple, tr.bfs_distances(edges, sources, include_sinks=True).collect()))

    pruned = distances()
    monkeypatch.setattr(tr, "PRUNE_ROWS", 0)
    assert pruned == distances()


def test_repeated_edges_are_ranked_as_one_pair(spark):
    graph = pagerank.prepare(edge_df(spark, [(1, 2), (1, 2), (1, 3), (3, 1)]))
    assert sorted((r.src, r.dst, r.m) for r in graph.weights.collect()) == [(1, 2, 2), (1, 3, 1), (3, 1, 1)]
    assert sorted(graph.vertices.select("id", "out").collect()) == [(1, 3), (2, None), (3, 1)]
    graph.delete()
