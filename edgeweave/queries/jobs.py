"""Whole jobs over the project tables.

Each writes its outputs into a fresh folder under the session's shared
checkpoint folder (see ``edgeweave.session.scratch_dir``) and returns the
rows it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave.plans import jobs
from edgeweave.queries import clustering, counts, lines, motifs, ranking, traversal
from edgeweave.session import scratch_dir
from edgeweave.sources import tables as tb

TRIANGLE_BROADCAST_MAX_ID = 10
TWO_HOP_COUNT_MAX_ID = 2000
_OK_EDGES = f"SELECT src, dst FROM ({lines.VALIDATED_LINES_SQL}) WHERE status = 'ok'"


def follower_count_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge text -> follower counts written as sorted ``user_id,followers`` text."""
    return jobs.follower_count_text_job(tb.edge_lines(spark, tables_dir),
                                        scratch_dir(spark, "follower_count_text_job"))


FOLLOWER_COUNT_TEXT_JOB_SQL = f"""
SELECT dst AS user_id, count(*) AS followers FROM ({_OK_EDGES}) GROUP BY dst
"""


def follower_count_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed edges -> follower counts written as ``(user_id,followers)`` lines."""
    return jobs.follower_count_csv_job(tb.follow_edges(spark, tables_dir),
                                       scratch_dir(spark, "follower_count_csv_job"))


FOLLOWER_COUNT_CSV_JOB_SQL = counts.FOLLOWER_COUNTS_SQL


def max_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capped subgraph written as one headerless CSV file."""
    return jobs.max_filter_job(tb.follow_edges(spark, tables_dir),
                               scratch_dir(spark, "max_filter_job"), counts.DEFAULT_MAX_ID)


MAX_FILTER_JOB_SQL = counts.MAX_FILTER_SQL


def two_hop_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge text capped below 2,000 -> number of two-hop paths, as a summary file."""
    return jobs.two_hop_count_job(tb.edge_lines(spark, tables_dir),
                                  scratch_dir(spark, "two_hop_count_job"), TWO_HOP_COUNT_MAX_ID)


TWO_HOP_COUNT_JOB_SQL = f"""
WITH e AS (SELECT * FROM ({_OK_EDGES})
           WHERE src < {TWO_HOP_COUNT_MAX_ID} AND dst < {TWO_HOP_COUNT_MAX_ID})
SELECT count(*) AS paths FROM e e1 JOIN e e2 ON e1.dst = e2.src
"""


def two_hop_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge text capped below 40,000 -> every two-hop path, written as text."""
    return jobs.two_hop_paths_job(tb.edge_lines(spark, tables_dir),
                                  scratch_dir(spark, "two_hop_paths_job"), counts.DEFAULT_MAX_ID)


_OK_CAPPED = (f"SELECT * FROM ({_OK_EDGES}) WHERE src < {counts.DEFAULT_MAX_ID} "
              f"AND dst < {counts.DEFAULT_MAX_ID}")

TWO_HOP_PATHS_JOB_SQL = f"""
WITH e AS ({_OK_CAPPED})
SELECT e1.src AS src, e1.dst AS mid, e2.dst AS dst FROM e e1 JOIN e e2 ON e1.dst = e2.src
"""


def triangle_count_semi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-stage triangle job on edge text: paths, then closing edges."""
    return jobs.triangle_count_semi_job(tb.edge_lines(spark, tables_dir),
                                        scratch_dir(spark, "triangle_count_semi_job"),
                                        counts.DEFAULT_MAX_ID)


TRIANGLE_COUNT_SEMI_JOB_SQL = f"""
WITH e AS ({_OK_CAPPED}),
w AS (SELECT count(*) AS closed_walks FROM e e1 JOIN e e2 ON e1.dst = e2.src
      WHERE EXISTS (SELECT 1 FROM e e3 WHERE e3.src = e2.dst AND e3.dst = e1.src))
SELECT closed_walks, closed_walks // 3 AS triangles FROM w
"""


def triangle_count_shuffle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 3-walks of typed edges below 40,000, with every walk written."""
    return jobs.triangle_count_shuffle_job(tb.follow_edges(spark, tables_dir),
                                           scratch_dir(spark, "triangle_count_shuffle_job"),
                                           counts.DEFAULT_MAX_ID)


TRIANGLE_COUNT_SHUFFLE_JOB_SQL = f"""
WITH w AS (SELECT count(*) AS closed_walks FROM ({motifs.CLOSED_WALKS_SQL}))
SELECT closed_walks, closed_walks // 3 AS triangles FROM w
"""


def triangle_count_broadcast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 3-walks below id 10 with the capped edges replicated to every task."""
    return jobs.triangle_count_broadcast_job(tb.follow_edges(spark, tables_dir),
                                             scratch_dir(spark, "triangle_count_broadcast_job"),
                                             TRIANGLE_BROADCAST_MAX_ID)


TRIANGLE_COUNT_BROADCAST_JOB_SQL = f"""
WITH e AS (SELECT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL
           AND src < {TRIANGLE_BROADCAST_MAX_ID} AND dst < {TRIANGLE_BROADCAST_MAX_ID}),
w AS (SELECT count(*) AS closed_walks
      FROM e e1 JOIN e e2 ON e1.dst = e2.src JOIN e e3 ON e3.src = e2.dst AND e3.dst = e1.src)
SELECT closed_walks, closed_walks // 3 AS triangles FROM w
"""


def diameter_estimate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge text -> merged search from accounts 3 and 41 -> largest distance, written."""
    return jobs.diameter_estimate_job(tb.edge_lines(spark, tables_dir),
                                      scratch_dir(spark, "diameter_estimate_job"), (3, 41))


DIAMETER_ESTIMATE_JOB_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({_OK_EDGES})),
walk(id, dist) USING KEY (id) AS (
  SELECT * FROM (VALUES (3::BIGINT, 0), (41::BIGINT, 0))
  UNION
  SELECT e.dst, w.dist + 1 FROM walk w JOIN e ON e.src = w.id
  WHERE NOT EXISTS (SELECT 1 FROM recurring.walk r WHERE r.id = e.dst)),
tracked AS (SELECT * FROM walk WHERE dist = 0 OR id IN (SELECT src FROM e))
SELECT (CASE WHEN (SELECT count(*) FROM e) > 0 THEN max(dist) ELSE -1 END)::INTEGER AS diameter
FROM tracked
"""


def bfs_distances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances of every stored source run, written partitioned by run."""
    sources = tb.bfs_sources(spark, tables_dir).select("run_id", F.col("user_id").alias("id"))
    return jobs.bfs_distances_job(tb.edges(spark, tables_dir), sources,
                                  scratch_dir(spark, "bfs_distances_job"))


BFS_DISTANCES_JOB_SQL = traversal._bfs_sql("") + \
    "SELECT run_id, id, dist::INTEGER AS dist FROM tracked"


def pagerank_follows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten undamped rounds; all ranks, per-round totals and top 100 written."""
    return jobs.pagerank_follows_job(tb.edges(spark, tables_dir),
                                     scratch_dir(spark, "pagerank_follows_job"))


PAGERANK_FOLLOWS_JOB_SQL = ranking.PAGERANK_SQL


def kmeans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge text -> follower counts -> seeded integer k-means, every round stored."""
    return jobs.kmeans_job(tb.edge_lines(spark, tables_dir), scratch_dir(spark, "kmeans_job"),
                           k=clustering.K, seed=clustering.SEED, max_iter=clustering.MAX_ROUNDS)


_LINE_POINTS = f"SELECT user_id, followers AS x FROM ({FOLLOWER_COUNT_TEXT_JOB_SQL})"
KMEANS_JOB_SQL = (clustering._rounds_sql(_LINE_POINTS, clustering._seed_sql(_LINE_POINTS))
                  + clustering._FINAL)
