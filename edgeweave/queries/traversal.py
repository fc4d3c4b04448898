"""Breadth-first distance and diameter-estimate queries over stored source runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave.plans import traversal as tr
from edgeweave.sources import tables as tb

# The run searched when a query reports a single run: accounts 3 and 41.
DEFAULT_RUN = 1


def _sources(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    s = tb.bfs_sources(spark, tables_dir).select("run_id", F.col("user_id").alias("id"))
    return s if run_id is None else s.where(F.col("run_id") == run_id)


def bfs_distances(spark: SparkSession, tables_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Hop distance from the nearest source, tracking accounts that follow someone."""
    d = tr.bfs_distances(tb.edges(spark, tables_dir), _sources(spark, tables_dir, run_id))
    return d.select("id", "dist")


def bfs_distances_with_sinks(spark: SparkSession, tables_dir: str,
                             run_id: int = DEFAULT_RUN) -> DataFrame:
    """Textbook breadth-first hop distances, including accounts that follow nobody."""
    d = tr.bfs_distances(tb.edges(spark, tables_dir), _sources(spark, tables_dir, run_id),
                         include_sinks=True)
    return d.select("id", "dist")


def estimate_diameter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest hop distance of every stored run, in both tracking modes."""
    return tr.estimate_diameter(tb.edges(spark, tables_dir), _sources(spark, tables_dir))


def bfs_level_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts reached at each distance of every stored run (default mode)."""
    d = tr.bfs_distances(tb.edges(spark, tables_dir), _sources(spark, tables_dir))
    return tr.level_sizes(d)


def _bfs_sql(run_filter: str) -> str:
    return f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM follow_edges
                     WHERE src IS NOT NULL AND dst IS NOT NULL),
s AS (SELECT DISTINCT run_id, user_id AS id FROM bfs_sources {run_filter}),
walk(run_id, id, dist) USING KEY (run_id, id) AS (
  SELECT run_id, id, 0 FROM s
  UNION
  SELECT w.run_id, e.dst, w.dist + 1 FROM walk w JOIN e ON e.src = w.id
  WHERE NOT EXISTS (SELECT 1 FROM recurring.walk r WHERE r.run_id = w.run_id AND r.id = e.dst)),
tracked AS (SELECT * FROM walk WHERE dist = 0 OR id IN (SELECT src FROM e))
"""


BFS_DISTANCES_SQL = _bfs_sql(f"WHERE run_id = {DEFAULT_RUN}") + \
    "SELECT id, dist::INTEGER AS dist FROM tracked"

BFS_DISTANCES_WITH_SINKS_SQL = _bfs_sql(f"WHERE run_id = {DEFAULT_RUN}") + \
    "SELECT id, dist::INTEGER AS dist FROM walk"

BFS_LEVEL_SIZES_SQL = _bfs_sql("") + \
    "SELECT run_id, dist::INTEGER AS dist, count(*) AS accounts FROM tracked GROUP BY ALL"

ESTIMATE_DIAMETER_SQL = _bfs_sql("") + """,
has AS (SELECT count(*) > 0 AS h FROM e)
SELECT run_id, include_sinks,
       (CASE WHEN (SELECT h FROM has) THEN diameter ELSE -1 END)::INTEGER AS diameter
FROM (SELECT run_id, true AS include_sinks, max(dist) AS diameter FROM walk GROUP BY run_id
      UNION ALL
      SELECT run_id, false, max(dist) FROM tracked GROUP BY run_id)
"""


def diameter_double_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Double-sweep lower bound on the diameter for every stored run."""
    return tr.double_sweep(tb.edges(spark, tables_dir), _sources(spark, tables_dir))
