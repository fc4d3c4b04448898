"""Two-hop path, closed-walk and triangle queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeweave.operators import motifs as mo
from edgeweave.operators.edges import max_filter
from edgeweave.queries.counts import DEFAULT_MAX_ID
from edgeweave.sources import tables as tb

_EDGES = "SELECT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL"
_CAPPED = f"{_EDGES} AND src < {DEFAULT_MAX_ID} AND dst < {DEFAULT_MAX_ID}"


def two_hop_paths(spark: SparkSession, tables_dir: str, max_id: int = DEFAULT_MAX_ID) -> DataFrame:
    """Every two-hop path among accounts below the cap, one row per pair of edge rows."""
    return mo.two_hop_paths(max_filter(tb.follow_edges(spark, tables_dir), max_id))


TWO_HOP_PATHS_SQL = f"""
WITH e AS ({_CAPPED})
SELECT e1.src AS src, e1.dst AS mid, e2.dst AS dst FROM e e1 JOIN e e2 ON e1.dst = e2.src
"""


def closed_walks(spark: SparkSession, tables_dir: str, max_id: int = DEFAULT_MAX_ID) -> DataFrame:
    """Every closed directed 3-walk below the cap, one row per triple of edge rows."""
    return mo.closed_walks(max_filter(tb.follow_edges(spark, tables_dir), max_id))


CLOSED_WALKS_SQL = f"""
WITH e AS ({_CAPPED})
SELECT e1.src AS a, e1.dst AS b, e2.dst AS c
FROM e e1 JOIN e e2 ON e1.dst = e2.src JOIN e e3 ON e3.src = e2.dst AND e3.dst = e1.src
"""


def closed_paths(spark: SparkSession, tables_dir: str, max_id: int = DEFAULT_MAX_ID) -> DataFrame:
    """Two-hop paths below the cap closed by at least one edge."""
    return mo.closed_paths(max_filter(tb.follow_edges(spark, tables_dir), max_id))


CLOSED_PATHS_SQL = f"""
WITH e AS ({_CAPPED})
SELECT e1.src AS a, e1.dst AS b, e2.dst AS c
FROM e e1 JOIN e e2 ON e1.dst = e2.src
WHERE EXISTS (SELECT 1 FROM e e3 WHERE e3.src = e2.dst AND e3.dst = e1.src)
"""


def triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 3-walks of the whole graph and that total integer-divided by 3."""
    return mo.triangle_count(tb.edges(spark, tables_dir), closing="inner")


TRIANGLE_COUNT_SQL = f"""
WITH e AS ({_EDGES}),
w AS (SELECT count(*) AS closed_walks
      FROM e e1 JOIN e e2 ON e1.dst = e2.src JOIN e e3 ON e3.src = e2.dst AND e3.dst = e1.src)
SELECT closed_walks, closed_walks // 3 AS triangles FROM w
"""


def triangle_count_semi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-hop paths closed by at least one edge, and that total divided by 3."""
    return mo.triangle_count(tb.edges(spark, tables_dir), closing="semi")


TRIANGLE_COUNT_SEMI_SQL = f"""
WITH e AS ({_EDGES}),
w AS (SELECT count(*) AS closed_walks FROM e e1 JOIN e e2 ON e1.dst = e2.src
      WHERE EXISTS (SELECT 1 FROM e e3 WHERE e3.src = e2.dst AND e3.dst = e1.src))
SELECT closed_walks, closed_walks // 3 AS triangles FROM w
"""

_SIMPLE = f"SELECT DISTINCT src, dst FROM ({_EDGES}) WHERE src <> dst"


def true_triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed 3-cycles over three distinct accounts."""
    return mo.true_triangle_count(tb.edges(spark, tables_dir))


TRUE_TRIANGLE_COUNT_SQL = f"""
WITH e AS ({_SIMPLE})
SELECT (count(*) // 3)::BIGINT AS triangles
FROM e e1 JOIN e e2 ON e1.dst = e2.src JOIN e e3 ON e3.src = e2.dst AND e3.dst = e1.src
"""


def triangle_participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed 3-cycles of distinct accounts containing each account."""
    return mo.triangle_participation(tb.edges(spark, tables_dir))


TRIANGLE_PARTICIPATION_SQL = f"""
WITH e AS ({_SIMPLE}),
c AS (SELECT e1.src AS a FROM e e1 JOIN e e2 ON e1.dst = e2.src
      JOIN e e3 ON e3.src = e2.dst AND e3.dst = e1.src)
SELECT a AS id, count(*) AS triangles FROM c GROUP BY a
"""


def two_hop_reach(spark: SparkSession, tables_dir: str, max_id: int = DEFAULT_MAX_ID) -> DataFrame:
    """Distinct accounts reached in exactly two steps, for accounts below the cap."""
    return mo.two_hop_reach(max_filter(tb.follow_edges(spark, tables_dir), max_id))


TWO_HOP_REACH_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM ({_CAPPED}))
SELECT e1.src AS id, count(DISTINCT e2.dst) AS reach FROM e e1 JOIN e e2 ON e1.dst = e2.src
GROUP BY e1.src
"""
