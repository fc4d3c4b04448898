"""PageRank queries on the follow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeweave.plans import pagerank as pr
from edgeweave.sources import tables as tb

ROUNDS = 10


def pagerank(spark: SparkSession, tables_dir: str, iterations: int = ROUNDS) -> DataFrame:
    """Undamped PageRank of every account after exactly ten rounds."""
    return pr.pagerank(tb.edges(spark, tables_dir), iterations).ranks


def pagerank_trace(spark: SparkSession, tables_dir: str, iterations: int = ROUNDS) -> DataFrame:
    """Total rank after each round (stays at 1)."""
    result = pr.pagerank(tb.edges(spark, tables_dir), iterations)
    return pr.trace_frame(spark, result.trace)


def pagerank_top(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The 100 accounts with the highest rank after ten rounds, ties by id."""
    return pr.top_ranked(pr.pagerank(tb.edges(spark, tables_dir), ROUNDS).ranks, n)


def approx_pagerank(spark: SparkSession, tables_dir: str, tolerance: float = 0.05,
                    max_iterations: int = ROUNDS) -> DataFrame:
    """Undamped PageRank stopped once a round moves less than ``tolerance``
    of the total rank (L1 change), at most the usual ten rounds; saves
    rounds on large graphs.  Undamped ranks settle slowly, so the tolerance
    is a share of the mass, not a per-vertex epsilon."""
    return pr.pagerank_until(tb.edges(spark, tables_dir), tolerance, max_iterations).ranks


def _pagerank_rounds_sql(rounds: int) -> str:
    """DuckDB statement: ``r0``..``r<rounds>`` as materialized CTEs."""
    parts = [
        "e AS (SELECT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL)",
        "v AS MATERIALIZED (SELECT src AS id FROM e UNION SELECT dst FROM e)",
        "o AS MATERIALIZED (SELECT src AS id, count(*) AS out FROM e GROUP BY src)",
        "w AS MATERIALIZED (SELECT e.src, e.dst, 1.0 / o.out AS w FROM e JOIN o ON e.src = o.id)",
        "n AS MATERIALIZED (SELECT count(*)::DOUBLE AS n FROM v)",
        "vd AS MATERIALIZED (SELECT v.id, o.id IS NULL AS dangling FROM v LEFT JOIN o ON v.id = o.id)",
        "r0 AS MATERIALIZED (SELECT id, dangling, 1.0 / (SELECT n FROM n) AS rank FROM vd)",
    ]
    for i in range(1, rounds + 1):
        p = f"r{i - 1}"
        parts.append(
            f"r{i} AS MATERIALIZED (SELECT vd.id, vd.dangling, coalesce(c.s, 0) + "
            f"(SELECT coalesce(sum(rank), 0) FROM {p} WHERE dangling) / (SELECT n FROM n) AS rank "
            f"FROM vd LEFT JOIN (SELECT w.dst AS id, sum({p}.rank * w.w) AS s FROM w "
            f"JOIN {p} ON w.src = {p}.id GROUP BY w.dst) c ON vd.id = c.id)")
    return "WITH " + ",\n".join(parts) + "\n"


PAGERANK_SQL = _pagerank_rounds_sql(ROUNDS) + f"SELECT id, rank FROM r{ROUNDS}"

PAGERANK_TRACE_SQL = _pagerank_rounds_sql(ROUNDS) + "\nUNION ALL\n".join(
    f"SELECT {i}::INTEGER AS iteration, sum(rank) AS total_rank FROM r{i}"
    for i in range(1, ROUNDS + 1))

PAGERANK_TOP_SQL = _pagerank_rounds_sql(ROUNDS) + (
    f"SELECT id, rank FROM r{ROUNDS} ORDER BY rank DESC, id LIMIT 100")
