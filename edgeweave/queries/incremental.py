"""Incremental and resumable jobs over the project tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeweave.plans import ingest
from edgeweave.plans import jobs as pj
from edgeweave.plans import pagerank as pr
from edgeweave.queries import lines
from edgeweave.session import scratch_dir
from edgeweave.sources import tables as tb
from edgeweave.operators import degrees as deg


def edge_ingest_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Load every raw edge file not loaded before into the typed edge table."""
    table = table or scratch_dir(spark, "edge_ingest_job")
    ingest.ingest_edge_files(tb.edge_lines(spark, tables_dir), table)
    return ingest.read_edge_table(spark, table)


EDGE_INGEST_JOB_SQL = f"""
SELECT line_id, file_name, src, dst FROM ({lines.VALIDATED_LINES_SQL}) WHERE status = 'ok'
"""


def follower_counts_upsert_job(spark: SparkSession, tables_dir: str,
                               store: str | None = None) -> DataFrame:
    """Merge every unmerged landing batch into the stored follower counts."""
    store = store or scratch_dir(spark, "follower_counts_upsert_job")
    return ingest.upsert_follower_counts(tb.follow_edges(spark, tables_dir), store)


FOLLOWER_COUNTS_UPSERT_JOB_SQL = """
SELECT dst AS user_id, count(*) AS followers, max(load_batch) AS last_batch
FROM follow_edges WHERE dst IS NOT NULL GROUP BY dst
"""


def pagerank_resumable_job(spark: SparkSession, tables_dir: str, store: str,
                           iterations: int = 10, stop_after: int | None = None) -> DataFrame:
    """PageRank storing every round under ``store``; a rerun resumes from the
    last stored round."""
    return pr.pagerank_resumable(tb.edges(spark, tables_dir), store, iterations,
                                 stop_after=stop_after).ranks


def kmeans_resume_job(spark: SparkSession, tables_dir: str, store: str,
                      max_iter: int = 10) -> DataFrame:
    """Continue audience-size k-means from the last round stored under ``store``."""
    counts = deg.follower_counts(tb.follow_edges(spark, tables_dir))
    return pj.kmeans_resume(counts, store, "followers", max_iter)
