"""Loaders for the project's Parquet tables.

A *tables folder* holds one Parquet dataset per table (``follow_edges``,
``edge_lines``, ``saved_counts``, ``centroid_sets``, ``bfs_sources``), each
either a single file ``<name>.parquet`` or a folder of part files.  Loaders
select only the columns a job needs so that Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def follow_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed follow edge table: src, dst, followed_at, loaded_at, load_batch."""
    return _read(spark, tables_dir, "follow_edges")


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, dst)`` of every follow edge row with both ids present."""
    return (follow_edges(spark, tables_dir)
            .select("src", "dst")
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull()))


def edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw edge text lines: line_id, file_name, line_no, line."""
    return _read(spark, tables_dir, "edge_lines")


def saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follower counts stored by an earlier job: user_id, followers, file_name."""
    return _read(spark, tables_dir, "saved_counts")


def centroid_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored starting centroids: set_id, cluster, centroid."""
    return _read(spark, tables_dir, "centroid_sets")


def bfs_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source accounts of breadth-first search runs: run_id, user_id."""
    return _read(spark, tables_dir, "bfs_sources")
