"""Streaming queries: each runs its stream over the edge (or line) table
until every available file is processed, then returns the sink's current
table.  Results equal the batch queries over the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeweave.queries import counts, lines
from edgeweave.session import scratch_dir
from edgeweave.sources.tables import table_path
from edgeweave.streaming import counts as sc
from edgeweave.streaming.io import edge_stream, line_stream


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_dir(spark, name)
    return f"{base}/sink", f"{base}/checkpoint"


def follower_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follower counts maintained while edge files land."""
    sink, ckpt = _folders(spark, "follower_counts_stream")
    sc.follower_counts_stream(edge_stream(spark, table_path(tables_dir, "follow_edges")), sink, ckpt)
    return sc.read_follower_counts(spark, sink)


FOLLOWER_COUNTS_STREAM_SQL = counts.FOLLOWER_COUNTS_SQL


def top_followed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most-followed accounts of the streamed counts."""
    sink, ckpt = _folders(spark, "top_followed_stream")
    sc.follower_counts_stream(edge_stream(spark, table_path(tables_dir, "follow_edges")), sink, ckpt)
    return sc.top_followed(spark, sink)


TOP_FOLLOWED_STREAM_SQL = counts.TOP_FOLLOWED_SQL


def degrees_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In- and out-degrees maintained while edge rows stream in."""
    sink, ckpt = _folders(spark, "degrees_stream")
    sc.degrees_stream(edge_stream(spark, table_path(tables_dir, "follow_edges")), sink, ckpt)
    return sc.read_degrees(spark, sink)


DEGREES_STREAM_SQL = counts.DEGREES_SQL


def two_hop_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact two-hop path count maintained while edge rows stream in."""
    sink, ckpt = _folders(spark, "two_hop_count_stream")
    paths = sink + "-paths"
    sc.degrees_stream(edge_stream(spark, table_path(tables_dir, "follow_edges")), sink, ckpt,
                      paths_sink=paths)
    return sc.read_two_hop_count(spark, paths)


TWO_HOP_COUNT_STREAM_SQL = counts.TWO_HOP_COUNT_SQL


def distinct_edges_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated and re-delivered rows collapsed as they arrive."""
    sink, ckpt = _folders(spark, "distinct_edges_stream")
    sc.distinct_edges_stream(edge_stream(spark, table_path(tables_dir, "follow_edges")), sink, ckpt)
    return sc.read_distinct_edges(spark, sink)


DISTINCT_EDGES_STREAM_SQL = counts.DISTINCT_EDGES_SQL


def daily_new_follows_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily follow activity computed on the arriving edge stream."""
    sink, ckpt = _folders(spark, "daily_new_follows_stream")
    sc.daily_new_follows_stream(edge_stream(spark, table_path(tables_dir, "follow_edges")), sink, ckpt)
    return sc.read_daily_new_follows(spark, sink)


DAILY_NEW_FOLLOWS_STREAM_SQL = counts.DAILY_NEW_FOLLOWS_SQL


def edge_line_validation_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines validated as files arrive; accepted and quarantined rows."""
    base = scratch_dir(spark, "edge_line_validation_stream")
    sc.edge_line_validation_stream(line_stream(spark, table_path(tables_dir, "edge_lines")),
                                   f"{base}/edges", f"{base}/quarantine", f"{base}/checkpoint")
    return sc.read_validation(spark, f"{base}/edges", f"{base}/quarantine")


EDGE_LINE_VALIDATION_STREAM_SQL = lines.EDGE_LINE_VALIDATION_SQL
