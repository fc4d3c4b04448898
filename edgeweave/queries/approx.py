"""Approximate queries for very large graphs (results within stated error)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeweave.operators import approx as ap
from edgeweave.sources import tables as tb


def approx_follower_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follower counts at the 0.5, 0.9, 0.99 and 0.999 quantiles (rank error <= 0.1%)."""
    return ap.follower_quantiles(tb.follow_edges(spark, tables_dir))


def approx_distinct_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct accounts (within 2%)."""
    return ap.distinct_accounts(tb.follow_edges(spark, tables_dir))


def approx_distinct_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct other followers of every followed account (within 5%)."""
    return ap.distinct_followers(tb.follow_edges(spark, tables_dir))


def heavy_followed_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts receiving at least a thousandth of all follow rows, in one pass."""
    return ap.heavy_followed(tb.follow_edges(spark, tables_dir))


def approx_two_hop_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate two-step reach of every account, without a cap (within 5%)."""
    return ap.two_hop_reach(tb.follow_edges(spark, tables_dir))


def approx_triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangle count of the whole graph estimated from a sample of account pairs."""
    return ap.sampled_triangle_count(tb.follow_edges(spark, tables_dir))
