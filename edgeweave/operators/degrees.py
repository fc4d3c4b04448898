"""Counting operators over an edge DataFrame with ``src`` and ``dst`` columns.

All of them are single aggregations that Spark plans as a partial (map-side)
aggregate followed by one shuffle on the grouping key, so a hot account that
receives a third of all rows costs one partial sum per task, not a third of
the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def non_null_edges(edges: DataFrame) -> DataFrame:
    """``(src, dst)`` of the rows with both ids present."""
    return (edges.select("src", "dst")
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull()))


def follower_counts(edges: DataFrame) -> DataFrame:
    """Rows per followed account: ``(user_id, followers)``.

    Counts every row with a non-null ``dst`` (repeats, re-follows and
    self-follows included; the follower column is never read).  Accounts
    that are never followed are absent.
    """
    return (edges.where(F.col("dst").isNotNull())
            .groupBy(F.col("dst").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("followers")))


def following_counts(edges: DataFrame) -> DataFrame:
    """Rows per following account: ``(user_id, following)``; null ``dst`` counts."""
    return (edges.where(F.col("src").isNotNull())
            .groupBy(F.col("src").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("following")))


def degrees(edges: DataFrame) -> DataFrame:
    """In- and out-degree of every account in one pass: ``(id, in_degree, out_degree)``.

    Each edge row is expanded into its two endpoints and aggregated once, so
    the plan has a single shuffle.  A self-follow adds one to both degrees.
    """
    ends = non_null_edges(edges).select(F.explode(F.array(
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
    )).alias("e"))
    return (ends.groupBy(F.col("e.id").alias("id"))
            .agg(F.sum("e.i").cast("bigint").alias("in_degree"),
                 F.sum("e.o").cast("bigint").alias("out_degree")))


def two_hop_count(edges: DataFrame) -> DataFrame:
    """Exact number of two-hop paths, Σ in(v) × out(v), without any join."""
    return (degrees(edges)
            .agg(F.coalesce(F.sum(F.col("in_degree") * F.col("out_degree")),
                            F.lit(0)).cast("bigint").alias("paths")))


def relay_scores(edges: DataFrame) -> DataFrame:
    """Two-hop paths through each account: ``(id, in_degree, out_degree, paths)``."""
    return (degrees(edges)
            .where((F.col("in_degree") > 0) & (F.col("out_degree") > 0))
            .withColumn("paths", F.col("in_degree") * F.col("out_degree")))


def top_relays(edges: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` accounts with most paths through them, ties by ascending id."""
    return (relay_scores(edges).orderBy(F.desc("paths"), F.asc("id"))
            .limit(n).select("id", "paths"))


def top_followed(edges: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most-followed accounts, ties by ascending id."""
    return (follower_counts(edges).orderBy(F.desc("followers"), F.asc("user_id"))
            .limit(n))


def follower_histogram(edges: DataFrame) -> DataFrame:
    """Accounts per follower count: ``(followers, users)``; no row for 0."""
    return (follower_counts(edges).groupBy("followers")
            .agg(F.count(F.lit(1)).alias("users")))


def following_histogram(edges: DataFrame) -> DataFrame:
    """Accounts per following count: ``(following, users)``; no row for 0."""
    return (following_counts(edges).groupBy("following")
            .agg(F.count(F.lit(1)).alias("users")))


def distinct_follower_counts(edges: DataFrame) -> DataFrame:
    """Distinct other followers per account, ignoring self-follows and repeats."""
    pairs = (non_null_edges(edges).where(F.col("src") != F.col("dst"))
             .distinct())
    return (pairs.groupBy(F.col("dst").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("followers")))


def follower_counts_by_batch(edges: DataFrame) -> DataFrame:
    """New follower rows per ``(load_batch, user_id)``: the increments of a batch."""
    return (edges.where(F.col("dst").isNotNull())
            .groupBy("load_batch", F.col("dst").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("new_followers")))
