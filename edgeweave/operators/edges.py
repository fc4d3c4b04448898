"""Edge-set operators: filters, projections, deduplication and reciprocity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeweave.operators.degrees import non_null_edges


def max_filter(edges: DataFrame, max_id: int) -> DataFrame:
    """Edges with both ids strictly below ``max_id`` (negative ids pass).

    Written on typed columns so the predicate is pushed to the Parquet scan.
    """
    return non_null_edges(edges).where(
        (F.col("src") < F.lit(max_id)) & (F.col("dst") < F.lit(max_id)))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Every edge turned around: followed -> follower."""
    return non_null_edges(edges).select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def edge_multiplicity(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` pairs with ``m`` = number of rows of the pair."""
    return (non_null_edges(edges).groupBy("src", "dst")
            .agg(F.count(F.lit(1)).alias("m")))


def distinct_edges(edges: DataFrame) -> DataFrame:
    """One row per distinct pair with its row count and first times."""
    return (edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
            .groupBy("src", "dst")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.min("followed_at").alias("first_followed_at")))


def _undirected_pairs(edges: DataFrame) -> DataFrame:
    """Distinct pairs of different accounts keyed by ``(lo, hi)`` with flags
    for each direction; one aggregation, no self-join."""
    e = non_null_edges(edges).where(F.col("src") != F.col("dst"))
    return (e.groupBy(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi"))
            .agg(F.max(F.col("src") < F.col("dst")).alias("fwd"),
                 F.max(F.col("src") > F.col("dst")).alias("bwd")))


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``a < b`` that follow each other."""
    return (_undirected_pairs(edges).where(F.col("fwd") & F.col("bwd"))
            .select(F.col("lo").alias("a"), F.col("hi").alias("b")))


def reciprocity(edges: DataFrame) -> DataFrame:
    """Share of distinct edges between different accounts that are followed back."""
    pairs = _undirected_pairs(edges)
    directions = F.col("fwd").cast("int") + F.col("bwd").cast("int")
    both = (F.col("fwd") & F.col("bwd")).cast("int") * 2
    totals = pairs.agg(F.coalesce(F.sum(directions), F.lit(0)).cast("bigint").alias("edges"),
                       F.coalesce(F.sum(both), F.lit(0)).cast("bigint").alias("reciprocated"))
    return totals.withColumn(
        "ratio", F.when(F.col("edges") > 0,
                        F.col("reciprocated").cast("double") / F.col("edges")))
