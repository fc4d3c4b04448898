"""Readers for stored follower counts and stored centroids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave.functions.ids import parse_id


def read_counts(saved: DataFrame) -> DataFrame:
    """Clustering input from stored counts: one ``(user_id, followers)`` per
    stored row with a usable count.  Repeated rows and users present in
    several files stay separate rows, as a reader of all count files sees
    them."""
    return (saved.where(F.col("followers").isNotNull())
            .select(F.col("user_id").cast("bigint"), F.col("followers").cast("bigint")))


def read_count_files(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Stored ``user<sep>count`` text files (a file or folder) as ``read_counts`` rows."""
    fields = F.split(F.col("value"), sep, -1)
    rows = spark.read.text(path).where(F.size(fields) == 2).select(
        parse_id(F.get(fields, 0)).alias("user_id"),
        parse_id(F.get(fields, 1)).alias("followers"))
    return rows.where(F.col("user_id").isNotNull() & F.col("followers").isNotNull())


def stored_counts(saved: DataFrame) -> DataFrame:
    """One row per stored user: the stored count and whether files disagree.

    Exact repeats count once; when a user still has several different
    non-null values the largest is kept and ``conflicting`` is true.  Users
    present only with null counts get ``stored = null``.
    """
    return (saved.groupBy("user_id")
            .agg(F.max("followers").alias("stored"),
                 (F.count_distinct("followers") > 1).alias("conflicting")))


def merge_centroids(centroids: DataFrame) -> DataFrame:
    """Centroid names sharing one value act as one, under the smaller name."""
    return (centroids.groupBy("centroid")
            .agg(F.min("cluster").alias("cluster"))
            .select("cluster", F.col("centroid").cast("bigint")))


def centroid_set(sets: DataFrame, set_id: int) -> DataFrame:
    """The ``(cluster, centroid)`` rows of one stored start set, merged."""
    return merge_centroids(sets.where(F.col("set_id") == set_id)
                           .select("cluster", "centroid"))


def read_centroids(spark: SparkSession, path: str) -> DataFrame:
    """Stored ``value,name`` centroid lines from every file under ``path``."""
    fields = F.split(F.col("value"), ",", -1)
    lines = (spark.read.option("recursiveFileLookup", "true").text(path)
             .where(F.size(fields) == 2))
    rows = lines.select(F.trim(F.get(fields, 1)).alias("cluster"),
                        parse_id(F.get(fields, 0)).alias("centroid"))
    return merge_centroids(rows.where(F.col("centroid").isNotNull()))
