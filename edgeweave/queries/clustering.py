"""Audience-size clustering: integer k-means of accounts by follower count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave.operators import degrees as deg
from edgeweave.plans import kmeans as km
from edgeweave.queries.counts import FOLLOWER_COUNTS_SQL
from edgeweave.sources import counts as sc
from edgeweave.sources import tables as tb

K = 4
SEED = 42
MAX_ROUNDS = 10
# Stored start set used by queries that start from stored centroids.
DEFAULT_SET = 1


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deg.follower_counts(tb.follow_edges(spark, tables_dir))


def _stored_set(spark: SparkSession, tables_dir: str, set_id: int) -> list:
    return km.collect_centroids(sc.centroid_set(tb.centroid_sets(spark, tables_dir), set_id))


def init_centroids(spark: SparkSession, tables_dir: str, k: int = K, seed: int = SEED) -> DataFrame:
    """Up to k starting centroids from the distinct follower counts by a seeded coin flip."""
    picked = km.init_centroids(_counts(spark, tables_dir), "followers", k, seed)
    return spark.createDataFrame(picked, "cluster string, centroid bigint")


def assign_clusters(spark: SparkSession, tables_dir: str, set_id: int = DEFAULT_SET) -> DataFrame:
    """Nearest stored centroid for each account's follower count."""
    return km.assign(_counts(spark, tables_dir), "followers", _stored_set(spark, tables_dir, set_id))


def update_centroids(spark: SparkSession, tables_dir: str, set_id: int = DEFAULT_SET) -> DataFrame:
    """Truncated integer mean of each cluster after assignment to a stored set."""
    hist = km.histogram(_counts(spark, tables_dir), "followers")
    stats, _ = km.round_stats(hist, _stored_set(spark, tables_dir, set_id))
    rows = [(name, km.truncated_mean(total, size), size) for name, _, size, total in stats]
    return km.centroid_rows(spark, rows)


def cluster_sse(spark: SparkSession, tables_dir: str, set_id: int = DEFAULT_SET) -> DataFrame:
    """SSE of the assignment of every account to a stored set."""
    hist = km.histogram(_counts(spark, tables_dir), "followers")
    _, sse = km.round_stats(hist, _stored_set(spark, tables_dir, set_id))
    return spark.createDataFrame([(int(sse),)], "sse bigint")


def _final(spark: SparkSession, result: km.KMeansResult) -> DataFrame:
    return km.centroid_rows(spark, result.centroids)


def kmeans(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Integer k-means of accounts by follower count, seeded repeatably."""
    return _final(spark, km.kmeans(_counts(spark, tables_dir), "followers", k, MAX_ROUNDS, SEED))


def kmeans_from_centroids(spark: SparkSession, tables_dir: str, set_id: int = DEFAULT_SET) -> DataFrame:
    """Integer k-means starting from a stored centroid set."""
    start = _stored_set(spark, tables_dir, set_id)
    return _final(spark, km.kmeans(_counts(spark, tables_dir), "followers", max_iter=MAX_ROUNDS,
                                   initial=start))


def kmeans_trace(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Centroids, sizes and SSE of every round from the start."""
    result = km.kmeans(_counts(spark, tables_dir), "followers", k, MAX_ROUNDS, SEED)
    return km.trace_rows(spark, result.trace)


def cluster_users(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Every followed account with its final audience-size cluster."""
    return km.cluster_users(tb.follow_edges(spark, tables_dir), k, MAX_ROUNDS, SEED)


def cluster_summary(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Size and follower range of each final cluster."""
    return (cluster_users(spark, tables_dir, k)
            .groupBy("cluster", "centroid")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.min("followers").alias("min_followers"),
                 F.max("followers").alias("max_followers"),
                 F.sum("followers").cast("bigint").alias("total_followers")))


def kmeans_saved_counts(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Integer k-means on stored follower counts (one point per usable stored row)."""
    points = sc.read_counts(tb.saved_counts(spark, tables_dir))
    return _final(spark, km.kmeans(points, "followers", k, MAX_ROUNDS, SEED))


def kmeans_by_following(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Integer k-means of accounts by how many accounts they follow."""
    points = deg.following_counts(tb.follow_edges(spark, tables_dir))
    return _final(spark, km.kmeans(points, "following", k, MAX_ROUNDS, SEED))


# ---------------------------------------------------------------------------
# DuckDB statements: the rounds unrolled, cut at the first repeated SSE.
# ---------------------------------------------------------------------------

def _seed_sql(values_sql: str, k: int = K, seed: int = SEED) -> str:
    return f"""SELECT 'c' || row_number() OVER (ORDER BY v) AS cluster, v AS centroid FROM (
  SELECT DISTINCT x AS v FROM ({values_sql})
  WHERE ('0x' || substr(md5('{seed}:' || x::VARCHAR), 1, 8))::UBIGINT < 2147483648
  ORDER BY v LIMIT {k})"""


def _assign_sql(points: str, centroids: str) -> str:
    """Rows of ``points`` (x, plus any columns) with the nearest merged centroid."""
    return f"""SELECT * EXCLUDE (rn) FROM (
  SELECT p.*, c.cluster, c.centroid, row_number() OVER (
    PARTITION BY p.pid ORDER BY abs(c.centroid - p.x), c.centroid) AS rn
  FROM {points} p CROSS JOIN (
    SELECT min(cluster) AS cluster, centroid FROM {centroids} GROUP BY centroid) c)
WHERE rn = 1"""


def _rounds_sql(points_sql: str, start_sql: str, rounds: int = MAX_ROUNDS) -> str:
    """CTEs ``pts``, ``r0``..``r<rounds>``, ``s1``..``s<rounds>`` and ``stop``."""
    parts = [f"pts AS MATERIALIZED (SELECT row_number() OVER () AS pid, * FROM ({points_sql}))",
             f"r0 AS MATERIALIZED ({start_sql})"]
    for i in range(1, rounds + 1):
        parts.append(f"a{i} AS MATERIALIZED ({_assign_sql('pts', f'r{i - 1}')})")
        parts.append(f"r{i} AS MATERIALIZED (SELECT cluster, (sum(x) // count(*))::BIGINT AS centroid, "
                     f"count(*) AS size FROM a{i} GROUP BY cluster)")
        parts.append(f"s{i} AS MATERIALIZED (SELECT {i} AS i, "
                     f"sum((centroid - x) * (centroid - x))::BIGINT AS sse FROM a{i})")
    sse = " UNION ALL ".join(f"SELECT * FROM s{i}" for i in range(1, rounds + 1))
    parts.append(f"sse AS ({sse})")
    parts.append(f"stop AS (SELECT coalesce(min(a.i), {rounds}) AS i FROM sse a "
                 f"LEFT JOIN sse b ON b.i = a.i - 1 WHERE a.sse = coalesce(b.sse, 0))")
    hist = " UNION ALL ".join(f"SELECT {i} AS i, cluster, centroid, size FROM r{i}"
                              for i in range(1, rounds + 1))
    parts.append(f"hist AS ({hist})")
    return "WITH " + ",\n".join(parts) + "\n"


_FOLLOWER_POINTS = f"SELECT user_id, followers AS x FROM ({FOLLOWER_COUNTS_SQL})"
_SEEDED = _rounds_sql(_FOLLOWER_POINTS, _seed_sql(_FOLLOWER_POINTS))
_STORED_SET = f"SELECT cluster, centroid FROM centroid_sets WHERE set_id = {DEFAULT_SET}"
_FINAL = "SELECT cluster, centroid, size FROM hist WHERE i = (SELECT i FROM stop)"

INIT_CENTROIDS_SQL = _seed_sql(_FOLLOWER_POINTS)

_ASSIGNED_TO_SET = _assign_sql(
    f"(SELECT row_number() OVER () AS pid, * FROM ({_FOLLOWER_POINTS}))", f"({_STORED_SET})")

ASSIGN_CLUSTERS_SQL = f"""
SELECT user_id, x AS followers, cluster, centroid FROM ({_ASSIGNED_TO_SET})
"""

UPDATE_CENTROIDS_SQL = f"""
SELECT cluster, (sum(x) // count(*))::BIGINT AS centroid, count(*) AS size
FROM ({_ASSIGNED_TO_SET}) GROUP BY cluster
"""

CLUSTER_SSE_SQL = f"""
SELECT coalesce(sum((centroid - x) * (centroid - x)), 0)::BIGINT AS sse FROM ({_ASSIGNED_TO_SET})
"""

KMEANS_SQL = _SEEDED + _FINAL

KMEANS_FROM_CENTROIDS_SQL = _rounds_sql(_FOLLOWER_POINTS, _STORED_SET) + _FINAL

KMEANS_TRACE_SQL = _SEEDED + """
SELECT 0::INTEGER AS iteration, cluster, centroid, NULL::BIGINT AS size, NULL::BIGINT AS sse FROM r0
UNION ALL
SELECT h.i::INTEGER, h.cluster, h.centroid, h.size, s.sse
FROM hist h JOIN sse s ON s.i = h.i WHERE h.i <= (SELECT i FROM stop)
"""

_USERS = (_SEEDED + ", fin AS (" + _FINAL + ")\n" +
          "SELECT user_id, x AS followers, cluster, centroid FROM (" +
          _assign_sql("pts", "fin") + ")")

CLUSTER_USERS_SQL = _USERS

CLUSTER_SUMMARY_SQL = f"""
SELECT cluster, centroid, count(*) AS users, min(followers) AS min_followers,
       max(followers) AS max_followers, sum(followers)::BIGINT AS total_followers
FROM ({_USERS}) GROUP BY cluster, centroid
"""

_SAVED_POINTS = "SELECT user_id, followers AS x FROM saved_counts WHERE followers IS NOT NULL"
KMEANS_SAVED_COUNTS_SQL = _rounds_sql(_SAVED_POINTS, _seed_sql(_SAVED_POINTS)) + _FINAL

_FOLLOWING_POINTS = ("SELECT src AS user_id, count(*) AS x FROM follow_edges "
                     "WHERE src IS NOT NULL GROUP BY src")
KMEANS_BY_FOLLOWING_SQL = _rounds_sql(_FOLLOWING_POINTS, _seed_sql(_FOLLOWING_POINTS)) + _FINAL
