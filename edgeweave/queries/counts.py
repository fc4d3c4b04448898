"""Follower counts, degrees, histograms and edge-set queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeweave.operators import degrees as deg
from edgeweave.operators import edges as ed
from edgeweave.operators import quality as qa
from edgeweave.sources import counts as sc
from edgeweave.sources import tables as tb

# Cap used by capped queries unless told otherwise (the id cap under which
# two-hop paths and closed walks are listed).
DEFAULT_MAX_ID = 40000


def follower_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per followed account, every edge row counting."""
    return deg.follower_counts(tb.follow_edges(spark, tables_dir))


FOLLOWER_COUNTS_SQL = """
SELECT dst AS user_id, count(*) AS followers
FROM follow_edges WHERE dst IS NOT NULL GROUP BY dst
"""


def degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In- and out-degree of every account."""
    return deg.degrees(tb.follow_edges(spark, tables_dir))


DEGREES_SQL = """
WITH e AS (SELECT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
i AS (SELECT dst AS id, count(*) AS c FROM e GROUP BY dst),
o AS (SELECT src AS id, count(*) AS c FROM e GROUP BY src)
SELECT coalesce(i.id, o.id) AS id, coalesce(i.c, 0) AS in_degree, coalesce(o.c, 0) AS out_degree
FROM i FULL OUTER JOIN o ON i.id = o.id
"""


def two_hop_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of two-hop paths over the whole table, without listing them."""
    return deg.two_hop_count(tb.follow_edges(spark, tables_dir))


TWO_HOP_COUNT_SQL = """
WITH e AS (SELECT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT count(*) AS paths FROM e e1 JOIN e e2 ON e1.dst = e2.src
"""


def follower_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts per follower count."""
    return deg.follower_histogram(tb.follow_edges(spark, tables_dir))


FOLLOWER_HISTOGRAM_SQL = """
SELECT followers, count(*) AS users FROM (
  SELECT dst, count(*) AS followers FROM follow_edges WHERE dst IS NOT NULL GROUP BY dst)
GROUP BY followers
"""


def following_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts per following count."""
    return deg.following_histogram(tb.follow_edges(spark, tables_dir))


FOLLOWING_HISTOGRAM_SQL = """
SELECT following, count(*) AS users FROM (
  SELECT src, count(*) AS following FROM follow_edges WHERE src IS NOT NULL GROUP BY src)
GROUP BY following
"""


def max_filter(spark: SparkSession, tables_dir: str, max_id: int = DEFAULT_MAX_ID) -> DataFrame:
    """Edges with both ids strictly below the cap."""
    return ed.max_filter(tb.follow_edges(spark, tables_dir), max_id)


MAX_FILTER_SQL = f"""
SELECT src, dst FROM follow_edges
WHERE src IS NOT NULL AND dst IS NOT NULL AND src < {DEFAULT_MAX_ID} AND dst < {DEFAULT_MAX_ID}
"""


def reverse_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge turned around."""
    return ed.reverse_edges(tb.follow_edges(spark, tables_dir))


REVERSE_EDGES_SQL = """
SELECT dst AS src, src AS dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL
"""


def relay_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-hop paths through each account."""
    return deg.relay_scores(tb.follow_edges(spark, tables_dir))


RELAY_SCORES_SQL = f"""
SELECT id, in_degree, out_degree, in_degree * out_degree AS paths
FROM ({DEGREES_SQL}) WHERE in_degree > 0 AND out_degree > 0
"""


def top_relays(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The 100 accounts with the most two-hop paths through them."""
    return deg.top_relays(tb.follow_edges(spark, tables_dir), n)


TOP_RELAYS_SQL = f"""
SELECT id, paths FROM ({RELAY_SCORES_SQL}) ORDER BY paths DESC, id LIMIT 100
"""


def top_followed(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The 100 most-followed accounts."""
    return deg.top_followed(tb.follow_edges(spark, tables_dir), n)


TOP_FOLLOWED_SQL = f"""
SELECT user_id, followers FROM ({FOLLOWER_COUNTS_SQL}) ORDER BY followers DESC, user_id LIMIT 100
"""


def distinct_follower_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct other followers per account."""
    return deg.distinct_follower_counts(tb.follow_edges(spark, tables_dir))


DISTINCT_FOLLOWER_COUNTS_SQL = """
SELECT dst AS user_id, count(DISTINCT src) AS followers FROM follow_edges
WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY dst
"""


def follower_counts_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New follower rows per account and landing batch."""
    return deg.follower_counts_by_batch(tb.follow_edges(spark, tables_dir))


FOLLOWER_COUNTS_BY_BATCH_SQL = """
SELECT load_batch, dst AS user_id, count(*) AS new_followers FROM follow_edges
WHERE dst IS NOT NULL GROUP BY load_batch, dst
"""


def distinct_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated rows and re-follows collapsed, with first times."""
    return ed.distinct_edges(tb.follow_edges(spark, tables_dir))


DISTINCT_EDGES_SQL = """
SELECT src, dst, count(*) AS rows, min(loaded_at) AS first_loaded_at,
       min(followed_at) AS first_followed_at
FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst
"""


def mutual_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct accounts following each other."""
    return ed.mutual_follows(tb.follow_edges(spark, tables_dir))


MUTUAL_FOLLOWS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM follow_edges
           WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
SELECT e1.src AS a, e1.dst AS b FROM e e1 JOIN e e2 ON e1.src = e2.dst AND e1.dst = e2.src
WHERE e1.src < e1.dst
"""


def reciprocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of distinct edges that are followed back."""
    return ed.reciprocity(tb.follow_edges(spark, tables_dir))


RECIPROCITY_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM follow_edges
           WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
r AS (SELECT count(*) AS edges,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM e b WHERE b.src = e.dst AND b.dst = e.src))
               AS reciprocated FROM e)
SELECT edges, reciprocated, CASE WHEN edges > 0 THEN reciprocated / edges END AS ratio FROM r
"""


def daily_new_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct followed accounts per UTC day of the follow time."""
    return qa.daily_new_follows(tb.follow_edges(spark, tables_dir))


DAILY_NEW_FOLLOWS_SQL = """
SELECT CAST(timezone('UTC', followed_at) AS DATE) AS day, count(*) AS follows,
       count(DISTINCT dst) AS followed_accounts
FROM follow_edges WHERE followed_at IS NOT NULL GROUP BY 1
"""


def edge_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable or suspicious edge rows per landing batch."""
    return qa.edge_quality_report(tb.follow_edges(spark, tables_dir))


EDGE_QUALITY_REPORT_SQL = """
WITH g AS (SELECT load_batch, src, dst, followed_at, loaded_at, count(*) AS n
           FROM follow_edges GROUP BY ALL)
SELECT load_batch, sum(n)::BIGINT AS rows,
  coalesce(sum(n) FILTER (WHERE src IS NULL OR dst IS NULL), 0)::BIGINT AS null_ids,
  coalesce(sum(n) FILTER (WHERE src = dst), 0)::BIGINT AS self_follows,
  sum(n - 1)::BIGINT AS exact_repeats,
  coalesce(sum(n) FILTER (WHERE followed_at < loaded_at - INTERVAL 24 HOURS), 0)::BIGINT AS late,
  coalesce(sum(n) FILTER (WHERE followed_at > loaded_at), 0)::BIGINT AS future,
  coalesce(sum(n) FILTER (WHERE followed_at IS NULL), 0)::BIGINT AS no_time
FROM g GROUP BY load_batch
"""


def read_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counts as clustering input, one point per usable stored row."""
    return sc.read_counts(tb.saved_counts(spark, tables_dir))


READ_COUNTS_SQL = """
SELECT user_id, followers FROM saved_counts WHERE followers IS NOT NULL
"""


def saved_counts_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored follower counts against counts recomputed from the edges."""
    stored = sc.stored_counts(tb.saved_counts(spark, tables_dir))
    current = deg.follower_counts(tb.follow_edges(spark, tables_dir))
    return qa.saved_counts_check(stored, current)


SAVED_COUNTS_CHECK_SQL = f"""
WITH s AS (SELECT user_id, max(followers) AS stored, count(DISTINCT followers) > 1 AS conflicting
           FROM saved_counts GROUP BY user_id),
c AS ({FOLLOWER_COUNTS_SQL})
SELECT coalesce(s.user_id, c.user_id) AS user_id, s.stored, c.followers AS current,
       c.followers - s.stored AS diff, coalesce(s.conflicting, false) AS conflicting
FROM s FULL OUTER JOIN c ON s.user_id = c.user_id
"""
