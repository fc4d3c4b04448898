"""One-dimensional integer k-means (Lloyd's algorithm) on a count column.

Rules:

* centroids are integers; names sharing one value act as one cluster under
  the smaller name;
* a point goes to the nearest centroid, ties to the smaller value;
* the new centroid of a cluster is the truncated integer mean of its points,
  with 64-bit sums; clusters without points vanish;
* the round's SSE is measured against the centroids used for assignment;
* the loop stops after a round whose SSE equals the previous round's SSE
  (0 before the first round) or after ``max_iter`` rounds.

Points are first collapsed into a histogram ``(x, n)`` of distinct values.
Distinct counts are few (at most about sqrt(2 * rows) values for follower
counts), so each round is one small aggregation over the stored histogram
whose result -- at most k rows -- is the only thing collected to the
driver.  The assignment is a chain of comparisons with the sorted
centroids, a JVM-side expression without a join; large centroid sets use a
binary search over Arrow batches instead.  Any number of centroids works; the
driver holds about a hundred bytes per centroid and round.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeweave.functions.hashing import coin_flip
from edgeweave.operators.degrees import follower_counts
from edgeweave.plans.iterate import materialize


class NoCentroidError(ValueError):
    """Raised when seeding picks no starting centroid."""


@dataclass
class KMeansResult:
    centroids: list            # [(cluster, centroid, size)] after the last round
    trace: list = field(default_factory=list)  # [(iteration, cluster, centroid, size, sse)]
    sse: list = field(default_factory=list)    # SSE of each round, in order
    rounds: int = 0


def histogram(points: DataFrame, col: str) -> DataFrame:
    """Distinct values with their number of points: ``(x, n)``."""
    return (points.where(F.col(col).isNotNull())
            .groupBy(F.col(col).cast("bigint").alias("x"))
            .agg(F.count(F.lit(1)).alias("n")))


def init_centroids(values: DataFrame, col: str, k: int = 4, seed: int = 42,
                   p: float = 0.5) -> list:
    """The ``k`` smallest distinct values passing the seeded coin flip,
    named ``c1..ck`` in ascending order.  A bounded top-k, never a full
    collect."""
    picked = (values.select(F.col(col).cast("bigint").alias("v")).where(F.col("v").isNotNull())
              .distinct().where(coin_flip(F.col("v"), seed, p))
              .orderBy("v").limit(k).collect())
    if not picked:
        raise NoCentroidError("no value passed the seeded coin flip; no starting centroid")
    return [(f"c{i + 1}", int(r["v"])) for i, r in enumerate(picked)]


def merge_named(centroids) -> list:
    """``[(name, value)]`` sorted by value, equal values merged under the smaller name."""
    best = {}
    for name, value in centroids:
        value = int(value)
        if value not in best or name < best[value]:
            best[value] = name
    return sorted(((name, value) for value, name in best.items()), key=lambda t: t[1])


# Above this many centroids the assignment is a binary search instead of a
# chain of comparisons, keeping the expression small.
CHAIN_LIMIT = 32


def _search(x: Column, merged: list, what: str) -> Column:
    """``nearest`` for many centroids: ``x`` belongs to the centroid after the
    last midpoint (rounded down) below it."""
    values = np.array([v for _, v in merged], dtype="int64")
    midpoints = np.array([(lo + hi) // 2 for (_, lo), (_, hi) in zip(merged, merged[1:])],
                         dtype="int64")
    picks, kind = {"index": (np.arange(len(merged)), "int"),
                   "value": (values, "bigint"),
                   "name": (np.array([c for c, _ in merged], dtype=object), "string")}[what]

    @F.pandas_udf(kind)
    def pick(batch: pd.Series) -> pd.Series:
        return pd.Series(picks[np.searchsorted(midpoints, batch.to_numpy(), side="left")])

    return pick(x)


def nearest(x: Column, merged: list, what: str) -> Column:
    """Nearest centroid's index, value or name for ``x`` (ties to the smaller value).

    With centroids sorted ``c_1 < ... < c_j``, ``x`` belongs to ``c_i`` when
    ``x - c_i <= c_(i+1) - x`` and it does not belong to an earlier one.
    """
    if len(merged) > CHAIN_LIMIT:
        return _search(x, merged, what)
    pick = {"index": lambda i: F.lit(i),
            "value": lambda i: F.lit(merged[i][1]).cast("bigint"),
            "name": lambda i: F.lit(merged[i][0])}[what]
    expr = pick(len(merged) - 1)
    for i in range(len(merged) - 2, -1, -1):
        lo, hi = merged[i][1], merged[i + 1][1]
        expr = F.when(x - F.lit(lo) <= F.lit(hi) - x, pick(i)).otherwise(expr)
    return expr


def assign(points: DataFrame, col: str, centroids) -> DataFrame:
    """Add ``cluster`` and ``centroid`` (nearest, ties to the smaller value)."""
    merged = merge_named(centroids)
    x = F.col(col)
    return (points.withColumn("cluster", nearest(x, merged, "name"))
            .withColumn("centroid", nearest(x, merged, "value")))


def truncated_mean(total: int, size: int) -> int:
    """Integer mean truncated toward zero."""
    q = abs(total) // size
    return q if total >= 0 else -q


def round_stats(hist: DataFrame, centroids) -> tuple[list, int]:
    """One assignment over the histogram: ``[(name, value, size, total)]``
    per non-empty cluster and the SSE against the given centroids."""
    merged = merge_named(centroids)
    x, n = F.col("x"), F.col("n")
    idx = nearest(x, merged, "index")
    diff = nearest(x, merged, "value") - x
    rows = (hist.select(idx.alias("i"), n, x, diff.alias("diff"))
            .groupBy("i")
            .agg(F.sum("n").cast("bigint").alias("size"),
                 F.sum(F.col("n") * F.col("x")).cast("bigint").alias("total"),
                 F.sum(F.col("n") * F.col("diff") * F.col("diff")).cast("bigint").alias("sse"))
            .collect())
    stats = sorted((merged[r["i"]][0], merged[r["i"]][1], int(r["size"]), int(r["total"]))
                   for r in rows)
    return stats, sum(int(r["sse"]) for r in rows)


def kmeans_histogram(hist: DataFrame, start, max_iter: int = 10, prev_sse: int = 0,
                     first_round: int = 1, on_round=None) -> KMeansResult:
    """Lloyd rounds over a stored histogram from ``start`` centroids.

    ``on_round(iteration, [(cluster, centroid, size)], sse)`` is called after
    each round (jobs store every round's centroids through it).
    """
    current = merge_named(start)
    if not current:
        raise NoCentroidError("no starting centroid")
    result = KMeansResult(centroids=[(c, v, None) for c, v in current])
    result.trace = [(first_round - 1, c, v, None, None) for c, v in current]
    for i in range(first_round, first_round + max_iter):
        stats, sse = round_stats(hist, current)
        updated = [(name, truncated_mean(total, size), size) for name, _, size, total in stats]
        result.trace.extend((i, c, v, s, sse) for c, v, s in updated)
        result.sse.append(sse)
        result.centroids = updated
        result.rounds = i
        if on_round is not None:
            on_round(i, updated, sse)
        current = merge_named([(c, v) for c, v, _ in updated])
        if sse == prev_sse:
            break
        prev_sse = sse
    return result


def kmeans(points: DataFrame, col: str, k: int = 4, max_iter: int = 10, seed: int = 42,
           initial=None, p: float = 0.5) -> KMeansResult:
    """Integer k-means of ``points[col]``: seeded start, or ``initial`` centroids."""
    hist = materialize(histogram(points, col))
    start = initial if initial is not None else init_centroids(hist, "x", k, seed, p)
    return kmeans_histogram(hist, start, max_iter=max_iter)


def centroid_rows(spark, centroids) -> DataFrame:
    """``[(cluster, centroid, size)]`` as a DataFrame."""
    return spark.createDataFrame([(c, int(v), s) for c, v, s in centroids],
                                 "cluster string, centroid bigint, size bigint")


def trace_rows(spark, trace) -> DataFrame:
    return spark.createDataFrame(
        [(i, c, int(v), s, e) for i, c, v, s, e in trace],
        "iteration int, cluster string, centroid bigint, size bigint, sse bigint")


def collect_centroids(df: DataFrame) -> list:
    """``[(cluster, centroid)]`` of a stored set."""
    return [(r["cluster"], int(r["centroid"])) for r in df.select("cluster", "centroid").collect()]


def cluster_users(edges: DataFrame, k: int = 4, max_iter: int = 10, seed: int = 42) -> DataFrame:
    """Whole audience-size segmentation: follower counts of ``edges``,
    seeded integer k-means on them, and every followed account with its
    final cluster: ``(user_id, followers, cluster, centroid)``."""
    counts = materialize(follower_counts(edges))
    result = kmeans(counts, "followers", k, max_iter, seed)
    return assign(counts, "followers", [(c, v) for c, v, _ in result.centroids])
