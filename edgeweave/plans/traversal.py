"""Breadth-first hop distances and the merged-search diameter estimate.

All source runs are searched together: an account has one row for up to 63
runs, with a bit for each run that reaches it.  So an edge is followed once for
all runs that arrive in the same round, and the number of rounds is the deepest
run's depth, not the sum over runs.

Round ``d``: join the frontier with the distinct edges on ``src``, keep the
bits that ``dst`` does not have yet and store them at
distance ``d + 1``.  The loop ends when a round reaches nothing new.  Each
round's new frontier is appended to the stored visited table, which cuts
the lineage.

Default mode tracks only accounts that follow someone (plus the sources,
always at distance 0).  Accounts that follow nobody can never extend a path,
so dropping them after a textbook search gives exactly the default mode's
distances; one search therefore serves both modes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from edgeweave.operators.degrees import non_null_edges
from edgeweave.operators.numbering import compact_ids
from edgeweave.operators.skew import SALT, fan_out, hot_keys, salt_rows
from edgeweave.plans.iterate import (
    StoredTable,
    bucket_count,
    bucketed_table,
    join_side,
    materialize,
)

# An account is salted when its out-edges exceed this share of one bucket's
# fair share of the edges.
HOT_SHARE = 0.5

# Runs that share a row: the bits of a bigint without its sign.
RUNS_PER_ROW = 63

# A frontier of at most this many rows is also pushed to the edge scan as a
# filter, so that a round reads only the pages that hold its accounts.
PRUNE_ROWS = 1_000


@dataclass
class SearchGraph:
    edges: StoredTable  # distinct (src, dst, salt), bucketed by (src, salt), sorted by src
    rows: int
    hot: list           # salted accounts
    buckets: int


def prepare(edges: DataFrame) -> SearchGraph:
    """Store the distinct edges bucketed by ``src`` (hot accounts salted)."""
    # Held only while the stored edge table is built from it.
    distinct = non_null_edges(edges).distinct().persist()
    rows = distinct.count()
    buckets = bucket_count(edges.sparkSession, rows)
    hot = hot_keys(distinct, "src", HOT_SHARE / buckets, rows=rows)
    stored = bucketed_table(salt_rows(distinct, "src", hot, buckets, "dst"),
                            ["src", SALT], "bfs_edges", buckets, sort_by=["src"])
    distinct.unpersist()
    return SearchGraph(stored, rows, hot, buckets)


def search(graph: SearchGraph, sources: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Textbook BFS from every run's sources: ``(run_id, id, dist)``.

    ``sources`` has ``run_id`` and ``id``; repeated sources count once, and a
    source is at distance 0 even if it appears in no edge.

    The distinct edges are stored bucketed by ``src`` and the visited set
    bucketed by ``(runs, id)`` and partitioned by ``dist``; ``runs`` numbers
    the groups of runs that share a row.  A round reads
    its frontier as one ``dist`` partition, appends what it newly reaches
    (counting it on the way with an observation, so the round is one job)
    and shuffles only the frontier and what it reaches: neither the edges
    nor the visited set move.  A small frontier reads only its own accounts'
    part of the edges.
    """
    hot, buckets = graph.hot, graph.buckets
    sources = materialize(sources.select("run_id", "id"))  # may come from another search
    place = F.col("idx") - 1
    runs = materialize(compact_ids(sources.select(F.col("run_id").alias("id"))).select(
        F.col("id").alias("run_id"), F.floor(place / RUNS_PER_ROW).cast("int").alias("runs"),
        F.expr(f"shiftleft(1L, (idx - 1) % {RUNS_PER_ROW})").alias("bit")))
    seed = (sources.join(F.broadcast(runs), "run_id").groupBy("runs", "id")
            .agg(F.bit_or("bit").alias("bits")).withColumn("dist", F.lit(0)))
    visited = bucketed_table(seed, ["runs", "id"], "bfs_visited", buckets, partition_by=["dist"])
    frontier_rows = visited.rows().count()
    d = 0
    while max_rounds is None or d < max_rounds:
        accounts = (visited.rows().where(F.col("dist") == d)
                    .select("runs", F.col("id").alias("src"), "bits"))
        e = graph.edges.rows()
        if frontier_rows <= PRUNE_ROWS:
            e = e.where(F.col("src").isin([r["src"] for r in accounts.collect()]))
        frontier = fan_out(accounts, "src", hot, buckets)
        fanned_rows = frontier_rows * (buckets if hot else 1)
        reached = (e.join(join_side(frontier, fanned_rows), ["src", SALT])
                   .groupBy("runs", F.col("dst").alias("id")).agg(F.bit_or("bits").alias("reached")))
        seen = visited.rows().groupBy("runs", "id").agg(F.bit_or("bits").alias("seen"))
        found = Observation(f"bfs_round_{d + 1}")
        new = (reached.join(seen, ["runs", "id"], "left")
               .select("runs", "id", F.expr("reached & ~coalesce(seen, 0L)").alias("bits"))
               .where("bits != 0").withColumn("dist", F.lit(d + 1))
               .observe(found, F.count(F.lit(1)).alias("n")))
        visited.append(new)
        frontier_rows = found.get["n"]
        if frontier_rows == 0:
            break
        d += 1
    return (visited.unlist().join(F.broadcast(runs), "runs").where("bits & bit != 0")
            .select("run_id", "id", "dist"))


def tracked_only(distances: DataFrame, edges: DataFrame) -> DataFrame:
    """Default mode: sources plus reached accounts that follow someone.

    ``edges`` are the stored ones: an account's rows lie together, so only
    about one row per account is shuffled."""
    followers = edges.select(F.col("src").alias("id")).distinct()
    reached = distances.where(F.col("dist") > 0).join(followers, "id", "left_semi")
    return distances.where(F.col("dist") == 0).unionByName(reached.select(distances.columns))


def bfs_distances(edges: DataFrame, sources: DataFrame, include_sinks: bool = False) -> DataFrame:
    """``(run_id, id, dist)`` for every run in ``sources`` (``run_id``, ``id``)."""
    graph = prepare(edges)
    dist = search(graph, sources)
    if include_sinks:
        graph.edges.delete()
        return dist
    return tracked_only(dist, graph.edges.unlist())


def single_run_sources(spark, ids) -> DataFrame:
    """A one-run source table for literal ids (run 1)."""
    return spark.createDataFrame([(1, int(i)) for i in ids], "run_id int, id bigint")


def estimate_diameter(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Largest hop distance of each run in both modes:
    ``(run_id, include_sinks, diameter)``.

    A lower bound on the diameter.  It is -1 when the edge table has no
    usable row, and 0 when no source of the run follows anyone.
    """
    graph = prepare(edges)
    full = search(graph, sources)
    default = tracked_only(full, graph.edges.unlist())
    per_mode = (full.groupBy("run_id").agg(F.max("dist").alias("diameter"))
                .withColumn("include_sinks", F.lit(True))
                .unionByName(default.groupBy("run_id").agg(F.max("dist").alias("diameter"))
                             .withColumn("include_sinks", F.lit(False))))
    diameter = F.col("diameter") if graph.rows else F.lit(-1)
    return per_mode.select("run_id", "include_sinks", diameter.cast("int").alias("diameter"))


def level_sizes(distances: DataFrame) -> DataFrame:
    """Accounts reached at each distance of each run: ``(run_id, dist, accounts)``."""
    return distances.groupBy("run_id", "dist").agg(F.count(F.lit(1)).alias("accounts"))


def double_sweep(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """A tighter lower bound on the diameter for each run.

    The first sweep is the textbook search from the run's sources; its
    farthest account (smallest id among the farthest) starts a second
    sweep.  Every search's largest distance is a lower bound on the
    diameter, so the larger of the two is too.  Both sweeps of all runs
    share the multi-run search, so each sweep is one loop.
    Returns ``(run_id, first_sweep, farthest, second_sweep, diameter)``;
    runs whose first sweep reaches only its sources keep ``first_sweep`` 0.
    """
    graph = prepare(edges)
    first = search(graph, sources)
    best = first.groupBy("run_id").agg(F.max("dist").alias("first_sweep"))
    far = (first.join(best, "run_id").where(F.col("dist") == F.col("first_sweep"))
           .groupBy("run_id", "first_sweep").agg(F.min("id").alias("farthest")))
    second = search(graph, far.select("run_id", F.col("farthest").alias("id")))
    graph.edges.delete()
    reach = second.groupBy("run_id").agg(F.max("dist").alias("second_sweep"))
    return far.join(reach, "run_id").select(
        F.col("run_id").cast("int"), F.col("first_sweep").cast("int"), "farthest",
        F.col("second_sweep").cast("int"),
        F.greatest("first_sweep", "second_sweep").cast("int").alias("diameter"))
