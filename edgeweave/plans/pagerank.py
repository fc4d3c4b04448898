"""Undamped PageRank with dangling rank spread evenly.

Every vertex starts at 1/N.  Each round a vertex receives, over every edge
row ``u -> v``, ``rank(u) / out(u)`` (``out`` counts edge rows, so a repeated
edge carries twice the share), plus ``D / N`` where ``D`` is the total rank of
vertices without out-edges.  There is no damping and no convergence test in
``pagerank``: it runs a fixed number of rounds (10 by default).
``pagerank_until`` stops early once the L1 change falls below a tolerance.

The edge rows of each pair ``(src, dst, m)`` and the vertex table are stored once,
bucketed by ``src`` and by ``id``.  Each round then shuffles only the rank
table (one row per vertex) into the pairs' buckets, aggregates the
contributions by ``dst`` (partial aggregation first) into the vertex
table's buckets and joins them there: the edge-sized side never moves
after the first write.  Each round's ranks are written to the shared folder
(cutting the lineage), and the two scalars the next round needs (total and
dangling rank) are observed during that write.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from edgeweave.operators.degrees import non_null_edges
from edgeweave.operators.skew import SALT, fan_out, salt_rows
from edgeweave.plans.iterate import (
    StoredTable,
    bucket_count,
    bucketed_table,
    finished_subfolders,
    join_side,
    remove_folder,
)
from edgeweave.session import scratch_dir


RANK_SCHEMA = "id bigint, out bigint, rank double"

# A source is salted when it holds more than this share of one bucket's
# fair share of the pairs.
HOT_SHARE = 0.5


@dataclass
class RankGraph:
    weights: DataFrame   # (src, dst, salt, m): edge rows of the pair
    vertices: DataFrame  # (id, out): edge rows that lead out, null if there are none
    n: int
    hot: list = field(default_factory=list)  # salted sources
    salts: int = 1
    stored: list[StoredTable] = field(default_factory=list)  # the tables behind both

    def delete(self) -> None:
        """Remove the stored tables once no result reads them."""
        for table in self.stored:
            table.delete()


@dataclass
class PageRankResult:
    ranks: DataFrame                       # (id, rank)
    trace: list = field(default_factory=list)  # [(iteration, total_rank)]


def prepare(edges: DataFrame, dummy_id: int | None = None) -> RankGraph:
    """Vertex table and pairs of a graph, for which its edges are shuffled once.

    Vertices are all ids appearing as ``src`` or ``dst``.  With ``dummy_id``
    (for generated chain graphs), the dummy is left out of the vertices and
    edges into it are removed afterwards, so chain tails become dangling.
    """
    spark = edges.sparkSession
    rows = non_null_edges(edges)
    kept = F.lit(True)
    if dummy_id is not None:
        kept = (F.col("dst") != F.lit(dummy_id)) & (F.col("src") != F.lit(dummy_id))
    ends = rows.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), kept.cast("bigint").alias("out")),
        F.struct(F.col("dst").alias("id"), F.lit(0).cast("bigint").alias("out")))).alias("end")).select("end.*")
    if dummy_id is not None:
        ends = ends.where(F.col("id") != F.lit(dummy_id))
    # Held only while the two stored tables are built.
    vertices = ends.groupBy("id").agg(F.sum("out").alias("out")).persist()
    n, total = vertices.agg(F.count("id"), F.coalesce(F.sum("out"), F.lit(0))).first()
    buckets = bucket_count(spark, total)
    # Followers of very many accounts are spread over several buckets.
    hot = [r["id"] for r in vertices.where(F.col("out") > HOT_SHARE / buckets * total)
           .orderBy(F.desc("out")).collect()]
    weights = bucketed_table(salt_rows(rows.where(kept).select("src", "dst"), "src", hot, buckets, "dst"),
                             ["src", SALT], "rank_weights", buckets, count_as="m")
    vtable = bucketed_table(vertices.select("id", F.nullif("out", F.lit(0)).alias("out")),
                            ["id"], "rank_vertices", buckets)
    vertices.unpersist()
    return RankGraph(weights.rows(), vtable.rows(), n, hot, buckets, [weights, vtable])


def _stats(ranks: DataFrame) -> tuple[float, float]:
    row = ranks.agg(F.sum("rank").alias("t"),
                    F.sum(F.when(F.col("out").isNull(), F.col("rank"))).alias("d")).first()
    return float(row["t"] or 0.0), float(row["d"] or 0.0)


def initial_ranks(graph: RankGraph) -> DataFrame:
    return graph.vertices.withColumn("rank", F.lit(1.0 / graph.n) if graph.n else F.lit(0.0))


def with_out(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """Attach the numbers of edge rows that lead out to stored ``(id, rank)`` rows."""
    return graph.vertices.join(ranks.select("id", "rank"), "id", "left").select(
        "id", "out", F.coalesce(F.col("rank"), F.lit(0.0)).alias("rank"))


def step(graph: RankGraph, ranks: DataFrame, dangling_mass: float) -> DataFrame:
    """One round: ranks (id, out, rank) -> new ranks, not yet computed."""
    shares = ranks.where("out is not null").select(
        F.col("id").alias("src"), (F.col("rank") / F.col("out")).alias("share"))
    sent = fan_out(shares, "src", graph.hot, graph.salts)
    sent_rows = graph.n + len(graph.hot) * graph.salts
    contrib = (graph.weights
               .join(join_side(sent, sent_rows), ["src", SALT])
               .groupBy(F.col("dst").alias("id"))
               .agg(F.sum(F.col("share") * F.col("m")).alias("incoming")))
    spread = dangling_mass / graph.n if graph.n else 0.0
    return graph.vertices.join(contrib.hint("shuffle_hash"), "id", "left").select(
        "id", "out",
        (F.coalesce(F.col("incoming"), F.lit(0.0)) + F.lit(spread)).alias("rank"))


def run_rounds(graph: RankGraph, ranks: DataFrame, rounds: int, round_path, first_round: int = 1,
               on_round=None, tolerance: float | None = None) -> PageRankResult:
    """Run up to ``rounds`` rounds from ``ranks`` (id, out, rank).

    Round ``i`` is written to ``round_path(i)`` and read back from there,
    which cuts the lineage; the round's total and dangling rank are observed
    while it is written, so a round is one job.  ``on_round(i, total)`` runs
    after each stored round.  With ``tolerance``, the L1 change is observed
    too and the loop stops once it is below the tolerance.
    """
    spark = graph.vertices.sparkSession
    _, dangling_mass = _stats(ranks)
    trace = []
    for i in range(first_round, first_round + rounds):
        new = step(graph, ranks, dangling_mass)
        metrics = [F.sum("rank").alias("t"),
                   F.sum(F.when(F.col("out").isNull(), F.col("rank"))).alias("d")]
        if tolerance is not None:
            new = (new.join(ranks.select("id", F.col("rank").alias("old")), "id", "left")
                   .withColumn("change", F.abs(F.col("rank") - F.coalesce(F.col("old"), F.lit(0.0)))))
            metrics.append(F.sum("change").alias("c"))
        seen = Observation(f"pagerank_round_{i}")
        new.observe(seen, *metrics).select("id", "out", "rank") \
            .write.mode("overwrite").parquet(round_path(i))
        ranks = spark.read.schema(RANK_SCHEMA).parquet(round_path(i))
        values = seen.get
        total, dangling_mass = float(values["t"] or 0.0), float(values["d"] or 0.0)
        trace.append((i, total))
        if on_round is not None:
            on_round(i, total)
        if tolerance is not None and values["c"] is not None and values["c"] < tolerance:
            break
    return PageRankResult(ranks.select("id", "rank"), trace)


def _run_scratch(graph: RankGraph, rounds: int, tolerance: float | None = None) -> PageRankResult:
    """Rounds from equal ranks that keep only the last round's ranks stored."""
    spark = graph.vertices.sparkSession
    base = scratch_dir(spark, "pagerank")

    def path(i: int) -> str:
        return f"{base}/round={i}"

    def drop_previous(i: int, total: float) -> None:
        if i > 1:
            remove_folder(spark, path(i - 1))

    result = run_rounds(graph, initial_ranks(graph), rounds, path, on_round=drop_previous,
                        tolerance=tolerance)
    if result.trace:
        graph.delete()
    return result


def pagerank(edges: DataFrame, iterations: int = 10, dummy_id: int | None = None) -> PageRankResult:
    """Ranks after exactly ``iterations`` undamped rounds, and the per-round totals."""
    return _run_scratch(prepare(edges, dummy_id), iterations)


def pagerank_until(edges: DataFrame, tolerance: float = 0.05, max_iterations: int = 10) -> PageRankResult:
    """Undamped PageRank stopped once the L1 change of a round is below ``tolerance``."""
    return _run_scratch(prepare(edges), max_iterations, tolerance)


def top_ranked(ranks: DataFrame, n: int = 100, dummy_id: int | None = None) -> DataFrame:
    """The ``n`` highest ranks, ties broken by ascending id (a bounded top-k).

    With ``dummy_id`` (chain graphs), the dummy vertex's row ``(dummy_id,
    0.0)`` comes first, giving ``n + 1`` rows.
    """
    top = ranks.orderBy(F.desc("rank"), F.asc("id")).limit(n).select("id", "rank")
    if dummy_id is None:
        return top
    dummy = ranks.sparkSession.createDataFrame([(int(dummy_id), 0.0)], "id bigint, rank double")
    return dummy.unionByName(top)


def trace_frame(spark, trace: list) -> DataFrame:
    """Per-round totals as a DataFrame ``(iteration, total_rank)``."""
    return spark.createDataFrame(trace, "iteration int, total_rank double")


# ---------------------------------------------------------------------------
# Stored rounds: a job that can stop and resume
# ---------------------------------------------------------------------------

def _round_path(store: str, i: int) -> str:
    return f"{store.rstrip('/')}/ranks/round={i}"


def _committed_path(store: str, i: int) -> str:
    return f"{store.rstrip('/')}/committed/round={i}"


def last_stored_round(spark, store: str) -> int | None:
    """The last round whose ranks were stored and committed, if any."""
    done = [int(name.split("=", 1)[1]) for name in
            finished_subfolders(spark, f"{store.rstrip('/')}/committed") if name.startswith("round=")]
    return max(done) if done else None


def pagerank_resumable(edges: DataFrame, store: str, iterations: int = 10,
                       stop_after: int | None = None) -> PageRankResult:
    """PageRank that stores each finished round's ranks under ``store``.

    A rerun resumes from the last committed round and runs only the rounds
    left; a round's ranks are written first and committed by a marker
    written afterwards, so a stop between the two repeats that round.
    ``stop_after`` ends the run after that many rounds in total (the
    remaining rounds run on the next call).
    """
    spark = edges.sparkSession
    graph = prepare(edges)
    last = last_stored_round(spark, store)
    if last is None:
        initial_ranks(graph).write.mode("overwrite").parquet(_round_path(store, 0))
        _commit(spark, store, 0, 1.0)
        last = 0
    ranks = with_out(graph, spark.read.parquet(_round_path(store, last)))
    end = iterations if stop_after is None else min(iterations, stop_after)
    result = run_rounds(graph, ranks, max(0, end - last), lambda i: _round_path(store, i),
                        first_round=last + 1,
                        on_round=lambda i, total: _commit(spark, store, i, total))
    graph.delete()
    final = last_stored_round(spark, store)
    return PageRankResult(spark.read.parquet(_round_path(store, final)).select("id", "rank"),
                          result.trace)


def _commit(spark, store: str, i: int, total: float) -> None:
    (spark.createDataFrame([(i, float(total))], "iteration int, total_rank double")
     .coalesce(1).write.mode("overwrite").parquet(_committed_path(store, i)))


def stored_trace(spark, store: str) -> DataFrame:
    """Per-round totals recorded by ``pagerank_resumable`` (round 0 excluded)."""
    return (spark.read.parquet(f"{store.rstrip('/')}/committed")
            .where(F.col("round") > 0).select("iteration", "total_rank"))
