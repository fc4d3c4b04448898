"""Whole batch jobs: read, compute, write the outputs, and return what was
written (read back from the output folder, so the returned rows are exactly
the stored content).

Every job takes its input DataFrame(s) and an output folder ``out``; the
folder is replaced if it exists.  Jobs that write "one file" do so with
``repartition(1)`` after computing in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeweave import sinks
from edgeweave.operators import degrees as deg
from edgeweave.operators import motifs as mo
from edgeweave.operators.edges import max_filter
from edgeweave.plans import kmeans as km
from edgeweave.plans import pagerank as pr
from edgeweave.plans import traversal as tr
from edgeweave.plans.iterate import finished, finished_subfolders, materialize
from edgeweave.sources.counts import read_centroids, read_count_files
from edgeweave.sources.edges import parse_edge_lines


def _sub(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


def _read_text_rows(spark, path: str, schema: str, strip: str | None = None) -> DataFrame:
    """Comma-separated text lines as typed rows (for reading outputs back)."""
    text = F.col("value")
    if strip:
        text = F.regexp_replace(text, strip, "")
    cols = [c.strip().split(" ") for c in schema.split(",")]
    fields = F.split(text, ",", -1)
    return spark.read.text(path).select(*[
        F.get(fields, i).cast(t).alias(n) for i, (n, t) in enumerate(cols)])


def follower_count_text_job(lines: DataFrame, out: str) -> DataFrame:
    """Edge text lines -> ``user_id,followers`` text, each file sorted by id.

    Malformed and bad-id lines are skipped.
    """
    counts = deg.follower_counts(parse_edge_lines(lines, on_bad_id="drop"))
    sinks.write_delimited(counts, out, sep=",", sort_by=["user_id"])
    return read_count_files(lines.sparkSession, out)


def follower_count_csv_job(edges: DataFrame, out: str) -> DataFrame:
    """Typed edges -> ``(user_id,followers)`` text lines."""
    sinks.write_tuples(deg.follower_counts(edges), out)
    return _read_text_rows(edges.sparkSession, out, "user_id bigint, followers bigint",
                           strip=r"[()]")


def max_filter_job(edges: DataFrame, out: str, max_id: int = 40000) -> DataFrame:
    """Capped subgraph as headerless ``src,dst`` CSV in one part file."""
    sinks.write_csv(max_filter(edges, max_id), out, single_file=True)
    return edges.sparkSession.read.schema("src bigint, dst bigint").csv(out)


def two_hop_count_job(lines: DataFrame, out: str, max_id: int = 2000) -> DataFrame:
    """Number of two-hop paths among capped edges, as a one-line summary."""
    kept = max_filter(parse_edge_lines(lines, on_bad_id="drop"), max_id)
    sinks.write_summary(deg.two_hop_count(kept), out)
    return _read_text_rows(lines.sparkSession, out, "paths bigint")


def two_hop_paths_job(lines: DataFrame, out: str, max_id: int = 40000) -> DataFrame:
    """Every two-hop path among capped edges, written as ``src,mid,dst`` text."""
    kept = max_filter(parse_edge_lines(lines, on_bad_id="drop"), max_id)
    sinks.write_delimited(mo.two_hop_paths(kept), out)
    return _read_text_rows(lines.sparkSession, out, "src bigint, mid bigint, dst bigint")


TRIANGLE_LABEL = "closed_walks,triangles"


def _labelled_summary(spark, path: str) -> DataFrame:
    return _read_text_rows(spark, path, "closed_walks bigint, triangles bigint",
                           strip=f"^{TRIANGLE_LABEL} ")


def triangle_count_semi_job(lines: DataFrame, out: str, max_id: int = 40000) -> DataFrame:
    """Two-stage triangle count: stage one writes every two-hop path; stage
    two reads the paths with the kept edges and counts paths closed by at
    least one edge (a semi join), then divides the total by three."""
    spark = lines.sparkSession
    kept = materialize(max_filter(parse_edge_lines(lines, on_bad_id="drop"), max_id))
    paths_dir = _sub(out, "paths")
    sinks.write_delimited(mo.two_hop_paths(kept), paths_dir)
    paths = _read_text_rows(spark, paths_dir, "a bigint, b bigint, c bigint")
    closing = kept.select(F.col("src").alias("c"), F.col("dst").alias("a")).distinct()
    closed = paths.join(closing, ["c", "a"], "left_semi")
    total = (closed.agg(F.count(F.lit(1)).alias("closed_walks"))
             .withColumn("triangles", F.expr("closed_walks div 3")))
    summary = _sub(out, "summary")
    sinks.write_summary(total, summary, label=TRIANGLE_LABEL)
    return _labelled_summary(spark, summary)


def triangle_count_shuffle_job(edges: DataFrame, out: str, max_id: int = 40000) -> DataFrame:
    """Closed 3-walks below the cap: writes every walk as one ``a,b,c`` CSV
    file and the labelled count summary."""
    spark = edges.sparkSession
    kept = max_filter(edges, max_id)
    triples = materialize(mo.closed_triples(kept, strategy="shuffle"))
    walks = triples.select("a", "b", "c", "walks")
    sinks.write_csv(mo._expand(walks, "walks"), _sub(out, "walks"), single_file=True)
    total = (triples.agg(F.coalesce(F.sum("walks"), F.lit(0)).cast("bigint").alias("closed_walks"))
             .withColumn("triangles", F.expr("closed_walks div 3")))
    sinks.write_summary(total, _sub(out, "summary"), label=TRIANGLE_LABEL)
    return _labelled_summary(spark, _sub(out, "summary"))


def triangle_count_broadcast_job(edges: DataFrame, out: str, max_id: int = 10) -> DataFrame:
    """Closed 3-walks below a small cap with the capped pairs replicated to
    every task (after a size check; a larger input falls back to a shuffle)."""
    kept = max_filter(edges, max_id)
    total = mo.triangle_count(kept, closing="inner", strategy="broadcast")
    sinks.write_summary(total, out, label=TRIANGLE_LABEL)
    return _labelled_summary(edges.sparkSession, out)


def diameter_estimate_job(lines: DataFrame, out: str, sources=(3, 41)) -> DataFrame:
    """Parse edge text, search from ``sources`` (default mode) and write the
    largest hop distance as a one-line file (-1 when no line is accepted)."""
    spark = lines.sparkSession
    edges = materialize(parse_edge_lines(lines, on_bad_id="drop"))
    src = tr.single_run_sources(spark, sources)
    est = tr.estimate_diameter(edges, src).where(~F.col("include_sinks")).select("diameter")
    sinks.write_summary(est, out)
    return _read_text_rows(spark, out, "diameter int")


def bfs_distances_job(edges: DataFrame, sources: DataFrame, out: str) -> DataFrame:
    """Distances of every stored run (default mode), written partitioned by run_id."""
    d = tr.bfs_distances(edges, sources)
    d.write.mode("overwrite").partitionBy("run_id").parquet(out)
    back = edges.sparkSession.read.parquet(out)
    return back.select(F.col("run_id").cast("int"), "id", "dist")


def pagerank_follows_job(edges: DataFrame, out: str, iterations: int = 10, n: int = 100) -> DataFrame:
    """Ten undamped rounds; writes all ranks, the per-round total rank
    history and the top ``n`` as one headerless CSV file."""
    spark = edges.sparkSession
    result = pr.pagerank(edges, iterations)
    result.ranks.write.mode("overwrite").parquet(_sub(out, "ranks"))
    ranks = spark.read.parquet(_sub(out, "ranks"))
    sinks.write_history(pr.trace_frame(spark, result.trace), _sub(out, "history"))
    sinks.write_csv(pr.top_ranked(ranks, n), _sub(out, "top"), single_file=True)
    return ranks


# ---------------------------------------------------------------------------
# k-means with every round stored
# ---------------------------------------------------------------------------

def _round_dir(out: str, i: int) -> str:
    return _sub(out, f"centroids/{i}")


def _write_round(spark, out: str, i: int, centroids, sse: int | None) -> None:
    """Round ``i``'s SSE and then, which commits the round, its centroids as
    ``value,name`` lines."""
    if sse is not None:
        sinks.write_summary(spark.createDataFrame([(int(sse),)], "sse bigint"),
                            _sub(out, f"sse/{i}"))
    rows = spark.createDataFrame([(int(v), c) for c, v, *_ in centroids],
                                 "centroid bigint, cluster string")
    sinks.write_delimited(rows, _round_dir(out, i), single_file=True)


def kmeans_job(lines: DataFrame, out: str, k: int = 4, seed: int = 42,
               max_iter: int = 10) -> DataFrame:
    """Follower counts from edge text -> seeded start -> integer k-means.

    Writes the counts to ``<out>/counts``, the start centroids as round 0 and
    every later round's centroids to ``<out>/centroids/<i>`` (with that
    round's SSE in ``<out>/sse/<i>``), and returns the final clusters.
    """
    spark = lines.sparkSession
    counts_dir = _sub(out, "counts")
    sinks.write_delimited(deg.follower_counts(parse_edge_lines(lines, on_bad_id="drop")),
                          counts_dir, sort_by=["user_id"])
    counts = read_count_files(spark, counts_dir)
    hist = materialize(km.histogram(counts, "followers"))
    start = km.init_centroids(hist, "x", k, seed)
    _write_round(spark, out, 0, start, None)
    result = km.kmeans_histogram(
        hist, start, max_iter=max_iter,
        on_round=lambda i, cents, sse: _write_round(spark, out, i, cents, sse))
    return km.centroid_rows(spark, result.centroids)


def last_stored_round(spark, out: str) -> int | None:
    rounds = [int(n) for n in finished_subfolders(spark, _sub(out, "centroids")) if n.isdigit()]
    return max(rounds) if rounds else None


def _stored_sse(spark, out: str, i: int) -> int | None:
    path = _sub(out, f"sse/{i}")
    if i < 1 or not finished(spark, path):
        return None
    return int(_read_text_rows(spark, path, "sse bigint").first()["sse"])


def kmeans_resume(counts: DataFrame, out: str, col: str = "followers",
                  max_iter: int = 10) -> DataFrame:
    """Continue k-means from the last round stored under ``out``.

    Reads the centroids of every file of the last round folder (``value,name``
    lines, equal values merged) and its SSE if stored (else 0), runs the
    rounds left with the same rules and stop test, stores each new round
    after the last stored one and returns the final clusters.  A run that
    had already stopped returns its stored final centroids.
    """
    spark = counts.sparkSession
    last = last_stored_round(spark, out)
    if last is None:
        raise FileNotFoundError(f"no stored round under {out}")
    sse_last = _stored_sse(spark, out, last)
    before = 0 if last == 1 else _stored_sse(spark, out, last - 1)
    if last >= max_iter or (sse_last is not None and before is not None and sse_last == before):
        return _stored_round_rows(spark, out, last, counts, col)
    start = km.collect_centroids(read_centroids(spark, _round_dir(out, last)))
    hist = materialize(km.histogram(counts, col))
    result = km.kmeans_histogram(
        hist, start, max_iter=max_iter - last, prev_sse=sse_last or 0, first_round=last + 1,
        on_round=lambda i, cents, sse: _write_round(spark, out, i, cents, sse))
    return km.centroid_rows(spark, result.centroids)


def _stored_round_rows(spark, out: str, i: int, counts: DataFrame, col: str) -> DataFrame:
    """Final clusters of a run that had already stopped at round ``i``: the
    stored centroids with the sizes of the assignment that produced them."""
    stored = km.collect_centroids(read_centroids(spark, _round_dir(out, i)))
    sizes = {}
    if i >= 1 and finished(spark, _round_dir(out, i - 1)):
        previous = km.collect_centroids(read_centroids(spark, _round_dir(out, i - 1)))
        stats, _ = km.round_stats(km.histogram(counts, col), previous)
        sizes = {name: size for name, _, size, _ in stats}
    return km.centroid_rows(spark, [(c, v, sizes.get(c)) for c, v in stored])


def segment_accounts_job(lines: DataFrame, out: str, k: int = 4, seed: int = 42,
                         max_iter: int = 10) -> DataFrame:
    """The audience-size segment of every followed account in edge text:
    ``(user_id, followers, cluster, centroid)``, written to ``<out>/segments``.

    Follower counts and every round's centroids are stored in ``out`` as by
    ``kmeans_job``.  A run that was stopped at any point and is started again with
    the same ``out`` and ``k`` goes on after its last finished round.
    """
    spark = lines.sparkSession
    segments = _sub(out, "segments")
    if not finished(spark, segments):
        if last_stored_round(spark, out) is None:
            kmeans_job(lines, out, k=k, seed=seed, max_iter=max_iter)
        else:
            kmeans_resume(read_count_files(spark, _sub(out, "counts")), out, max_iter=max_iter)
        final = km.collect_centroids(read_centroids(spark, _round_dir(out, last_stored_round(spark, out))))
        counts = read_count_files(spark, _sub(out, "counts"))
        km.assign(counts, "followers", final).select("user_id", "followers", "cluster", "centroid") \
            .write.mode("overwrite").parquet(segments)
    return spark.read.parquet(segments)
