"""Run a job on text files of ``follower,followed`` lines:
``python -m edgeweave.textjobs JOB INPUT OUTPUT``.

INPUT is a file, folder or pattern of edge lines and OUTPUT a folder that must
not exist yet.  ``kmeans``, ``segment`` and ``pagerank`` store every round in OUTPUT;
with ``--resume`` they go on after the last finished round of a stopped run.
Lines that are no edges are skipped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from edgeweave.plans import jobs, pagerank
from edgeweave.plans.iterate import path_exists
from edgeweave.session import build_session
from edgeweave.sources.counts import read_count_files
from edgeweave.sources.edges import parse_edge_lines

RESUMABLE = ("kmeans", "segment", "pagerank")


def _kmeans(lines: DataFrame, out: str, args: argparse.Namespace) -> DataFrame:
    if jobs.last_stored_round(lines.sparkSession, out) is None:
        return jobs.kmeans_job(lines, out, k=args.k, seed=args.seed, max_iter=args.rounds)
    counts = read_count_files(lines.sparkSession, f"{out}/counts")
    return jobs.kmeans_resume(counts, out, max_iter=args.rounds)


def _edges(lines: DataFrame) -> DataFrame:
    return parse_edge_lines(lines, on_bad_id="drop")


JOBS = {
    "follower-counts": lambda lines, out, args: jobs.follower_count_text_job(lines, out),
    "max-filter": lambda lines, out, args: jobs.max_filter_job(_edges(lines), out, args.max_id),
    "two-hop-count": lambda lines, out, args: jobs.two_hop_count_job(lines, out, args.max_id),
    "two-hop-paths": lambda lines, out, args: jobs.two_hop_paths_job(lines, out, args.max_id),
    "triangles": lambda lines, out, args: jobs.triangle_count_shuffle_job(
        _edges(lines), out, args.max_id),
    "diameter": lambda lines, out, args: jobs.diameter_estimate_job(lines, out, args.sources),
    "pagerank": lambda lines, out, args: pagerank.pagerank_resumable(
        _edges(lines), out, args.rounds).ranks,
    "kmeans": _kmeans,
    "segment": lambda lines, out, args: jobs.segment_accounts_job(
        lines, out, k=args.k, seed=args.seed, max_iter=args.rounds),
}


def arguments(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m edgeweave.textjobs", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--max-id", type=int, default=40000,
                        help="keep edges between ids below this (filter, two-hop and triangle jobs)")
    parser.add_argument("--sources", type=int, nargs="+", default=[3, 41],
                        help="accounts where the diameter search starts")
    parser.add_argument("--rounds", type=int, default=10, help="rounds of pagerank, kmeans and segment")
    parser.add_argument("--k", type=int, default=4, help="clusters of kmeans and segment")
    parser.add_argument("--seed", type=int, default=42, help="seed of the kmeans start")
    parser.add_argument("--resume", action="store_true", help="continue a stopped run in OUTPUT")
    args = parser.parse_args(argv)
    if args.resume and args.job not in RESUMABLE:
        parser.error(f"--resume works with {', '.join(RESUMABLE)}")
    return args


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job and return the rows it wrote."""
    out = args.output.rstrip("/")
    if path_exists(spark, out) and not args.resume:
        raise FileExistsError(f"{out} exists")
    lines = spark.read.text(args.input).withColumnRenamed("value", "line")
    return JOBS[args.job](lines, out, args)


def main() -> None:
    args = arguments()
    spark = build_session()
    run(spark, args).show(truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
