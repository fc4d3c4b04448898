"""edgeweave: follow-graph analytics on Apache Spark.

The library turns a directed "who follows whom" edge table into follower
counts, degree statistics, two-hop paths, directed triangles, PageRank,
breadth-first distances, diameter estimates and integer k-means clusters of
accounts by audience size.  Every operator is a DataFrame -> DataFrame
function that Catalyst plans; iterative algorithms run a short driver loop
over distributed DataFrames and cut lineage with reliable checkpoints.
"""

from edgeweave.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
