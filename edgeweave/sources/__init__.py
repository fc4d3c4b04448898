"""Readers: project tables, raw edge text, stored counts and centroids."""

from edgeweave.sources.tables import (
    bfs_sources,
    centroid_sets,
    edge_lines,
    follow_edges,
    saved_counts,
    table_path,
)
from edgeweave.sources.edges import (
    chain_graph,
    parse_edge_lines,
    read_edges,
    read_edges_csv,
    validate_edge_lines,
)
from edgeweave.sources.counts import read_centroids, read_counts, stored_counts

__all__ = [
    "bfs_sources",
    "centroid_sets",
    "chain_graph",
    "edge_lines",
    "follow_edges",
    "parse_edge_lines",
    "read_centroids",
    "read_counts",
    "read_edges",
    "read_edges_csv",
    "saved_counts",
    "stored_counts",
    "table_path",
    "validate_edge_lines",
]
