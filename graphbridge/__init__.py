"""Move property graphs between DataFrames and analytical tables, and prove nothing was lost.

A graph is a set of node DataFrames (one per label) and edge DataFrames (one per
relationship type). The package flattens a graph into named Parquet tables with a
history of writes, rebuilds graphs from such tables with repeatable keyed
upserts, reconciles a copy with its original, runs graph analytics, and keeps a
graph current from a change feed with Structured Streaming. Everything is plain
DataFrame and SQL work, so Catalyst plans it and it scales out with the cluster.
"""

from graphbridge.model import EdgeTable, Graph, Mapping, NodeTable

__all__ = ["EdgeTable", "Graph", "Mapping", "NodeTable"]
