"""Readers and writers of the tables the two workloads use."""

from geosieve.sources.tables import (
    read_cluster_cells,
    read_device_requests,
    read_feed_registry,
    read_ledger_lines,
    read_listing,
    read_pings,
    table_path,
)

__all__ = [
    "read_cluster_cells",
    "read_device_requests",
    "read_feed_registry",
    "read_ledger_lines",
    "read_listing",
    "read_pings",
    "table_path",
]
