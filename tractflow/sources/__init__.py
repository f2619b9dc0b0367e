"""Schemas, readers, writers and catalog helpers for the raw sources."""

from tractflow.sources.schemas import CENSUS_MEASURES, SOURCES
from tractflow.sources.tables import (
    ensure_database, list_partitions, list_tables, load_sources, read_csv,
    read_delimited, read_partitioned, read_source, recover_partitions,
    register_table, write_csv, write_partitioned,
)

__all__ = [
    "CENSUS_MEASURES", "SOURCES", "ensure_database", "list_partitions", "list_tables",
    "load_sources", "read_csv", "read_delimited", "read_partitioned", "read_source",
    "recover_partitions", "register_table", "write_csv", "write_partitioned",
]
