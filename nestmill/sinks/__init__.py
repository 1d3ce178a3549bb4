"""Sinks for writing to files, databases and incrementally updated tables."""

from nestmill.sinks.catalog import store_table
from nestmill.sinks.files import (
    read_back,
    read_tables,
    replace_partitions,
    spigot,
    with_row_numbers,
    write_compacted,
    write_files,
    write_single_file,
    write_tables,
)
from nestmill.sinks.keyed_table import KeyedTable
from nestmill.sinks.linked_store import LinkedStore

__all__ = [
    "KeyedTable",
    "LinkedStore",
    "read_back",
    "read_tables",
    "replace_partitions",
    "spigot",
    "store_table",
    "with_row_numbers",
    "write_compacted",
    "write_files",
    "write_single_file",
    "write_tables",
]
