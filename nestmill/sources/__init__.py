"""Readers for files, tables of raw lines and catalog tables."""

from nestmill.sources.files import (
    read_csv,
    read_json,
    read_lines,
    read_parquet,
    text_schema,
)
from nestmill.sources.line_tables import (
    parse_csv_lines,
    skipped_csv_lines,
    write_line_files,
)

__all__ = [
    "parse_csv_lines",
    "read_csv",
    "read_json",
    "read_lines",
    "read_parquet",
    "skipped_csv_lines",
    "text_schema",
    "write_line_files",
]
