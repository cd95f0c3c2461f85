"""Sources: CSV extract files and the raw tables they are loaded into."""

from starloom.sources.csv import (
    EXTRACT_DIALECT,
    CsvDialect,
    ExtractLoad,
    RejectedFile,
    read_csv,
    read_extracts,
)
from starloom.sources.tables import raw_table_path, read_raw_table, read_raw_tables

__all__ = [
    "EXTRACT_DIALECT",
    "CsvDialect",
    "ExtractLoad",
    "RejectedFile",
    "raw_table_path",
    "read_csv",
    "read_extracts",
    "read_raw_table",
    "read_raw_tables",
]
