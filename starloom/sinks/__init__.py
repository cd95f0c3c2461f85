"""Sinks: file writers, multi-format publishing and catalog registration."""

from starloom.sinks.files import (
    FORMATS,
    read_back,
    write_csv,
    write_json,
    write_parquet,
    write_table,
)

__all__ = [
    "FORMATS",
    "read_back",
    "write_csv",
    "write_json",
    "write_parquet",
    "write_table",
]
