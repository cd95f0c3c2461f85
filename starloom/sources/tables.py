"""Raw tables: the loaded extracts, stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.hospital import TABLES, raw_schema


def raw_table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_raw_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one raw hospital table with its declared schema (no inference).

    Columns the query does not use are pruned at the Parquet scan, and filters
    on them are pushed into it.
    """
    if table not in TABLES:
        raise ValueError(f"unknown raw table {table!r}")
    return spark.read.schema(raw_schema(table)).parquet(raw_table_path(root, table))


def read_raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All six raw tables under ``root``, keyed by table name."""
    return {t: read_raw_table(spark, root, t) for t in TABLES}
