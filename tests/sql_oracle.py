"""DuckDB as an oracle: the raw tables as views, and rows in a comparable form."""

from __future__ import annotations

import duckdb

RAW_TABLES = (
    "clinical_trials",
    "imaging_results",
    "lab_results",
    "medical_records",
    "patients",
    "trial_participants",
)


def oracle_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def rows(df) -> list[tuple]:
    """Rows of a Spark DataFrame as sorted tuples (lists become tuples)."""
    out = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    return sorted(out, key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    out = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in con.sql(sql).fetchall()]
    return sorted(out, key=repr)
