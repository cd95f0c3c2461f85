"""Exact de-duplication over chosen columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct combination of ``columns`` (all columns by default).

    Values compare exactly: case, spaces and Unicode form matter, and ``NULL``
    equals ``NULL`` but differs from ``''``.  Spark plans this as a partial
    aggregation before the shuffle, so repeated values collapse map-side and a
    value that fills a third of the input still ships one row per task.
    """
    cols = list(columns) if columns is not None else df.columns
    return df.select(*cols).distinct()
