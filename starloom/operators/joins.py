"""Many-to-many equi-joins with pandas-style key handling.

``inner_join`` keeps the key once, in its left position, suffixes clashing
non-key names with ``_x`` and ``_y``, and by default lets ``NULL`` keys match
each other.  Spark plans the null-safe condition as an ordinary hash or
sort-merge equi-join, and chooses a broadcast only when its size estimate is
under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks
the real size at run time); otherwise both sides are shuffled on the key.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import null_safe_equal

_RIGHT_KEY = "__sl_right_key"


def suffix_clashes(
    left: DataFrame, right: DataFrame, on: str, suffixes: tuple[str, str] = ("_x", "_y")
) -> tuple[DataFrame, DataFrame]:
    """Rename non-key columns present on both sides, in place, with the two suffixes."""
    clashes = [c for c in left.columns if c in set(right.columns) and c != on]
    if not clashes:
        return left, right
    left = left.withColumnsRenamed({c: c + suffixes[0] for c in clashes})
    right = right.withColumnsRenamed({c: c + suffixes[1] for c in clashes})
    return left, right


def inner_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    null_safe: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Inner join on one named key: one output row per matching pair of rows.

    Columns: the left's columns (key in its place), then the right's non-key
    columns.  With ``null_safe`` a ``NULL`` key matches a ``NULL`` key; without
    it, SQL equality applies and ``NULL`` matches nothing.
    """
    left, right = suffix_clashes(left, right, on, suffixes)
    right = right.withColumnRenamed(on, _RIGHT_KEY)
    joined = left.join(right, null_safe_equal(F.col(on), F.col(_RIGHT_KEY), null_safe), "inner")
    return joined.select(*left.columns, *[c for c in right.columns if c != _RIGHT_KEY])


def anti_join(
    left: DataFrame, right: DataFrame, on: str, null_safe: bool = True
) -> DataFrame:
    """Rows of ``left`` whose key matches no row of ``right`` (left columns only)."""
    keys = right.select(F.col(on).alias(_RIGHT_KEY))
    return left.join(keys, null_safe_equal(F.col(on), F.col(_RIGHT_KEY), null_safe), "left_anti")
