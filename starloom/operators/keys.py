"""Gapless surrogate keys that follow an ordering, computed without a single-task window.

A global ``row_number() OVER (ORDER BY ...)`` moves every row into one task.
Here rows are range-partitioned and sorted on the ordering, each partition
numbers its rows locally, and a prefix sum over the per-partition counts (one
row per partition, so its size is bounded by the partition count, not by the
data) turns local numbers into global ones.

The locally numbered rows are checkpointed to the session's shared folder
before they are counted and numbered: both steps then read one durable copy,
so the keys stay consistent even when the input is not deterministic (for
example positions assigned while reading files) and survive lost executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import arrival_struct
from starloom.session import shared_dir

_PART = "__sl_part"
_POS = "__sl_pos"
_COUNT = "__sl_count"
_OFFSET = "__sl_offset"
_FIRST = "__sl_first"

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the row position inside the partition in the lower 33 bits.
_POSITION_BITS = 33


def _as_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def gapless_key(
    df: DataFrame,
    order_by: Sequence[str | Column],
    key: str,
    start: int = 1,
    first: bool = False,
) -> DataFrame:
    """Add ``key``: consecutive integers from ``start`` following ``order_by``.

    Rows that tie on ``order_by`` get distinct keys in an unspecified order, so
    give a total order when keys must be reproducible.  The key is appended
    last, or placed first when ``first`` is true.
    """
    order_cols = _as_columns(order_by)
    columns = df.columns
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_POS),
    ).checkpoint(eager=True)
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT))
    # One row per partition: the window below is bounded by the partition count.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET)
    )
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), _POSITION_BITS)
    numbered = tagged.join(F.broadcast(offsets), _PART).select(
        *columns, (F.col(_OFFSET) + local + F.lit(start)).cast("long").alias(key)
    )
    if first:
        return numbered.select(key, *columns)
    return numbered


def first_appearance_key(
    df: DataFrame,
    members: Sequence[str],
    order_by: Sequence[str],
    key: str,
    start: int = 1,
    first: bool = False,
) -> DataFrame:
    """Distinct ``members`` numbered by the position of their first row.

    ``order_by`` names the columns giving arrival order (for raw tables: the
    extract file, then the record number).  Each distinct combination of
    ``members`` -- compared exactly, ``NULL`` one value of its own -- gets a key
    from ``start`` without gaps, in order of its earliest row.  The ``min`` is a
    partial aggregate, so a hot member never gathers its rows in one task.
    """
    members = list(members)
    # First by hash within each leading value (for extracts, each file): a plain
    # minimum needs no sort.  Only these few rows are then compared as a whole.
    *lead, last = order_by
    by_lead = df.select(*members, *[F.col(c).alias(f"__sl_{c}") for c in order_by])
    by_lead = by_lead.groupBy(*members, *[f"__sl_{c}" for c in lead]).agg(F.min(f"__sl_{last}").alias(f"__sl_{last}"))
    firsts = by_lead.groupBy(*members).agg(F.min(arrival_struct(*[f"__sl_{c}" for c in order_by])).alias(_FIRST))
    keyed = gapless_key(firsts, [_FIRST], key, start=start)
    cols = [key, *members] if first else [*members, key]
    return keyed.select(*cols)


def row_key(
    df: DataFrame,
    order_by: Sequence[str | Column],
    key: str = "row_key",
    start: int = 1,
    first: bool = False,
) -> DataFrame:
    """Number every row of ``df`` from ``start`` in ``order_by`` order, without gaps."""
    return gapless_key(df, order_by, key, start=start, first=first)
