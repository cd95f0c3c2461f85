"""Runs of equal rows within an ordered group, turned into dated versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def versions(df: DataFrame, key: str, attributes: Sequence[str], order_by: Sequence[str], date: Column) -> DataFrame:
    """One row for each stretch of equal rows of a key: ``attributes``, ``version``, ``valid_from``, ``valid_to``.

    Rows of one ``key`` are taken in the order of ``order_by``.  A row that
    equals the one before it in all ``attributes`` (``NULL`` equals ``NULL``)
    continues its version; any difference opens the next, also a return to older
    values.  ``valid_from`` is the first row's ``date``; ``valid_to`` is the next
    version's ``valid_from``, and ``NULL`` for the last.

    The key is shuffled once; both windows read the rows in one sorted pass.
    """
    arrival = Window.partitionBy(key).orderBy(*order_by)
    rows = df.select(*attributes, *[c for c in (key, *order_by) if c not in attributes], date.alias("valid_from"))
    values = F.struct(*attributes)
    first = rows.withColumn("__new", ~F.lag(values).over(arrival).eqNullSafe(values)).where("__new")
    return first.select(
        *attributes,
        F.row_number().over(arrival).cast("long").alias("version"),
        "valid_from",
        F.lead("valid_from").over(arrival).alias("valid_to"),
    )
