"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def null_safe_equal(left: Column, right: Column, null_safe: bool = True) -> Column:
    """Equality for join keys: ``NULL`` matches ``NULL`` when ``null_safe``.

    Spark plans ``<=>`` as an ordinary equi-join (hash or sort-merge), so the
    null-safe form costs no nested-loop join.
    """
    return left.eqNullSafe(right) if null_safe else left == right


def arrival_struct(*cols: str) -> Column:
    """A struct of the ordering columns; ``min`` over it finds the first arrival."""
    return F.struct(*[F.col(c) for c in cols])


def strict_date(col: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """Parse text as a date only when it is exactly ``yyyy-MM-dd`` and a real day.

    Other layouts (``MM/dd/yyyy``, ``yyyy/MM/dd``, padded text), ``''`` and
    ``NULL`` give ``NULL``; nothing raises, even with ANSI mode on.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, pattern))



# Date layouts that extracts use, each with the texts that it may hold.
_DATE_LAYOUTS = {
    "yyyy-MM-dd": ISO_DATE_PATTERN,
    "yyyy/MM/dd": r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$",
    "MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
}


def clinical_date(col: Column | str) -> Column:
    """Parse text as a date when it is exactly ``yyyy-MM-dd``, ``yyyy/MM/dd`` or ``MM/dd/yyyy`` and a real day.

    Any other text, ``''`` and ``NULL`` give ``NULL``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[F.when(c.rlike(pattern), F.try_to_date(c, layout)) for layout, pattern in _DATE_LAYOUTS.items()])


def extract_date(file: Column | str = "src_file") -> Column:
    """The date in an extract file's name: the first eight digits after an underscore."""
    return F.to_date(F.regexp_extract(file, r"_([0-9]{8})", 1), "yyyyMMdd")
