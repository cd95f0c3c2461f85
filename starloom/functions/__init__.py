"""Column-expression helpers built only from ``pyspark.sql.functions``."""

from starloom.functions.columns import (
    arrival_struct,
    clinical_date,
    extract_date,
    null_safe_equal,
    strict_date,
)

__all__ = ["arrival_struct", "clinical_date", "extract_date", "null_safe_equal", "strict_date"]
