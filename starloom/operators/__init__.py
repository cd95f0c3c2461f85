"""General DataFrame operators; nothing here knows the hospital model."""

from starloom.operators.distinct import distinct_rows
from starloom.operators.history import versions
from starloom.operators.joins import anti_join, inner_join, suffix_clashes
from starloom.operators.keys import first_appearance_key, gapless_key, row_key
from starloom.operators.merge import latest_rows, merge_latest, read_merged

__all__ = [
    "anti_join",
    "distinct_rows",
    "first_appearance_key",
    "gapless_key",
    "inner_join",
    "latest_rows",
    "merge_latest",
    "read_merged",
    "row_key",
    "suffix_clashes",
    "versions",
]
