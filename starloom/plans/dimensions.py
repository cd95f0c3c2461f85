"""Dimensions of the hospital star.

Every keyed dimension is the distinct member combinations of one raw table,
numbered from 1 without gaps in order of each member's first row (arrival
order: extract file, then record number).  Values compare exactly -- case,
spaces and Unicode form matter -- and ``NULL`` is a member of its own.  Keys
are renumbered on every build and do not depend on how the input is split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.distinct import distinct_rows
from starloom.operators.joins import inner_join
from starloom.operators.keys import first_appearance_key
from starloom.plans.hospital import (
    ARRIVAL_ORDER,
    DIMENSION_BY_NAME,
    DIMENSIONS,
    KEYED_DIMENSIONS,
    DimensionSpec,
)

_MEMBER = "__sl_member"
# Members of a dimension that is sent to every task, at most.
BROADCAST_MEMBERS = 100_000


def build_dimension(
    source: DataFrame,
    spec: DimensionSpec,
    order_by: Sequence[str] = ARRIVAL_ORDER,
    start: int = 1,
    key_first: bool = False,
) -> DataFrame:
    """One dimension from its source table.

    A spec without a key gives the distinct member rows (the patient
    dimension).  Otherwise members get a gapless key from ``start`` in order
    of first appearance; ``key_first`` puts the key before the members.
    """
    if spec.key is None:
        return distinct_rows(source, spec.members)
    return first_appearance_key(
        source, spec.members, order_by, spec.key, start=start, first=key_first
    )


def build_dimensions(
    tables: Mapping[str, DataFrame],
    order_by: Sequence[str] = ARRIVAL_ORDER,
    specs: Sequence[DimensionSpec] = DIMENSIONS,
) -> dict[str, DataFrame]:
    """All dimensions named in ``specs``, keyed by dimension name."""
    return {s.name: build_dimension(tables[s.source], s, order_by) for s in specs}


def zero_based_dimensions(
    tables: Mapping[str, DataFrame], order_by: Sequence[str] = ARRIVAL_ORDER
) -> dict[str, DataFrame]:
    """The keyed dimensions with keys from 0 placed before the members."""
    return {
        s.name: build_dimension(tables[s.source], s, order_by, start=0, key_first=True)
        for s in KEYED_DIMENSIONS
    }


def stack_dimensions(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """One long table of keyed dimensions: (dimension, member_id, members).

    ``dimension`` drops the ``_dimension`` suffix; ``members`` lists the
    member attribute values in the dimension's column order, ``NULL`` kept.
    """
    parts = []
    for name, df in dimensions.items():
        spec = DIMENSION_BY_NAME[name]
        parts.append(
            df.select(
                F.lit(name.removesuffix("_dimension")).alias("dimension"),
                F.col(spec.key).cast("long").alias("member_id"),
                F.array(*[F.col(c) for c in spec.members]).alias("members"),
            )
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked


def trial_key_map(
    clinical_trials: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Bridge from each registry ``trial_id`` to the trial dimension's key.

    Registry rows sharing all five attributes share a key.  The bridge joins
    registry rows to the keyed dimension on the five attributes, ``NULL``
    matching ``NULL``; a member repeated by many registry rows is one row on
    the dimension side, so adaptive skew handling can split the other side.
    """
    spec = DIMENSION_BY_NAME["trial_dimension"]
    members = list(spec.members)
    dimension = build_dimension(clinical_trials, spec, order_by)
    cond = None
    right = dimension.select(
        *[F.col(c).alias(f"{_MEMBER}_{i}") for i, c in enumerate(members)],
        F.col(spec.key).alias("trial_key"),
    )
    for i, c in enumerate(members):
        term = F.col(c).eqNullSafe(F.col(f"{_MEMBER}_{i}"))
        cond = term if cond is None else cond & term
    joined = clinical_trials.select("trial_id", *members).join(right, cond, "inner")
    return joined.select("trial_id", "trial_key")


def attach_key(
    df: DataFrame, dimension: DataFrame, label: str, key: str
) -> DataFrame:
    """Replace ``label`` in ``df`` by the dimension key of its exact text (NULL to NULL).

    A dimension counted within :data:`BROADCAST_MEMBERS` goes to every task, so
    ``df`` is not shuffled and a frequent label does not gather its rows.
    """
    renamed = dimension.select(F.col(label), F.col(key))
    if renamed.limit(BROADCAST_MEMBERS + 1).count() <= BROADCAST_MEMBERS:
        renamed = F.broadcast(renamed)
    joined = inner_join(df, renamed, label, null_safe=True)
    cols = [key if c == label else c for c in df.columns]
    return joined.select(*cols)
