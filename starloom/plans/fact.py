"""The fact table of the hospital star.

The fact pairs, per patient, every medical record with every patient row,
imaging result, lab result and trial enrolment (the latter joined to the trial
registry).  All joins are inner; keys match when equal as stored or, by
default, both ``NULL``; nothing is de-duplicated, so repeated inputs multiply.

Plan shape: the four patient-keyed joins share one key, so each input is
shuffled once on it and every later sort-merge join reuses that partitioning.
Enrolments meet the registry first (the registry is one row per trial, so
that join never multiplies), and only the columns the fact keeps are read.

Skew: the fact grows as a per-patient product, and adaptive skew handling
only sees shuffle input sizes, so a patient whose combinations are too many
for one task is split by :func:`split_join`: that patient's combinations are
cut into a grid of cells, each input spread along its own axis, and every
combination is still produced exactly once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import null_safe_equal
from starloom.operators.joins import inner_join, suffix_clashes
from starloom.plans.hospital import (
    FACT_COLUMNS,
    FACT_JOIN_ORDER,
    FACT_SOURCES,
    PATIENT_CHAIN,
    PATIENT_KEY,
    TABLE_COLUMNS,
    TRIAL_KEY,
)

# Name of each patient-keyed input's per-patient row count.
COUNT_COLUMNS = {
    "medical_records": "n_records",
    "patients": "n_patient_rows",
    "imaging_results": "n_images",
    "lab_results": "n_labs",
    "trial_participants": "n_trial_matches",
}

# Join steps after the first input, as (right table, key).
CHAIN_STEPS: tuple[tuple[str, str], ...] = (
    ("patients", PATIENT_KEY),
    ("imaging_results", PATIENT_KEY),
    ("lab_results", PATIENT_KEY),
    ("trial_participants", PATIENT_KEY),
    ("clinical_trials", TRIAL_KEY),
)

# Result rows that one task may produce, about.  It passes them on one by one and holds none.
ROWS_PER_TASK = 20_000_000
# Input rows that one task of the joins may read, about.
_INPUT_ROWS_PER_TASK = 2_000_000

_PLACE = "__sl_place"


def with_place(table: DataFrame) -> DataFrame:
    """Number the rows of a table as it is read, before anything shuffles them.

    A task that runs again, after its executor was lost, reads the same rows in
    the same order and so gives them the same numbers.  Joins keep no such order.
    """
    return table if _PLACE in table.columns else table.withColumn(_PLACE, F.monotonically_increasing_id())


def _placed(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    return with_place(table).select(*columns, _PLACE)


def with_trials(enrolments: DataFrame, registry: DataFrame, null_safe: bool) -> DataFrame:
    """Enrolments with their registered trials; the pair's place is that of both rows."""
    joined = inner_join(enrolments, registry, TRIAL_KEY, null_safe=null_safe)
    both = [f"{_PLACE}_x", f"{_PLACE}_y"]
    return joined.withColumn(_PLACE, F.xxhash64(*both)).drop(*both)


def join_chain(
    tables: Mapping[str, DataFrame],
    steps: int = len(CHAIN_STEPS),
    null_safe: bool = True,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """The first ``steps`` joins of the fact chain, with every business column.

    Starts from medical records and joins, left to right, patients, imaging
    results, lab results and trial enrolments on ``patient_id`` and then the
    trial registry on ``trial_id``.  Clashing non-key names get ``_x`` and
    ``_y`` (the two ``result_id`` columns).  This is the wide, unpruned form
    of the fact, for inspecting each step.  Enrolments meet the registry before
    they multiply, and patients with many combinations are split as in
    :func:`split_join`.
    """
    inputs = {t: _placed(tables[t], TABLE_COLUMNS[t]) for t in TABLE_COLUMNS}
    parts = {t: inputs[t] for t in PATIENT_CHAIN[: steps + 1]}
    if "lab_results" in parts:
        places = {f"{_PLACE}_x": _PLACE, f"{_PLACE}_y": _PLACE}
        both = suffix_clashes(parts["imaging_results"], parts["lab_results"], PATIENT_KEY)
        parts["imaging_results"], parts["lab_results"] = (p.withColumnsRenamed(places) for p in both)
    if steps == len(CHAIN_STEPS):
        parts["trial_participants"] = with_trials(parts["trial_participants"], inputs["clinical_trials"], null_safe)
    return split_join(list(parts.values()), null_safe=null_safe, rows_per_task=rows_per_task)


def fact_parts(
    tables: Mapping[str, DataFrame], null_safe: bool = True
) -> dict[str, DataFrame]:
    """The five patient-keyed inputs of the fact, cut to the columns it keeps.

    Enrolments are joined to the registry first, so the fifth part is
    "enrolment with its registered trial".
    """
    parts = _placed_parts(tables, null_safe)
    return {t: part.drop(_PLACE) for t, part in parts.items()}


def _placed_parts(tables: Mapping[str, DataFrame], null_safe: bool) -> dict[str, DataFrame]:
    cut = {t: _placed(tables[t], cols) for t, cols in FACT_SOURCES.items()}
    parts = {t: cut[t] for t in PATIENT_CHAIN[:-1]}
    parts["trial_participants"] = with_trials(cut["trial_participants"], cut["clinical_trials"], null_safe).drop(TRIAL_KEY)
    return parts


def _join_all(parts: Sequence[DataFrame], null_safe: bool) -> DataFrame:
    return reduce(lambda left, right: inner_join(left, right, PATIENT_KEY, null_safe=null_safe), parts)


def build_fact(tables: Mapping[str, DataFrame], null_safe: bool = True) -> DataFrame:
    """The fact table: 14 label columns, one row per matching combination.

    One plan that runs no job of its own, so it also serves streams; a patient
    with very many combinations stays in one task (see :func:`salted_fact`).

    The inputs join in :data:`FACT_JOIN_ORDER`, smallest per-patient count
    first, so intermediate results never outgrow the fact.
    """
    parts = fact_parts(tables, null_safe)
    return _join_all([parts[t] for t in FACT_JOIN_ORDER], null_safe).select(*FACT_COLUMNS)


def fanout_by_patient(tables: Mapping[str, DataFrame], null_safe: bool = True) -> DataFrame:
    """Per patient of medical records, the row counts feeding the fact and their product.

    Each count is a partial aggregation on one input, so this costs one
    column-pruned scan per input and shuffles one row per patient and task.
    ``NULL`` patient ids form one group; with ``null_safe`` it is joined to the
    other inputs' ``NULL`` group.
    """
    parts = fact_parts(tables, null_safe)
    names = COUNT_COLUMNS
    counts = {
        t: parts[t].groupBy(PATIENT_KEY).agg(F.count(F.lit(1)).alias(n)) for t, n in names.items()
    }
    result = counts["medical_records"]
    for t in PATIENT_CHAIN[1:]:
        right = counts[t].withColumnRenamed(PATIENT_KEY, "__sl_pid")
        cond = (
            F.col(PATIENT_KEY).eqNullSafe(F.col("__sl_pid"))
            if null_safe
            else F.col(PATIENT_KEY) == F.col("__sl_pid")
        )
        result = result.join(right, cond, "left").drop("__sl_pid")
    filled = result.select(
        PATIENT_KEY, *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names.values()]
    )
    product = F.lit(1).cast("long")
    for n in names.values():
        product = product * F.col(n)
    return filled.withColumn("fact_rows", product)


_KEY = "__sl_key"
_HOT = "__sl_hot"
_BUCKET = "__sl_bucket"
_SHARES = "__sl_shares"
# Enough doublings to split any long-range count down to one row per share.
_MAX_DOUBLINGS = 64


def _shares(counts: list, target: int):
    """Per-input share counts whose cell product stays within ``target`` rows.

    Starting from one share each, repeatedly double the share of the input
    with the most rows per share (never beyond its row count) until the
    product of rows per share is at most ``target``.  Runs as one Spark
    ``aggregate`` expression per heavy patient.
    """
    n = len(counts)
    init = F.array(*[F.lit(1).cast("long") for _ in range(n)])

    def rows_per_share(acc, i):
        return F.try_divide(counts[i].cast("double"), acc[i].cast("double"))

    def step(acc, _):
        per = [rows_per_share(acc, i) for i in range(n)]
        product = per[0]
        for p in per[1:]:
            product = product * p
        # Largest rows-per-share among inputs that can still be split.
        splittable = [F.when(acc[i] < counts[i], per[i]).otherwise(F.lit(0.0)) for i in range(n)]
        best = F.greatest(*splittable)
        done = (product <= F.lit(float(target))) | (best <= F.lit(1.0))
        chosen = F.array_position(F.array(*splittable), best)
        grown = F.array(
            *[
                F.when(chosen == F.lit(i + 1), F.least(acc[i] * 2, counts[i])).otherwise(acc[i])
                for i in range(n)
            ]
        )
        return F.when(done, acc).otherwise(grown)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_MAX_DOUBLINGS)), init, step)


def _combinations(parts: Sequence[DataFrame], null_safe: bool) -> DataFrame:
    """Per patient that all ``parts`` know: ``counts``, its rows in each, and ``fact_rows``, their product."""
    counts = [p.groupBy(PATIENT_KEY).agg(F.count(F.lit(1)).alias(f"n{i}")) for i, p in enumerate(parts)]
    each = [F.col(f"n{i}") for i in range(len(parts))]
    product = reduce(mul, [n.cast("double") for n in each])
    return _join_all(counts, null_safe).select(PATIENT_KEY, F.array(*each).alias("counts"), product.alias("fact_rows"))


def _with_shares(combinations: DataFrame, n_parts: int, rows_per_task: int) -> DataFrame:
    counts = [F.col("counts")[i] for i in range(n_parts)]
    heavy = combinations.filter(F.col("fact_rows") > rows_per_task)
    return heavy.select(PATIENT_KEY, "fact_rows", _shares(counts, rows_per_task).alias("shares"))


def heavy_patients(
    tables: Mapping[str, DataFrame], rows_per_task: int, null_safe: bool = True
) -> DataFrame:
    """Patients with more than ``rows_per_task`` fact rows, and their grid shares.

    Columns: ``patient_id``, ``fact_rows`` and ``shares``, the number of
    parts each input is cut into, in :data:`FACT_JOIN_ORDER`; the product of
    rows per share is at most ``rows_per_task`` unless an input cannot be cut
    further (one row per share).
    """
    parts = fact_parts(tables, null_safe)
    found = _combinations([parts[t] for t in FACT_JOIN_ORDER], null_safe)
    return _with_shares(found, len(FACT_JOIN_ORDER), rows_per_task)


def _cells(part: DataFrame, axis: int, axes: int, heavy: DataFrame, null_safe: bool) -> DataFrame:
    """``part`` with a cell number; rows of heavy patients are copied to every cell they belong to."""
    # Rows that are alike in all values differ in their place, so they spread as well.
    values = [c for c in part.columns if c != _PLACE]
    tagged = part.join(heavy, null_safe_equal(F.col(PATIENT_KEY), F.col(_HOT), null_safe), "left")
    shares = F.coalesce(F.col(_SHARES), F.array(*[F.lit(1).cast("long")] * axes))

    def stride(j: int, share_counts):
        # Cells are numbered in mixed radix over the axes, axis 0 lowest.
        return reduce(mul, [share_counts[k] for k in range(j)], F.lit(1).cast("long"))

    coordinate = F.pmod(F.xxhash64(*part.columns), shares[axis])
    copies = tagged.select(*values, shares.alias(_SHARES), (coordinate * stride(axis, shares)).alias(_BUCKET))
    # A row goes to every cell with its coordinate on its own axis: one
    # explode per other axis, each over that axis's share count only.
    for j in range(axes):
        if j == axis:
            continue
        digits = F.explode(F.sequence(F.lit(0).cast("long"), F.col(_SHARES)[j] - 1))
        copies = copies.select(*values, _SHARES, _BUCKET, digits.alias("__sl_digit")).select(
            *values, _SHARES, (F.col(_BUCKET) + F.col("__sl_digit") * stride(j, F.col(_SHARES))).alias(_BUCKET)
        )
    return copies.select(*values, _BUCKET)


def split_join(
    parts: Sequence[DataFrame],
    null_safe: bool = True,
    rows_per_task: int = ROWS_PER_TASK,
    broadcast_limit: int = 100_000,
    counted: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Inner join of all ``parts`` on ``patient_id``, heavy patients spread over many tasks.

    A patient is heavy when its combination count exceeds ``rows_per_task``.
    Its combinations form a grid with one axis per part; each part gets a
    number of shares along its axis so that one grid cell holds at most about
    ``rows_per_task`` combinations.  A row takes a coordinate on its own axis
    from a hash of its values and its place and is copied to every cell with
    that coordinate, so each combination is produced in exactly one cell, also
    when tasks of lost executors run again and meet their rows in another order.
    Cells are joined on (patient, cell), spreading the patient over as many
    tasks as its size needs; ordinary patients keep one cell and no copies.

    The heavy-patient plan has at most ``total_rows / rows_per_task`` rows.
    It is broadcast only when counted within ``broadcast_limit`` rows and is
    shuffle-joined beyond that.  The joins run in as many tasks as the number
    of combinations asks for, since Spark would choose by the far smaller
    inputs.

    Column names other than the key must differ between parts.  ``counted``
    may name cheaper tables with the same number of rows per patient.
    """
    found = _combinations(counted or parts, null_safe)
    input_rows = F.aggregate("counts", F.lit(0).cast("long"), lambda n, c: n + c)
    sizes = found.agg(
        F.coalesce(F.sum("fact_rows"), F.lit(0.0)).alias("all"),
        F.coalesce(F.sum(input_rows), F.lit(0)).alias("input"),
        F.count_if(F.col("fact_rows") > rows_per_task).alias("heavy"),
    ).first()
    needed = max(sizes["all"] / rows_per_task, sizes["input"] / _INPUT_ROWS_PER_TASK)
    tasks = max(found.sparkSession.sparkContext.defaultParallelism, int(needed) + 1)
    columns = [c for c in parts[0].columns if c != _PLACE]
    columns += [c for part in parts[1:] for c in part.columns if c not in (PATIENT_KEY, _PLACE)]
    on = [_KEY]
    if sizes["heavy"]:
        heavy = _with_shares(found, len(parts), rows_per_task).select(F.col(PATIENT_KEY).alias(_HOT), F.col("shares").alias(_SHARES))
        if sizes["heavy"] <= broadcast_limit:
            heavy = F.broadcast(heavy)
        parts = [_cells(part, axis, len(parts), heavy, null_safe) for axis, part in enumerate(parts)]
        on = [_KEY, _BUCKET]
    # One plain column to join on, which tells NULL from every text: the joins
    # then keep the partitioning, and its number of tasks, that is set here.
    key = F.concat(F.lit("="), F.col(PATIENT_KEY))
    first, *others = [part.drop(_PLACE).withColumn(_KEY, F.coalesce(key, F.lit("")) if null_safe else key) for part in parts]
    result = first.repartition(tasks, *on)
    for other in others:
        result = result.join(other.drop(PATIENT_KEY), on)
    return result.select(*columns)


def salted_fact(
    tables: Mapping[str, DataFrame],
    rows_per_task: int = ROWS_PER_TASK,
    null_safe: bool = True,
    counted: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """The fact table with heavy patients spread over many tasks (see :func:`split_join`).

    ``counted`` may give the tables from which ``tables`` were derived row by
    row, so that counting does not repeat the derivation.  Tables derived by joins
    should have been through :func:`with_place` before.
    """
    parts = _placed_parts(tables, null_safe)
    sizes = fact_parts(counted, null_safe) if counted else parts
    order = FACT_JOIN_ORDER
    joined = split_join([parts[t] for t in order], null_safe, rows_per_task, counted=[sizes[t] for t in order])
    return joined.select(*FACT_COLUMNS)
