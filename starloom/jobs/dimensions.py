"""Dimension jobs: each reads raw tables under ``root`` and returns one dimension.

Keys follow first appearance in arrival order (extract file, then record
number); members compare exactly and ``NULL`` is a member.  The ``*_SQL``
constants state each result in plain SQL over the raw tables, for checking
the Spark plans against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.dimensions import (
    build_dimension,
    stack_dimensions,
    trial_key_map as build_trial_key_map,
    zero_based_dimensions,
)
from starloom.plans.hospital import DIMENSION_BY_NAME, KEYED_DIMENSIONS
from starloom.session import new_work_dir
from starloom.sinks.files import write_parquet
from starloom.sources.tables import read_raw_table, read_raw_tables


def _dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    spec = DIMENSION_BY_NAME[name]
    return build_dimension(read_raw_table(spark, root, spec.source), spec)


def patient_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patient rows over the eight attributes; no generated key.

    A patient sent again with a new address keeps two rows; exact repeats
    collapse.  This is the table of the single-table delivery.
    """
    return _dimension(spark, root, "patient_dimension")


def diagnosis_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct diagnoses of medical records with ``diagnosis_id`` from 1."""
    return _dimension(spark, root, "diagnosis_dimension")


def treatment_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (treatment_description, prescribed_medications) pairs with ``treatment_id``.

    Medication lists are kept whole, never split.
    """
    return _dimension(spark, root, "treatment_dimension")


def imaging_type_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct imaging types with ``imaging_type_id``."""
    return _dimension(spark, root, "imaging_type_dimension")


def test_type_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lab test names with ``test_type_id``."""
    return _dimension(spark, root, "test_type_dimension")


def participant_status_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct enrolment statuses with ``participant_status_id``."""
    return _dimension(spark, root, "participant_status_dimension")


def trial_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trials by their five attributes, with a new integer ``trial_id``.

    The registry's UUID is dropped first, so trials repeating another's
    attributes under a new id collapse; trials ending before they start pass
    through unchanged.
    """
    return _dimension(spark, root, "trial_dimension")


def trial_key_map(spark: SparkSession, root: str) -> DataFrame:
    """Registry ``trial_id`` to ``trial_key``, the trial dimension's key of its attributes."""
    return build_trial_key_map(read_raw_table(spark, root, "clinical_trials"))


def star_dimensions_zero_based(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The six keyed dimensions with keys from 0, key first, as one long table.

    Each dimension is also written as its own Parquet table under ``out``
    (a new folder in the shared work area by default), key column first.
    Returns (dimension, member_id, members) read back from those tables.
    """
    tables = read_raw_tables(spark, root)
    dims = zero_based_dimensions(tables)
    out = out or new_work_dir(spark, "dimensions-zero-based")
    written = {}
    for name, df in dims.items():
        path = f"{out}/{name}"
        write_parquet(df, path)
        written[name] = spark.read.parquet(path)
    return stack_dimensions(written)


def _dimension_sql(table: str, members: tuple[str, ...], key: str, start: int = 1) -> str:
    cols = ", ".join(members)
    return (
        f"SELECT {cols}, row_number() OVER (ORDER BY first_row) - 1 + {start} AS {key} "
        f"FROM (SELECT {cols}, min((src_file, src_row)) AS first_row FROM {table} GROUP BY {cols})"
    )


PATIENT_DIMENSION_SQL = (
    "SELECT DISTINCT patient_id, first_name, last_name, date_of_birth, gender, ethnicity, "
    "address, contact_number FROM patients"
)
DIAGNOSIS_DIMENSION_SQL = _dimension_sql("medical_records", ("diagnosis",), "diagnosis_id")
TREATMENT_DIMENSION_SQL = _dimension_sql(
    "medical_records", ("treatment_description", "prescribed_medications"), "treatment_id"
)
IMAGING_TYPE_DIMENSION_SQL = _dimension_sql("imaging_results", ("imaging_type",), "imaging_type_id")
TEST_TYPE_DIMENSION_SQL = _dimension_sql("lab_results", ("test_name",), "test_type_id")
PARTICIPANT_STATUS_DIMENSION_SQL = _dimension_sql(
    "trial_participants", ("participant_status",), "participant_status_id"
)
TRIAL_DIMENSION_SQL = _dimension_sql(
    "clinical_trials",
    ("trial_name", "principal_investigator", "start_date", "end_date", "trial_description"),
    "trial_id",
)
TRIAL_KEY_MAP_SQL = f"""
SELECT c.trial_id, d.trial_id AS trial_key
FROM clinical_trials c
JOIN ({TRIAL_DIMENSION_SQL}) d
  ON c.trial_name IS NOT DISTINCT FROM d.trial_name
 AND c.principal_investigator IS NOT DISTINCT FROM d.principal_investigator
 AND c.start_date IS NOT DISTINCT FROM d.start_date
 AND c.end_date IS NOT DISTINCT FROM d.end_date
 AND c.trial_description IS NOT DISTINCT FROM d.trial_description
"""


def _stacked_sql() -> str:
    parts = []
    for spec in KEYED_DIMENSIONS:
        inner = _dimension_sql(spec.source, spec.members, spec.key, start=0)
        members = ", ".join(spec.members)
        short = spec.name.removesuffix("_dimension")
        parts.append(
            f"SELECT '{short}' AS dimension, {spec.key} AS member_id, [{members}] AS members "
            f"FROM ({inner})"
        )
    return "\nUNION ALL\n".join(parts)


STAR_DIMENSIONS_ZERO_BASED_SQL = _stacked_sql()
