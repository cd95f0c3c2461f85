"""Column, distinct and key jobs over the raw tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.distinct import distinct_rows as distinct_op
from starloom.operators.keys import first_appearance_key, row_key
from starloom.operators.mapping import apply_mapping as mapping_op
from starloom.operators.mapping import project_columns as project_op
from starloom.operators.mapping import rename_columns as rename_op
from starloom.plans.hospital import ARRIVAL_ORDER, DIMENSIONS
from starloom.sources.tables import read_raw_table, read_raw_tables

# Encounter view of medical records: ids and labels kept as text, the two
# dates converted, medications and arrival columns dropped.
ENCOUNTER_MAPPING = (
    ("record_id", "string", "encounter_id", "string"),
    ("patient_id", "string", "patient_id", "string"),
    ("admission_date", "string", "admission_date", "date"),
    ("discharge_date", "string", "discharge_date", "date"),
    ("diagnosis", "string", "diagnosis", "string"),
    ("treatment_description", "string", "treatment", "string"),
)


def apply_mapping_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Medical records mapped to the encounter view by a declared mapping list."""
    return mapping_op(read_raw_table(spark, root, "medical_records"), ENCOUNTER_MAPPING)


def project_lab_columns(spark: SparkSession, root: str) -> DataFrame:
    """Lab results cut to test_name, patient_id, test_date, every row kept."""
    return project_op(read_raw_table(spark, root, "lab_results"), ["test_name", "patient_id", "test_date"])


def rename_enrolment_columns(spark: SparkSession, root: str) -> DataFrame:
    """Trial enrolments with enrollment_date and participant_status renamed."""
    return rename_op(
        read_raw_table(spark, root, "trial_participants"),
        {"enrollment_date": "enrolled_on", "participant_status": "status"},
    )


def distinct_patient_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (patient_id, diagnosis) pairs of medical records, compared exactly."""
    return distinct_op(read_raw_table(spark, root, "medical_records"), ["patient_id", "diagnosis"])


def lab_row_key(spark: SparkSession, root: str) -> DataFrame:
    """Every lab result with ``row_key`` 1..N in arrival order (the largest table)."""
    return row_key(read_raw_table(spark, root, "lab_results"), list(ARRIVAL_ORDER), "row_key")


def enrolment_row_key_zero_based(spark: SparkSession, root: str) -> DataFrame:
    """Every enrolment preceded by ``row_key`` 0..N-1 in arrival order."""
    return row_key(
        read_raw_table(spark, root, "trial_participants"),
        list(ARRIVAL_ORDER),
        "row_key",
        start=0,
        first=True,
    )


def patient_diagnosis_key(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (patient_id, diagnosis) pairs keyed 1..N by their first row.

    The dimension rule at a size where numbering must scale: the pairs are
    numbered without ever gathering them in one task.
    """
    return first_appearance_key(
        read_raw_table(spark, root, "medical_records"),
        ["patient_id", "diagnosis"],
        ARRIVAL_ORDER,
        "pair_id",
    )


def approx_dimension_cardinality(
    spark: SparkSession, root: str, lg_config_k: int = 14
) -> DataFrame:
    """Estimated member count of each of the seven dimensions, without building them.

    Each member combination is reduced to a 64-bit hash (``xxhash64``, in
    generated code; a flag for each ``NULL`` is hashed too, so a ``NULL``
    member counts like any other), and the hashes feed a DataSketches
    HLL sketch (``hll_sketch_agg``) of ``2**lg_config_k`` buckets: constant
    work per row, relative error about ``1.04 / sqrt(2**lg_config_k)`` (0.8%
    at the default).  Dimensions sharing a source are sketched in one scan of
    it, and sketches merge map-side, so nothing proportional to the data is
    shuffled.
    """
    tables = read_raw_tables(spark, root)
    by_source: dict[str, list] = {}
    for spec in DIMENSIONS:
        by_source.setdefault(spec.source, []).append(spec)
    parts = []
    for source, specs in by_source.items():
        aggs = [
            F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*spec.members, *[F.isnull(c) for c in spec.members]), lg_config_k)).alias(spec.name)
            for spec in specs
        ]
        row = tables[source].agg(*aggs)
        stacked = F.stack(
            F.lit(len(specs)),
            *[x for spec in specs for x in (F.lit(spec.name), F.col(spec.name))],
        )
        parts.append(
            row.select(stacked.alias("dimension", "estimated_members")).select(
                "dimension", F.col("estimated_members").cast("double")
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


APPLY_MAPPING_ENCOUNTERS_SQL = """
SELECT record_id AS encounter_id, patient_id,
       CASE WHEN regexp_full_match(admission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(admission_date, '%Y-%m-%d')::DATE END AS admission_date,
       CASE WHEN regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(discharge_date, '%Y-%m-%d')::DATE END AS discharge_date,
       diagnosis, treatment_description AS treatment
FROM medical_records
"""

PROJECT_LAB_COLUMNS_SQL = "SELECT test_name, patient_id, test_date FROM lab_results"

RENAME_ENROLMENT_COLUMNS_SQL = """
SELECT participant_id, trial_id, patient_id, enrollment_date AS enrolled_on,
       participant_status AS status, src_file, src_row
FROM trial_participants
"""

DISTINCT_PATIENT_DIAGNOSES_SQL = "SELECT DISTINCT patient_id, diagnosis FROM medical_records"

PATIENT_DIAGNOSIS_KEY_SQL = """
SELECT patient_id, diagnosis, row_number() OVER (ORDER BY first_row) AS pair_id
FROM (SELECT patient_id, diagnosis, min((src_file, src_row)) AS first_row
      FROM medical_records GROUP BY patient_id, diagnosis)
"""

# Rows tying on (src_file, src_row) are exact copies, so any numbering of a
# tie gives the same multiset of rows.
LAB_ROW_KEY_SQL = """
SELECT result_id, patient_id, test_name, test_date, test_result, reference_range,
       src_file, src_row, row_number() OVER (ORDER BY src_file, src_row) AS row_key
FROM lab_results
"""

ENROLMENT_ROW_KEY_ZERO_BASED_SQL = """
SELECT row_number() OVER (ORDER BY src_file, src_row) - 1 AS row_key,
       participant_id, trial_id, patient_id, enrollment_date, participant_status, src_file, src_row
FROM trial_participants
"""
