"""Join and fact jobs over the raw tables under ``root``.

The join jobs expose each step of the fact chain with every business column;
the fact jobs build the 14-column fact, a strict-key variant, a keyed variant
and two reports that make the fact's size and silent losses visible.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import anti_join, inner_join
from starloom.plans.dimensions import attach_key, build_dimension
from starloom.jobs.dimensions import (
    DIAGNOSIS_DIMENSION_SQL,
    IMAGING_TYPE_DIMENSION_SQL,
    PARTICIPANT_STATUS_DIMENSION_SQL,
    TEST_TYPE_DIMENSION_SQL,
)
from starloom.plans.fact import fanout_by_patient, join_chain, salted_fact, with_place
from starloom.plans.hospital import DIMENSION_BY_NAME, FACT_COLUMNS
from starloom.sources.tables import read_raw_table, read_raw_tables


def inner_join_enrolments_trials(spark: SparkSession, root: str) -> DataFrame:
    """Enrolments joined to the trial registry on ``trial_id``, ``NULL`` matching ``NULL``.

    All columns of both tables; the shared ``src_file`` and ``src_row`` come
    out as ``_x`` (enrolment) and ``_y`` (registry).
    """
    return inner_join(
        read_raw_table(spark, root, "trial_participants"),
        read_raw_table(spark, root, "clinical_trials"),
        "trial_id",
    )


def join_suffixes_images_patients(spark: SparkSession, root: str) -> DataFrame:
    """Imaging results joined to patients on ``patient_id``; shared names get ``_x``/``_y``."""
    return inner_join(
        read_raw_table(spark, root, "imaging_results"),
        read_raw_table(spark, root, "patients"),
        "patient_id",
    )


def join_records_patients(spark: SparkSession, root: str) -> DataFrame:
    """Medical records with patient demographics (14 columns)."""
    return join_chain(read_raw_tables(spark, root), steps=1)


def join_imaging(spark: SparkSession, root: str) -> DataFrame:
    """Previous step paired with every imaging result of the patient (19 columns)."""
    return join_chain(read_raw_tables(spark, root), steps=2)


def join_labs(spark: SparkSession, root: str) -> DataFrame:
    """Previous step paired with every lab result (24 columns, ``result_id_x``/``_y``)."""
    return join_chain(read_raw_tables(spark, root), steps=3)


def join_participants(spark: SparkSession, root: str) -> DataFrame:
    """Previous step paired with every trial enrolment of the patient (28 columns)."""
    return join_chain(read_raw_tables(spark, root), steps=4)


def join_trials(spark: SparkSession, root: str) -> DataFrame:
    """Previous step joined to the trial registry on the enrolment's ``trial_id`` (33 columns)."""
    return join_chain(read_raw_tables(spark, root), steps=5)


def fact_table(spark: SparkSession, root: str) -> DataFrame:
    """The star's fact: every per-patient combination, 14 label columns.

    Patients with more combinations than one task should produce are spread
    over a grid of cells (see :func:`starloom.plans.fact.salted_fact`).
    """
    return salted_fact(read_raw_tables(spark, root))


def fact_table_strict_keys(spark: SparkSession, root: str) -> DataFrame:
    """The fact with SQL equality on keys: ``NULL`` patient or trial ids match nothing."""
    return salted_fact(read_raw_tables(spark, root), null_safe=False)


def fact_with_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with diagnosis, imaging type, test name and status replaced by their keys.

    Keys are attached to the five inputs before the fact multiplies them, so
    each dimension lookup runs once per input row rather than once per fact
    row; the lookups are on exact text with ``NULL`` matching the ``NULL``
    member, so no row is lost or added.
    """
    tables = read_raw_tables(spark, root)
    labels = {
        "medical_records": "diagnosis_dimension",
        "imaging_results": "imaging_type_dimension",
        "lab_results": "test_type_dimension",
        "trial_participants": "participant_status_dimension",
    }

    def with_key(table: str) -> DataFrame:
        spec = DIMENSION_BY_NAME[labels[table]]
        label = spec.members[0]
        dimension = build_dimension(tables[table], spec)
        return attach_key(with_place(tables[table]), dimension, label, spec.key).withColumnRenamed(spec.key, label)

    # Numbering a dimension runs Spark jobs; the four run side by side.
    with ThreadPoolExecutor(max_workers=len(labels)) as pool:
        keyed = dict(tables) | dict(zip(labels, pool.map(with_key, labels)))
    fact = salted_fact(keyed, counted=tables)
    renames = {
        "diagnosis": "diagnosis_id",
        "imaging_type": "imaging_type_id",
        "test_name": "test_type_id",
        "participant_status": "participant_status_id",
    }
    return fact.select(
        *[F.col(c).alias(renames[c]) if c in renames else F.col(c) for c in FACT_COLUMNS]
    )


def fact_fanout_by_patient(spark: SparkSession, root: str) -> DataFrame:
    """Per patient: row counts of each fact input and the fact rows they produce."""
    return fanout_by_patient(read_raw_tables(spark, root))


def unmatched_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Enrolments whose ``trial_id`` names no registered trial (``NULL`` matching ``NULL``)."""
    enrolments = read_raw_table(spark, root, "trial_participants")
    registry = read_raw_table(spark, root, "clinical_trials")
    return anti_join(enrolments, registry, "trial_id").select(
        "participant_id", "trial_id", "patient_id", "participant_status", "src_file", "src_row"
    )


def _eq(a: str, b: str) -> str:
    return f"{a} IS NOT DISTINCT FROM {b}"


INNER_JOIN_ENROLMENTS_TRIALS_SQL = """
SELECT p.participant_id, p.trial_id, p.patient_id, p.enrollment_date, p.participant_status,
       p.src_file AS src_file_x, p.src_row AS src_row_x,
       c.trial_name, c.principal_investigator, c.start_date, c.end_date, c.trial_description,
       c.src_file AS src_file_y, c.src_row AS src_row_y
FROM trial_participants p JOIN clinical_trials c ON p.trial_id IS NOT DISTINCT FROM c.trial_id
"""

JOIN_SUFFIXES_IMAGES_PATIENTS_SQL = """
SELECT i.result_id, i.patient_id, i.imaging_type, i.imaging_date, i.image_url, i.findings,
       i.src_file AS src_file_x, i.src_row AS src_row_x,
       p.first_name, p.last_name, p.date_of_birth, p.gender, p.ethnicity, p.address,
       p.contact_number, p.src_file AS src_file_y, p.src_row AS src_row_y
FROM imaging_results i JOIN patients p ON i.patient_id IS NOT DISTINCT FROM p.patient_id
"""

_CHAIN_COLUMNS = [
    "m.record_id, m.patient_id, m.admission_date, m.discharge_date, m.diagnosis, "
    "m.treatment_description, m.prescribed_medications",
    "p.first_name, p.last_name, p.date_of_birth, p.gender, p.ethnicity, p.address, p.contact_number",
    "i.result_id AS {img_id}, i.imaging_type, i.imaging_date, i.image_url, i.findings",
    "l.result_id AS result_id_y, l.test_name, l.test_date, l.test_result, l.reference_range",
    "t.participant_id, t.trial_id, t.enrollment_date, t.participant_status",
    "c.trial_name, c.principal_investigator, c.start_date, c.end_date, c.trial_description",
]
_CHAIN_JOINS = [
    "FROM medical_records m",
    "JOIN patients p ON " + _eq("m.patient_id", "p.patient_id"),
    "JOIN imaging_results i ON " + _eq("m.patient_id", "i.patient_id"),
    "JOIN lab_results l ON " + _eq("m.patient_id", "l.patient_id"),
    "JOIN trial_participants t ON " + _eq("m.patient_id", "t.patient_id"),
    "JOIN clinical_trials c ON " + _eq("t.trial_id", "c.trial_id"),
]


def _chain_sql(steps: int) -> str:
    img_id = "result_id_x" if steps >= 3 else "result_id"
    cols = ",\n       ".join(c.format(img_id=img_id) for c in _CHAIN_COLUMNS[: steps + 1])
    return "SELECT " + cols + "\n" + "\n".join(_CHAIN_JOINS[: steps + 1])


JOIN_RECORDS_PATIENTS_SQL = _chain_sql(1)
JOIN_IMAGING_SQL = _chain_sql(2)
JOIN_LABS_SQL = _chain_sql(3)
JOIN_PARTICIPANTS_SQL = _chain_sql(4)
JOIN_TRIALS_SQL = _chain_sql(5)


def _fact_sql(op: str) -> str:
    def eq(a: str, b: str) -> str:
        return f"{a} {op} {b}"

    return f"""
SELECT m.record_id, m.patient_id, m.diagnosis, m.treatment_description, i.imaging_type,
       l.test_name, l.test_result, c.trial_name, t.participant_status, m.admission_date,
       m.discharge_date, i.imaging_date, l.test_date, t.enrollment_date
FROM medical_records m
JOIN patients p ON {eq("m.patient_id", "p.patient_id")}
JOIN imaging_results i ON {eq("m.patient_id", "i.patient_id")}
JOIN lab_results l ON {eq("m.patient_id", "l.patient_id")}
JOIN trial_participants t ON {eq("m.patient_id", "t.patient_id")}
JOIN clinical_trials c ON {eq("t.trial_id", "c.trial_id")}
"""


FACT_TABLE_SQL = _fact_sql("IS NOT DISTINCT FROM")
FACT_TABLE_STRICT_KEYS_SQL = _fact_sql("=")


def _keyed_fact_sql() -> str:
    return f"""
WITH f AS ({FACT_TABLE_SQL}),
     dd AS ({DIAGNOSIS_DIMENSION_SQL}),
     di AS ({IMAGING_TYPE_DIMENSION_SQL}),
     dt AS ({TEST_TYPE_DIMENSION_SQL}),
     ds AS ({PARTICIPANT_STATUS_DIMENSION_SQL})
SELECT f.record_id, f.patient_id, dd.diagnosis_id, f.treatment_description,
       di.imaging_type_id, dt.test_type_id, f.test_result, f.trial_name,
       ds.participant_status_id, f.admission_date, f.discharge_date, f.imaging_date,
       f.test_date, f.enrollment_date
FROM f
JOIN dd ON f.diagnosis IS NOT DISTINCT FROM dd.diagnosis
JOIN di ON f.imaging_type IS NOT DISTINCT FROM di.imaging_type
JOIN dt ON f.test_name IS NOT DISTINCT FROM dt.test_name
JOIN ds ON f.participant_status IS NOT DISTINCT FROM ds.participant_status
"""


FACT_WITH_DIMENSION_KEYS_SQL = _keyed_fact_sql()

FACT_FANOUT_BY_PATIENT_SQL = """
WITH r AS (SELECT patient_id, count(*) AS n FROM medical_records GROUP BY patient_id),
     p AS (SELECT patient_id, count(*) AS n FROM patients GROUP BY patient_id),
     i AS (SELECT patient_id, count(*) AS n FROM imaging_results GROUP BY patient_id),
     l AS (SELECT patient_id, count(*) AS n FROM lab_results GROUP BY patient_id),
     e AS (SELECT t.patient_id, count(*) AS n FROM trial_participants t
           JOIN clinical_trials c ON t.trial_id IS NOT DISTINCT FROM c.trial_id
           GROUP BY t.patient_id)
SELECT r.patient_id, r.n AS n_records, coalesce(p.n, 0) AS n_patient_rows,
       coalesce(i.n, 0) AS n_images, coalesce(l.n, 0) AS n_labs,
       coalesce(e.n, 0) AS n_trial_matches,
       r.n * coalesce(p.n, 0) * coalesce(i.n, 0) * coalesce(l.n, 0) * coalesce(e.n, 0) AS fact_rows
FROM r
LEFT JOIN p ON r.patient_id IS NOT DISTINCT FROM p.patient_id
LEFT JOIN i ON r.patient_id IS NOT DISTINCT FROM i.patient_id
LEFT JOIN l ON r.patient_id IS NOT DISTINCT FROM l.patient_id
LEFT JOIN e ON r.patient_id IS NOT DISTINCT FROM e.patient_id
"""

UNMATCHED_ENROLLMENTS_SQL = """
SELECT participant_id, trial_id, patient_id, participant_status, src_file, src_row
FROM trial_participants t
WHERE NOT EXISTS (SELECT 1 FROM clinical_trials c WHERE t.trial_id IS NOT DISTINCT FROM c.trial_id)
"""
