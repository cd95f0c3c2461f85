"""The hospital model: declared input schemas, dimension specs and the fact spec.

The model is plain data handed to the general operators, so the same
operators serve any other star schema.  Column names and their order are the
ones the hospital extracts carry; every business column is text and is never
parsed, so dates, lab values and ids keep their exact extract spelling.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Business columns of the six raw extracts, in file order.
TABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "clinical_trials": (
        "trial_id", "trial_name", "principal_investigator", "start_date", "end_date",
        "trial_description",
    ),
    "imaging_results": (
        "result_id", "patient_id", "imaging_type", "imaging_date", "image_url", "findings",
    ),
    "lab_results": (
        "result_id", "patient_id", "test_name", "test_date", "test_result", "reference_range",
    ),
    "medical_records": (
        "record_id", "patient_id", "admission_date", "discharge_date", "diagnosis",
        "treatment_description", "prescribed_medications",
    ),
    "patients": (
        "patient_id", "first_name", "last_name", "date_of_birth", "gender", "ethnicity",
        "address", "contact_number",
    ),
    "trial_participants": (
        "participant_id", "trial_id", "patient_id", "enrollment_date", "participant_status",
    ),
}

TABLES = tuple(TABLE_COLUMNS)

# Where a row sat in its extract: file name, then record number inside the file.
# Sorting by these gives the order of arrival.
SOURCE_FILE = "src_file"
SOURCE_ROW = "src_row"
ARRIVAL_ORDER = (SOURCE_FILE, SOURCE_ROW)


def business_schema(table: str) -> T.StructType:
    """Declared schema of an extract file: every business column as nullable text."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in TABLE_COLUMNS[table]])


def raw_schema(table: str) -> T.StructType:
    """Schema of a raw table: business columns, then the extract file and record number."""
    return T.StructType(
        list(business_schema(table).fields)
        + [
            T.StructField(SOURCE_FILE, T.StringType(), True),
            T.StructField(SOURCE_ROW, T.LongType(), True),
        ]
    )


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension: distinct combinations of ``members`` taken from ``source``.

    ``key`` names the generated surrogate key; ``None`` means the dimension
    carries no key (the patient dimension).
    """

    name: str
    source: str
    members: tuple[str, ...]
    key: str | None


DIMENSIONS: tuple[DimensionSpec, ...] = (
    DimensionSpec("patient_dimension", "patients", TABLE_COLUMNS["patients"], None),
    DimensionSpec("diagnosis_dimension", "medical_records", ("diagnosis",), "diagnosis_id"),
    DimensionSpec(
        "treatment_dimension",
        "medical_records",
        ("treatment_description", "prescribed_medications"),
        "treatment_id",
    ),
    DimensionSpec("imaging_type_dimension", "imaging_results", ("imaging_type",), "imaging_type_id"),
    DimensionSpec("test_type_dimension", "lab_results", ("test_name",), "test_type_id"),
    DimensionSpec(
        "trial_dimension",
        "clinical_trials",
        ("trial_name", "principal_investigator", "start_date", "end_date", "trial_description"),
        "trial_id",
    ),
    DimensionSpec(
        "participant_status_dimension",
        "trial_participants",
        ("participant_status",),
        "participant_status_id",
    ),
)

DIMENSION_BY_NAME = {d.name: d for d in DIMENSIONS}
KEYED_DIMENSIONS = tuple(d for d in DIMENSIONS if d.key is not None)

# The fact chain: medical records joined, on patient_id, with patients, imaging
# results, lab results and trial enrolments; enrolments reach the registry on
# trial_id.  The fact keeps these 14 label columns, in this order.
PATIENT_KEY = "patient_id"
TRIAL_KEY = "trial_id"
FACT_COLUMNS: tuple[str, ...] = (
    "record_id", "patient_id", "diagnosis", "treatment_description", "imaging_type",
    "test_name", "test_result", "trial_name", "participant_status", "admission_date",
    "discharge_date", "imaging_date", "test_date", "enrollment_date",
)

# Which input each fact column comes from.
FACT_SOURCES: dict[str, tuple[str, ...]] = {
    "medical_records": (
        "record_id", "patient_id", "diagnosis", "treatment_description", "admission_date",
        "discharge_date",
    ),
    "patients": ("patient_id",),
    "imaging_results": ("patient_id", "imaging_type", "imaging_date"),
    "lab_results": ("patient_id", "test_name", "test_result", "test_date"),
    "trial_participants": ("patient_id", "trial_id", "participant_status", "enrollment_date"),
    "clinical_trials": ("trial_id", "trial_name"),
}

# The patient-keyed inputs, in the order the step-by-step join views show them.
PATIENT_CHAIN: tuple[str, ...] = (
    "medical_records", "patients", "imaging_results", "lab_results", "trial_participants",
)

# Order in which the fact joins them: fewest rows per patient and most
# selective first (enrolments cover about half the patients, imaging about
# three in five), largest last, so patients that drop out are dropped before
# the large inputs multiply their rows.  Inner joins commute, so the result
# is the same.
FACT_JOIN_ORDER: tuple[str, ...] = (
    "trial_participants", "patients", "imaging_results", "medical_records", "lab_results",
)
