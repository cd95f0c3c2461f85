"""A hand-written hospital fixture that pins the star's rules on a few rows.

Rows are in arrival order; columns not listed hold the text 'x'.  The
values are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.hospital import TABLE_COLUMNS, raw_schema

# table -> (listed columns, rows in file order)
EDGE_ROWS = {
    "patients": (
        ("patient_id", "address"),
        [("P1", "Elm"), ("P1", "Elm"), ("P2", "Oak"), ("P2", "Ash"), ("P3", "Fir"), (None, "Yew"), ("P4", "Bay")],
    ),
    "medical_records": (
        ("record_id", "patient_id", "diagnosis", "treatment_description", "prescribed_medications"),
        [
            ("R1", "P1", "flu", "rest", "none"),
            ("R2", "P1", "asthma", "inhaler", "salbutamol"),
            ("R3", "P2", "flu", "rest", "aspirin"),
            ("R4", "P3", None, "rest", "none"),
            ("R5", None, "Flu", "rest", None),
            ("R6", "P4", None, "rest", None),
        ],
    ),
    "imaging_results": (
        ("result_id", "patient_id", "imaging_type"),
        [("I1", "P1", "XR"), ("I2", "P1", "CT"), ("I3", "P2", "XR"), ("I4", None, "MRI"), ("I5", "P4", "CT")],
    ),
    "lab_results": (
        ("result_id", "patient_id", "test_name"),
        [
            ("L1", "P1", "HbA1c"), ("L2", "P1", "CBC"), ("L3", "P1", "CBC"), ("L4", "P2", "CBC"),
            ("L5", "P3", "CBC"), ("L6", None, "CBC"), ("L7", "P4", "CBC"),
        ],
    ),
    "trial_participants": (
        ("participant_id", "trial_id", "patient_id", "participant_status"),
        [
            ("A1", "T1", "P1", "active"), ("A2", "T2", "P2", "withdrawn"), ("A3", "T1", "P3", "active"),
            ("A4", "T3", None, "active"), ("A5", "T9", "P4", "completed"),
        ],
    ),
    "clinical_trials": (
        ("trial_id", "trial_name"),
        [("T1", "zeta"), ("T2", "alpha"), ("T3", "zeta")],
    ),
}


def edge_tables(spark: SparkSession, files_per_table: int = 2) -> dict[str, DataFrame]:
    """The fixture as raw tables, rows spread over ``files_per_table`` extract files."""
    out = {}
    for table, (listed, data) in EDGE_ROWS.items():
        records = []
        for i, values in enumerate(data):
            row = dict(zip(listed, values))
            file_no = i * files_per_table // len(data)
            full = [row.get(c, "x") for c in TABLE_COLUMNS[table]]
            records.append((*full, f"{table}_2024010{file_no + 1}.csv", i + 1))
        out[table] = spark.createDataFrame(records, raw_schema(table))
    return out
