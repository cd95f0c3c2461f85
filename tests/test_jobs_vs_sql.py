"""Every job over whole raw tables equals its reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from sql_oracle import oracle_for, rows, sql_rows
from starloom.jobs import columns, dimensions, fact, files

JOBS = [
    (dimensions.patient_dimension, dimensions.PATIENT_DIMENSION_SQL),
    (dimensions.diagnosis_dimension, dimensions.DIAGNOSIS_DIMENSION_SQL),
    (dimensions.treatment_dimension, dimensions.TREATMENT_DIMENSION_SQL),
    (dimensions.imaging_type_dimension, dimensions.IMAGING_TYPE_DIMENSION_SQL),
    (dimensions.test_type_dimension, dimensions.TEST_TYPE_DIMENSION_SQL),
    (dimensions.participant_status_dimension, dimensions.PARTICIPANT_STATUS_DIMENSION_SQL),
    (dimensions.trial_dimension, dimensions.TRIAL_DIMENSION_SQL),
    (dimensions.trial_key_map, dimensions.TRIAL_KEY_MAP_SQL),
    (dimensions.star_dimensions_zero_based, dimensions.STAR_DIMENSIONS_ZERO_BASED_SQL),
    (fact.inner_join_enrolments_trials, fact.INNER_JOIN_ENROLMENTS_TRIALS_SQL),
    (fact.join_suffixes_images_patients, fact.JOIN_SUFFIXES_IMAGES_PATIENTS_SQL),
    (fact.join_records_patients, fact.JOIN_RECORDS_PATIENTS_SQL),
    (fact.join_imaging, fact.JOIN_IMAGING_SQL),
    (fact.join_labs, fact.JOIN_LABS_SQL),
    (fact.join_participants, fact.JOIN_PARTICIPANTS_SQL),
    (fact.join_trials, fact.JOIN_TRIALS_SQL),
    (fact.fact_table, fact.FACT_TABLE_SQL),
    (fact.fact_table_strict_keys, fact.FACT_TABLE_STRICT_KEYS_SQL),
    (fact.fact_with_dimension_keys, fact.FACT_WITH_DIMENSION_KEYS_SQL),
    (fact.fact_fanout_by_patient, fact.FACT_FANOUT_BY_PATIENT_SQL),
    (fact.unmatched_enrollments, fact.UNMATCHED_ENROLLMENTS_SQL),
    (columns.apply_mapping_encounters, columns.APPLY_MAPPING_ENCOUNTERS_SQL),
    (columns.project_lab_columns, columns.PROJECT_LAB_COLUMNS_SQL),
    (columns.rename_enrolment_columns, columns.RENAME_ENROLMENT_COLUMNS_SQL),
    (columns.distinct_patient_diagnoses, columns.DISTINCT_PATIENT_DIAGNOSES_SQL),
    (columns.lab_row_key, columns.LAB_ROW_KEY_SQL),
    (columns.enrolment_row_key_zero_based, columns.ENROLMENT_ROW_KEY_ZERO_BASED_SQL),
    (columns.patient_diagnosis_key, columns.PATIENT_DIAGNOSIS_KEY_SQL),
    (files.sink_csv_gzip, files.SINK_CSV_GZIP_SQL),
    (files.sink_parquet_snappy, files.SINK_PARQUET_SNAPPY_SQL),
    (files.sink_json, files.SINK_JSON_SQL),
    (files.sink_partition_keys, files.SINK_PARTITION_KEYS_SQL),
    (files.csv_round_trip, files.CSV_ROUND_TRIP_SQL),
    (files.json_round_trip, files.JSON_ROUND_TRIP_SQL),
    (files.publish_multi_format, files.PUBLISH_MULTI_FORMAT_SQL),
    (files.catalog_register, files.CATALOG_REGISTER_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, tables_dir, job, sql):
    assert rows(job(spark, tables_dir)) == sql_rows(oracle_for(tables_dir), sql)


def test_fact_at_middle_scale(spark, mid_dir):
    assert rows(fact.fact_table(spark, mid_dir)) == sql_rows(oracle_for(mid_dir), fact.FACT_TABLE_SQL)


def test_approx_cardinality_within_five_percent(spark, tables_dir):
    con = oracle_for(tables_dir)
    exact = {}
    from starloom.plans.hospital import DIMENSIONS

    for spec in DIMENSIONS:
        cols = ", ".join(spec.members)
        exact[spec.name] = con.sql(
            f"SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {spec.source})"
        ).fetchall()[0][0]
    got = dict(columns.approx_dimension_cardinality(spark, tables_dir).collect())
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.05 * n, (name, got[name], n)
