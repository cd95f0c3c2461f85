"""The star's rules on the hand-written fixture: exact distinct, first-appearance
keys, NULL as a member, null-safe many-to-many joins, and the fact's size."""

from __future__ import annotations

from collections import Counter

import pytest

from edge import edge_tables
from starloom.plans.dimensions import build_dimension, trial_key_map
from starloom.plans.fact import build_fact, fanout_by_patient, join_chain, salted_fact
from starloom.plans.hospital import DIMENSION_BY_NAME


@pytest.fixture(scope="module")
def edge(spark):
    return edge_tables(spark)


def dim(edge, name):
    spec = DIMENSION_BY_NAME[name]
    return build_dimension(edge[spec.source], spec)


def test_patient_dimension_keeps_moved_patients_and_drops_repeats(edge):
    rows = dim(edge, "patient_dimension").collect()
    assert len(rows) == 6
    assert Counter(r["patient_id"] for r in rows) == {"P1": 1, "P2": 2, "P3": 1, None: 1, "P4": 1}


def test_diagnosis_keys_follow_first_appearance_with_null_member(edge):
    got = {r["diagnosis"]: r["diagnosis_id"] for r in dim(edge, "diagnosis_dimension").collect()}
    assert got == {"flu": 1, "asthma": 2, None: 3, "Flu": 4}


def test_treatment_keys_cover_pairs(edge):
    got = {
        (r["treatment_description"], r["prescribed_medications"]): r["treatment_id"]
        for r in dim(edge, "treatment_dimension").collect()
    }
    assert got == {("rest", "none"): 1, ("inhaler", "salbutamol"): 2, ("rest", "aspirin"): 3, ("rest", None): 4}


@pytest.mark.parametrize(
    "name,column,expected",
    [
        ("imaging_type_dimension", "imaging_type", {"XR": 1, "CT": 2, "MRI": 3}),
        ("test_type_dimension", "test_name", {"HbA1c": 1, "CBC": 2}),
        ("participant_status_dimension", "participant_status", {"active": 1, "withdrawn": 2, "completed": 3}),
    ],
)
def test_single_label_dimensions(edge, name, column, expected):
    spec = DIMENSION_BY_NAME[name]
    got = {r[column]: r[spec.key] for r in dim(edge, name).collect()}
    assert got == expected


def test_trial_dimension_drops_registry_id_and_collapses_repeats(edge):
    got = {r["trial_name"]: r["trial_id"] for r in dim(edge, "trial_dimension").collect()}
    assert got == {"zeta": 1, "alpha": 2}
    bridge = {r["trial_id"]: r["trial_key"] for r in trial_key_map(edge["clinical_trials"]).collect()}
    assert bridge == {"T1": 1, "T2": 2, "T3": 1}


def test_each_join_step_multiplies_rows(edge):
    assert [join_chain(edge, steps=n).count() for n in range(1, 6)] == [9, 12, 28, 28, 27]


def test_clashing_result_ids_get_suffixes(edge):
    labs = join_chain(edge, steps=3)
    assert "result_id_x" in labs.columns and "result_id_y" in labs.columns
    p2 = {(r["result_id_x"], r["result_id_y"]) for r in labs.filter("patient_id = 'P2'").collect()}
    assert p2 == {("I3", "L4")}


def test_fact_size_and_null_key_matching(edge):
    fact = build_fact(edge)
    assert fact.count() == 27
    assert Counter(r["patient_id"] for r in fact.collect()) == {"P1": 24, "P2": 2, None: 1}
    assert build_fact(edge, null_safe=False).count() == 26


def test_fanout_sums_to_fact_rows(edge):
    fanout = {r["patient_id"]: r["fact_rows"] for r in fanout_by_patient(edge).collect()}
    assert fanout == {"P1": 24, "P2": 2, "P3": 0, None: 1, "P4": 0}


@pytest.mark.parametrize("rows_per_task", [1, 2, 5, 1000])
def test_split_fact_equals_plain_fact(edge, rows_per_task):
    plain = sorted(map(tuple, build_fact(edge).collect()), key=repr)
    split = sorted(map(tuple, salted_fact(edge, rows_per_task=rows_per_task).collect()), key=repr)
    assert split == plain


def test_split_fact_with_strict_keys(edge):
    plain = sorted(map(tuple, build_fact(edge, null_safe=False).collect()), key=repr)
    split = salted_fact(edge, rows_per_task=2, null_safe=False).collect()
    assert sorted(map(tuple, split), key=repr) == plain


def test_keys_do_not_depend_on_partitioning(edge):
    spec = DIMENSION_BY_NAME["diagnosis_dimension"]
    base = sorted(build_dimension(edge["medical_records"], spec).collect(), key=repr)
    for n in (1, 3, 7):
        again = build_dimension(edge["medical_records"].repartition(n), spec)
        assert sorted(again.collect(), key=repr) == base


def test_distinct_is_idempotent(spark, tables_dir):
    from starloom.operators.distinct import distinct_rows
    from starloom.sources.tables import read_raw_table

    once = distinct_rows(read_raw_table(spark, tables_dir, "patients"), DIMENSION_BY_NAME["patient_dimension"].members)
    twice = distinct_rows(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_empty_inputs_give_empty_tables(spark):
    from starloom.plans.hospital import TABLES, raw_schema
    from starloom.plans.star import build_star

    empty = {t: spark.createDataFrame([], raw_schema(t)) for t in TABLES}
    star = build_star(empty, ("src_file", "src_row"))
    assert set(star) == {
        "patient_dimension", "diagnosis_dimension", "treatment_dimension", "imaging_type_dimension",
        "test_type_dimension", "trial_dimension", "participant_status_dimension", "fact_table",
    }
    for name, df in star.items():
        assert df.count() == 0, name
    assert star["diagnosis_dimension"].columns == ["diagnosis", "diagnosis_id"]
