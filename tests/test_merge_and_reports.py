"""Keyed merges, versions and fact counts on a few hand-written rows, made up for the tests."""

from __future__ import annotations

import itertools
import shutil

from edge import edge_tables
from pyspark.sql import functions as F

from starloom.operators.history import versions
from starloom.operators.merge import merge_latest, read_merged
from starloom.plans.coverage import fact_coverage, trial_cohorts
from starloom.plans.fact import build_fact

SCHEMA = "id string, value string, file string, row long"
BATCHES = [
    [("a", "1", "f1", 1), ("b", "1", "f1", 2), ("c", "1", "f1", 3), ("c", "1", "f1", 3), (None, "x", "f1", 4)],
    [("a", None, "f2", 1), ("d", "1", "f2", 2), ("b", "", "f2", 3), ("b", "early", "f2", 1)],
    [("c", "3", "f3", 1), ("a", "3", "f3", 10), ("a", "no", "f3", 9)],
]
LATEST = {("a", "3", "f3", 10), ("b", "", "f2", 3), ("c", "3", "f3", 1), ("d", "1", "f2", 2), (None, "x", "f1", 4)}


def test_merges_in_any_order_and_again_give_the_same_table(spark, tmp_path):
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in BATCHES]
    for n, order in enumerate(itertools.permutations(range(3))):
        path = str(tmp_path / f"t{n}")
        for i in order:
            merge_latest(frames[i], path, "id", ["file", "row"], buckets=3)
        assert merge_latest(frames[order[0]], path, "id", ["file", "row"]) == 0
        found = [tuple(r) for r in read_merged(spark, path, frames[0].schema).collect()]
        assert set(found) == LATEST and len(found) == 5


def test_a_merge_that_stopped_half_way_is_completed_by_the_next(spark, tmp_path):
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in BATCHES]
    path = tmp_path / "t"
    merge_latest(frames[0], str(path), "id", ["file", "row"], buckets=3)
    merge_latest(frames[1].unionByName(frames[2]), str(path), "id", ["file", "row"])
    # As if the second merge had placed only one of its buckets.
    written = sorted((path / "sl_generation=2" / "sl_buckets=3").iterdir())
    assert len(written) > 1
    for folder in written[1:]:
        shutil.rmtree(folder)
    for frame in (frames[2], frames[1]):
        merge_latest(frame, str(path), "id", ["file", "row"])
    found = [tuple(r) for r in read_merged(spark, str(path), frames[0].schema).collect()]
    assert set(found) == LATEST and len(found) == 5


def test_a_merge_writes_only_the_rows_that_it_brings(spark, tmp_path):
    path = str(tmp_path / "t")
    many = spark.range(2000).select(F.col("id").cast("string"), F.lit("1").alias("value"), F.lit("f1").alias("file"), F.col("id").alias("row"))
    assert merge_latest(many, path, "id", ["file", "row"], buckets=3) == 2000
    later = many.where("row % 100 = 0").withColumn("file", F.lit("f2"))
    assert merge_latest(later, path, "id", ["file", "row"]) == 20
    assert merge_latest(many, path, "id", ["file", "row"]) == 0
    assert spark.read.parquet(path).count() == 2020
    assert read_merged(spark, path, many.schema).groupBy("file").count().orderBy("file").collect() == [("f1", 1980), ("f2", 20)]


def test_nothing_merged_yet(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    assert merge_latest(empty, str(tmp_path / "t"), "id", ["file", "row"]) == 0
    assert read_merged(spark, str(tmp_path / "t"), empty.schema).count() == 0


def test_a_return_to_old_values_opens_a_version(spark):
    rows = [("p", "Elm", None, 1), ("p", "Elm", None, 2), ("p", "Oak", None, 3), ("p", "Elm", None, 4), ("p", "Elm", "", 5), ("q", None, None, 1), ("q", None, None, 6)]
    df = spark.createDataFrame(rows, "id string, street string, phone string, day int")
    found = versions(df, "id", ["id", "street", "phone"], ["day"], F.date_add(F.lit("2024-01-01").cast("date"), F.col("day")))
    got = sorted(((r[0], r[3], r[1], r[2], r[4].day - 1, r[5] and r[5].day - 1) for r in found.collect()))
    assert got == [
        ("p", 1, "Elm", None, 1, 3), ("p", 2, "Oak", None, 3, 4), ("p", 3, "Elm", None, 4, 5), ("p", 4, "Elm", "", 5, None), ("q", 1, None, None, 1, None)
    ]


def test_cohorts_count_the_fact_without_building_it(spark):
    tables = edge_tables(spark)
    # One record id that stands for two patients and two diagnoses.
    twice = tables["medical_records"].where("record_id = 'R3'").withColumn("record_id", F.lit("R1"))
    tables["medical_records"] = tables["medical_records"].unionByName(twice)
    fact = build_fact(tables)
    counts = [F.count_distinct("patient_id").alias("p"), F.count_distinct("record_id").alias("r"), F.count("*").alias("n")]
    want = {("all", None, None, *fact.agg(*counts).first())}
    want |= {("trial", r[0], None, *r[1:]) for r in fact.groupBy("trial_name").agg(*counts).collect()}
    want |= {("diagnosis", None, *r) for r in fact.groupBy("diagnosis").agg(*counts).collect()}
    want |= {("trial_diagnosis", *r) for r in fact.groupBy("trial_name", "diagnosis").agg(*counts).collect()}
    assert {tuple(r) for r in trial_cohorts(tables).collect()} == want


def test_an_empty_fact_gives_one_row_of_zeros(spark):
    tables = edge_tables(spark)
    tables["clinical_trials"] = tables["clinical_trials"].limit(0)
    assert [tuple(r) for r in trial_cohorts(tables).collect()] == [("all", None, None, 0, 0, 0)]


def test_coverage_names_what_rows_lack(spark):
    found = {tuple(r) for r in fact_coverage(edge_tables(spark)).select("table_name", "missing", "n_rows").collect()}
    assert {r for r in found if r[0] in ("trial_participants", "clinical_trials", "patients")} == {
        ("trial_participants", "", 3), ("trial_participants", "imaging_results", 1), ("trial_participants", "clinical_trials", 1),
        ("clinical_trials", "", 3), ("patients", "", 5), ("patients", "imaging_results", 1), ("patients", "trial_participants", 1),
    }
