"""Physical plans: the shapes that keep the jobs scalable."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from starloom.plans.fact import build_fact, fanout_by_patient
from starloom.sources.tables import read_raw_table, read_raw_tables


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture()
def no_broadcast(spark):
    """Plan as for large tables: no side is small enough to broadcast."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_fact_shuffles_each_input_once(spark, tables_dir, no_broadcast):
    text = plan_text(build_fact(read_raw_tables(spark, tables_dir)))
    exchanges = re.findall(r"Arguments: hashpartitioning\(([^)]*\)?[^)]*)", text)
    # records, patients, imaging and labs on the patient key; enrolments and
    # registry on the trial id; enrolments-with-trial on the patient key.
    assert len(exchanges) == 7, exchanges
    assert "SortMergeJoin" in text
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_fact_scans_read_only_needed_columns(spark, tables_dir):
    text = plan_text(build_fact(read_raw_tables(spark, tables_dir)))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas
    for schema in schemas:
        for unused in ("prescribed_medications", "findings", "image_url", "reference_range", "address", "src_row"):
            assert unused not in schema


def test_fanout_aggregates_before_shuffling(spark, tables_dir, no_broadcast):
    text = plan_text(fanout_by_patient(read_raw_tables(spark, tables_dir)))
    assert text.count("partial_count") >= 5


def test_distinct_is_partial_aggregation(spark, tables_dir):
    from starloom.operators.distinct import distinct_rows

    df = distinct_rows(read_raw_table(spark, tables_dir, "medical_records"), ["diagnosis"])
    text = plan_text(df)
    assert "HashAggregate" in text and "ReadSchema: struct<diagnosis:string>" in text


def test_filters_reach_the_scan(spark, tables_dir):
    df = read_raw_table(spark, tables_dir, "lab_results").filter("test_name = 'Complete blood count'")
    assert "PushedFilters: [IsNotNull(test_name), EqualTo(test_name,Complete blood count)]" in plan_text(df)


def test_no_python_in_jobs(spark, tables_dir):
    from starloom.jobs import columns, dimensions, fact

    for job in (dimensions.trial_key_map, fact.fact_with_dimension_keys, columns.approx_dimension_cardinality):
        text = plan_text(job(spark, tables_dir))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text
