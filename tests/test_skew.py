"""The fact stays whole and spreads out when one patient holds a third of the rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sql_oracle import oracle_for, rows, sql_rows
from starloom.jobs.fact import FACT_TABLE_SQL
from starloom.plans.fact import build_fact, heavy_patients, join_chain, salted_fact
from starloom.plans.hospital import FACT_JOIN_ORDER, TABLE_COLUMNS, raw_schema
from starloom.sources.tables import read_raw_tables


def test_split_fact_on_real_tables(spark, tables_dir):
    tables = read_raw_tables(spark, tables_dir)
    expected = sql_rows(oracle_for(tables_dir), FACT_TABLE_SQL)
    assert rows(salted_fact(tables, rows_per_task=3)) == expected
    assert heavy_patients(tables, 3).count() > 10


def hot_tables(spark):
    """Made-up tables where patient H holds about a third of every input."""
    def table(name, n_hot, n_cold, extra=None):
        cols = TABLE_COLUMNS[name]
        data = []
        for i in range(n_hot + n_cold):
            pid = "H" if i < n_hot else f"C{i % 7}"
            row = {c: f"{c}-{i}" for c in cols}
            row["patient_id"] = pid
            if extra:
                row.update(extra(i))
            data.append(tuple(row[c] for c in cols) + (f"{name}_20240101.csv", i + 1))
        return spark.createDataFrame(data, raw_schema(name))

    return {
        "medical_records": table("medical_records", 40, 80),
        "patients": table("patients", 2, 7),
        "imaging_results": table("imaging_results", 9, 14),
        "lab_results": table("lab_results", 60, 120),
        "trial_participants": table("trial_participants", 3, 7, lambda i: {"trial_id": f"T{i % 2}"}),
        "clinical_trials": spark.createDataFrame(
            [(f"T{i}", f"trial {i}", None, None, None, None, "clinical_trials_20240101.csv", i + 1) for i in range(2)],
            raw_schema("clinical_trials"),
        ),
    }


def test_hot_patient_is_split_and_result_is_whole(spark):
    tables = hot_tables(spark)
    plain = build_fact(tables)
    hot_rows = 40 * 2 * 9 * 60 * 3
    assert plain.filter("patient_id = 'H'").count() == hot_rows
    limit = 500
    plan = heavy_patients(tables, limit).filter("patient_id = 'H'").first()
    shares = plan["shares"]
    counts = [3, 2, 9, 40, 60]  # enrolments, patient rows, images, records, labs
    assert list(FACT_JOIN_ORDER) == ["trial_participants", "patients", "imaging_results", "medical_records", "lab_results"]
    per_cell = math.prod(c / s for c, s in zip(counts, shares))
    assert per_cell <= limit
    assert math.prod(shares) >= hot_rows / limit
    split = salted_fact(tables, rows_per_task=limit)
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_hot_patient_spreads_over_tasks(spark):
    tables = hot_tables(spark)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        def tasks_for_hot(df):
            hot = df.filter(F.col("patient_id") == "H").select(F.spark_partition_id().alias("p"))
            return hot.distinct().count()

        assert tasks_for_hot(build_fact(tables)) == 1
        assert tasks_for_hot(salted_fact(tables, rows_per_task=500)) > 1
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_many_equal_patient_rows_spread_over_tasks(spark):
    """One patient, made up for the test, whose row was delivered 400 times."""
    from starloom.plans.hospital import TABLE_COLUMNS

    counts = {"patients": 400, "medical_records": 4, "imaging_results": 4, "lab_results": 8, "trial_participants": 1, "clinical_trials": 1}
    tables = {
        name: spark.createDataFrame(
            [tuple("same" for _ in TABLE_COLUMNS[name])] * n, ", ".join(f"{c} string" for c in TABLE_COLUMNS[name])
        )
        for name, n in counts.items()
    }
    made = salted_fact(tables, rows_per_task=500)
    per_task = [r["count"] for r in made.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 400 * 4 * 4 * 8
    assert len(per_task) > 1 and max(per_task) < 0.6 * sum(per_task)


def test_wide_joins_split_a_hot_patient_too(spark):
    tables = hot_tables(spark)
    for steps in (2, 5):
        plain, split = join_chain(tables, steps), join_chain(tables, steps, rows_per_task=100)
        assert split.columns == plain.columns
        assert split.exceptAll(plain).isEmpty() and split.count() == plain.count()
        hot = split.filter("patient_id = 'H'").groupBy(F.spark_partition_id()).count()
        assert hot.count() > 1


def test_fact_runs_in_the_planned_tasks_when_nothing_is_broadcast(spark):
    tables = hot_tables(spark)
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "2"}
    saved = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    try:
        assert salted_fact(tables).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_a_row_keeps_its_cell_when_a_task_meets_rows_in_another_order(spark):
    """Enrolments leave the registry join in an order that may change when a task runs again."""
    from starloom.plans.fact import _cells, _placed_parts, _with_shares, _combinations

    tables = hot_tables(spark)
    parts = _placed_parts(tables, True)
    chosen = [parts[t] for t in FACT_JOIN_ORDER]
    heavy = _with_shares(_combinations(chosen, True), len(chosen), 500).selectExpr("patient_id AS __sl_hot", "shares AS __sl_shares")
    enrolments = parts["trial_participants"]
    cells = [sorted(map(tuple, _cells(part, 0, len(chosen), heavy, True).collect()), key=repr) for part in (enrolments, enrolments.orderBy(F.desc("__sl_place")).repartition(3))]
    assert cells[0] == cells[1] and len(cells[0]) > enrolments.count()
