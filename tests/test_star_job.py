"""The whole job on the hand-written fixture: CSV extracts in, eight tables out."""

from __future__ import annotations

import pytest

from edge import edge_tables
from starloom.plans.hospital import TABLE_COLUMNS
from starloom.plans.star import publish_star, read_ledger, star_row_counts
from starloom.sinks.files import write_table

EXPECTED_ROWS = {
    "patient_dimension": 6,
    "diagnosis_dimension": 4,
    "treatment_dimension": 4,
    "imaging_type_dimension": 3,
    "test_type_dimension": 2,
    "trial_dimension": 2,
    "participant_status_dimension": 3,
    "fact_table": 27,
}


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("extracts")
    for table, df in edge_tables(spark).items():
        # One extract file per table, records in file order.
        ordered = df.orderBy("src_file", "src_row").coalesce(1).select(*TABLE_COLUMNS[table])
        write_table(ordered, str(root / table), "csv", compression="none")
    return str(root)


def test_star_job_publishes_every_table_in_every_format(spark, extracts, tmp_path):
    out = str(tmp_path / "star")
    for _ in range(2):  # a rerun replaces the output, never doubles it
        counts = star_row_counts(spark, publish_star(spark, extracts, out, database="edgestar"))
        got = {(r["table_name"], r["format"]): r["row_count"] for r in counts.collect()}
        assert got == {(t, f): n for t, n in EXPECTED_ROWS.items() for f in ("csv", "parquet", "json")}
    keys = {r["diagnosis"]: r["diagnosis_id"] for r in spark.table("edgestar.diagnosis_dimension_json").collect()}
    assert keys == {"flu": 1, "asthma": 2, None: 3, "Flu": 4}
    trials = {r["trial_name"]: r["trial_id"] for r in spark.table("edgestar.trial_dimension_csv").collect()}
    assert trials == {"zeta": 1, "alpha": 2}


def test_refresh_pairs_new_rows_with_old_ones(spark, tmp_path):
    import glob
    import os

    from starloom.plans.fact import build_fact
    from starloom.plans.star import refresh_star

    tables = edge_tables(spark, files_per_table=2)
    expected = sorted(map(tuple, build_fact(tables).collect()), key=repr)
    landing, staging = tmp_path / "landing", tmp_path / "staging"
    for round_no in (1, 2):
        for table, df in tables.items():
            one_file = df.filter(df.src_file.endswith(f"0{round_no}.csv")).orderBy("src_row")
            folder = str(staging / f"{table}_{round_no}")
            write_table(one_file.coalesce(1).select(*TABLE_COLUMNS[table]), folder, "csv", compression="none")
            os.makedirs(landing / table, exist_ok=True)
            part = glob.glob(os.path.join(folder, "part-*.csv"))[0]
            os.replace(part, landing / table / f"{table}_2024010{round_no}.csv")
        refresh_star(
            spark, str(landing), str(tmp_path / "raw"), str(tmp_path / "ck"), str(tmp_path / "out"),
            database="edgerefresh",
        )
    got = sorted(map(tuple, spark.table("edgerefresh.fact_table_parquet").collect()), key=repr)
    assert got == expected and len(got) == 27


def test_an_audited_build_accounts_for_every_record(spark, extracts, tmp_path):
    import shutil

    root = tmp_path / "extracts"
    shutil.copytree(extracts, root)
    trials = ",".join(TABLE_COLUMNS["clinical_trials"])
    (root / "clinical_trials" / "bad.csv").write_text(f"{trials}\nT8,a,b,c,d,e,f\nT9,new,x,x,x,x\n")
    (root / "patients" / "short.csv").write_text("patient_id\nP8\nP9\n")
    with pytest.raises(ValueError, match="bad.csv|short.csv"):
        publish_star(spark, str(root), str(tmp_path / "strict"), database="edgestrict")
    audit = str(tmp_path / "audit")
    publish_star(spark, str(root), str(tmp_path / "star"), database="edgeaudit", audit_root=audit)
    ledger = {(r["table_name"], r["src_file"]): tuple(r)[2:] for r in read_ledger(spark, audit).collect()}
    assert len(ledger) == 8
    assert ledger["clinical_trials", "bad.csv"] == ("loaded", 2, 1, 1)
    assert ledger["patients", "short.csv"] == ("rejected", 2, 0, 0)
    assert [r["raw_record"] for r in spark.read.parquet(f"{audit}/quarantine/clinical_trials").collect()] == ["T8,a,b,c,d,e,f"]
    assert [r["missing"][0] for r in spark.read.parquet(f"{audit}/rejected").collect()] == ["first_name"]
    # The enrolment in trial T9 now reaches the fact.
    assert spark.table("edgeaudit.fact_table_parquet").count() == 28
