"""The research release on the given tables, and the rules that SQL over them cannot state."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.jobs import clinical
from starloom.plans.hospital import raw_schema
from starloom.sources.tables import read_raw_table


def test_research_release_hides_who_and_when(spark, tables_dir):
    found = clinical.research_release(spark, tables_dir, secret="made up for the test").cache()
    groups = found.groupBy("birth_decade", "gender").agg(F.count_distinct("person").alias("n"))
    assert groups.agg(F.min("n")).first()[0] >= 5
    assert found.where("admission_day < 0").isEmpty()
    assert found.where("birth_decade % 10 != 0").isEmpty()
    known = read_raw_table(spark, tables_dir, "patients").select("patient_id").distinct()
    plain = known.select(F.sha2("patient_id", 256).alias("person"))
    assert found.join(plain, "person").isEmpty()
    again = clinical.research_release(spark, tables_dir, secret="made up for the test")
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, found.collect()), key=repr)
    other = clinical.research_release(spark, tables_dir)
    assert other.join(found, "person").isEmpty() and other.count() == found.count()


def test_small_groups_are_withheld(spark, tmp_path):
    """Made-up patients: four women and five men of one decade, and five without a gender."""
    genders = ["F"] * 4 + ["M"] * 5 + [None] * 5 + [""] * 4
    patients = [(f"P{i}", "x", "x", f"198{i % 10}-01-01", g, None, None, None, "patients_20240101.csv", i) for i, g in enumerate(genders)]
    records = [(f"R{i}", f"P{i}", "2024-01-05", "01/07/2024", "flu", None, None, "medical_records_20240108.csv", i) for i in range(len(genders))]
    records += [("R90", "P5", "2024/01/09", None, "flu", None, None, "medical_records_20240115.csv", 1), ("R91", "gone", "2024-01-01", None, "flu", None, None, "medical_records_20240115.csv", 2)]
    for table, rows in (("patients", patients), ("medical_records", records)):
        spark.createDataFrame(rows, raw_schema(table)).write.parquet(str(tmp_path / f"{table}.parquet"))
    found = clinical.research_release(spark, str(tmp_path)).groupBy("gender").agg(F.count("*"), F.max("admission_day"), F.max("stay_days"))
    assert {tuple(r) for r in found.collect()} == {("M", 6, 4, 2), (None, 5, 0, 2)}
