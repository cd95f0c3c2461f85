"""CSV extract reading: quoting, NULL versus '', headers mapped by name,
malformed records set aside, subfolders read."""

from __future__ import annotations

import os

import pytest

from starloom.sources.csv import CsvDialect, read_csv, read_extracts
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "name", "note")])


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


@pytest.fixture()
def folder(tmp_path):
    # Made-up extract files with awkward values.
    write(
        tmp_path / "x_20240101.csv",
        'id,name,note\n'
        '1,"say ""hi"", ok",plain\n'
        '2,,""\n'
        '3," padded ","line one\nline two"\n'
        '4,a\\b,"é vs é"\n',
    )
    write(tmp_path / "x_20240108.csv", "note,id,name\nreordered,5,five\n")
    write(tmp_path / "x_20240115.csv", "id,name,note\n")
    write(tmp_path / "sub" / "2024" / "x_20240122.csv", 'id,name,note\n6,"six",deep\n')
    return str(tmp_path)


def by_id(rows):
    return {r["id"]: r for r in rows}


def test_dialect_keeps_quotes_blanks_spaces_and_newlines(spark, tmp_path):
    write(tmp_path / "a.csv", 'id,name,note\n1,"say ""hi"", ok",plain\n2,,""\n3," padded ","l1\nl2"\n4,a\\b,x\n')
    got = by_id(read_csv(spark, str(tmp_path / "a.csv"), schema=SCHEMA).collect())
    assert got["1"]["name"] == 'say "hi", ok'
    assert got["2"]["name"] is None and got["2"]["note"] == ""
    assert got["3"]["name"] == " padded " and got["3"]["note"] == "l1\nl2"
    assert got["4"]["name"] == "a\\b"


def test_extracts_map_columns_by_header_name(spark, folder):
    load = read_extracts(spark, folder, ["id", "name", "note"], recursive=True)
    got = by_id(load.rows.collect())
    assert set(got) == {"1", "2", "3", "4", "5", "6"}
    assert got["5"]["name"] == "five" and got["5"]["note"] == "reordered"
    assert got["6"]["src_file"] == "x_20240122.csv"
    assert got["4"]["note"] == "é vs é"
    assert load.rejected == []


def test_subfolders_only_with_recursion(spark, folder):
    flat = read_extracts(spark, folder, ["id", "name", "note"]).rows
    assert "6" not in {r["id"] for r in flat.collect()}


def test_header_problems_reject_the_file_only(spark, tmp_path):
    write(tmp_path / "good.csv", "id,name,note\n1,a,b\n")
    write(tmp_path / "missing.csv", "id,name\n2,a\n")
    write(tmp_path / "unknown.csv", "id,name,note,extra\n3,a,b,c\n")
    load = read_extracts(spark, str(tmp_path), ["id", "name", "note"], reject_unknown=True)
    assert [r["id"] for r in load.rows.collect()] == ["1"]
    rejected = {os.path.basename(r.path): (r.missing, r.unknown) for r in load.rejected}
    assert rejected == {"missing.csv": (("note",), ()), "unknown.csv": ((), ("extra",))}
    lenient = read_extracts(spark, str(tmp_path), ["id", "name", "note"])
    assert sorted(r["id"] for r in lenient.rows.collect()) == ["1", "3"]


def test_malformed_records_go_to_quarantine(spark, tmp_path):
    write(tmp_path / "f.csv", 'id,name,note\n1,a,b\n2,a\n3,a,b,c\n4,"x\ny",""\n')
    load = read_extracts(spark, str(tmp_path), ["id", "name", "note"], quarantine=True)
    assert sorted(r["id"] for r in load.rows.collect()) == ["1", "4"]
    bad = {r["id"]: r["raw_record"] for r in load.quarantine.collect()}
    assert bad == {"2": "2,a", "3": "3,a,b,c"}


def test_positions_follow_the_file(spark, tmp_path):
    lines = "".join(f'{i},"n{i}","multi\nline {i}"\n' for i in range(200))
    write(tmp_path / "big.csv", "id,name,note\n" + lines)
    rows = read_extracts(spark, str(tmp_path), ["id", "name", "note"], position_column="pos").rows.collect()
    ordered = [r["id"] for r in sorted(rows, key=lambda r: r["pos"])]
    assert ordered == [str(i) for i in range(200)]


def test_semicolon_dialect(spark, tmp_path):
    write(tmp_path / "s.csv", "id;name;note\n1;'a;b';c\n")
    dialect = CsvDialect(sep=";", quote="'", escape="'")
    got = read_csv(spark, str(tmp_path / "s.csv"), schema=SCHEMA, dialect=dialect).collect()
    assert got[0]["name"] == "a;b"


def test_counts_work_on_split_loads(spark, tmp_path):
    write(tmp_path / "f.csv", "id,name,note\n1,a,b\n2,a\n3,a,b,c\n")
    load = read_extracts(spark, str(tmp_path), ["id", "name", "note"], quarantine=True)
    assert load.rows.count() == 1 and load.quarantine.count() == 2


def test_damaged_records_stop_a_load_and_a_scan(spark, tmp_path):
    write(tmp_path / "good.csv", "id,name,note\n1,a,b\n")
    write(tmp_path / "bad.csv", "id,name,note\n2,a\n3,a,b\n")
    with pytest.raises(ValueError, match="bad.csv: 1, such as '2,a'"):
        read_extracts(spark, str(tmp_path), ["id", "name", "note"])
    with pytest.raises(Exception, match="bad.csv"):
        read_csv(spark, str(tmp_path), schema=SCHEMA).select("id").collect()


def test_headers_of_any_width_keep_the_place_of_blank_names(spark, tmp_path):
    write(tmp_path / "trailing.csv", "id,name,note,\n1,a,b,\n2,a,b\n3,a,b,c,d\n")
    write(tmp_path / "inside.csv", 'note,,"id",name\n"x\n""y""",q,4,\n"",,5,""\n')
    write(tmp_path / "first.csv", ",id,name,note\n0,6,c,d\n")
    write(tmp_path / "twice.csv", "id,name,note,id\n7,a,b,8\n")
    load = read_extracts(spark, str(tmp_path), ["id", "name", "note"], quarantine=True)
    got = {tuple(r)[:3] for r in load.rows.collect()}
    assert got == {("1", "a", "b"), ("4", None, 'x\n"y"'), ("5", "", ""), ("6", "c", "d")}
    assert {(r["src_file"], r["raw_record"]) for r in load.quarantine.collect()} == {("trailing.csv", "2,a,b"), ("trailing.csv", "3,a,b,c,d")}
    assert [(os.path.basename(r.path), r.repeated) for r in load.rejected] == [("twice.csv", ("id",))]
    assert {tuple(r) for r in load.ledger().collect()} == {
        ("trailing.csv", "loaded", 3, 1, 2), ("inside.csv", "loaded", 2, 2, 0), ("first.csv", "loaded", 1, 1, 0), ("twice.csv", "rejected", 1, 0, 0)
    }


def test_quarantine_table_keeps_file_and_raw_text(spark, tmp_path):
    write(tmp_path / "in" / "f.csv", 'id,name,note\n1,a,b\n2,"x\ny"\n')
    load = read_extracts(spark, str(tmp_path / "in"), ["id", "name", "note"], quarantine=True)
    load.save_quarantine(str(tmp_path / "q"))
    saved = spark.read.parquet(str(tmp_path / "q")).collect()
    assert [(r["src_file"], r["raw_record"]) for r in saved] == [("f.csv", '2,"x\ny"')]


def test_rejected_files_as_a_table(spark, tmp_path):
    write(tmp_path / "ok.csv", "id,name,note\n1,a,b\n")
    write(tmp_path / "short.csv", "id,note\n2,b\n")
    load = read_extracts(spark, str(tmp_path), ["id", "name", "note"])
    report = load.rejected_frame().collect()
    assert [(os.path.basename(r["path"]), r["missing"], r["unknown"]) for r in report] == [
        ("short.csv", ["name"], [])
    ]
