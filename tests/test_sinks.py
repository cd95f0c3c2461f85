"""Writers, publishing and catalog upkeep."""

from __future__ import annotations

import glob
import gzip
import json
import os

import pytest
from pyspark.sql import types as T

from starloom.sinks.files import read_back, write_table

SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("text", T.StringType()), T.StructField("n", T.LongType())]
)
# Made-up values covering what text columns hold in extracts.
ODD_ROWS = [
    ("1", None, 1),
    ("2", "", 2),
    ("3", "  both ends  ", 3),
    ("4", 'say "hi", ok', 4),
    ("5", "line one\nline two\r\nthree", 5),
    ("6", "0012", 6),
    ("7", "Zoë / Zoë", 7),
    ("8", "a\\b", 8),
    ("8", "a\\b", 8),
    (None, "null id", None),
]


@pytest.fixture()
def odd(spark):
    return spark.createDataFrame(ODD_ROWS, SCHEMA)


@pytest.mark.parametrize(
    "fmt,compression",
    [("csv", "gzip"), ("csv", "none"), ("parquet", "snappy"), ("json", "none"), ("json", "gzip")],
)
def test_round_trip_keeps_every_value(spark, odd, tmp_path, fmt, compression):
    path = str(tmp_path / fmt)
    write_table(odd, path, fmt, compression)
    back = read_back(spark, path, fmt, SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ODD_ROWS, key=repr)


def test_csv_files_are_gzip_with_header(odd, tmp_path):
    write_table(odd, str(tmp_path / "c"), "csv", "gzip")
    files = glob.glob(str(tmp_path / "c" / "*.csv.gz"))
    assert files
    with gzip.open(files[0], "rt", encoding="utf-8") as fh:
        assert fh.readline().strip() == "id,text,n"


def test_json_writes_null_fields(odd, tmp_path):
    write_table(odd.coalesce(1), str(tmp_path / "j"), "json", "none")
    lines = open(glob.glob(str(tmp_path / "j" / "*.json"))[0], encoding="utf-8").read().splitlines()
    objects = [json.loads(x) for x in lines]
    assert all(set(o) == {"id", "text", "n"} for o in objects)
    assert any(o["text"] is None for o in objects)


def test_parquet_is_snappy(odd, tmp_path):
    write_table(odd, str(tmp_path / "p"), "parquet", "snappy")
    assert glob.glob(str(tmp_path / "p" / "*.snappy.parquet"))


def test_partitioned_write_reads_back_text(spark, tmp_path):
    # Made-up labels: a hot value, case and space variants, a number-like one, NULL.
    rows = [(str(i), lbl) for i, lbl in enumerate(["CBC"] * 20 + ["cbc", " CBC", "CBC ", "007", "HIV 1/2", None])]
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("label", T.StringType())])
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "parts")
    write_table(df, path, "parquet", partition_by=("label",))
    folders = {d for d in os.listdir(path) if d.startswith("label=")}
    assert len(folders) == 7
    back = read_back(spark, path, "parquet", schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_partition_folders_keep_empty_text_apart_from_null(spark, tmp_path):
    # Made-up labels, each of which a plain folder name could confuse with NULL or with a mark.
    labels = ["", None, "\\", "\\\\", "__HIVE_DEFAULT_PARTITION__", "\\__HIVE_DEFAULT_PARTITION__", "\\x", "\n", " "]
    rows = [(str(i), lbl) for i, lbl in enumerate(labels)]
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("label", T.StringType())])
    path = str(tmp_path / "parts")
    write_table(spark.createDataFrame(rows, schema), path, "parquet", partition_by=("label",), mark_empty=True)
    back = read_back(spark, path, "parquet", schema, marked=("label",))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
