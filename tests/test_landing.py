"""Landing folders: late, rewritten, nested, corrected and oddly named extract files."""

from __future__ import annotations

import os
import time

import pytest

from starloom.plans.hospital import TABLE_COLUMNS
from starloom.session import load_if_present
from starloom.sources.csv import read_extracts

TABLE = "trial_participants"
COLUMNS = TABLE_COLUMNS[TABLE]


def land(folder, name, key, days_ago=0, columns=COLUMNS):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(",".join(columns) + "\n" + ",".join([key, *["x"] * (len(columns) - 1)]) + "\n")
    at = time.time() - 86400 * days_ago
    os.utime(path, (at, at))


def test_names_with_spaces_and_brackets_and_wide_headers(spark, tmp_path):
    land(tmp_path, "lab results [1].csv", "odd name")
    land(tmp_path, "wide.csv", "wide", columns=[*COLUMNS, *(f"extra{i}" for i in range(60))])
    load = read_extracts(spark, str(tmp_path), COLUMNS)
    assert sorted(r[COLUMNS[0]] for r in load.all_files().collect()) == ["odd name", "wide"]


def test_only_a_missing_folder_counts_as_nothing(spark, tmp_path):
    assert load_if_present(spark.read.format("parquet"), str(tmp_path / "none")) is None
    (tmp_path / "broken.parquet").write_text("not a table")
    with pytest.raises(Exception):
        load_if_present(spark.read.format("parquet"), str(tmp_path / "broken.parquet")).collect()
