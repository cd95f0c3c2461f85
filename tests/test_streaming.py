"""Incremental and streaming loads: each record exactly once across restarts."""

from __future__ import annotations

import os

import pytest
from edge import edge_tables
from starloom.plans.fact import build_fact, split_join
from starloom.plans.hospital import TABLE_COLUMNS
from starloom.streaming import fact as streamed
from starloom.streaming.fact import read_streamed_fact, stream_fact

COLS = TABLE_COLUMNS["medical_records"]


def extract(path, rows):
    """Write made-up medical record extracts: quoted values, NULL as an empty field."""
    def field(v):
        return "" if v is None else '"' + v.replace('"', '""') + '"'

    tmp = os.path.join(os.path.dirname(path), "." + os.path.basename(path))
    with open(tmp, "w", encoding="utf-8") as fh:
        fh.write(",".join(COLS) + "\n")
        for r in rows:
            fh.write(",".join(field(v) for v in r) + "\n")
    os.replace(tmp, path)


def record(i, diagnosis):
    return (f"E{i}", f"P{i % 3}", "2024-01-01", None, diagnosis, "rest", 'a "b", c\nd')


def _uncommit_last_batch(checkpoint):
    """Leave the checkpoint as a stop between writing a batch and committing it would."""
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


@pytest.mark.parametrize(("null_safe", "rows_per_task"), [(True, 20_000_000), (False, 2)])
def test_streamed_fact_equals_batch_fact(spark, tmp_path, null_safe, rows_per_task):
    tables = edge_tables(spark, files_per_table=3)
    expected = sorted(map(tuple, build_fact(tables, null_safe).collect()), key=repr)
    # Which of a table's three files land in each round: trials and patients come late, some rounds bring few tables.
    rounds = [
        {"medical_records": [1, 2], "lab_results": [1, 2, 3], "trial_participants": [1, 2]},
        {"clinical_trials": [1], "patients": [1, 3], "imaging_results": [1, 2]},
        {"clinical_trials": [2, 3]},
        {"medical_records": [3], "patients": [2], "imaging_results": [3], "trial_participants": [3]},
    ]
    landing, target, checkpoint = tmp_path / "landing", str(tmp_path / "fact"), str(tmp_path / "ck")
    for t in tables:
        os.makedirs(landing / t)
    assert read_streamed_fact(spark, target).count() == 0
    for arrived in rounds:
        for table, files in arrived.items():
            names = [f"{table}_2024010{i}.csv" for i in files]
            part = tables[table].where(tables[table].src_file.isin(names))
            part.drop("src_row").write.mode("append").parquet(str(landing / table))
        for again in (False, True):
            if again:
                _uncommit_last_batch(checkpoint)
            streams = {t: spark.readStream.schema(tables[t].drop("src_row").schema).parquet(str(landing / t)) for t in tables}
            stream_fact(streams, target, str(tmp_path / "inputs"), checkpoint, null_safe=null_safe, rows_per_task=rows_per_task).awaitTermination()
    got = sorted(map(tuple, read_streamed_fact(spark, target).collect()), key=repr)
    assert got == expected
    assert len(got) == (27 if null_safe else 26)


def test_a_batch_of_the_fact_is_one_join(spark, tmp_path, monkeypatch):
    tables = edge_tables(spark, files_per_table=2)
    joins = []
    monkeypatch.setattr(streamed, "split_join", lambda parts, *args: joins.append(len(parts)) or split_join(parts, *args))
    for i in (1, 2):
        for t, df in tables.items():
            df.where(df.src_file == f"{t}_2024010{i}.csv").drop("src_row").write.mode("append").parquet(str(tmp_path / "landing" / t))
        streams = {t: spark.readStream.schema(df.drop("src_row").schema).parquet(str(tmp_path / "landing" / t)) for t, df in tables.items()}
        stream_fact(streams, str(tmp_path / "fact"), str(tmp_path / "inputs"), str(tmp_path / "ck")).awaitTermination()
    # The second batch has new and earlier rows of every table.
    assert joins == [5, 5]
    assert read_streamed_fact(spark, str(tmp_path / "fact")).count() == build_fact(tables).count()
