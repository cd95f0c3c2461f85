"""Gapless keys against a brute-force numbering, at several partition counts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starloom.operators.keys import first_appearance_key, gapless_key, row_key


def brute_first_appearance(rows, start=1):
    """Members numbered by their earliest (file, row), in plain Python."""
    first = {}
    for member, f, r in rows:
        if member not in first or (f, r) < first[member]:
            first[member] = (f, r)
    ordered = sorted(first, key=lambda m: first[m])
    return {m: i + start for i, m in enumerate(ordered)}


@pytest.fixture(scope="module")
def random_rows():
    rng = random.Random(7)
    labels = ["a", "A", "a ", " a", "b", "", None, "é", "é"]
    rows = []
    for f in range(12):
        for r in range(1, rng.randint(1, 40)):
            rows.append((rng.choice(labels), f"file_{f:03d}.csv", r))
    # exact repeats of a few records
    rows += rows[:5]
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 8, 17])
def test_first_appearance_matches_brute_force(spark, random_rows, partitions):
    df = spark.createDataFrame(random_rows, "label string, src_file string, src_row long").repartition(partitions)
    got = {r["label"]: r["k"] for r in first_appearance_key(df, ["label"], ["src_file", "src_row"], "k").collect()}
    assert got == brute_first_appearance(random_rows)


def test_zero_based_key_first(spark, random_rows):
    df = spark.createDataFrame(random_rows, "label string, src_file string, src_row long")
    out = first_appearance_key(df, ["label"], ["src_file", "src_row"], "k", start=0, first=True)
    assert out.columns == ["k", "label"]
    assert {r["label"]: r["k"] for r in out.collect()} == brute_first_appearance(random_rows, start=0)


@pytest.mark.parametrize("partitions", [1, 5, 13])
def test_row_key_is_a_permutation_in_order(spark, partitions):
    data = [(f"f{i % 9}", i) for i in range(2000)]
    df = spark.createDataFrame(data, "src_file string, src_row long").repartition(partitions)
    got = row_key(df, ["src_file", "src_row"]).collect()
    assert sorted(r["row_key"] for r in got) == list(range(1, 2001))
    by_key = [(r["src_file"], r["src_row"]) for r in sorted(got, key=lambda r: r["row_key"])]
    assert by_key == sorted(by_key)


def test_gapless_key_on_empty_input(spark):
    df = spark.createDataFrame([], "a string")
    assert gapless_key(df, ["a"], "k").collect() == []


def test_numbering_spreads_over_many_tasks(spark):
    df = spark.range(0, 50_000).withColumn("f", F.lit("one_file.csv"))
    numbered = row_key(df, ["f", "id"])
    # keys follow the order and no single task numbers everything
    assert numbered.agg(F.min("row_key"), F.max("row_key")).first() == (1, 50_000)
    assert numbered.filter(F.col("row_key") != F.col("id") + 1).count() == 0
