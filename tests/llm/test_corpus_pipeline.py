"""The pipeline's stages on a small corpus made up for the test."""

from __future__ import annotations

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(1)
    text = lambda n: " ".join("".join(rng.choice("abcdefghijk") for _ in range(5)) for _ in range(n))
    texts = [text(80) for _ in range(40)]
    near = texts[0].split()
    near[40] = "changed"
    texts += [" ".join(near), texts[1].replace(" ", "  "), texts[2], None, "12 34"]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", 1) for i, t in enumerate(texts)]
    return [*rows, rows[5]]


def test_stages_keep_one_of_each_text(spark, corpus):
    docs = spark.createDataFrame(corpus, COLUMNS)
    stages = dict(corpus_pipeline.STAGES)
    known = stages["language"](spark, docs, "")
    assert known.columns == docs.columns and {r.doc_id for r in known.collect()} == set(range(43))
    assert {r.lang for r in known.collect()} == {"en"}
    once = sorted(r.doc_id for r in stages["exact duplicates"](spark, known, "").collect())
    assert once == sorted(set(range(42)) - {1})
    apart = stages["near duplicates"](spark, docs, "")
    assert sorted(r.doc_id for r in apart.where("text is not null").collect()) == sorted(set(range(45)) - {40, 41, 42, 43})
    assert apart.columns == docs.columns


def test_columns_with_names_that_operators_use_come_through(spark, corpus):
    """Made-up columns that hold the document's id in every stage."""
    names = ["copies", "score", "lang_pred", "text_key", "size", "kept", "__copy", "count"]
    docs = spark.createDataFrame(corpus, COLUMNS).selectExpr("*", *[f"doc_id AS `{n}`" for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, "")
        rows = found.collect()
        assert found.columns == docs.columns and rows, name
        assert all(r[n] == r["doc_id"] for r in rows for n in names), name


def test_whole_run(spark, corpus, tmp_path):
    spark.createDataFrame(corpus, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    rows = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))
    place = 0
    for r in rows:
        assert r.sequence_id * 4096 + r.offset == place
        place += r.length
    assert {r.doc_id for r in rows} <= set(range(40)) | {41}
