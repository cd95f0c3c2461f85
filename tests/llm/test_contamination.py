"""Benchmark passages in documents, against a search word by word.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from starloom.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def made_up():
    rng = random.Random(11)
    text = lambda n: " ".join(rng.choice(["ab", "Cé", "d7", "É", "x-y", "q,", "zz"]) for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 10, 14, 30]))) for i in range(12)]
    items += [(3, text(12)), (None, text(11)), (90, ""), (91, None), (92, "..."), (93, items[0][1])]
    docs = [text(rng.randint(0, 60)) for _ in range(20)]
    docs += [f"{text(5)}\n{items[i][1].upper()}!{text(7)}" for i in range(14)]
    docs += [items[4][1] + " " + items[4][1], None, "", " - ", text(30_000) + items[1][1], "a\0 b", docs[0], docs[0]]
    return [(i, t, "clash") for i, t in enumerate(docs)], items


def expected(docs, items, window=10):
    tests = [(str(i) if i is not None else "", words(t)) for i, t in items]
    windows = {}
    for i, found in tests:
        k = min(window, len(found))
        for at in range(len(found) - k + 1 if k else 0):
            windows.setdefault(tuple(found[at : at + k]), set()).add(i)
    out = []
    for i, t, _ in docs:
        found, hit, whose = words(t), set(), set()
        for k in {len(w) for w in windows}:
            for at in range(len(found) - k + 1):
                if tuple(found[at : at + k]) in windows:
                    hit |= set(range(at, at + k))
                    whose |= windows[tuple(found[at : at + k])]
        out.append((i, len(found), len(hit), sorted(whose)))
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [contamination.BLOCK_BYTES, 150])
def test_hits_match_a_search_word_by_word(spark, block_bytes):
    docs, items = made_up()
    rows = spark.createDataFrame(docs, "doc_id long, text string, n_hit string").repartition(3)
    tests = spark.createDataFrame(items, "item long, question string")
    found = contamination.find_contamination(rows, "text", tests, "item", "question", block_bytes=block_bytes)
    got = sorted((r["doc_id"], r["n_words"], r["n_hit"], r["hit_items"]) for r in found.collect())
    assert got == expected(docs, items)


def test_spans_or_documents_are_removed(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"Keep this,  please: {item.upper()}! And\tthis."), (2, item), (3, "é nothing here"), (4, None), (5, "")]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    found = contamination.find_contamination(rows, "text", spark.createDataFrame([(7, item)], "i int, t string"), "i", "t")
    left = {r["doc_id"]: r["text"] for r in contamination.remove_contamination(found, "text").collect()}
    assert left == {1: "Keep this,  please: ! And\tthis.", 2: "", 3: "é nothing here", 4: None, 5: ""}
    assert {r["doc_id"] for r in contamination.remove_contamination(found, "text", max_share=0.8).collect()} == {1, 3, 4, 5}


def test_empty_tables(spark):
    docs, tests = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "i int, t string")
    assert [r["n_hit"] for r in contamination.find_contamination(docs, "text", tests, "i", "t").collect()] == [0]
    assert contamination.find_contamination(docs.limit(0), "text", tests, "i", "t").count() == 0
