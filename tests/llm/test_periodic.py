"""Periodic runs against a search for every period.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starloom.llm import periodic
from starloom.llm.suffix_tree import Extensions


def search(symbols, min_words, min_periods):
    found, seen = [], set()
    for q in range(1, len(symbols) // min_periods + 1):
        i = 0
        while i + q < len(symbols):
            j = i
            while j + q < len(symbols) and symbols[j] == symbols[j + q]:
                j += 1
            length = j + q - i
            # A stretch that was found with a smaller period has that one.
            if j > i and length >= max(min_words, min_periods * q) and (i, length) not in seen:
                seen.add((i, length))
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(rng, n, letters):
    out = [rng.randint(1, letters) for _ in range(n)]
    a, p = rng.randrange(n), rng.randint(1, 5)
    return [out[i] if i < a else out[min(n - 1, a + (i - a) % p)] for i in range(n)]


@pytest.mark.parametrize("min_words,min_periods", [(2, 2), (6, 3), (24, 3)])
def test_runs_match_a_search_for_every_period(min_words, min_periods):
    rng = random.Random(min_words)
    for _ in range(400):
        symbols = made_up(rng, rng.randint(1, 60), rng.randint(1, 3))
        found = [(s, n, p) for s, n, p in periodic.runs_of(np.array(symbols), min_words, min_periods).tolist()]
        assert sorted(found, key=lambda r: (r[0], r[2])) == search(symbols, min_words, min_periods)


def test_common_extensions():
    rng = random.Random(5)
    symbols = [rng.randint(1, 2) for _ in range(70)]
    pairs = np.array([(i, j) for i in range(71) for j in range(71) if i != j])
    found = Extensions(np.array(symbols)).common(pairs[:, 0], pairs[:, 1])
    for (i, j), n in zip(pairs.tolist(), found.tolist()):
        a, b = symbols[i:], symbols[j:]
        assert n == next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_documents_with_odd_rows(spark):
    rng = random.Random(9)
    texts = [" ".join(map(str, made_up(rng, rng.randint(1, 200), 40))) for _ in range(60)]
    line = " ".join(f"w{i}" for i in range(20))
    texts += ["", None, " \n", "a " * 23, "a " * 24, "a\0 a " * 12, "same\n" * 5000, f"{line} x {line} y {line} z", texts[0], texts[0]]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    found = periodic.periodic_runs(rows, "text").withColumn("best", periodic.most_repeated("runs")).collect()
    assert len(found) == len(texts)
    for r in found:
        words = (r["text"] or "").split()
        runs = search(words, 24, 3)
        assert [tuple(x) for x in r["runs"]] == runs
        again = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert r["collapsed_text"] == " ".join(w for i, w in enumerate(words) if i not in again)
        assert (tuple(r["best"]) if runs else r["best"]) == (max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2])) if runs else None)
    assert periodic.periodic_runs(rows.limit(0), "text").count() == 0
