"""Spelling variants against a comparison of all pairs.  All words are made up for the tests."""

from __future__ import annotations

import collections
import random

from starloom.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up():
    rng = random.Random(2)
    words = {"aaaaaa": 900, "aaaaaaa": 5, "ananananan": 40, "anananana": 8, "short": 50, "rarely": 4, "x" * 3000: 30, "x" * 2999: 6}
    for _ in range(60):
        word = "".join(rng.choice("abcé") for _ in range(rng.randint(6, 9)))
        words[word] = rng.choice([5, 26, 130, 660])
        for _ in range(4):
            i = rng.randrange(len(word))
            word = rng.choice([word[:i] + word[i + 1 :], word[:i] + "b" + word[i:], word[:i] + "a" + word[i + 1 :]])
            words.setdefault(word, rng.choice([5, 5, 26, 131]))
    return words


def expected(words):
    words = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    others = {w: [x for x in words if near(w, x)] for w in words}
    best = {w: min(found, key=lambda x: (-words[x], x)) for w, found in others.items() if found}
    form = {w: x for w, x in best.items() if words[x] >= 5 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(others[w]), words.get(form.get(w))) for w, n in words.items()}


def test_variants_match_a_comparison_of_all_pairs(spark):
    words = made_up()
    rows = [(w,) for w, n in words.items() for _ in range(n)] + [(None,)] * 7
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string").repartition(4))
    want = expected(words)
    assert max(collections.Counter(r[2] for r in want).values()) > 3
    assert {tuple(r) for r in found.collect()} == want


def test_letter_runs(spark):
    docs = [(1, "Straße2naïveté, ABCDEFÉ x", "clash"), (2, None, None), (3, "", None), (1, "letter letter", None)]
    found = spelling.letter_runs(spark.createDataFrame(docs, "doc_id long, text string, word string"), "text")
    assert sorted(map(tuple, found.collect())) == [(1, "abcdefÉ"), (1, "letter"), (1, "letter"), (1, "naïveté"), (1, "straße")]


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
