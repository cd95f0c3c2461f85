"""Corpus operators against brute-force versions on small rows with odd cases."""

from __future__ import annotations

import base64
import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import exact_duplicates as exact
from starloom.llm import fuse_filter, language, licenses, mixing, near_duplicates, packing, quality, repeats, toxicity, web_archive
from starloom.llm.components import connected_components
from starloom.llm.texts import TextSlice

SPACE = r"[^\x20\x09-\x0D]+"
DOCS = "doc_id long, text string, n_words string"


def made_up_texts() -> list[tuple]:
    """Random words made up for the tests, with copies, near copies and odd rows."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeéfg") for _ in range(rng.randint(1, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = text(60)
    rows = [text(rng.randint(1, 120)) for _ in range(30)]
    rows += [f"{text(20)} {shared} {text(i)}" for i in range(12)]
    base = text(200).split()
    for _ in range(25):
        copy = list(base)
        for _ in range(rng.randint(0, 12)):
            copy[rng.randrange(len(copy))] = word()
        rows.append(" ".join(copy))
    rows += [rows[0], rows[0].replace(" ", "\n"), rows[5] + "  ", "", " \n\t", None, None, "x", "x", "one two", text(9000), " ", "a\x1cb c"]
    found = [(i, t, "clash") for i, t in enumerate(rows)]
    return [*found, found[3], (None, rows[4], None), (2, rows[7], None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), DOCS).repartition(5)


def words(text):
    return re.findall(SPACE, text or "")


def as_set(df, *columns):
    return sorted(repr(tuple(r)) for r in df.select(*columns).collect())


def test_exact_duplicates_keep_the_longest_then_the_smallest_id(docs):
    groups = collections.defaultdict(list)
    for i, text, _ in made_up_texts():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i or 0, i))
    want = []
    for bare, rows in groups.items():
        rows.sort(key=lambda r: r[:3])
        digest = hashlib.sha256(bare.encode()).hexdigest()
        want += [repr((r[3], rows[0][3], len(rows), n == 0, digest)) for n, r in enumerate(rows)]
    for n in (1, 3):
        found = exact.exact_duplicates(exact.arrival_batches(exact.text_digests(docs, "doc_id", "text"), n))
        assert as_set(found, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == sorted(want)


def test_fuse_filter_holds_all_of_its_keys():
    rng = np.random.default_rng(3)
    others = rng.integers(0, 2**63, 50_000).astype(np.uint64)
    for n in (0, 1, 2, 5, 100, 20_000):
        keys = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        made = fuse_filter.build(keys)
        assert fuse_filter.contains(made, keys).all()
        assert fuse_filter.contains(made, others).mean() < 0.01


@pytest.mark.parametrize("block", [512, 4])
def test_near_duplicate_classes_match_all_pairs(docs, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    sets = {}
    for _, text, _ in made_up_texts():
        w = words(text)
        sets[text or ""] = frozenset(zip(*(w[k:] for k in range(5)))) if len(w) >= 5 else frozenset([tuple(w)] if w else [text or ""])
    parent = {t: t for t in sets}

    def root(t):
        while parent[t] != t:
            t = parent[t]
        return t

    for a in sets:
        for b in sets:
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                parent[root(a)] = root(b)
    ids = collections.defaultdict(list)
    for i, text, _ in made_up_texts():
        ids[root(text or "")].append((i is None, i))
    want = [repr((i, min(c)[1], len(c))) for c in ids.values() for _, i in c]
    found = near_duplicates.near_duplicate_classes(docs, "doc_id", "text")
    assert as_set(found, "doc_id", "class_id", "class_size") == sorted(want)


def test_near_duplicates_repeat_a_passage_any_number_of_times(spark):
    # Random words made up for the test; the two texts of a pair have the same shingles.
    rng = random.Random(11)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    rows = []
    for i in range(60):
        start, passage = text(60), text(20)
        rows += [(2 * i + k, " ".join([start, *[passage] * times])) for k, times in enumerate((2, 200))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(df, "doc_id", "text").collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(120)}


def test_probminhash_estimates_weighted_similarity():
    names = np.arange(1, 41, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    a, b = np.r_[np.full(30, 2.0), np.zeros(10)], np.r_[np.zeros(10), np.full(30, 1.0)]
    doc, element = np.r_[np.zeros(30, int), np.ones(30, int)], np.r_[names[a > 0], names[b > 0]]
    found = near_duplicates.signatures(doc, element, np.r_[a[a > 0], b[b > 0]], 2, 4000)
    # Scale does not matter: 20 shared of 40 equally likely elements.
    assert abs((found[0] == found[1]).mean() - 0.5) < 0.04


def test_shingles_weigh_the_same_in_every_text(spark):
    # Made-up words: long ones weigh more, whatever stands around them and between them.
    long, short = "consideration of international environmental agreements", "it is as it was"
    texts = [f"{short} {long}", f"{long}\n {short} {long}", long.replace(" ", "   "), "a b"]
    data = "".join(texts).encode()
    part = TextSlice(np.frombuffer(data, dtype=np.uint8), np.cumsum([0, *(len(t) for t in texts)]))
    weights = collections.defaultdict(set)
    for doc, element, weight in zip(*near_duplicates.shingles(part)):
        weights[int(element)].add(float(weight))
    assert all(len(w) == 1 for w in weights.values())
    every = sorted(w for x in weights.values() for w in x)
    assert every[0] == 1 and every[-1] == near_duplicates.HEAVIEST


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}


def test_repeated_windows_are_removed_everywhere(docs):
    counts = collections.Counter(tuple(w[i : i + 35]) for _, t, _ in made_up_texts() for w in [words(t)] for i in range(len(w) - 34))
    want = []
    for i, text, _ in made_up_texts():
        w = words(text)
        gone = set()
        for a in range(len(w) - 34):
            if counts[tuple(w[a : a + 35])] > 1:
                gone.update(range(a, a + 35))
        kept = " ".join(x for n, x in enumerate(w) if n not in gone)
        want.append(repr((i, len(w), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest())))
    found = repeats.remove_repeats(docs, "text")
    assert as_set(found, "doc_id", "n_words", "n_removed", "kept_text", "kept_sha256") == sorted(want)


def test_quality_counts_and_verdicts(spark, docs):
    clean = "The quick brown fox jumps over the lazy dog and then it rests for a while under a very old tree."
    menu = "Home | News | Sport | About | Contact | Help | Login | Search | Terms | Jobs | Press | Shop"
    more = [(900, clean, ""), (901, f"{menu}\n{menu} x\n{clean[:30]}", ""), (902, "STOP SHOUTING AT ME " * 1 + " ".join("ABCDEFGHIJKLMNOPQRSTUV"), ""), (903, "a b c d e f g h " * 6, "")]
    found = quality.quality_verdicts(docs.union(spark.createDataFrame(more, DOCS)), "text").collect()
    for r in found:
        text, w = r.text or "", words(r.text)
        seen, again = set(), 0
        for line in text.split("\n"):
            if words(line):
                again += line in seen
                seen.add(line)
        runs = collections.Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        twice = {i + k for i in range(len(w) - 7) if runs[tuple(w[i : i + 8])] > 1 for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), again, len(twice))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(w) < 20 or 100 * len(twice) > 30 * len(w))
    assert {r.doc_id: r.kept for r in found if (r.doc_id or 0) >= 900} == {900: True, 901: False, 902: False, 903: False}


def test_failed_lines_are_removed(spark):
    # Made-up pages: each failed line stands between two that stay.
    first, last = "The quick brown fox jumps over the lazy dog, and then it rests under a tree.", "It slept there until the late evening and went home « in good time »"
    bad = ["Home | News | Sport | About | Contact", "Read on to learn what the fox did next...", "Mehr dazu […]", "Please accept cookies to go on", "###### $$$$ a", "Home\n\nNews\nSport today\nAbout us", first]
    fine = ["Home\nNews\nSport", "One two three four\n" * 2 + "five", "東京。\n大阪。\n京都。\n奈良。", "", "..", "Bonjour !\nSalut !\nOui.\nNon."]
    texts = [f"{first}\n{b}\n{last}" for b in bad + fine] + [None, "", "...", "a\n", f"{first}\r\nx …"]
    want = [f"{first}\n{last}"] * len(bad) + texts[len(bad) : -5] + ["", "", "", "a\n", f"{first}\r\n"]
    # An empty line between the entries of a list is nobody's fault and stays; so does the first of two equal lines.
    want[5] = f"{first}\n\n{last}"
    want[len(bad) + 1] = f"{first}\nOne two three four\nfive\n{last}"
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(2)
    found = {r.doc_id: r for r in quality.quality_verdicts(df, "text").collect()}
    assert [found[i].cleaned_text for i in range(len(texts))] == want
    # The last one says most of its words twice.
    assert [found[i].kept for i in range(len(bad))] == [True] * (len(bad) - 1) + [False]
    assert "cleaned_text" not in quality.quality_verdicts(df, "text", cleaned=False).columns


def test_license_phrases_and_expressions(spark):
    rows = [(1, "Under the MIT-License; see the Apache\n\nLicense.", ""), (2, "SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0\nx", ""), (3, None, ""), (4, "mit licenses émit license", ""), (5, "mit license mit license", "")]
    found = {r.doc_id: r for r in licenses.license_notices(spark.createDataFrame(rows, DOCS), "text").collect()}
    pick = lambda i: (found[i].n_words, found[i].n_base, found[i].first_word, found[i].last_word, found[i].base_labels, found[i].labels)
    assert pick(1) == (8, 2, 2, 6, "apache,mit", "apache,mit")
    assert pick(2)[1:] == (0, None, None, "", "apache,gpl,mit") and found[2].score == licenses.FREEDOM["apache"]
    assert pick(3) == (0, 0, None, None, "", "") and found[3].score == 0
    assert pick(4) == (4, 0, None, None, "", "")
    assert pick(5) == (4, 2, 0, 2, "mit", "mit")


@pytest.mark.parametrize(
    ("expression", "labels"),
    [("MIT", ["mit"]), ("MIT OR", ["mit"]), ("(MIT", None), ("", None), ("MIT AND (BSD-3-Clause OR GPL-2.0) trailing", ["mit", "bsd", "gpl"]), ("MIT and more", ["mit"])],
)
def test_expression_parser(expression, labels):
    found = licenses.parse_expression(expression)
    assert (found and found[0]) == labels


def test_archives_round_trip(spark, tmp_path):
    rows = [(3, "http://a/1\r\n", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "b", None), (5, "c", ""), (4, "d", "\r\n\r\nWARC/1.1\r\n"), (1, None, "<p>é</p>"), (None, "e", "z" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    index = web_archive.write_archives(web_archive.captures(pages, "page_id", "url", "html"), str(tmp_path / "archive"), "2024-05-01T00:00:00Z")
    found = web_archive.read_archives(index)
    sha = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    want = [("3", 9, sha("<p>é</p>"), "revisit", "1"), ("1", 9, sha("<p>é</p>"), "response", None), ("1", 9, sha("<p>é</p>"), "revisit", "1"), ("2", 0, sha(""), "response", None), ("5", 0, sha(""), "revisit", "2"), ("4", 14, sha(rows[4][2]), "response", None), ("", 3_000_000, sha(rows[6][2]), "response", None)]
    assert as_set(found, "record_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == sorted(map(repr, want))
    place = index.where("record_id = '4'").first()
    assert web_archive.read_record(*place[1:2], *place[3:])[1].decode() == rows[4][2]


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "c", "d", None]), rng.randint(0, 50)) for i in range(900)] + [(i, "tiny", 1) for i in range(900, 905)] + [(7, "a", 3), (7, "a", 3)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size int")
    found = mixing.mix_sources(df.repartition(4), ["doc_id"], "source", "size").collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in found)
    taken, target = collections.Counter(), {}
    for r in found:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert abs(sum(target.values()) - sum(r[2] for r in rows)) < 1e-3
    assert target["tiny"] <= 15 and all(abs(taken[s] - target[s]) <= 2 for s in target)
    again = mixing.mix_sources(df.repartition(3), ["doc_id"], "source", "size").collect()
    assert sorted(map(repr, found)) == sorted(map(repr, again))


def test_packing_returns_every_token_once(docs):
    path = packing.default_tokenizer()
    full = packing.Tokenizer.from_file(path)
    want = collections.Counter()
    for i, text, _ in made_up_texts():
        want[i, np.array(full.encode(text or "", add_special_tokens=False).ids + [packing.END_ID], "<u4").tobytes()] += 1
    pieces = packing.pack(packing.tokenize(docs, "doc_id", "text", path), 256)
    assert sorted(packing.pack_texts(docs, "doc_id", "text", path, 256).collect(), key=repr) == sorted(pieces.collect(), key=repr)
    rows = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))
    found, body, place = collections.Counter(), b"", 0
    for r in rows:
        assert r.sequence_id * 256 + r.offset == place and len(r.ids) == 4 * r.length and r.start * 4 == len(body)
        place, body = place + r.length, body + bytes(r.ids)
        if len(body) == 4 * r.doc_tokens:
            found[r.doc_id, body] += 1
            body = b""
    assert found == want
    whole = packing.sequences(pieces).collect()
    assert len(whole) == rows[-1].sequence_id + 1 and {len(r.input_ids) for r in whole[:-1]} <= {1024, 4 * rows[-1].padded_length}


def test_encoder_agrees_with_the_tokenizer():
    encoder = packing.WordEncoder(packing.default_tokenizer())
    full = packing.Tokenizer.from_file(packing.default_tokenizer())
    for text in ["a <|endoftext|> b", "x<|STARTOFTEXT|>Y <|startoftext|>z", "İstanbul ΑΣ Σ", "a\tb　c\xa0d", "été É", "don't I'll 's !'s", "<|endoftext|> x", "x\x01y \x85 ٣٤", "ŒUVRE ÿ Ÿ ß ẞ", "a×b÷c", "中文 字", "ŉ Ǆ", ""]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == full.encode(text, add_special_tokens=False).ids


def test_language_is_learnt_and_backs_off_to_letters(spark):
    # Two languages made up for the test, told apart by their letters.
    rng = random.Random(2)
    make = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(40))
    rows = [(i, make("abcdé" if i % 2 else "vwxyz"), "one" if i % 2 else "two") for i in range(200)]
    rows += [(900, None, "one"), (901, "12 34 !", "two"), (902, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(df.where("doc_id % 4 <> 1"), "text", "lang")
    found = language.identify_language(df, "text", model).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") and 0 <= r.score <= 1 for r in found)
    nothing = language.fit_language_model(df.where("false"), "text", "lang")
    assert {r.lang_pred for r in language.identify_language(df, "text", nothing).collect()} == {"und"}


def test_language_is_learnt_from_different_texts_not_copies(spark):
    # Made up for the test: each text has a letter of its own, so it is known only if it was learnt from.
    text = lambda i: " ".join([chr(0x4E00 + i) * 3] * 5)
    rows = [(text(i), "one" if i < 60 else "two") for i in range(120)]
    df = spark.createDataFrame(rows + [(text(119), "two")] * 5000, "text string, lang string")
    model = language.fit_language_model(df, "text", "lang", per_language=100)
    found = language.identify_language(df.distinct(), "text", model, keep=["lang"]).collect()
    assert len(found) == 120 and all(r.lang_pred == r.lang for r in found)


def test_every_language_is_learnt(spark):
    # 300 languages made up for the test: one has many texts, the others two each.
    rng = random.Random(5)
    speech = [["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(40)] for _ in range(300)]
    rows = [(" ".join(rng.choices(speech[k], k=50)), f"l{k}") for k in [0] * 500 + [*range(1, 300)] * 3]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    model = language.fit_language_model(df.where("doc_id % 5 <> 0 or doc_id >= 500").where("doc_id < 1098"), "text", "lang")
    found = language.identify_language(df, "text", model).collect()
    assert len(model.languages) == 300 and all(r.lang_pred == r.lang for r in found)


def test_toxicity_of_held_out_texts(spark):
    # The insults are stand-ins made up for the test.
    rng = random.Random(4)
    rows = []
    for i in range(600):
        w = ["".join(rng.choice("abcdefgh") for _ in range(3)) for _ in range(60)]
        bad = i % 3 == 0
        for _ in range(rng.randint(2, 12) if bad else 0):
            w[rng.randrange(60)] = rng.choice(["zonkhead", "Blurgface", "quimble!"])
        rows.append((i, " ".join(w), int(bad)))
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(df.where("doc_id % 5 <> 0"), "text", "label")
    assert (np.diff(model.thresholds) > 0).all()
    held = toxicity.toxicity(df.where("doc_id % 5 = 0"), "text", model).collect()
    assert np.mean([r.toxic == bool(r.label) for r in held]) > 0.95
    count = lambda t: len(re.findall("zonkhead|blurgface|quimble", t.lower()))
    severity = {r.doc_id: (count(r.text), r.expected_severity) for r in held if r.label}
    assert np.corrcoef(*zip(*severity.values()))[0, 1] > 0.7


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    digests = exact.text_digests(none, "doc_id", "text")
    results = [
        exact.exact_duplicates(exact.arrival_batches(digests)),
        near_duplicates.near_duplicate_classes(none, "doc_id", "text"),
        repeats.remove_repeats(none, "text"),
        quality.quality_verdicts(none, "text"),
        licenses.license_notices(none, "text"),
        mixing.mix_sources(none.select("doc_id", F.lit("a").alias("source"), F.lit(1).alias("size")), ["doc_id"], "source", "size"),
        packing.pack(packing.tokenize(none, "doc_id", "text", packing.default_tokenizer())),
        toxicity.toxicity(none, "text", toxicity.fit_toxicity(none.withColumn("label", F.lit(1)), "text", "label")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_words_that_end_in_zeros_differ(spark):
    """Of two texts alike but for ``a\\0`` and ``b``, none repeats the other."""
    rest = " ".join(f"w{i}" for i in range(34))
    rows = spark.createDataFrame([(1, f"a\0 {rest}"), (2, f"b {rest}")], "doc_id long, text string")
    assert [r["n_removed"] for r in repeats.remove_repeats(rows, "text").collect()] == [0, 0]
    again = "a b c d e f g"
    one = spark.createDataFrame([(1, f"a\0 {again} b {again}")], "doc_id long, text string")
    assert quality.quality_verdicts(one, "text").first()["n_repeat_words"] == 0


def test_license_places_match_a_search_of_each_phrase(spark):
    """Phrases at random among made-up words, compared with a scan of the words."""
    rng = random.Random(4)
    pool = ["mit", "license", "apache", "general", "public", "MIT license", "of", "é", "GENERAL, public-license", "\n", "x1"]
    texts = [" ".join(rng.choice(pool) for _ in range(rng.randint(0, 80))) for _ in range(60)] + ["mit license " * 20_000, None, "", "mit licensé"]
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3), "text")
    for r in found.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or ""))
        places = {p: [i for i in range(len(words)) if words[i : i + len(p.split())] == p.split()] for p in licenses.BASE_PHRASES}
        every = sorted(i for x in places.values() for i in x)
        want = (len(words), len(every), every[0] if every else None, every[-1] if every else None)
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == want
        assert r["base_labels"] == ",".join(sorted(licenses.BASE_PHRASES[p] for p, x in places.items() if x))
