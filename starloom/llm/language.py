"""Language identification that asks for known words first.

A known word has a log frequency in each language that uses it.  An unseen word is scored by
the longest of its character n-grams that are known, from five letters down to
one.  The language with the largest sum over a text's words wins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.staging import staged
from starloom.llm.texts import NOT_LETTERS, TextSlice, mix, text_slices, with_text_columns

UNDETERMINED = "und"
#: Labelled documents of each language that the model is fitted on, about at most.
DOCUMENTS_PER_LANGUAGE = 5_000
#: Words, and as many n-grams, that the model keeps of each language, about at most.
FEATURES_PER_LANGUAGE = 25_000
#: With very many languages each keeps fewer, so that all of them together have about so many.
MODEL_FEATURES = 4_000_000
#: A frequency that counts as unseen, the same in every language: one with few documents neither gains nor loses by it.
UNSEEN = 1e-7
#: Scores that are held at once, about.
_CELLS = 1 << 20
#: Steps in which rates of hashed samples are set.
_STEPS = 1 << 30
GRAM_LETTERS = (5, 4, 3, 2, 1)


def _grams(part: TextSlice, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of the given words: position in ``words`` and hash."""
    letters = part.characters
    first, last = np.searchsorted(letters, part.starts[words]), np.searchsorted(letters, part.ends[words])
    count = np.maximum(last - first - n + 1, 0)
    owner = np.repeat(np.arange(len(words)), count)
    at = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return owner, mix(part.spans(letters[at], letters[at + n]) + np.uint64(n))


@dataclass(frozen=True)
class FeatureTable:
    """Scores of words or n-grams, only for the languages in which they are known."""

    names: np.ndarray  # sorted hashes
    first: np.ndarray  # where the entries of each name start, and the end
    langs: np.ndarray
    scores: np.ndarray

    def sums(self, rows: np.ndarray, place: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        """Per row and language, the summed scores of the names at ``place``."""
        count = self.first[place + 1] - self.first[place]
        at = np.arange(count.sum()) + np.repeat(self.first[place] - np.cumsum(count) + count, count)
        cell = np.repeat(rows, count) * shape[1] + self.langs[at]
        return np.bincount(cell, weights=self.scores[at], minlength=shape[0] * shape[1]).reshape(shape)


@dataclass(frozen=True)
class LanguageModel:
    languages: Sequence[str]
    words: FeatureTable | None = None
    grams: FeatureTable | None = None

    def winners(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """The best language of each document, and its share of the evidence."""
        best, share = np.zeros(len(part), dtype=np.int64), np.zeros(len(part))
        # Documents and words that are scored at once, so that many languages fit in memory.
        step = max(1, _CELLS // len(self.languages))
        for a in range(0, len(part), step):
            b = min(a + step, len(part))
            sums = np.zeros((b - a, len(self.languages)))
            for t in range(part.first[a], part.first[b], step):
                some = np.arange(t, min(t + step, part.first[b]))
                scores, at = self._word_scores(part, some)
                doc = part.doc[some]
                cuts = np.flatnonzero(np.diff(doc, prepend=-1))
                sums[doc[cuts] - a] += np.add.reduceat(scores[at], cuts, axis=0)
            best[a:b] = sums.argmax(axis=1)
            share[a:b] = 1.0 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        return best, share

    def _word_scores(self, part: TextSlice, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of the distinct words among ``words``, and which of them each word is."""
        distinct, some, at = np.unique(part.hashes[words], return_index=True, return_inverse=True)
        place, known = _look_up(self.words.names, distinct)
        scores = self.words.sums(np.flatnonzero(known), place[known], (len(distinct), len(self.languages)))
        open_ = np.flatnonzero(~known)
        for n in GRAM_LETTERS:
            if not len(open_):
                break
            owner, found = _grams(part, words[some[open_]], n)
            place, hit = _look_up(self.grams.names, found)
            owner, place = owner[hit], place[hit]
            count = np.bincount(owner, minlength=len(open_))
            sums = self.grams.sums(owner, place, (len(open_), len(self.languages)))
            scores[open_] = sums / np.maximum(count, 1)[:, None]
            open_ = open_[count == 0]
        return scores, at


def _look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return place, table[place] == keys


def fit_language_model(docs: DataFrame, text: str, lang: str, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from a sample of the texts with a language, about ``per_language`` of each.

    Copies of a text count once.  The sample is chosen by a hash of the text, so
    reruns agree.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = known.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()
    if not sizes:
        return LanguageModel([])
    sizes = sorted((r.lang, r["count"]) for r in sizes)
    languages = [name for name, _ in sizes]
    rates = [(name, k, min(_STEPS, int(_STEPS * per_language / count) + 1)) for k, (name, count) in enumerate(sizes)]
    kinds = T.StructType([T.StructField("lang", known.schema["lang"].dataType), T.StructField("number", T.LongType()), T.StructField("rate", T.LongType())])
    # One row for each language.
    rates = F.broadcast(docs.sparkSession.createDataFrame(rates, kinds))
    sample = known.join(rates, "lang").where(F.pmod(F.xxhash64("text"), F.lit(_STEPS)) < F.col("rate"))
    sample = sample.select(F.col("number").alias("lang"), "text").distinct()

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column(0).to_numpy()
            for i, _, part in text_slices(batch.column(1), NOT_LETTERS, lower=True):
                # Each distinct word of a language once, with its count.
                of = lang[i + part.doc].astype(np.uint64)
                _, some, count = np.unique(mix(part.hashes + mix(of + np.uint64(1))), return_index=True, return_counts=True)
                for n in (0, *GRAM_LETTERS):
                    owner, found = _grams(part, some, n) if n else (np.arange(len(some)), part.hashes[some])
                    speech = of[some[owner]]
                    _, at, same = np.unique(mix(found + mix(speech + np.uint64(1))), return_index=True, return_inverse=True)
                    sums = np.bincount(same, weights=count[owner], minlength=len(at)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), n, dtype=np.int64)), pa.array(found[at].view(np.int64)), pa.array(speech[at].astype(np.int64)), pa.array(sums)], names=["n", "item", "lang", "count"])

    counts = sample.mapInArrow(tally, "n long, item long, lang long, count long").groupBy("n", "item", "lang").agg(F.sum("count").alias("count"))
    counts = staged(counts, "language-counts")
    totals = {(r.n, r.lang): r.total for r in counts.groupBy("n", "lang").agg(F.sum("count").alias("total")).collect()}
    most = max(1, min(FEATURES_PER_LANGUAGE, MODEL_FEATURES // len(languages)))
    top = _most_frequent(counts.withColumn("gram", F.col("n") > 0), most).toArrow()
    n, item, lang, count, gram = (top.column(c).to_numpy() for c in ("n", "item", "lang", "count", "gram"))
    total = np.zeros((max(GRAM_LETTERS) + 1, len(languages)))
    for (a, k), value in totals.items():
        total[a, k] = value
    scores = np.log1p(count / total[n, lang] / UNSEEN)
    return LanguageModel(languages, *(_feature_table(item[x].view(np.uint64), lang[x], scores[x]) for x in (~gram, gram)))


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows of ``counts`` for each ``lang`` and ``gram``, those with the largest ``count``.

    Only the number of items at each count is put in order, never the items.
    Of those at the last count that fits, a hash chooses.
    """
    ahead = Window.partitionBy("lang", "gram").orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, -1)
    levels = counts.groupBy("lang", "gram", "count").agg(F.count("*").alias("items"))
    levels = levels.withColumn("room", most - F.coalesce(F.sum("items").over(ahead), F.lit(0))).where("room > 0")
    last = levels.groupBy("lang", "gram").agg(F.min(F.struct("count", (F.col("room") / F.col("items")).alias("share"))).alias("last"))
    chosen = F.pmod(F.xxhash64("item"), F.lit(_STEPS)) < F.col("last.share") * _STEPS
    # Two rows for each language.
    found = counts.join(F.broadcast(last), ["lang", "gram"])
    return found.where((F.col("count") > F.col("last.count")) | ((F.col("count") == F.col("last.count")) & chosen)).select(counts.columns)


def _feature_table(item: np.ndarray, lang: np.ndarray, scores: np.ndarray) -> FeatureTable:
    order = np.lexsort((lang, item))
    names, first = np.unique(item[order], return_index=True)
    return FeatureTable(names, np.append(first, len(item)), lang[order].astype(np.int32), scores[order].astype(np.float32))


def _has_letter(part: TextSlice) -> np.ndarray:
    """Which documents have a letter of any script."""
    plain = part.per_doc(part.in_word & (part.data < 0x80)) > 0
    for i in np.flatnonzero(~plain & (np.diff(part.first) > 0)):
        plain[i] = any(c.isalpha() for c in part.text(i).decode())
    return plain


def identify_language(docs: DataFrame, text: str, model: LanguageModel, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the winner's share of the evidence (0 to 1).

    Null texts and texts without a letter are ``und`` with score 0, as are all
    texts if the model knows no language.  Ties go to the first language by name.
    Columns of the input that have one of these names are replaced; ``keep``
    names those to return (default: all).
    """

    def judge(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        if not model.languages:
            return np.full(len(part), UNDETERMINED), np.zeros(len(part))
        best, share = model.winners(part)
        lettered = _has_letter(part)
        return np.where(lettered, np.array(model.languages, dtype=object)[best], UNDETERMINED), np.where(lettered, share, 0.0)

    return with_text_columns(docs, text, judge, "lang_pred string, score double", NOT_LETTERS, keep, lower=True)
