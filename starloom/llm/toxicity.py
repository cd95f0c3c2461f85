"""Severity of toxic language by cumulative-link ordinal regression.

A text's features are how often it has each of a few thousand telling words and
word beginnings.  One weight for each feature serves all grades; ordered
thresholds turn the weighted sum into the probability of exceeding each grade.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.staging import staged
from starloom.llm.texts import NOT_LETTERS, TextSlice, mix, text_slices, with_text_columns

#: Labelled documents that the model is fitted on, at most (chosen by a hash of the id).
SAMPLE_DOCUMENTS = 20_000
#: Telling features that the model has, at most.
MODEL_FEATURES = 4_000
#: A feature must occur in so many documents of the sample.
LEAST_DOCUMENTS = 4
#: Lengths of word beginnings, in letters.
BEGINNINGS = (3, 4, 5, 6, 7)
#: Telling words from which a toxic text has the second and the third grade.
GRADE_WORDS = (4, 8)


def _features(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Word index and hash of every feature: all words and their beginnings."""
    words, hashes = [np.arange(len(part.starts))], [part.hashes]
    letters = part.characters
    first = np.searchsorted(letters, part.starts)
    for n in BEGINNINGS:
        ends = letters[np.minimum(first + n, len(letters) - 1)]
        some = np.flatnonzero(ends <= part.ends)
        words.append(some)
        hashes.append(mix(part.spans(part.starts[some], ends[some]) + np.uint64(n)))
    return np.concatenate(words), np.concatenate(hashes)


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    thresholds: np.ndarray  # rising

    def counts(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, feature and number of words, where a document has the feature."""
        word, found = _features(part)
        at = np.searchsorted(self.features, found)
        hit = np.flatnonzero(self.features[np.minimum(at, len(self.features) - 1)] == found) if len(self.features) else np.zeros(0, int)
        pairs, n = np.unique(part.doc[word[hit]] * max(1, len(self.features)) + at[hit], return_counts=True)
        return pairs // max(1, len(self.features)), pairs % max(1, len(self.features)), n

    def exceed(self, doc: np.ndarray, feature: np.ndarray, n: np.ndarray, n_docs: int) -> np.ndarray:
        """Probability that each document is above grade 0, 1, ..."""
        sums = np.bincount(doc, weights=self.weights[feature] * np.log1p(n), minlength=n_docs)
        return _sigmoid(sums[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(doc: np.ndarray, feature: np.ndarray, value: np.ndarray, grade: np.ndarray, n_features: int, n_grades: int, penalty: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the cumulative-link model, by full-batch Adam steps."""
    above = (grade[:, None] > np.arange(n_grades - 1)).astype(float)
    rate = np.clip(above.mean(axis=0), 1e-4, 1 - 1e-4) if len(grade) else np.full(n_grades - 1, 0.5)
    base = np.log((1 - rate) / rate)
    # Gaps between thresholds are exponentials, so they stay in order.
    point = np.concatenate([np.zeros(n_features), base[:1], np.log(np.maximum(np.diff(base), 1e-2))])
    speed, spread = np.zeros_like(point), np.zeros_like(point)
    for t in range(1, steps + 1):
        gaps = np.exp(point[n_features + 1 :])
        thresholds = point[n_features] + np.concatenate([[0.0], np.cumsum(gaps)])
        sums = np.bincount(doc, weights=point[feature] * value, minlength=len(grade))
        error = (_sigmoid(sums[:, None] - thresholds) - above) / max(1, len(grade))
        slope = np.bincount(feature, weights=error.sum(axis=1)[doc] * value, minlength=n_features)
        down = -error.sum(axis=0)
        late = down[::-1].cumsum()[::-1]
        gradient = np.concatenate([slope + penalty * point[:n_features] / max(1, n_features) ** 0.5, [late[0]], late[1:] * gaps])
        speed = 0.9 * speed + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        point = point - 0.05 * (speed / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-8)
    gaps = np.exp(point[n_features + 1 :])
    return point[:n_features], point[n_features] + np.concatenate([[0.0], np.cumsum(gaps)])


def fit_toxicity(docs: DataFrame, text: str, toxic: str, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit on at most ``sample`` rows of ``docs`` whose ``toxic`` (0 or 1) is known.

    The labels know no severity.  A toxic text is graded by its number of words
    that hardly occur in other texts: the more, the worse.
    """
    rows = docs.where(F.col(toxic).isNotNull()).select(F.col(toxic).cast("long").alias("toxic"), F.col(text).alias("text"))
    rows = staged(rows.orderBy(F.xxhash64("text")).limit(sample), "labelled")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(0).to_numpy()
            for i, j, part in text_slices(batch.column(1), NOT_LETTERS, lower=True):
                word, found = _features(part)
                doc = part.doc[word]
                order = np.lexsort((doc, found))
                found, doc = found[order], doc[order]
                once = np.ones(len(found), dtype=bool)
                once[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
                names, at = np.unique(found[once], return_inverse=True)
                bad = np.bincount(at, weights=toxic[i:j][doc[once]], minlength=len(names)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(bad), pa.array(np.bincount(at, minlength=len(names)))], names=["feature", "bad", "all"])

    n, n_bad = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n_bad or n_bad == n:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(3, 40.0 if not n_bad else -40.0))
    share = n_bad / n
    surprise = (F.col("bad") - F.col("all") * share) / F.sqrt(F.col("all") * share * (1 - share))
    counts = rows.mapInArrow(tally, "feature long, bad long, all long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("all").alias("all"))
    best = counts.where(F.col("all") >= LEAST_DOCUMENTS).withColumn("surprise", surprise).orderBy(F.desc(F.abs("surprise")), "feature").limit(MODEL_FEATURES).collect()

    names = np.array([r.feature for r in best], dtype=np.int64).view(np.uint64)
    order = np.argsort(names)
    telling = np.array([r.bad >= 0.8 * r.all for r in best], dtype=bool)[order]
    model = ToxicityModel(names[order], np.zeros(len(names)), np.zeros(3))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, part in text_slices(batch.column(1), NOT_LETTERS, lower=True):
                doc, feature, n = model.counts(part)
                cuts = np.searchsorted(doc, np.arange(j - i + 1))
                packed = [np.stack([feature[a:b], n[a:b]]).astype("<i4").tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                word, found = _features(part)
                strong = np.unique(word[np.isin(found, model.features[telling])])
                load = np.bincount(part.doc[strong], minlength=j - i)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), pa.array(load), pa.array(packed, pa.binary())], names=["toxic", "load", "features"])

    seen = rows.mapInArrow(measured, "toxic long, load long, features binary").collect()
    parts = [np.frombuffer(r.features, dtype="<i4").reshape(2, -1) for r in seen]
    doc = np.repeat(np.arange(len(parts)), [p.shape[1] for p in parts])
    feature, n = np.concatenate(parts, axis=1)
    load, toxic = (np.array([r[c] for r in seen]) for c in ("load", "toxic"))
    grade = toxic * (1 + sum((load >= least).astype(int) for least in GRADE_WORDS))
    weights, thresholds = fit_ordinal(doc, feature, np.log1p(n), grade, len(names), 2 + len(GRADE_WORDS))
    return ToxicityModel(model.features, weights, thresholds)


def toxicity(docs: DataFrame, text: str, model: ToxicityModel, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``severity`` (likeliest grade, 0 to 3), ``expected_severity``, ``score`` and ``toxic``.

    ``score`` is the probability of any grade above 0, and ``toxic`` whether it
    is at least one half.  Null and empty texts have no features and are judged
    by the thresholds alone.  Columns of the input that have one of these names
    are replaced; ``keep`` names those to return (default: all).
    """

    def grade(part: TextSlice) -> tuple[np.ndarray, ...]:
        above = model.exceed(*model.counts(part), len(part))
        each = -np.diff(above, axis=1, prepend=1.0, append=0.0)
        return each.argmax(axis=1), above.sum(axis=1), above[:, 0], above[:, 0] >= 0.5

    fields = "severity long, expected_severity double, score double, toxic boolean"
    return with_text_columns(docs, text, grade, fields, NOT_LETTERS, keep, lower=True)
