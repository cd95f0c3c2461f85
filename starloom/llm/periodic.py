"""Detection of periodic runs: stretches of words that repeat themselves over and over.

Every run has a Lyndon root: at some place, the longest Lyndon word that starts
there -- by the order of the words or by its reverse -- is one period of it.  So
the longest Lyndon words of all places are the only candidates.  Each is extended
to both sides as far as words one period apart are equal, which suffix trees of
the sequence and of its reversal answer in constant time.

Trees are built only where a text can hold a run: a run contains windows of words
that recur one period later, and these are found by hash first.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.suffix_tree import Extensions
from starloom.llm.texts import TextSlice, cover, mix, with_text_columns

#: A run has at least so many words, and at least so many periods.
MIN_WORDS = 24
MIN_PERIODS = 3


def lyndon_ends(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the longest Lyndon word from each place ends, by the symbols' order and by its reverse.

    ``rank`` has the order of the suffixes, the empty one last: the word ends
    where the next smaller (or greater) suffix starts.  The end of the sequence is
    smaller than every symbol; where no greater suffix follows, the word would
    reach beyond the end, and the place given lies out of reach.
    """
    ranks = rank.tolist()
    n = len(ranks) - 1
    smaller, greater = [n] * n, [2 * n + 1] * n
    down, up = [], []
    for i in range(n):
        r = ranks[i]
        while down and ranks[down[-1]] > r:
            smaller[down.pop()] = i
        while up and ranks[up[-1]] < r:
            greater[up.pop()] = i
        down.append(i)
        up.append(i)
    return np.array(smaller, dtype=np.int64), np.array(greater, dtype=np.int64)


def runs_of(symbols: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """All runs of a sequence of numbers from 1, as rows (start, length, period) in this order.

    A run is a stretch with a smallest period that no neighbour extends; it has
    at least ``min_words`` symbols and ``min_periods`` (two or more) periods.
    """
    n = len(symbols)
    ahead, behind = Extensions(symbols), Extensions(symbols[::-1])
    found = []
    for end in lyndon_ends(ahead.rank):
        period = end - np.arange(n)
        at = np.flatnonzero(period * min_periods <= n)
        period = period[at]
        right = ahead.common(at, at + period)
        left = np.zeros(len(at), dtype=np.int64)
        inner = at > 0
        # Place i is place n - 1 - i of the reversal; the symbols before both ends are compared.
        left[inner] = behind.common(n - at[inner], n - at[inner] - period[inner])
        length = left + period + right
        runs = np.stack([at - left, length, period], axis=1)
        found.append(runs[(length >= min_words) & (length >= min_periods * period)])
    return np.unique(np.concatenate(found), axis=0)


def _recurring(part: TextSlice, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(first word, end)`` of each stretch that is made of windows of ``k`` words recurring in it."""
    at, hashes = part.windows(k)
    group = part.doc
    for _ in range(2):  # first windows that recur in the text, then those that recur in one stretch of these
        keys = mix(hashes + group[at].astype(np.uint64))
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        again = np.zeros(len(at), dtype=bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        at, hashes = at[again], hashes[again]
        covered = cover(at, k, len(part.starts))
        new = covered.copy()
        new[1:] &= ~covered[:-1] | (part.doc[1:] != part.doc[:-1])
        group = np.cumsum(new)
    begin = np.flatnonzero(new)
    last = covered.copy()
    last[:-1] &= ~covered[1:] | (part.doc[1:] != part.doc[:-1])
    return begin, np.flatnonzero(last) + 1


def _measure(part: TextSlice, min_words: int, min_periods: int) -> tuple[pa.Array, pa.Array]:
    found = [np.zeros((0, 3), dtype=np.int64)]
    for begin, end in zip(*_recurring(part, min_words - min_words // min_periods)):
        if end - begin >= min_words:
            symbols = np.unique(part.hashes[begin:end], return_inverse=True)[1] + 1
            found.append(runs_of(symbols, min_words, min_periods) + [begin, 0, 0])
    start, length, period = np.concatenate(found).T
    kept = part.joined(~cover(start + period, length - period, len(part.starts)))
    doc = part.doc[start]
    runs = pa.StructArray.from_arrays([pa.array(start - part.first[doc]), pa.array(length), pa.array(period)], names=["start", "length", "period"])
    bounds = np.searchsorted(doc, np.arange(len(part) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, runs), pa.array(kept, pa.binary()).cast(pa.string())


def periodic_runs(docs: DataFrame, text: str, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``runs`` and ``collapsed_text`` to every row.

    Words are runs of anything but ASCII white space.  ``runs`` has the start
    (a word's number from 0), length and period of every periodic run, by start
    and then period; runs may overlap.  ``collapsed_text`` has the words that no
    run repeats, with one space between them: of each run, the first period.

    Null and empty texts have no runs and an empty ``collapsed_text``.  Columns
    of the input that have one of these names are replaced; ``keep`` names those
    to return (default: all).
    """
    if min_periods < 2:
        raise ValueError("a run has at least two periods")
    fields = "runs array<struct<start:long,length:long,period:long>>, collapsed_text string"
    return with_text_columns(docs, text, lambda part: _measure(part, min_words, min_periods), fields, keep=keep)


def most_repeated(runs: Column | str) -> Column:
    """The run with the most periods, compared exactly; of several the first.  Null if there is none."""
    runs = F.col(runs) if isinstance(runs, str) else runs

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), better)
