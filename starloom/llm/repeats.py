"""Removal of long word sequences that occur more than once in a corpus.

Words are the nodes' letters of a de Bruijn graph: every window of 35 words is
an edge.  Consecutive windows that share an anchor -- the window's smallest
short word run by hash -- form one unbranched piece of a path.  Pieces, not
windows, are what is shuffled:

1. anchors that occur once cannot lie in a repeated window; their pieces go;
2. equal pieces are joined: all of their windows are repeated;
3. where different pieces share an anchor, paths branch, and the windows of one
   copy of each piece are read again from the text at its coordinates.

The repeated windows are then laid over each text as ranges of words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.staging import staged
from starloom.llm.texts import TextSlice, cover, range_hashes, text_slices

WINDOW_WORDS = 35
#: Words of an anchor.  Shorter ones make fewer, but more often shared pieces.
ANCHOR_WORDS = 7

_PIECES = "text_key long, start int, windows int, anchor long, piece long"
_WINDOWS = "anchor long, window long, text_key long, start int, copies long"


def _pieces_of(part: TextSlice, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window and number of windows of each piece, its anchor's hash and its own."""
    m = min(ANCHOR_WORDS, k)
    at, anchors = part.windows(m)
    span = k - m + 1
    by_word = np.full(len(part.starts) + span, np.iinfo(np.uint64).max, dtype=np.uint64)
    by_word[at] = anchors
    window = np.arange(max(0, len(part.starts) - k + 1))
    window = window[part.doc[window] == part.doc[window + k - 1]]
    # The leftmost smallest run: equal windows choose the same one.
    anchor = np.empty(len(window), dtype=np.int64)
    for a in range(0, len(window), 1 << 15):
        some = window[a : a + (1 << 15)]
        view = np.lib.stride_tricks.sliding_window_view(by_word[some[0] : some[-1] + span], span)
        anchor[a : a + len(some)] = some + view.argmin(axis=1)[some - some[0]]
    new = np.ones(len(window), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(window)))
    start = window[first]
    return start, count, by_word[anchor[first]], range_hashes(part.hashes, start, start + count + k - 1, 0xA0761D6478BD642F)


def repeated_ranges(texts: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """``(text_key, start, words)``: word ranges of ``texts(text_key, text)`` that occur again.

    Each range is made of windows of ``k`` words that start at two places or
    more, in one text or in several.  Equal texts have equal keys, and each row
    of ``texts`` counts.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for i, _, part in text_slices(batch.column(1)):
                start, count, anchor, piece = _pieces_of(part, k)
                doc = part.doc[start]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[i + doc]), pa.array((start - part.first[doc]).astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(piece.view(np.int64))],
                    names=["text_key", "start", "windows", "anchor", "piece"],
                )

    found = staged(texts.select("text_key", "text").mapInArrow(pieces, _PIECES), "pieces")
    # Counted under another form of the anchor, so that the counts are shuffled again, small as they are.
    # Spark splits a hot anchor's pieces over several tasks only if both sides come straight from a shuffle.
    shared = found.groupBy(F.bitwise_not("anchor").alias("inverse")).agg(F.count("*").alias("n")).where("n > 1")
    shared = shared.select(F.bitwise_not("inverse").alias("anchor"))
    found = staged(found.join(shared, "anchor", "left_semi"), "shared-pieces")

    place = F.struct("text_key", "start", "windows")
    paths = staged(found.groupBy("anchor", "piece").agg(F.count("*").alias("copies"), F.min(place).alias("at")), "paths")
    whole = found.join(paths.where("copies > 1").select("anchor", "piece"), ["anchor", "piece"], "left_semi")
    whole = whole.select("text_key", "start", (F.col("windows") + k - 1).alias("words"))

    # Branches: an anchor with several pieces, of which one has no copy of its own.
    branching = paths.groupBy("anchor").agg(F.count("*").alias("n"), F.min("copies").alias("least")).where("n > 1 and least = 1")
    branches = paths.join(branching.select("anchor"), "anchor", "left_semi")
    asked = branches.groupBy("at.text_key").agg(F.collect_list(F.struct("anchor", "copies", "at.start", "at.windows")).alias("asked"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch.column(2)
            fields = [asked.flatten().field(n).to_numpy(zero_copy_only=False) for n in range(4)]
            cuts = np.concatenate([[0], np.cumsum(np.diff(asked.offsets.to_numpy()))])
            keys = batch.column(0).to_numpy()
            for i, j, part in text_slices(batch.column(1)):
                anchor, copies, start, count = (x[cuts[i] : cuts[j]] for x in fields)
                doc = np.repeat(np.arange(j - i), np.diff(cuts[i : j + 1]))
                row = np.repeat(np.arange(len(doc)), count)
                step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                at = part.first[doc[row]] + start[row] + step
                found = range_hashes(part.hashes, at, at + k, 0xE7037ED1A0B428DB)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[row]), pa.array(found.view(np.int64)), pa.array(keys[i + doc[row]]), pa.array((start[row] + step).astype(np.int32)), pa.array(copies[row])],
                    names=["anchor", "window", "text_key", "start", "copies"],
                )

    # Equal texts give equal rows, which count once: their copies are counted already.
    edges = texts.join(asked, "text_key").select("text_key", "text", "asked").mapInArrow(windows, _WINDOWS).distinct()
    edges = staged(edges, "branches")
    again = edges.groupBy("anchor", "window").agg(F.sum("copies").alias("n")).where("n > 1")
    single = edges.where("copies = 1").join(again, ["anchor", "window"], "left_semi")
    return whole.union(single.select("text_key", "start", F.lit(k).alias("words")))


def remove_repeats(docs: DataFrame, text: str, k: int = WINDOW_WORDS) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``kept_text`` and ``kept_sha256`` to every row.

    Words are runs of anything but ASCII white space.  Every word of a window of
    ``k`` words that also starts elsewhere is removed, at all of its places; the
    words kept are joined by one space.  Windows are judged on the texts as they
    came.  A null text has no words; texts shorter than ``k`` words stay whole.
    Columns of the input that have one of the new names are replaced.
    """
    rows = docs.withColumn("__text", F.coalesce(text, F.lit(""))).withColumn("__key", F.xxhash64("__text"))
    ranges = repeated_ranges(rows.select(F.col("__key").alias("text_key"), F.col("__text").alias("text")), k)
    cuts = ranges.groupBy(F.col("text_key").alias("__key")).agg(F.collect_set(F.struct("start", "words")).alias("__cuts"))
    new = ("n_words", "n_removed", "kept_text", "kept_sha256")
    names = [c for c in docs.columns if c not in new]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch.column(len(names) + 1)
            start, words = (ranges.flatten().field(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in range(2))
            ends = np.concatenate([[0], np.cumsum(np.nan_to_num(ranges.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))])
            for i, j, part in text_slices(batch.column(len(names))):
                some = slice(ends[i], ends[j])
                doc = np.repeat(np.arange(j - i), np.diff(ends[i : j + 1]))
                gone = cover(part.first[doc] + start[some], words[some], len(part.starts))
                kept = part.joined(~gone)
                removed = np.bincount(part.doc[gone], minlength=j - i)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(i, j - i) for c in range(len(names))), pa.array(np.diff(part.first)), pa.array(removed), pa.array([x.decode() for x in kept], pa.string()), pa.array([hashlib.sha256(x).hexdigest() for x in kept])],
                    names=[*names, *new],
                )

    joined = rows.join(cuts, "__key", "left").select(*[F.col(f"`{c}`") for c in names], "__text", "__cuts")
    return joined.mapInArrow(cut, f"{kinds}, n_words long, n_removed long, kept_text string, kept_sha256 string")
