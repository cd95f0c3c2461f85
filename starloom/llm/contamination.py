"""Benchmark decontamination: find and remove test passages in training texts.

The windows of all test items, ten words each, form a hash set that every task
holds.  One scan over the training texts looks up each of their windows and
confirms the hits word by word.  A test set too large for one hash set is split
into blocks of bounded size, and the texts are scanned once for each block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.staging import staged
from starloom.llm.texts import LOWER, NOT_ALPHANUMERIC, TextSlice, cover, text_slices, with_text_columns

WINDOW_WORDS = 10
#: Bytes of test items whose windows a task holds at once; the hash set takes about ten times as much.
BLOCK_BYTES = 16 << 20
_SCREEN_BITS = 22

_FIELDS = "n_words long, hit_spans array<struct<start:long,words:long>>, hit_items array<string>"


@dataclass(frozen=True)
class Windows:
    """All different windows of one length: hashes in order, where one copy of each starts, whose they are."""

    hashes: np.ndarray
    first: np.ndarray
    #: ``items[bounds[i]:bounds[i + 1]]`` hold window ``i``.
    bounds: np.ndarray
    items: np.ndarray
    #: Which leading bits occur among the hashes.
    screen: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, starts: np.ndarray, items: np.ndarray) -> Windows:
        order = np.lexsort((items, hashes))
        hashes, starts, items = hashes[order], starts[order], items[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = hashes[1:] != hashes[:-1]
        other = new.copy()
        other[1:] |= items[1:] != items[:-1]
        bounds = np.searchsorted(np.flatnonzero(other), np.append(np.flatnonzero(new), len(hashes)))
        screen = np.zeros(1 << _SCREEN_BITS, dtype=bool)
        screen[hashes >> np.uint64(64 - _SCREEN_BITS)] = True
        return cls(hashes[new], starts[new], bounds, items[other], screen)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are among the windows, and the number of each one's window."""
        some = np.flatnonzero(self.screen[hashes >> np.uint64(64 - _SCREEN_BITS)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[some]), len(self.hashes) - 1)
        same = self.hashes[at] == hashes[some]
        return some[same], at[same]


@dataclass(frozen=True)
class TestSet:
    """Test items as one run of bytes with their words, and their windows by length."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Different ids in order; items are known by their place here.
    ids: pa.Array
    windows: dict[int, Windows]


def build_test_set(ids: Sequence[str | None], texts: pa.Array, window: int = WINDOW_WORDS) -> TestSet:
    """The hash set of some items' windows; items of fewer words are one window each."""
    names, owner = np.unique(np.array([i or "" for i in ids], dtype=object), return_inverse=True)
    data, starts, ends, found = [], [], [], {}
    n_bytes = n_words = 0
    for i, _, part in text_slices(texts):
        part = part.mapped(LOWER, NOT_ALPHANUMERIC)
        sizes = np.diff(part.first)
        for k in {min(int(n), window) for n in np.unique(sizes)} - {0}:
            at, hashes = part.windows(k)
            whole = (k == window) | (sizes[part.doc[at]] == k)
            at = at[whole]
            found.setdefault(k, []).append((hashes[whole], at + n_words, owner[i + part.doc[at]]))
        data.append(part.data)
        starts.append(part.starts + n_bytes)
        ends.append(part.ends + n_bytes)
        n_bytes += len(part.data)
        n_words += len(part.starts)
    windows = {k: Windows.of(*map(np.concatenate, zip(*some))) for k, some in found.items()}
    return TestSet(*(np.concatenate([np.zeros(0, kind), *x]) for x, kind in ((data, np.uint8), (starts, np.int64), (ends, np.int64))), pa.array(names, pa.string()), windows)


def _within(sizes: np.ndarray) -> np.ndarray:
    """``0 .. size - 1`` for each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _same_words(a: TextSlice, i: np.ndarray, b: TestSet, j: np.ndarray) -> np.ndarray:
    """Whether word ``i[n]`` of ``a`` is word ``j[n]`` of ``b``, byte by byte."""
    sizes = a.ends[i] - a.starts[i]
    same = sizes == b.ends[j] - b.starts[j]
    some = np.flatnonzero(same)
    sizes = sizes[some]
    step = _within(sizes)
    wrong = a.data[np.repeat(a.starts[i[some]], sizes) + step] != b.data[np.repeat(b.starts[j[some]], sizes) + step]
    same[some[np.repeat(np.arange(len(some)), sizes)[wrong]]] = False
    return same


def _lists(owner: np.ndarray, n: int, values: pa.Array) -> pa.ListArray:
    """``values``, which lie in the order of their owners, as one list for each of ``n`` owners."""
    return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32), values)


def scan(part: TextSlice, tests: TestSet) -> tuple:
    """Number of words, spans of hit words and items hit, for each document of ``part``."""
    part = part.mapped(LOWER, NOT_ALPHANUMERIC)
    hit = np.zeros(len(part.starts), dtype=bool)
    whose = [np.zeros(0, dtype=np.int64)]
    for k, windows in tests.windows.items():
        at, hashes = part.windows(k)
        some, which = windows.find(hashes)
        at, step = at[some], np.arange(k)
        sure = _same_words(part, (at[:, None] + step).ravel(), tests, (windows.first[which][:, None] + step).ravel())
        sure = sure.reshape(-1, k).all(axis=1)
        at, which = at[sure], which[sure]
        hit |= cover(at, k, len(hit))
        # Each window counts once in a document, however often it occurs there.
        doc, which = np.divmod(np.unique(part.doc[at] * len(windows.hashes) + which), max(1, len(windows.hashes)))
        sizes = np.diff(windows.bounds)[which]
        items = windows.items[np.repeat(windows.bounds[which], sizes) + _within(sizes)]
        whose.append(np.repeat(doc, sizes) * len(tests.ids) + items)
    doc, items = np.divmod(np.unique(np.concatenate(whose)), max(1, len(tests.ids)))

    edge = np.ones(len(hit) + 1, dtype=bool)
    edge[1:-1] = part.doc[1:] != part.doc[:-1]
    begin = np.flatnonzero(hit & (edge[:-1] | ~np.roll(hit, 1)))
    end = np.flatnonzero(hit & (edge[1:] | ~np.roll(hit, -1))) + 1
    owner = part.doc[begin]
    spans = pa.StructArray.from_arrays([pa.array(begin - part.first[owner]), pa.array(end - begin)], names=["start", "words"])
    return np.diff(part.first), _lists(owner, len(part), spans), _lists(doc, len(part), tests.ids.take(pa.array(items)))


def find_contamination(
    docs: DataFrame,
    text: str,
    tests: DataFrame,
    item: str,
    item_text: str,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Say for every document which of its words repeat a test item.

    Words are runs of digits, letters and all beyond ASCII; ``A-Z`` count as
    ``a-z``.  A word is hit if it lies in ``window`` consecutive words that also
    stand in a test item; an item of fewer words must occur whole.  New columns:

    * ``n_words`` and ``n_hit``: words, and how many of them are hit
    * ``hit_spans``: where the hit words stand, as first word (from 0) and number
    * ``hit_items``: ids of the items hit, as text, in order and each once

    Null and empty texts, of documents or items, have no words and no hits; an
    item without an id counts under the empty id.  Columns of ``docs`` that have
    one of the new names are replaced; ``keep`` names those to return (default:
    all), the text included.
    """
    items = tests.select(F.col(item).cast("string").alias("id"), F.coalesce(item_text, F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + F.lit(1).cast("long"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    new = ("n_words", "n_hit", "hit_spans", "hit_items")
    names = [c for c in (docs.columns if keep is None else keep) if c not in new]
    found = docs
    spans, ids = [], []
    for n in range(blocks):
        some = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == n).toArrow()
        # A block's size is bounded, whatever the number of items.
        shared = docs.sparkSession.sparkContext.broadcast(
            build_test_set(some["id"].to_pylist(), some["text"].combine_chunks() if some.num_rows else pa.array([], pa.string()), window)
        )
        if n:
            found = staged(found, "contamination")
        carried = [*names, *([] if text in names or n == blocks - 1 else [text]), *spans, *ids]
        found = with_text_columns(found, text, lambda part, shared=shared: scan(part, shared.value), _FIELDS, keep=carried)
        spans.append(f"__spans{n}")
        ids.append(f"__items{n}")
        found = found.withColumnsRenamed({"hit_spans": spans[-1], "hit_items": ids[-1]})
    all_spans = F.array_sort(F.concat(*spans)) if blocks > 1 else F.col(spans[0])
    all_ids = F.array_sort(F.array_distinct(F.concat(*ids))) if blocks > 1 else F.col(ids[0])
    # Spans of different blocks may overlap: only words beyond those before are new.
    none = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    end = lambda s: s["start"] + s["words"]
    fresh = lambda a, s: F.greatest(end(s) - F.greatest(a["end"], s["start"]), F.lit(0).cast("long"))
    n_hit = F.aggregate("hit_spans", none, lambda a, s: F.struct(F.greatest(a["end"], end(s)).alias("end"), (a["n"] + fresh(a, s)).alias("n")), lambda a: a["n"])
    return found.select(*[F.col(f"`{c}`") for c in names], "n_words", all_spans.alias("hit_spans"), all_ids.alias("hit_items")).withColumn("n_hit", n_hit)


def remove_contamination(found: DataFrame, text: str, max_share: float = 1.0) -> DataFrame:
    """Take the hit words out of the texts that :func:`find_contamination` has judged.

    ``text`` loses everything from the first to the last word of each span and
    keeps all else as it is.  Documents with more than ``max_share`` of their
    words hit are left out as a whole; by default none is.  Null stays null.
    """
    going_on = found.where(F.col("n_hit") <= F.lit(max_share) * F.col("n_words"))
    at = going_on.columns.index(text), going_on.columns.index("hit_spans")

    def cut(batches):
        for batch in batches:
            for i, j, part in text_slices(batch.column(at[0])):
                part = part.mapped(LOWER, NOT_ALPHANUMERIC)
                original = batch.slice(i, j - i)
                spans = original.column(at[1])
                start, words = (spans.flatten().field(n).to_numpy() for n in range(2))
                begin = np.repeat(part.first[:-1], spans.value_lengths().to_numpy()) + start
                gone = np.zeros(len(part.data), dtype=bool)
                if len(begin):
                    gone = cover(part.starts[begin], part.ends[begin + words - 1] - part.starts[begin], len(gone))
                kept = [x and x.encode() for x in original.column(at[0]).to_pylist()]
                for n in np.unique(part.doc[begin]):
                    mask = ~gone[part.bounds[n] : part.bounds[n + 1]]
                    kept[n] = np.frombuffer(kept[n], dtype=np.uint8)[mask].tobytes()
                texts = pa.array([x if x is None else x.decode() if isinstance(x, bytes) else x for x in kept], pa.string())
                yield original.set_column(at[0], text, texts)

    return going_on.mapInArrow(cut, going_on.schema)
