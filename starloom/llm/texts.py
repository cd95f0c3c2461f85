"""Vectorised reading of text columns inside tasks.

A text column arrives as one Arrow buffer.  ``text_slices`` cuts it into slices
of a few megabytes of whole documents and finds words and their hashes with
numpy over the raw UTF-8 bytes, so memory stays bounded by the slice (or by the
longest single document) and no Python object is made for a word.

Hashes are 64 bits wide and do not depend on the process or the machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text that are worked on at once.
SLICE_BYTES = 1 << 18

#: Everything in ASCII but letters: words are then runs of letters and of all beyond ASCII.
NOT_LETTERS = bytes([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

#: Bytes of [\x20\x09-\x0D]: what separates words unless a job says otherwise.
SPACES = bytes([0x20, *range(0x09, 0x0E)])

#: Everything in ASCII but digits and lower-case letters, for texts whose capitals are lowered by ``LOWER``.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
LOWER = bytes(range(256)).lower()

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
#: Weight of a run's length: runs that differ only in zeros at their end differ in it.
_LENGTH = np.uint64(0x9FB21C651E98DF25)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the next slice."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair; equal runs get equal hashes."""
    n = len(values)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values.astype(np.uint64) * powers(base, n), out=sums[1:])
    inverse = powers(pow(base, -1, 1 << 64), n + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64) * _LENGTH)


def word_table(separators: bytes) -> np.ndarray:
    keep = np.ones(256, dtype=bool)
    keep[list(separators)] = False
    return keep


class TextSlice:
    """Consecutive documents as one byte array, with their words.

    ``bounds`` has the first byte of each document and the end of the last.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, separators: bytes = SPACES):
        self.data, self.bounds, self._keep = data, bounds, word_table(separators)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()

    def mapped(self, table: bytes, separators: bytes) -> TextSlice:
        """The same documents with each byte replaced by its entry in ``table``."""
        return TextSlice(np.frombuffer(table, dtype=np.uint8)[self.data], self.bounds, separators)

    @cached_property
    def in_word(self) -> np.ndarray:
        return self._keep[self.data]

    @cached_property
    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        inside, n = self.in_word, len(self.data)
        cuts = self.bounds[(self.bounds > 0) & (self.bounds < n)]
        before = np.zeros(n, dtype=bool)
        before[1:] = inside[:-1]
        before[cuts] = False
        after = np.zeros(n, dtype=bool)
        after[:-1] = inside[1:]
        after[cuts - 1] = False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    @property
    def starts(self) -> np.ndarray:
        """First byte of each word."""
        return self._edges[0]

    @property
    def ends(self) -> np.ndarray:
        return self._edges[1]

    @cached_property
    def first(self) -> np.ndarray:
        """Index of each document's first word; one entry more closes the last."""
        return np.searchsorted(self.starts, self.bounds)

    @cached_property
    def doc(self) -> np.ndarray:
        """Document of each word."""
        return np.repeat(np.arange(len(self)), np.diff(self.first))

    @cached_property
    def hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.starts, self.ends, _BYTE_BASE)

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Every run of ``k`` words within one document: its first word and its hash."""
        at = np.arange(max(0, len(self.starts) - k + 1))
        at = at[self.doc[at] == self.doc[at + k - 1]]
        return at, range_hashes(self.hashes, at, at + k, _WORD_BASE)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each range of bytes; that of a word's range is the word's hash."""
        return range_hashes(self.data, starts, ends, _BYTE_BASE)

    @cached_property
    def characters(self) -> np.ndarray:
        """First byte of each code point; the end of the data closes the list."""
        return np.append(np.flatnonzero((self.data & 0xC0) != 0x80), len(self.data))

    def joined(self, keep: np.ndarray | None = None) -> list[bytes]:
        """The words of each document, or those that ``keep`` marks, with one space between them."""
        kept = np.arange(len(self.starts)) if keep is None else np.flatnonzero(keep)
        last = np.ones(len(kept), dtype=bool)
        last[:-1] = self.doc[kept[1:]] != self.doc[kept[:-1]]
        gaps = self.ends[kept[~last]]
        steps = np.zeros(len(self.data) + 1, dtype=np.int8)
        steps[self.starts[kept]] += 1
        steps[self.ends[kept]] -= 1
        pick = np.cumsum(steps[:-1], dtype=np.int8).astype(bool)
        pick[gaps] = True
        data = self.data.copy()
        data[gaps] = 0x20
        ends = np.concatenate([[0], np.cumsum(pick)])[self.bounds]
        out = data[pick].tobytes()
        return [out[a:b] for a, b in zip(ends[:-1], ends[1:])]

    def per_doc(self, flags: np.ndarray) -> np.ndarray:
        """Number of set bytes in each document."""
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[self.bounds])


def cover(at: np.ndarray, length: int | np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of the ranges that start at ``at``."""
    steps = np.bincount(at, minlength=n + 1) - np.bincount(at + length, minlength=n + 1)
    return np.cumsum(steps)[:n] > 0


def text_slices(column: pa.Array, separators: bytes = SPACES, lower: bool = False) -> Iterator[tuple[int, int, TextSlice]]:
    """``(first row, end row, slice)`` over a string column; null counts as empty.

    With ``lower``, letters of all scripts are lowered first, slice by slice.
    """
    if lower:
        for i, j, part in text_slices(column, separators):
            small = pc.utf8_lower(column.slice(i, j - i))
            for a, b, lowered in text_slices(small, separators):
                yield i + a, i + b, lowered
        return
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=kind)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, dtype=np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, side="right")) - 1)
        yield i, j, TextSlice(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], separators)
        i = j


def with_text_columns(
    df: DataFrame,
    text: str,
    measure: Callable[[TextSlice], Sequence],
    fields: str | T.StructType,
    separators: bytes = SPACES,
    keep: Sequence[str] | None = None,
    lower: bool = False,
) -> DataFrame:
    """Add what ``measure`` finds in each slice: one array for each of ``fields``.

    Fields of other types than numbers, texts and booleans need Arrow arrays.
    ``keep`` names the input columns to return (default: all).  A column of the
    input that has the name of a new one is replaced.
    """
    new = T.StructType.fromDDL(fields) if isinstance(fields, str) else fields
    names = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    schema = T.StructType([df.schema[c] for c in names] + list(new.fields))
    at = names.index(text) if text in names else len(names)
    kinds = [{"string": pa.string(), "boolean": pa.bool_(), "double": pa.float64(), "bigint": pa.int64()}.get(f.dataType.simpleString()) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, part in text_slices(batch.column(at), separators, lower):
                kept = [batch.column(k).slice(i, j - i) for k in range(len(names))]
                found = [x if isinstance(x, pa.Array) else pa.array(x, type=kind) for x, kind in zip(measure(part), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*kept, *found], names=schema.names)
            # What Arrow keeps for later use would add to the JVM's memory.
            pa.default_memory_pool().release_unused()

    # The text is sent once, also where it is among the columns to return.
    kept = [df[c] for c in names]
    return df.select(*kept, *([] if text in names else [df[text].alias("__text")])).mapInArrow(run, schema)
