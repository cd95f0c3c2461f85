"""Static binary-fuse filters: about 9 bits a key, one false positive in 256.

A key owns three slots in consecutive segments of a table of bytes; the table is
filled so that the three bytes of every key XOR to its fingerprint.  Filling
peels off, round by round, all keys that are alone in some slot.
"""

from __future__ import annotations

import numpy as np

from starloom.llm.texts import mix


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    h = mix(keys + np.uint64(seed))
    first = (h >> np.uint64(32)).astype(np.int64) * segments >> 32
    places = np.stack([(mix(h + np.uint64(i + 1)) % np.uint64(segment)).astype(np.int64) for i in range(3)])
    return (first + np.arange(3)[:, None]) * segment + places, (h & np.uint64(0xFF)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """A filter of distinct 64-bit keys: a header of three numbers, then the table."""
    n = len(keys)
    segment = 1 << max(2, int(np.log(max(n, 2)) / np.log(3.33) + 2.25))
    slots = int(n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))) + 16
    segments = max(1, -(-slots // segment) - 2)
    seed = 0
    while True:
        table = _fill(keys, seed, segment, segments)
        if table is not None:
            return np.array([seed, segment, segments], dtype="<i8").tobytes() + table.tobytes()
        # Rarely, some keys cannot be told apart; another seed deals them anew.
        seed += 1
        segments += seed % 4 == 0


def _fill(keys: np.ndarray, seed: int, segment: int, segments: int) -> np.ndarray | None:
    slots, prints = _slots(keys, seed, segment, segments)
    size = (segments + 2) * segment
    count = np.bincount(slots.ravel(), minlength=size)
    # With one key left in a slot, the XOR of its keys' numbers is that key.
    owner = np.zeros(size, dtype=np.int64)
    np.bitwise_xor.at(owner, slots.ravel(), np.tile(np.arange(len(keys)), 3))
    peeled, left = [], len(keys)
    alone = np.flatnonzero(count == 1)
    while len(alone):
        key, first = np.unique(owner[alone], return_index=True)
        peeled.append((key, alone[first]))
        left -= len(key)
        touched = slots[:, key].ravel()
        np.subtract.at(count, touched, 1)
        np.bitwise_xor.at(owner, touched, np.tile(key, 3))
        touched = np.unique(touched)
        alone = touched[count[touched] == 1]
    if left:
        return None
    table = np.zeros(size, dtype=np.uint8)
    for key, slot in reversed(peeled):
        table[slot] = 0
        a, b, c = slots[:, key]
        table[slot] = prints[key] ^ table[a] ^ table[b] ^ table[c]
    return table


def contains(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """True for every key of the filter, and for one in 256 others."""
    seed, segment, segments = (int(x) for x in np.frombuffer(filter_bytes[:24], dtype="<i8"))
    table = np.frombuffer(filter_bytes, dtype=np.uint8, offset=24)
    (a, b, c), prints = _slots(keys, seed, segment, segments)
    return table[a] ^ table[b] ^ table[c] == prints
