"""Suffix trees of word sequences, and constant-time longest common extensions."""

from __future__ import annotations

from array import array

import numpy as np


def ukkonen(symbols: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The suffix tree of ``symbols``, whose last one must be its smallest and occur once.

    Returns, for each edge in order of its parent and first symbol, the parent
    and the child; and for each node the length of the edge that leads to it, and
    the suffix that ends there, or -1 inside the tree.  Node 0 is the root.
    """
    n, base = len(symbols), max(symbols) + 1
    start, end, link, leaf = array("i", [0]), array("i", [0]), array("i", [0]), array("i", [-1])
    child: dict[int, int] = {}
    node = edge = length = waiting = leaves = 0
    for i, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = node * base + symbols[edge]
            down = child.get(key)
            if down is None:
                child[key] = len(start)
                inner = node
            else:
                first = start[down]
                size = min(end[down], i + 1) - first
                if length >= size:
                    edge += size
                    length -= size
                    node = down
                    continue
                if symbols[first + length] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                inner = child[key] = len(start)
                start.append(first)
                end.append(first + length)
                link.append(0)
                leaf.append(-1)
                start[down] = first + length
                child[inner * base + symbols[first + length]] = down
                child[inner * base + symbol] = len(start)
            start.append(i)
            end.append(n)
            link.append(0)
            leaf.append(leaves)
            leaves += 1
            if unlinked:
                link[unlinked] = inner
            unlinked = inner
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    keys = np.fromiter(child.keys(), dtype=np.int64, count=len(child))
    children = np.fromiter(child.values(), dtype=np.int64, count=len(child))
    order = np.argsort(keys)
    return keys[order] // base, children[order], np.array(end) - np.array(start), np.array(leaf)


class Extensions:
    """How far two places of a sequence agree from there on, in constant time for each pair.

    An Euler tour of the suffix tree meets the suffixes in order.  Two of them
    agree down to their lowest common ancestor, the least deep node that the tour
    passes between them; a table of minima over powers of two finds its depth.
    """

    def __init__(self, symbols: np.ndarray):
        """``symbols`` are numbers from 1."""
        n = len(symbols)
        parents, children, sizes, leaf = ukkonen([*symbols.tolist(), 0])
        first = np.searchsorted(parents, np.arange(len(sizes) + 1)).tolist()
        children, sizes, leaf = children.tolist(), sizes.tolist(), leaf.tolist()
        suffixes, least = array("i"), array("i")
        depth = 0
        # (edge to go down, depth of its parent); the tour comes back up to the parent between two edges.
        stack = [(e, 0) for e in range(first[1] - 1, -1, -1)]
        while stack:
            edge, above = stack.pop()
            depth = min(depth, above)
            node = children[edge]
            if leaf[node] >= 0:
                suffixes.append(leaf[node])
                least.append(depth)
                depth = n + 1
            else:
                below = above + sizes[node]
                stack += [(e, below) for e in range(first[node + 1] - 1, first[node] - 1, -1)]
        self.n = n
        #: Place of each suffix, the empty one included, in their order.
        self.rank = np.empty(n + 1, dtype=np.int64)
        self.rank[np.array(suffixes)] = np.arange(n + 1)
        self._least = [np.array(least)]
        while 2 << len(self._least) <= 2 * (n + 1):
            half, row = 1 << (len(self._least) - 1), self._least[-1]
            self._least.append(np.minimum(row[:-half], row[half:]))

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal symbols from places ``i`` and ``j`` on; the places differ."""
        a, b = self.rank[i], self.rank[j]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level):
            some = level == k
            row = self._least[k]
            found[some] = np.minimum(row[low[some]], row[high[some] - (1 << int(k))])
        return found
