"""A signature tree over sets: finds all pairs with a high Jaccard similarity inside one block.

Every set has a bitmap with one bit per hashed token. A tree node holds the OR of the bitmaps below
it, the range of set sizes and the largest number of tokens that share a bit with another token of
their set. Two sets can't have more common tokens than their common bits plus those shared bits, so
two nodes whose ORs have too few bits in common hold no similar pair. The tree is walked against
itself from the root; only node pairs that may hold a similar pair are opened.

The pairs returned connect every group of similar sets. A pair whose sets are already connected
through other pairs isn't looked at again, so a block of thousands of near copies costs little more
than one comparison for each.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

FANOUT = 16
PAIRS_AT_ONCE = 256


class Level(NamedTuple):
    """Nodes of one height, in order: node i of the level above covers FANOUT nodes of this one."""

    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    shared: np.ndarray

    def above(self) -> Level:
        at = np.arange(0, len(self.least), FANOUT)
        return Level(
            np.bitwise_or.reduceat(self.bits, at, axis=0),
            np.minimum.reduceat(self.least, at),
            np.maximum.reduceat(self.most, at),
            np.maximum.reduceat(self.shared, at),
        )


def bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A row of 64-bit words for each set, wide enough for about a quarter of the bits to be set."""
    width = 1 << int(np.clip(np.ceil(np.log2(4 * max(1.0, sizes.mean()))), 8, 12))
    flags = np.zeros((len(sizes), width), bool)
    flags[np.repeat(np.arange(len(sizes)), sizes), (tokens & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(flags, axis=1).view(np.uint64)


def may_match(level: Level, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether nodes ``a`` and ``b`` can hold two sets with that similarity."""
    sizes = (100 * level.most[a] >= percent * level.least[b]) & (100 * level.most[b] >= percent * level.least[a])
    common = np.bitwise_count(level.bits[a] & level.bits[b]).sum(axis=1, dtype=np.int64)
    common += np.minimum(level.shared[a], level.shared[b])
    return sizes & ((100 + percent) * common >= percent * (level.least[a] + level.least[b]))


def children(a: np.ndarray, b: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of nodes one level below the pairs (a, b), each unordered pair once."""
    step = np.arange(FANOUT)
    left = np.repeat(a[:, None] * FANOUT + step, FANOUT, axis=1).ravel()
    right = np.tile(b[:, None] * FANOUT + step, (1, FANOUT)).ravel()
    keep = (left <= right) & (left < count) & (right < count)
    return left[keep], right[keep]


def connecting_pairs(tokens: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs (i, j) of similar sets that connect all sets connected by similarity.

    ``tokens`` holds the sorted distinct 64-bit tokens of every set, one set after the other, and
    ``sizes`` their numbers, all at least 1. Sets are similar when
    ``100 * common >= percent * all distinct tokens of both``.
    """
    ends = np.cumsum(sizes)
    begins = ends - sizes
    order = np.lexsort((tokens[begins], sizes))
    bits = bitmaps(tokens, sizes)[order]
    size = sizes[order].astype(np.int64)
    levels = [Level(bits, size, size, size - np.bitwise_count(bits).sum(axis=1, dtype=np.int64))]
    while len(levels[-1].least) > 1:
        levels.append(levels[-1].above())

    parent = np.arange(len(sizes))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    found = []
    zero = np.zeros(1, np.int64)
    open_pairs = [(len(levels) - 1, zero, zero)]
    while open_pairs:
        height, a, b = open_pairs.pop()
        if height:
            a, b = children(a, b, len(levels[height - 1].least))
            height -= 1
        if not height:
            while (parent[parent] != parent).any():
                parent[:] = parent[parent]
            apart = parent[a] != parent[b]
            a, b = a[apart], b[apart]
        keep = may_match(levels[height], a, b, percent)
        a, b = a[keep], b[keep]
        if height:
            open_pairs += [(height, a[i : i + PAIRS_AT_ONCE], b[i : i + PAIRS_AT_ONCE]) for i in range(0, len(a), PAIRS_AT_ONCE)]
            continue
        for i, j in zip(a.tolist(), b.tolist()):
            x, y = root(i), root(j)
            if x == y:
                continue
            p, q = order[i], order[j]
            common = len(np.intersect1d(tokens[begins[p] : ends[p]], tokens[begins[q] : ends[q]], assume_unique=True))
            if 100 * common >= percent * (sizes[p] + sizes[q] - common):
                parent[max(x, y)] = min(x, y)
                found.append((int(p), int(q)))
    return found
