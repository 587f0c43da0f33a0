"""Join sets of hashes by Jaccard similarity with signature trees.

A set's signature is a bitmap with a bit for each member's hash. Inner nodes hold the OR of their children's
bitmaps and the range of their sizes. The tree is joined with itself from the root down, and a pair of
nodes is left out when no two sets below it can overlap enough, or when all sets below it are already in one group.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

FANOUT = 16


def bitmap(members: np.ndarray, width: int) -> np.ndarray:
    """The signature of a set: `width` bits (a power of two, at least 64) as 64-bit words."""
    bits = np.zeros(width, np.uint8)
    bits[members & np.uint64(width - 1)] = 1
    return np.packbits(bits, bitorder="little").view(np.uint64)


def width_for(size: int) -> int:
    return 1 << max(6, (2 * int(size) - 1).bit_length())


def fold(signature: np.ndarray, words: int) -> np.ndarray:
    """The same set's signature in fewer bits."""
    return np.bitwise_or.reduce(signature.reshape(-1, words), axis=0)


class SignatureTree:
    """A tree over signatures of one width; sets stand in order of size."""

    def __init__(self, sizes: np.ndarray, signatures: np.ndarray):
        spare = sizes - np.bitwise_count(signatures).sum(axis=1, dtype=np.int64)
        self.levels = [(sizes, sizes, signatures, spare)]
        while len(self.levels[-1][0]) > 1:
            low, high, bits, spare = self.levels[-1]
            cuts = np.arange(0, len(low), FANOUT)
            self.levels.append((low[cuts], np.maximum.reduceat(high, cuts), np.bitwise_or.reduceat(bits, cuts), np.maximum.reduceat(spare, cuts)))

    def may_link(self, level: int, a: slice, b: slice, percent: int) -> np.ndarray:
        """For each pair of nodes, whether the most that two sets below them can share is enough.

        Shared members lie on shared bits, and a set has `spare` members more than bits.
        """
        low, high, bits, spare = self.levels[level]
        shared = np.bitwise_count(bits[a, None] & bits[None, b]).sum(axis=2, dtype=np.int64) + np.minimum(spare[a, None], spare[None, b])
        shared = np.minimum(shared, np.minimum(high[a, None], high[None, b]))
        return (100 + percent) * shared >= percent * (low[a, None] + low[None, b])


def link_sets(
    sizes: np.ndarray, signatures: np.ndarray, groups: np.ndarray, verify: Callable[[int, int], bool] | None = None, percent: int = 80
) -> np.ndarray:
    """The group of each set (in order of size) when similar ones are joined.

    `groups` numbers the groups known before; joined ones take the number of one of them. Without `verify`, the signatures alone decide, which may join too much.
    """
    tree, groups = SignatureTree(sizes, signatures), groups.copy()
    todo = [(len(tree.levels) - 1, 0, 0)]
    while todo:
        level, a, b = todo.pop()
        if level == 0:
            continue
        span = FANOUT**level
        ours, theirs = groups[a * span : (a + 1) * span], groups[b * span : (b + 1) * span]
        if (ours == ours[0]).all() and (theirs == ours[0]).all():
            continue
        below = slice(a * FANOUT, (a + 1) * FANOUT), slice(b * FANOUT, (b + 1) * FANOUT)
        pairs = np.argwhere(tree.may_link(level - 1, *below, percent)) + (below[0].start, below[1].start)
        pairs = pairs[pairs[:, 0] < pairs[:, 1]] if level == 1 else pairs[pairs[:, 0] <= pairs[:, 1]]
        if level > 1:
            # Nodes beside each other hold like sizes: they come off the list first.
            todo.extend((level - 1, int(i), int(j)) for i, j in pairs[np.argsort(pairs[:, 0] - pairs[:, 1], kind="stable")])
            continue
        for i, j in pairs.tolist():
            if groups[i] != groups[j] and (verify is None or verify(i, j)):
                groups[groups == groups[j]] = groups[i]
    return groups


def size_runs(sizes: np.ndarray, percent: int = 80) -> list[tuple[int, int]]:
    """Cut ascending sizes where the next is too large for a link with any before."""
    cuts = np.flatnonzero(100 * sizes[:-1] < percent * sizes[1:]) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)], strict=True))
