"""Which places have enough rows near them, and which groups of places touch, without looking at all pairs.

Places are counted in a fine grid. For most of its cells, the cells that surely or possibly lie within the radius already
decide; only where they don't are single places compared, and then only with those in cells that the circle's edge crosses.
"""

from __future__ import annotations

import numpy as np

#: Fewest and most cells along a radius, and how many pairs of places are compared at once.
CELLS, PAIRS = (16, 512), 1 << 18


def _widths(cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of cells around one: how far to both sides cells lie possibly, and surely (-1: none), within the radius."""
    row = np.arange(-cells - 1, cells + 2)
    # Widened and narrowed a little, so that rounding at the cells' edges never matters.
    possible = 1 + np.sqrt(np.maximum(cells**2 * (1 + 1e-6) - np.maximum(np.abs(row) - 1, 0) ** 2, 0)).astype(np.int64)
    certain = np.sqrt(np.maximum(cells**2 * (1 - 1e-6) - (np.abs(row) + 1) ** 2, 0)).astype(np.int64) - 1
    return row, possible, certain


def crowded(x: np.ndarray, y: np.ndarray, m: np.ndarray, asked: np.ndarray, radius: float, wanted: int) -> np.ndarray:
    """Numbers of the asked places that have m of at least `wanted` in all within the radius, themselves included."""
    cells = int(np.clip(2 ** round(np.log2(len(x) + 1) / 2 - 1.5), *CELLS))
    row, possible, certain = _widths(cells)
    cx, cy = (np.floor((v - v.min()) / (radius / cells)).astype(np.int64) + cells + 2 for v in (x, y))
    width, height = cx.max() + cells + 3, cy.max() + cells + 3
    cell = cy * width + cx
    order = np.argsort(cell, kind="stable")
    x, y, m, asked, cell = x[order], y[order], m[order], asked[order], cell[order]
    begin = np.concatenate([[0], np.cumsum(np.bincount(cell, minlength=width * height))])
    upto = np.concatenate([[0], np.cumsum(m)])[begin]
    at = np.unique(cell[asked])
    least, most = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    for r, far, near in zip(row * width, possible, certain):
        most += upto[at + r + far + 1] - upto[at + r - far]
        if near >= 0:
            least += upto[at + r + near + 1] - upto[at + r - near]
    found = [np.flatnonzero(asked & np.isin(cell, at[least >= wanted]))]
    # Cells that the circle's edge may cross, as runs to the left and right of those surely inside.
    first = np.concatenate([row * width - possible, row * width + np.maximum(certain + 1, 1)])
    last = np.concatenate([row * width - certain - 1, row * width + possible])
    for c, inside in zip(*(v[(least < wanted) & (most >= wanted)] for v in (at, least))):
        start, sizes = begin[c + first], begin[c + last + 1] - begin[c + first]
        edge = np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        here = begin[c] + np.flatnonzero(asked[begin[c] : begin[c + 1]])
        for part in np.array_split(here, 1 + len(here) * len(edge) // PAIRS):
            dx, dy = x[part, None] - x[edge], y[part, None] - y[edge]
            found.append(part[inside + (np.sqrt(dx * dx + dy * dy) <= radius) @ m[edge] >= wanted])
    return order[np.concatenate(found)]


def _apart(places: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Distance of each place (columns x, y) from a box."""
    dx, dy = np.maximum(np.maximum(low - places, places - high), 0).T
    return np.sqrt(dx * dx + dy * dy)


def touching(a: np.ndarray, b: np.ndarray, radius: float) -> bool:
    """Whether a place of one group lies within the radius of one of the other; both have distinct rows of x, y."""
    left = [(a, b)]
    while left:
        a, b = left.pop()
        for _ in range(2):
            if len(a) and len(b):
                a, b = b, a[_apart(a, b.min(0), b.max(0)) <= radius]
        if not len(a) or not len(b):
            continue
        if len(a) * len(b) <= PAIRS:
            dx, dy = (a[:, None, i] - b[:, i] for i in (0, 1))
            if (np.sqrt(dx * dx + dy * dy) <= radius).any():
                return True
            continue
        # Most groups that touch show it at once: step to the nearest place of the other group and back.
        one = a[np.argmin(_apart(a, b.mean(0), b.mean(0)))]
        other = b[np.argmin(_apart(b, one, one))]
        if _apart(a, other, other).min() <= radius:
            return True
        a, b = (a, b) if len(a) >= len(b) else (b, a)
        halves = np.argsort(a[:, np.argmax(np.ptp(a, axis=0))])
        left += [(a[half], b) for half in np.array_split(halves, 2)]
    return False
