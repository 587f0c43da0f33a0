"""Hash the words and word n-grams of whole Arrow string columns with numpy.

Texts are cut into words at byte level, which is safe in UTF-8 because every separator is ASCII.
A word's hash is a polynomial of its bytes modulo 2**64, taken from running sums over the column,
so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not (0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A))
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=np.uint64)
    return table


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
#: Every byte, with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any span of the bytes follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte spans; equal bytes have equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * _power_table(_INVERSE, len(sums))[start])


class Words:
    """The words of consecutive texts: hash, byte range and text of each; `first[i]:first[i + 1]` are text i's."""

    def __init__(self, texts: pa.Array, separators: bytes = SPACES):
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        low, high = int(offsets[0]), int(offsets[-1])
        data = np.frombuffer(texts.buffers()[2], np.uint8)[low:high] if high > low else np.zeros(0, np.uint8)
        self.data, self.offsets = data, offsets - low
        is_word = np.ones(256, bool)
        is_word[list(separators)] = False
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = is_word[data]
        change = inside.copy()
        change[1:] ^= inside[:-1]
        edges = self.offsets[1:-1]
        cuts = np.unique(edges[(edges > 0) & (edges < len(data))])
        cuts = cuts[inside[cuts] & inside[cuts - 1]]
        turns = np.flatnonzero(change)
        if len(cuts):
            turns = np.sort(np.concatenate([turns, cuts, cuts]))
        self.start, self.end = turns[0::2], turns[1::2]
        self.first = np.searchsorted(self.start, self.offsets)
        self.hash = span_hashes(byte_sums(LOWER[data]), self.start, self.end)

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all `length`-word windows, by first word, and the text each lies in (-1: it crosses texts)."""
        return ngram_hashes(self.hash, length), self.window_owner(length)

    def window_owner(self, length: int) -> np.ndarray:
        owner = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        windows = max(len(owner) - length + 1, 0)
        return np.where(owner[:windows] == owner[length - 1 : length - 1 + windows], owner[:windows], -1)


def ngram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` consecutive word hashes; order matters, and so does the length."""
    windows = max(len(words) - length + 1, 0)
    total = np.full(windows, length, np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + words[i : i + windows]
    return mix(total)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of about `limit` bytes (a longer text stands alone), with each run's first row."""
    sizes = np.diff(np.frombuffer(texts.cast(pa.large_string()).buffers()[1], np.int64, len(texts) + 1, texts.offset * 8))
    begin = total = 0
    for row, size in enumerate(sizes):
        if total and total + size > limit:
            yield begin, texts.slice(begin, row - begin)
            begin, total = row, 0
        total += int(size)
    if begin < len(texts):
        yield begin, texts.slice(begin)
