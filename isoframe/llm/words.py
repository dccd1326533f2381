"""Words of many texts at once, as byte spans and 64-bit hashes.

A column of texts is one run of UTF-8 bytes with row offsets, so finding and
hashing every word of a batch takes a few vectorised passes and no Python
object per word. Separators are ASCII bytes only: every byte of a non-ASCII
character is above 0x7F, which makes byte-wise splitting equal to splitting by
character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Words are runs without spaces, tabs and line breaks.
BLANK_SEPARATED = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = np.array([b > 0x7F or chr(b).isalnum() for b in range(256)])

_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SLICE = 1 << 19          # bytes hashed at once, which bounds the working memory
_ORDER = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                   0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165, 0x9FB21C651E98DF25],
                  dtype=np.uint64)  # odd multipliers that tell a word's place in a run


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the row offsets into them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each row (one more than rows)."""
    inside = kind[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True                      # a word never runs from one row into the next
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, case: bool = False) -> np.ndarray:
    """One 64-bit hash per word, A-Z read as a-z unless ``case`` matters.

    A polynomial over the bytes is summed once per slice; the difference of two
    sums, shifted back by the word's start, is the word's own polynomial.
    """
    out, letters = np.empty(len(starts), dtype=np.uint64), _AS_IS if case else _LOWER
    up, down = _powers(_BASE, _SLICE), _powers(_BASE_INVERSE, _SLICE)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + _SLICE, side="right")))
        size = int(ends[last - 1] - low)
        if size > len(up):                    # a single word longer than a slice
            up, down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((letters[data[low:low + size]].astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
        a, b = starts[first:last] - low, ends[first:last] - low
        out[first:last] = mix((sums[b] - sums[a]) * down[a])
        first = last
    return out


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words that start at each position that has as many after it."""
    n = max(len(words) - length + 1, 0)
    total = np.full(n, length, dtype=np.uint64)
    for i in range(length):
        total = mix(total + words[i:i + n] * _ORDER[i % len(_ORDER)])
    return total


def row_slices(column, max_bytes: int = 4 << 20):
    """Cut a column of texts into runs of rows of about ``max_bytes``; a longer text is a run of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1)
        yield first, last
        first = last
