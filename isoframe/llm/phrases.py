"""Fingerprints of texts from the phrases that a Lempel-Ziv parser finds in them.

A text is read as a row of units: each word with the blanks and marks after it, or a single
character of a script that writes without blanks. From its start on, the parser always cuts
after the shortest run of units that it has not met yet, which then joins its dictionary. Texts
that would compress well together share many phrases, so the Jaccard index of two phrase sets
tells how alike they are.

A phrase's hash picks one of ``BINS`` bins, and each bin keeps the smallest hash that fell into
it. The share of bins in which two texts agree estimates the Jaccard index of their phrase sets;
bins that both leave empty do not count. A fingerprint writes 16 bits of every bin in hex.

Equal texts have equal fingerprints. A null text counts as an empty one, which is like another
empty one (1.0) and unlike all others. After ``MOST_PHRASES`` phrases the parser starts a new
dictionary, which bounds the memory for very long texts; all phrases count. Each text stands for
itself, so nothing is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from isoframe.llm.words import ALPHANUMERIC, mix, row_slices, text_bytes, word_hashes

BINS = 128
MOST_PHRASES = 1 << 20
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_LONG_CHARACTER = 0xE0       # first byte of the characters from U+0800 on, which take three bytes or more


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The first byte of every unit of the texts that begin at ``offsets``."""
    inside = ALPHANUMERIC[data]
    starts = data >= _LONG_CHARACTER
    starts[1:] |= inside[1:] & ~inside[:-1]
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(starts)


def phrase_ends(units: list, most_phrases: int = MOST_PHRASES) -> list[int]:
    """How many units lie before the end of each phrase. A rest that repeats a phrase is left out."""
    ends, phrases = [], {}               # each known phrase leads to the longer ones by their last unit
    node = phrases
    for at, unit in enumerate(units, 1):
        if unit in node:
            node = node[unit]
            continue
        node[unit] = {}
        ends.append(at)
        if len(ends) % most_phrases == 0:
            phrases = {}
        node = phrases
    return ends


def _signatures(texts) -> np.ndarray:
    """The bins of every text as 16-bit numbers, 0 where a bin is empty."""
    out = [np.empty((0, BINS), ">u2")]
    for first, last in row_slices(texts):
        data, offsets = text_bytes(texts.slice(first, last - first))
        edges = np.append(unit_starts(data, offsets), len(data))
        units = word_hashes(data, edges[:-1], edges[1:], case=True).tolist()
        begins = np.searchsorted(edges[:-1], offsets).tolist()
        ends = [np.array(phrase_ends(units[a:b]), dtype=np.int64) + a for a, b in zip(begins, begins[1:])]
        row = np.repeat(np.arange(last - first), [len(e) for e in ends])
        stop = np.concatenate(ends)
        start = np.concatenate(([0], stop[:-1]))[:len(stop)]
        new_row = np.diff(row, prepend=-1) > 0
        start[new_row] = np.array(begins)[row[new_row]]
        hashes = word_hashes(data, edges[start], edges[stop], case=True)
        smallest = np.full((last - first) * BINS, _EMPTY)
        np.minimum.at(smallest, row * BINS + (hashes % np.uint64(BINS)).astype(np.int64), hashes)
        kept = np.maximum(mix(smallest) & np.uint64(0xFFFF), np.uint64(1))
        out.append(np.where(smallest == _EMPTY, 0, kept).astype(">u2").reshape(-1, BINS))
    return np.concatenate(out)


def fingerprint(text: str | Column) -> Column:
    """The phrase fingerprint of a text."""
    @F.arrow_udf("string")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes().hex() for row in _signatures(texts)], pa.string())

    return of_texts(text)


def likeness(one: str | Column, other: str | Column) -> Column:
    """How alike two fingerprinted texts are, from 0 to 1; null if a fingerprint is missing."""
    @F.arrow_udf("double")
    def of_pairs(a: pa.Array, b: pa.Array) -> pa.Array:
        known = np.array([x.is_valid and y.is_valid for x, y in zip(a, b)], dtype=bool)
        x, y = (np.frombuffer(bytes.fromhex("".join(side.filter(pa.array(known)).to_pylist())), ">u2").reshape(-1, BINS)
                for side in (a, b))
        filled = ((x != 0) | (y != 0)).sum(axis=1)
        same = ((x == y) & (x != 0)).sum(axis=1)
        out = np.zeros(len(known))
        out[known] = np.where(filled, same / np.maximum(filled, 1), 1.0)
        return pa.array(out, pa.float64(), mask=~known)

    return of_pairs(one, other)
