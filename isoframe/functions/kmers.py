"""Canonical k-mer codes of sequences.

A k-mer over A, C, G, T of length k <= 31 is encoded exactly as a BIGINT in
base 4 (A=0, C=1, G=2, T=3). Numeric order of the codes equals the code-point
order of the texts, so the canonical k-mer (the smaller of a k-mer and its
reverse complement) is simply the smaller code.

Spark does the distribution: long sequences are cut into overlapping pieces
(k - 1 letters of overlap, so no k-mer is lost or repeated) that are
hash-repartitioned over many tasks, and the codes are exploded into rows
with ``posexplode``. Inside each task the codes of a whole Arrow batch are
computed with a vectorised rolling 2-bit encoding (``kmer_codes``), which
costs a few operations per base where string slicing would allocate a string
per k-mer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 16384            # k-mer starts per piece of a long sequence
SLICE = 512              # k-mer starts per row that is encoded; an Arrow batch holds thousands of rows
MAX_EXACT_K = 31
_CHUNK_BASES = 1 << 18   # bases encoded at once inside a task (bounds memory)

# Base codes for the encoding; every other byte marks an invalid position.
_LUT = np.full(256, 4, dtype=np.int64)
for _i, _b in enumerate(b"ACGT"):
    _LUT[_b] = _i


def _encode_chunk(data: np.ndarray, starts: np.ndarray, lens: np.ndarray, k: int,
                  canonical: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Canonical codes (or those of the k-mers as written) of the given rows; -1 where a k-mer is not ACGT."""
    n = np.maximum(lens - k + 1, 0)
    total = int(n.sum())
    counts = n.astype(np.int32)
    if total == 0:
        return counts, np.empty(0, dtype=np.int64)
    first = np.repeat(np.cumsum(n) - n, n)
    pos = np.arange(total, dtype=np.int64) - first + np.repeat(starts, n)
    fwd = np.zeros(total, dtype=np.int64)
    rev = np.zeros(total, dtype=np.int64)
    bad = np.zeros(total, dtype=bool)
    for j in range(k):
        v = _LUT[data[pos + j]]
        bad |= v == 4
        v &= 3
        fwd = (fwd << 2) | v
        rev |= (3 - v) << (2 * j)
    codes = np.minimum(fwd, rev) if canonical else fwd
    codes[bad] = -1
    return counts, codes


def _codes_array(seqs: pa.Array, k: int, canonical: bool = True) -> pa.Array:
    if isinstance(seqs, pa.ChunkedArray):
        seqs = seqs.combine_chunks()
    seqs = seqs.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(seqs.buffers()[1], dtype=np.int64)[seqs.offset:seqs.offset + len(seqs) + 1]
    data = np.frombuffer(seqs.buffers()[2], dtype=np.uint8) if seqs.buffers()[2] is not None \
        else np.empty(0, dtype=np.uint8)
    starts, lens = offsets[:-1], np.diff(offsets)
    all_counts, all_codes = [], []
    row = 0
    while row < len(lens):
        end = row
        bases = 0
        while end < len(lens) and (end == row or bases + lens[end] <= _CHUNK_BASES):
            bases += lens[end]
            end += 1
        c, v = _encode_chunk(data, starts[row:end], lens[row:end], k, canonical)
        all_counts.append(c)
        all_codes.append(v)
        row = end
    counts = np.concatenate(all_counts) if all_counts else np.empty(0, dtype=np.int32)
    codes = np.concatenate(all_codes) if all_codes else np.empty(0, dtype=np.int64)
    list_offsets = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), pa.array(codes, pa.int64()))


def _only_known(codes: pa.Array, known: np.ndarray) -> pa.Array:
    """``codes`` with -1 in place of those that the sorted ``known`` lacks."""
    values = codes.values.to_numpy(zero_copy_only=False)
    at = np.searchsorted(known, values)
    found = at < len(known)
    found[found] = known[at[found]] == values[found]
    return pa.ListArray.from_arrays(codes.offsets, pa.array(np.where(found, values, -1)))


def kmer_codes(seq: Column | str, k: int, canonical: bool = True, among: Broadcast | None = None) -> Column:
    """Array of k-mer codes of one sequence, in position order (-1 = not ACGT, or not ``among`` some sorted codes).

    ``seq`` must be upper case. Use it on sequences of bounded length (reads,
    or pieces from ``sequence_pieces``).
    """
    if not 1 <= k <= MAX_EXACT_K:
        raise ValueError(f"k must be within 1..{MAX_EXACT_K} for exact k-mer codes")

    @F.arrow_udf("array<bigint>")
    def codes(s: pa.Array) -> pa.Array:
        found = _codes_array(s, k, canonical)
        return found if among is None else _only_known(found, among.value["code"])

    return codes(F.col(seq) if isinstance(seq, str) else seq)


def sequence_pieces(df: DataFrame, seq: str, k: int, keep: list[str], piece: int = PIECE) -> DataFrame:
    """Overlapping pieces of ``seq`` holding ``piece`` k-mer starts each.

    Columns: ``keep``, ``_off`` (0-based start of the piece), ``_seq``. The
    pieces are hash-repartitioned on (keys, offset), so one multi-megabase
    sequence is spread over many tasks and placement is the same on retries.
    There they are cut again into slices of ``SLICE`` starts: a batch of rows then
    stays small, however much text a task reads.
    """
    return _cut(whole_pieces(df, seq, k, keep, piece).repartition(*keep, "_off"), k, keep, min(SLICE, piece))


def whole_pieces(df: DataFrame, seq: str, k: int, keep: list[str], piece: int = PIECE) -> DataFrame:
    """The pieces of ``sequence_pieces`` where they are cut, neither dealt out nor sliced."""
    return _cut(df.select(*keep, F.lit(0).cast("bigint").alias("_off"), F.col(seq).alias("_seq")), k, keep, piece)


def _cut(df: DataFrame, k: int, keep: list[str], piece: int) -> DataFrame:
    """Every ``_seq`` in overlapping parts of ``piece`` k-mer starts, ``_off`` moved along."""
    n_starts = F.length("_seq") - k + 1
    parts = F.when(n_starts > 0, F.sequence(F.lit(0), F.ceil(n_starts / piece).cast("int") - 1)) \
        .otherwise(F.array().cast("array<int>"))
    return df.select(*keep, "_off", "_seq", F.explode(parts).alias("_part")).select(
        *keep, (F.col("_off") + F.col("_part").cast("bigint") * piece).alias("_off"),
        F.expr(f"substring(_seq, _part * {piece} + 1, {piece + k - 1})").alias("_seq"))


def canonical_kmers(df: DataFrame, seq: str, k: int, keep: list[str],
                    short: bool = False, pos_col: str = "pos", canonical: bool = True,
                    among: Broadcast | None = None) -> DataFrame:
    """One row per A/C/G/T k-mer of ``seq``: ``keep``, 0-based ``pos`` and ``code``.

    ``seq`` must already be upper case. ``short=True`` leaves sequences where they are that
    are short by nature (reads); long ones among them are still encoded in slices.
    ``canonical=False`` tells a k-mer from its reverse complement. ``among`` holds arrays of which
    ``code`` is sorted; k-mers that are not in it are left out.
    """
    if short:
        base = whole_pieces(df, seq, k, keep, SLICE)
    else:
        base = sequence_pieces(df, seq, k, keep)
    codes = kmer_codes("_seq", k, canonical, among) if among else kmer_codes("_seq", k, canonical)
    exploded = base.select(*keep, "_off", F.posexplode(codes).alias("_i", "code"))
    return exploded.where(F.col("code") >= 0) \
        .select(*keep, (F.col("_off") + F.col("_i")).alias(pos_col), "code")


def mix64(codes: np.ndarray) -> np.ndarray:
    """A well-mixed signed 64-bit hash of k-mer codes (the splitmix64 finaliser)."""
    z = codes.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (z ^ (z >> np.uint64(31))).view(np.int64)


def kmer_hashes(seqs: pa.Array, k: int) -> np.ndarray:
    """Hashes (``mix64``) of all A/C/G/T canonical k-mers of some upper-case texts."""
    codes = _codes_array(seqs, k).values.to_numpy(zero_copy_only=False)
    return mix64(codes[codes >= 0])


def _hashes_array(seqs: pa.Array, limits: pa.Array, k: int) -> pa.Array:
    codes = _codes_array(seqs, k)
    offsets = codes.offsets.to_numpy()
    values = codes.values.to_numpy(zero_copy_only=False)
    if isinstance(limits, pa.ChunkedArray):
        limits = limits.combine_chunks()
    lim = limits.cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
    h = mix64(values)
    keep = (values >= 0) & (h <= np.repeat(lim, np.diff(offsets)))
    kept_before = np.concatenate([[0], np.cumsum(keep, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(kept_before[offsets].astype(np.int32), pa.int32()),
                                    pa.array(h[keep], pa.int64()))


def kmer_hashes_below(seq: Column | str, limit: Column, k: int) -> Column:
    """Hashes (``mix64``) of the A/C/G/T canonical k-mers of ``seq`` that are <= ``limit``.

    A NULL limit keeps every hash. Thresholding inside the Arrow batch means
    only the hashes a bottom-s sketch can use ever become rows.
    """
    if not 1 <= k <= MAX_EXACT_K:
        raise ValueError(f"k must be within 1..{MAX_EXACT_K} for exact k-mer codes")

    @F.arrow_udf("array<bigint>")
    def hashes(s: pa.Array, t: pa.Array) -> pa.Array:
        return _hashes_array(s, t, k)

    return hashes(F.col(seq) if isinstance(seq, str) else seq, limit)


def decode(code: int, k: int) -> str:
    """Text of a k-mer code (for inspection and tests)."""
    return "".join("ACGT"[(code >> (2 * (k - 1 - i))) & 3] for i in range(k))


def equal_letters(a: Column | str, b: Column | str) -> Column:
    """At how many places two ASCII texts of equal length agree; 0 if one is null."""
    @F.arrow_udf("bigint")
    def same(x: pa.Array, y: pa.Array) -> pa.Array:
        both = [np.frombuffer("".join(side.fill_null("").to_pylist()).encode(), dtype=np.uint8) for side in (x, y)]
        lens = np.array([len(v.as_py() or "") for v in x], dtype=np.int64)
        before = np.concatenate(([0], np.cumsum(both[0] == both[1])))
        ends = np.cumsum(lens)
        return pa.array(before[ends] - before[ends - lens], pa.int64())

    return same(a, b)
