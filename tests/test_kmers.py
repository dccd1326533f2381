"""k-mer codes against a direct string implementation."""

import random

from isoframe.functions import kmers


def brute(seq, k):
    comp = {"A": "T", "C": "G", "G": "C", "T": "A"}
    out = []
    for i in range(len(seq) - k + 1):
        w = seq[i:i + k]
        if set(w) <= set("ACGT"):
            rc = "".join(comp[c] for c in reversed(w))
            out.append((i, min(w, rc)))
    return out


def test_codes_match_brute_force(spark):
    rnd = random.Random(7)
    seqs = ["", "ACG", "ACGTACGTAC", "NNNNACGTACGTACGTN" * 3]
    seqs += ["".join(rnd.choice("ACGTN" if j % 3 else "ACGT") for _ in range(rnd.randint(0, 400)))
             for j in range(30)]
    k = 5
    df = spark.createDataFrame([(i, s) for i, s in enumerate(seqs)], "id INT, seq STRING")
    got = kmers.canonical_kmers(df, "seq", k, ["id"]).collect()
    by_id = {}
    for r in got:
        by_id.setdefault(r.id, []).append((r.pos, kmers.decode(r.code, k)))
    for i, s in enumerate(seqs):
        assert sorted(by_id.get(i, [])) == brute(s, k), i


def test_long_sequence_pieces_lose_nothing(spark):
    rnd = random.Random(3)
    s = "".join(rnd.choice("ACGT") for _ in range(3 * kmers.PIECE + 123))
    df = spark.createDataFrame([("x", s)], "id STRING, seq STRING")
    rows = kmers.canonical_kmers(df, "seq", 21, ["id"]).select("pos").collect()
    assert sorted(r.pos for r in rows) == list(range(len(s) - 20))


def test_short_path_equals_cut_path(spark):
    rnd = random.Random(5)
    seqs = ["".join(rnd.choice("ACGTN") for _ in range(150)) for _ in range(50)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(seqs)], "id INT, seq STRING")
    a = sorted(tuple(r) for r in kmers.canonical_kmers(df, "seq", 21, ["id"], short=True).collect())
    b = sorted(tuple(r) for r in kmers.canonical_kmers(df, "seq", 21, ["id"]).collect())
    assert a == b and len(a) > 0


def test_hashes_below_limit_match_brute_force(spark):
    import numpy as np
    from pyspark.sql import functions as F
    rnd = random.Random(9)
    seqs = ["", "ACGTN" * 10] + ["".join(rnd.choice("ACGTN") for _ in range(rnd.randint(0, 300))) for _ in range(20)]
    limits = [None if i % 3 == 0 else rnd.randint(-2**63, 2**63 - 1) for i in range(len(seqs))]
    k = 7
    df = spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(zip(seqs, limits))], "id INT, seq STRING, t BIGINT")
    got = {r.id: sorted(r.h) for r in df.select("id", kmers.kmer_hashes_below(F.col("seq"), F.col("t"), k).alias("h"))
           .collect()}
    for i, s in enumerate(seqs):
        codes = np.array([kmers_code(w) for _, w in brute(s, k)], dtype=np.int64)
        hs = kmers.mix64(codes) if len(codes) else np.empty(0, dtype=np.int64)
        want = sorted(int(h) for h in hs if limits[i] is None or h <= limits[i])
        assert got[i] == want, i


def kmers_code(w):
    c = 0
    for ch in w:
        c = c * 4 + "ACGT".index(ch)
    return c


def test_rows_to_encode_stay_short(spark):
    """Thousands of rows are encoded together, so a long sequence must not give long rows."""
    rnd = random.Random(3)
    seq = "".join(rnd.choice("ACGT") for _ in range(2 * kmers.PIECE + 100))
    k = 21
    df = spark.createDataFrame([(1, seq)], "id INT, seq STRING")
    pieces = kmers.sequence_pieces(df, "seq", k, ["id"]).collect()
    assert max(len(p["_seq"]) for p in pieces) < 1000
    assert sorted(p["_off"] + i for p in pieces for i in range(len(p["_seq"]) - k + 1)) == list(range(len(seq) - k + 1))
    assert all(seq.startswith(p["_seq"], p["_off"]) for p in pieces)


def test_long_reads_are_encoded_in_slices(spark, monkeypatch):
    from pyspark.sql import functions as F
    rnd = random.Random(11)
    df = spark.createDataFrame([(1, "".join(rnd.choice("ACGT") for _ in range(5000)))], "id INT, seq STRING")
    positions = sorted(r.pos for r in kmers.canonical_kmers(df, "seq", 21, ["id"], short=True).collect())
    assert positions == list(range(4980))
    monkeypatch.setattr(kmers, "kmer_codes", lambda seq, k, canonical: F.array(F.length(seq).cast("bigint")))
    lengths = [r.code for r in kmers.canonical_kmers(df, "seq", 21, ["id"], short=True).collect()]
    assert max(lengths) == kmers.SLICE + 20
