"""k-mer jobs against brute force on small genomes built by the test.

The genomes, genes and matrix lines are random or made up for the test.
"""

import math
import random

from pyspark.sql import functions as F

from isoframe.operators import sketch as S
from isoframe.operators.qc import contig_records

K = 11
COMP = {"A": "T", "C": "G", "G": "C", "T": "A"}


def canon_set(seqs, k=K):
    out = set()
    for seq in seqs:
        s = seq.upper().replace("\r", "").replace("\n", "")
        for i in range(len(s) - k + 1):
            w = s[i:i + k]
            if set(w) <= set("ACGT"):
                out.add(min(w, "".join(COMP[c] for c in reversed(w))))
    return out


def mutate(rnd, s, rate):
    return "".join(rnd.choice("ACGT") if rnd.random() < rate else c for c in s)


def cohort():
    rnd = random.Random(11)
    base = "".join(rnd.choice("ACGT") for _ in range(3000))
    other = "".join(rnd.choice("ACGT") for _ in range(2500))
    genomes = {
        "2021-0000001": [base[:1800], base[1800:]],
        "2021-0000001-2": [mutate(rnd, base, 0.002)],
        "007": [mutate(rnd, base, 0.02).lower()],
        "14E7": [other[:1000] + "NNNNN" + other[1000:]],
        "X-1": [mutate(rnd, other, 0.001)[:1200], "ACGT"],          # one contig shorter than k
        "X-2": ["\n".join(other[i:i + 60] for i in range(0, 2500, 60))],  # line breaks kept
    }
    rows = [(iso, f"/d/{iso}/contigs.fa", j + 1, f"NODE_{j + 1}", s)
            for iso, seqs in genomes.items() for j, s in enumerate(seqs)]
    rows.append(rows[0])                                              # a file landed twice
    return genomes, rows


def records(spark):
    _, rows = cohort()
    df = spark.createDataFrame(rows, "isolate STRING, file_path STRING, record_no INT, header STRING, seq STRING")
    return contig_records(df)


def exact_pairs(genomes):
    sets = {i: canon_set(s) for i, s in genomes.items()}
    out = {}
    names = sorted(sets)
    for x in range(len(names)):
        for y in range(x + 1, len(names)):
            a, b = names[x], names[y]
            inter = len(sets[a] & sets[b])
            out[(a, b)] = inter / len(sets[a] | sets[b])
    return out


def test_sketch_distances_exact_when_sketch_holds_every_kmer(spark):
    genomes, _ = cohort()
    want = {p: j for p, j in exact_pairs(genomes).items() if j > 0}
    got = {(r.a, r.b): (r.jaccard, r.distance)
           for r in S.sketch_distances(records(spark), k=K, s=100000).collect()}
    assert set(got) == set(want)
    for p, j in want.items():
        assert math.isclose(got[p][0], j, rel_tol=1e-12)
        assert math.isclose(got[p][1], -math.log(2 * j / (1 + j)) / K, rel_tol=1e-9)


def test_sketch_distances_estimate_within_error(spark):
    genomes, _ = cohort()
    exact = exact_pairs(genomes)
    got = {(r.a, r.b): r.jaccard for r in S.sketch_distances(records(spark), k=K, s=400).collect()}
    for p, j in exact.items():
        if j >= 0.02:
            assert p in got
        if p in got:
            assert abs(got[p] - j) <= max(0.1 * j, 0.01), (p, got[p], j)


def test_distance_clusters_match_single_linkage(spark):
    genomes, _ = cohort()
    t = 0.01
    parent = {i: i for i in genomes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for (a, b), j in exact_pairs(genomes).items():
        d = 1.0 if j == 0 else -math.log(2 * j / (1 + j)) / K
        if d <= t:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for i in genomes:
        members.setdefault(find(i), []).append(i)
    want = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = {r.isolate: (r.cluster_id, r.size) for r in S.distance_clusters(records(spark), k=K, t=t, s=400).collect()}
    assert got == want


def test_nearest_isolates_order(spark):
    d = spark.createDataFrame([("a", "b", 0.1), ("a", "c", 0.05), ("b", "c", 0.1), ("a", "d", 0.05)],
                              "a STRING, b STRING, distance DOUBLE")
    got = [tuple(r) for r in S.nearest_isolates(d, n=2).orderBy("isolate", "rank").collect()]
    assert got == [("a", 1, "c", 0.05), ("a", 2, "d", 0.05), ("b", 1, "a", 0.1), ("b", 2, "c", 0.1),
                   ("c", 1, "a", 0.05), ("c", 2, "b", 0.1), ("d", 1, "a", 0.05)]


def test_kmer_gene_screen_against_brute_force(spark):
    genomes, _ = cohort()
    rnd = random.Random(2)
    base = genomes["2021-0000001"][0] + genomes["2021-0000001"][1]
    genes = {
        ("ncbi", "blaX-1"): base[100:400],                       # present in full
        ("ncbi", "aph(3')-Ia"): base[2900:3000] + "".join(rnd.choice("ACGT") for _ in range(20)),
        ("vfdb", "absent"): "".join(rnd.choice("ACGT") for _ in range(200)),
        ("card", "rc"): "".join(COMP[c] for c in reversed(base[500:700])).lower(),
    }
    ref = spark.createDataFrame([(db, f"{db}~~~{g}~~~ACC{i}~~~some product", s)
                                 for i, ((db, g), s) in enumerate(genes.items())],
                                "ref_set STRING, header STRING, seq STRING")
    got = {(r.isolate, r.db, r.gene): r for r in S.kmer_gene_screen(records(spark), ref, k=K, min_containment=0.5)
           .collect()}
    want = {}
    for iso, seqs in genomes.items():
        iso_set = canon_set(seqs)
        for (db, g), gs in genes.items():
            gset = canon_set([gs])
            c = len(gset & iso_set) / len(gset)
            if c >= 0.5:
                s = gs.upper()
                covered = set()
                for i in range(len(s) - K + 1):
                    w = s[i:i + K]
                    if set(w) <= set("ACGT") and min(w, "".join(COMP[x] for x in reversed(w))) in iso_set:
                        covered.update(range(i, i + K))
                want[(iso, db, g)] = (c, 100 * c ** (1 / K), 100 * len(covered) / len(s))
    assert set(got) == set(want)
    for key, (c, ident, cov) in want.items():
        r = got[key]
        assert math.isclose(r.containment, c) and math.isclose(r.identity, ident) and math.isclose(r.coverage, cov)


def test_stale_names(spark):
    # Lines of a square distance matrix, made up for the test.
    lines = spark.createDataFrame([("\ta_contigs.fa\tb_contigs.fa",), ("a_contigs.fa\t0\t0.1",),
                                   ("b_contigs.fa\t0.1\t0",)], "value STRING")
    names = S.matrix_tip_names(lines)
    assert sorted(r.isolate for r in names.collect()) == ["a", "b"]
    same = spark.createDataFrame([("a",), ("b",), ("b",)], "isolate STRING")
    assert not S.is_stale(S.stale_distance_names(names, same))
    grown = spark.createDataFrame([("a",), ("b",), ("c",)], "isolate STRING")
    cmp = S.stale_distance_names(names, grown)
    assert S.is_stale(cmp)
    assert [tuple(r) for r in cmp.where("differs").collect()] == [("c", False, True, True)]


def test_matrix_lines_hold_every_pair_and_read_back(spark, tmp_path):
    names = spark.createDataFrame([("b",), ("a",), ("d",), ("c",), ("a",)], "isolate STRING")
    pairs = spark.createDataFrame([("a", "c", 0.25), ("b", "c", 1e-6)], "a STRING, b STRING, distance DOUBLE")
    lines = S.sketch_matrix_lines(names, pairs, suffix=".fa")
    got = {r.line_no: r.line.split("\t") for r in lines.collect()}
    assert got[1] == [".", "a.fa", "b.fa", "c.fa", "d.fa"]
    assert [got[i][0] for i in (2, 3, 4, 5)] == got[1][1:]
    assert [[float(x) for x in got[i][1:]] for i in (2, 3, 4, 5)] == [
        [0, 1, 0.25, 1], [1, 0, 1e-6, 1], [0.25, 1e-6, 0, 1], [1, 1, 1, 0]]
    S.write_matrix(lines, str(tmp_path / "matrix"))
    read = S.matrix_tip_names(spark.read.text(str(tmp_path / "matrix")), suffix=".fa")
    assert sorted(r.isolate for r in read.collect()) == ["a", "b", "c", "d"]


def test_gene_screen_never_broadcasts_contig_kmers(spark):
    rnd = random.Random(5)
    ref = spark.createDataFrame([("ncbi", "ncbi~~~g1~~~A1", "".join(rnd.choice("ACGT") for _ in range(300)))],
                                "ref_set STRING, header STRING, seq STRING")
    plan = S.kmer_gene_screen(records(spark), ref, K)._jdf.queryExecution().sparkPlan().toString()
    # Joins copy their right side, the reference, or none.
    assert "BroadcastHashJoin" in plan and "BuildLeft" not in plan


def test_gene_kmers_are_not_joined_as_rows_unless_they_are_many(spark, monkeypatch):
    genomes, _ = cohort()
    base = "".join(genomes["2021-0000001"])
    # A repeat inside a gene and two genes that share k-mers.
    ref = spark.createDataFrame([("ncbi", "ncbi~~~g1~~~A1", base[100:300] + base[150:250]), ("ncbi", "ncbi~~~g2~~~A2", base[200:400]),
                                 ("card", "card~~~g3~~~A3", "N" * 50)], "ref_set STRING, header STRING, seq STRING")

    def screen():
        found = S.kmer_gene_screen(records(spark), ref, K, 0.3)
        plan = found._jdf.queryExecution().sparkPlan().toString()
        return plan.count("Join [code"), sorted(map(tuple, found.collect()))

    joins, few = screen()
    monkeypatch.setattr(S, "SENT_KMERS", 0)
    assert joins == 0 and len(few) > 4 and screen() == (2, few)


def test_distances_of_named_isolates_write_no_sketches(spark, monkeypatch):
    want = sorted(map(tuple, S.sketch_distances(records(spark), K, 20).collect()))
    monkeypatch.setattr(S, "stored", None)
    names = records(spark).select("isolate")
    assert want and sorted(map(tuple, S.sketch_distances(records(spark), K, 20, names).collect())) == want
