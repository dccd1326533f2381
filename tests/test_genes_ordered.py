"""Ordered gene lists against a direct replay of the hits in file order.

The reports are random, made up for the test.
"""

import random

from isoframe.operators.genes import gene_lists_ordered


def replay(hits, db):
    """hits: (line_no, gene, ok) in any order -> (all, confirmed or None, unconfirmed)."""
    seen, confirmed, unconfirmed, names = set(), None, [], []
    for _, gene, ok in sorted(hits):
        name = gene.rsplit("_", 1)[0] if db == "resfinder" and "_" in gene else gene
        names.append(name)
        if ok and gene not in seen:
            confirmed = (confirmed or []) + [name]
        else:
            if ok and confirmed is not None and name in confirmed:
                kept, skip = [], False
                for x in confirmed:          # each removal passes over the next entry
                    if not skip and x == name:
                        skip = True
                        continue
                    kept.append(x)
                    skip = False
                confirmed = kept
            unconfirmed.append(name)
        seen.add(gene)
    return (sorted(set(names)), None if confirmed is None else sorted(set(confirmed)), sorted(set(unconfirmed)))


def test_replay_matches(spark):
    rnd = random.Random(4)
    pool = ["blaA_1", "blaA_2", "blaA", "aph(3')-Ia_3", "aph(3')-Ia_1", "tet-M", "x_y_2"]
    rows, want = [], {}
    for r in range(300):
        db = rnd.choice(["resfinder", "ncbi"])
        iso = f"{r:04d}"
        hits = [(i + 1, rnd.choice(pool), rnd.random() < 0.7) for i in range(rnd.randint(1, 7))]
        want[(iso, db)] = replay(hits, db)
        for line_no, gene, ok in hits:
            rows.append((iso, db, line_no, gene, 100.0 if ok else 50.0, 99.0))
    df = spark.createDataFrame(rows, "isolate STRING, db STRING, line_no INT, gene STRING, "
                                     "pct_coverage DOUBLE, pct_identity DOUBLE")
    got = {(r.isolate, r.db): (r.all_genes, r.confirmed, r.unconfirmed)
           for r in gene_lists_ordered(df, min_cov=80).collect()}
    assert got == want
