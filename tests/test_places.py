"""Places of genes planted in made-up contigs."""

import random

from isoframe.operators import places
from isoframe.operators.qc import contig_records
from tests.oracle import assert_same

COMPLEMENT = str.maketrans("ACGT", "TGCA")
RND = random.Random(4)


def letters(n):
    return "".join(RND.choice("ACGT") for _ in range(n))


GENES = {"blaX": letters(300), "tetY": letters(200), "repZ": letters(150)}


def turned(seq):
    return seq.translate(COMPLEMENT)[::-1]


def found(spark, contigs, **options):
    """Places on contigs given as (isolate, sequence)."""
    rows = [(isolate, f"/d/{isolate}.fa", i, f"NODE_{i} x", seq) for i, (isolate, seq) in enumerate(contigs)]
    records = contig_records(spark.createDataFrame(
        rows + rows[:1], "isolate STRING, file_path STRING, record_no INT, header STRING, seq STRING"))
    ref = spark.createDataFrame(
        [("plasmidfinder" if g == "repZ" else "ncbi", f"{'plasmidfinder' if g == 'repZ' else 'ncbi'}~~~{g}~~~A1~~~p", s)
         for g, s in GENES.items()], "ref_set STRING, header STRING, seq STRING")
    return places.gene_places(records, ref, **options)


def spots(df):
    return sorted((r.record_no, r.gene, r.strand, r.start_pos, r.end_pos, round(r.pct_coverage, 2), round(r.pct_identity, 2))
                  for r in df.collect())


def test_both_strands_and_cut_genes(spark):
    a, b = GENES["blaX"], GENES["tetY"]
    contigs = [("i", "T" * 50 + a + letters(70) + turned(b).lower() + "\n" + letters(9)),      # whole, on both strands
               ("i", a[-120:] + "N" * 20), ("i", letters(40) + turned(a)[:100]),               # cut by an end of the contig
               ("i", letters(17)), ("i", "")]
    assert spots(found(spark, contigs)) == [
        (0, "blaX", "+", 51, 350, 100, 100), (0, "tetY", "-", 421, 620, 100, 100),
        (1, "blaX", "+", 1, 120, 40, 100), (2, "blaX", "-", 41, 140, 33.33, 100)]


def test_changed_letters_count_and_gaps_split(spark):
    a = GENES["blaX"]
    changed = a[:100] + a[100].translate(COMPLEMENT) + a[101:]
    contigs = [("i", changed), ("i", a[:150] + "ACGTA" + a[150:]), ("i", a + "GG" + a)]
    got = spots(found(spark, contigs, min_cov=45))
    assert got[0] == (0, "blaX", "+", 1, 300, 100, round(29900 / 300, 2))
    # Letters beside the insertion can agree by chance, but a run never reaches across it.
    assert [(r[0], r[5] < 60) for r in got[1:3]] == [(1, True)] * 2
    assert [(r[3], r[4]) for r in got[3:]] == [(1, 300), (303, 602)]


def test_long_contig_is_not_cut_within_a_gene(spark):
    seq = letters(16_300) + GENES["blaX"] + letters(20_000)
    assert spots(found(spark, [("i", seq)], min_cov=50)) == [(0, "blaX", "+", 16_301, 16_600, 100, 100)]


def test_plasmid_links_of_unreported_isolates(spark):
    both = GENES["blaX"] + letters(30) + turned(GENES["repZ"])
    rows = found(spark, [("new", both), ("new", GENES["tetY"]), ("known", both), ("part", both[200:])])
    hits = spark.createDataFrame([("known",)], "isolate STRING")
    got = places.plasmid_links(rows, hits).collect()
    assert [(r.isolate, r.seq_id, r.gene, r.n_copies, r.replicons) for r in got] == [("new", "NODE_0", "blaX", 1, ["repZ"])]


def test_matches_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same(places.screened_gene_places_job(spark, root), root, places.SCREENED_GENE_PLACES_SQL)
