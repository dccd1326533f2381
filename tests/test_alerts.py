"""Alert rules on a made-up classification report."""

from isoframe.operators import alerts
from isoframe.sources.tables import SCHEMAS
from tests.oracle import assert_same

REPORT = ["root", "  Bacteria", "    Enterobacteriaceae", "      Escherichia", "        Escherichia coli", "          Escherichia coli O157",
          "    Listeriaceae", "      Listeria", "        Listeria monocytogenes", "Escherichia coli"]


def lines(spark, isolate, taxa, source="reads"):
    rows = [(isolate, source, "S" if t.strip().count(" ") == 1 else "-", i, t) for i, t in enumerate(taxa)]
    return spark.createDataFrame(rows + rows[:3], "isolate STRING, source STRING, rank_code STRING, line_no INT, taxon STRING")


def test_species_below_any_rank(spark):
    got = alerts.species_below(lines(spark, "a", REPORT), ["Enterobacteriaceae", "Bacteria", "Listeria"]).collect()
    assert {(r.species, r.taxon) for r in got} == {
        ("Escherichia coli", "Enterobacteriaceae"), ("Escherichia coli", "Bacteria"),
        ("Listeria monocytogenes", "Bacteria"), ("Listeria monocytogenes", "Listeria")}


def test_rule_fires_in_its_family_only(spark):
    report = lines(spark, "coli", REPORT).union(lines(spark, "list", REPORT)).union(lines(spark, "none", REPORT))
    calls = spark.createDataFrame([("coli", "Escherichia coli"), ("list", "Listeria monocytogenes"), ("none", "indet")],
                                  "isolate STRING, final_call STRING")
    columns = [c.split()[0] for c in SCHEMAS["gene_hits"].split(", ")]
    hits = spark.createDataFrame([(i, "ncbi", g, p, 1, 5.0) for i in ("coli", "list", "none") for g, p in
                                  [("blaB", "Class A Beta-Lactamase X"), ("blaA", "beta-lactamase"), ("tet", "efflux pump"), ("n", None)]],
                                 "isolate STRING, db STRING, gene STRING, product STRING, line_no INT, pct_identity DOUBLE")
    hits = hits.selectExpr("*", "TIMESTAMP '2024-01-01' AS run_at", *[f"CAST(NULL AS STRING) AS {c}" for c in columns
                                                                    if c not in (*hits.columns, "run_at")])
    got = alerts.gene_alerts(calls, report, hits, [alerts.AlertRule("CPE", "beta-lactamase", "Enterobacteriaceae")]).collect()
    assert [tuple(r) for r in got] == [("coli", "CPE", "Escherichia coli", ["blaA", "blaB"])]


def test_matches_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same(alerts.gene_alerts_job(spark, root), root, alerts.GENE_ALERTS_SQL)
