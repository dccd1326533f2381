"""Raw report files to typed tables, and the files that jobs write.

The report lines, isolates and specimens below are made up for the test.
"""

from __future__ import annotations

from datetime import datetime

from isoframe.operators import evidence, manifest
from isoframe.operators.qc import contig_records
from isoframe.sources.files import land_text_reports
from isoframe.sources.report_lines import gene_hits_from_lines, taxon_report_from_lines
from isoframe.sources.text_tables import read_manifest

RUN = datetime(2024, 6, 1)


def _landed(spark, tmp_path, texts, extra):
    rows = []
    for i, text in enumerate(texts):
        path = tmp_path / f"report {i}.tsv"
        path.write_text(text)
        rows.append((str(path), "007", "screen", *extra))
    return rows


def test_screening_reports_are_read_by_header_name(spark, tmp_path):
    first = "#FILE\tSEQUENCE\tSTART\tEND\tSTRAND\tGENE\t%COVERAGE\t%IDENTITY\tDATABASE\tACCESSION\tPRODUCT\n" \
            "x.fa\tNODE_1\t5\t90\t+\taac(3)-Ie\t99.50\t100.00\tncbi\tXQ_1.1\t\"odd\" product\n"
    other = "GENE\t%IDENTITY\t%COVERAGE\tDATABASE\tSEQUENCE\ntetA\t88.1\tn/a\tcard\tNODE_2\n"
    files = spark.createDataFrame(_landed(spark, tmp_path, [first, other], (RUN, RUN)),
                                  "path STRING, isolate STRING, tool STRING, run_at TIMESTAMP, landed_at TIMESTAMP")
    hits = gene_hits_from_lines(land_text_reports(spark, files))
    got = sorted(map(tuple, hits.select("db", "line_no", "seq_id", "start_pos", "gene", "pct_coverage", "pct_identity",
                                        "product").collect()))
    assert got == [("card", 2, "NODE_2", None, "tetA", None, 88.1, None),
                   ("ncbi", 2, "NODE_1", 5, "aac(3)-Ie", 99.5, 100.0, '"odd" product')]


def test_classification_reports_keep_indented_names(spark, tmp_path):
    text = " 12.50%\t125\t5\tG\t561\t  Escherichia\n  7.25\t72\t72\tS\t562\t    Escherichia coli\n"
    files = spark.createDataFrame(_landed(spark, tmp_path, [text], ("reads", RUN)),
                                  "path STRING, isolate STRING, tool STRING, source STRING, run_at TIMESTAMP")
    rows = taxon_report_from_lines(land_text_reports(spark, files)).orderBy("line_no").collect()
    assert [tuple(r)[4:10] for r in rows] == [(12.5, 125, 5, "G", 561, "  Escherichia"),
                                             (7.25, 72, 72, "S", 562, "    Escherichia coli")]


def test_a_written_manifest_reads_back(spark, tmp_path):
    listing = spark.createDataFrame([(f"/d/{y}/{f}", RUN) for y, f in [
        ("1", "X-1/contigs.fa"), ("2", "X-1/contigs.fa"), ("1", "X-1-2/contigs.fa"),
        ("1", "X-1-2/b.gz"), ("1", "X-1-2/a.gz"), ("1", "X-1/a.gz")]], "path STRING, modified_at TIMESTAMP")
    meta = spark.createDataFrame([("X-1 ",), ("X-1",), ("Y",), ("",)], "sample_key STRING")
    built = manifest.manifest_from_specimens(meta, listing)
    manifest.write_manifest(built, str(tmp_path / "manifest"))
    want = [("X-1", "/d/1/X-1/contigs.fa", None, None),
            ("X-1", "/d/2/X-1/contigs.fa", None, None),
            ("X-1-2", "/d/1/X-1-2/contigs.fa", "/d/1/X-1-2/a.gz", "/d/1/X-1-2/b.gz"), ("Y", None, None, None)]
    assert sorted(map(tuple, read_manifest(spark, str(tmp_path / "manifest")).collect()), key=str) == sorted(want, key=str)


def test_a_merge_writes_its_table_and_the_repeated_keys(spark, tmp_path):
    meta = spark.createDataFrame([("A-1", RUN, "north", "swab", "two, parts"), ("A-2", RUN, "x", "x", "x"), ("A-2", RUN, "y", "y", "y")],
                                 "sample_key STRING, received_at TIMESTAMP, site STRING, specimen_type STRING, notes STRING")
    results = spark.createDataFrame([("A-1-7", ["it's", "b"]), ("A-2", None)], "isolate STRING, genes ARRAY<STRING>")
    manifest.write_merge(manifest.metadata_merge(results, meta), meta, str(tmp_path / "out"))
    written = spark.read.csv(str(tmp_path / "out/merged"), header=True, escape='"')
    assert written.columns[:3] == ["left_id", "isolate", "genes"]
    assert sorted((r.left_id, r.isolate, r.genes, r.notes) for r in written.collect()) == \
        [("A-1", "A-1-7", "[\"it's\", 'b']", "two, parts"), ("A-2", "A-2", None, None)]
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "out/repeated_keys")).collect()] == [("A-2", 2)]


def test_evidence_of_both_kinds(spark):
    hit = "isolate STRING, report_file STRING, db STRING, line_no INT, seq_id STRING, start_pos LONG, end_pos LONG, strand STRING, " \
          "gene STRING, pct_coverage DOUBLE, pct_identity DOUBLE, accession STRING, product STRING, run_at TIMESTAMP, landed_at TIMESTAMP"

    def row(db, line, contig, gene, identity=99.0):
        return ("007", db, db, line, contig, 1, 9, "+", gene, 100.0, identity, "a", None, RUN, RUN)
    hits = spark.createDataFrame([
        row("ncbi", 1, "c1", "tetA"), row("ncbi", 2, "c1", "tetA"), row("ncbi", 3, "c2", "qnrB"), row("ncbi", 4, "c1", "low", 60.0),
        row("plasmidfinder", 1, "c1", "IncF"), row("plasmidfinder", 2, "c1", "IncA"), row("card", 1, "c1", "aac(3)"), row("card", 2, "c1", "x")], hit)
    assert [tuple(r) for r in evidence.plasmid_linked_genes(hits).collect()] == [("007", "c1", "tetA", 2, ["IncA", "IncF"])]
    text = "name,k2.assembled,k2.ref_seq,k1.assembled,k1.ref_seq,k3.assembled,k3.ref_seq\nr,no,aac_3_,yes,aac_3_,no,y\n"
    mapping = spark.createDataFrame([("007", "card", text, RUN), ("007", "ncbi", None, RUN), ("8", "card", text, RUN)],
                                    "isolate STRING, db STRING, csv_text STRING, run_at TIMESTAMP")
    assert sorted(map(tuple, evidence.gene_evidence_agreement(hits, mapping).collect())) == [
        ("007", "card", "aac_3_", "both", "yes", "yes"), ("007", "card", "x", "contigs", "yes", None),
        ("007", "card", "y", "reads", None, "no")]
