"""Raw file landing on small files written by the test.

The reads, assemblies and reports below are made up for the test.
"""

import bz2
import gzip
import os
import tempfile

from isoframe.sources import files as L


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_fastq_gzip_and_bzip2_keep_order_and_at_quality_lines(spark):
    d = _scratch()
    # A quality line may begin with '@'; records are taken four lines at a time.
    recs = [("r1 1:N:0:1", "ACGTN", "@@III"), ("r2 1:N:0:1", "GGG", "#@#"), ("r3 1:N:0:1", "A", "@")]
    text = "".join(f"@{n}\n{s}\n+\n{q}\n" for n, s, q in recs)
    with gzip.open(os.path.join(d, "a_R1.fastq.gz"), "wt") as f:
        f.write(text)
    with bz2.open(os.path.join(d, "a_R2.fastq.bz2"), "wt") as f:
        f.write(text.replace("\n", "\r\n"))
    files = spark.createDataFrame(
        [(os.path.join(d, "a_R1.fastq.gz"), "007", 1), (os.path.join(d, "a_R2.fastq.bz2"), "007", 2)],
        "path STRING, isolate STRING, mate INT")
    got = sorted(tuple(r) for r in L.land_reads(spark, files)
                 .select("isolate", "mate", "record_no", "read_name", "seq", "qual").collect())
    want = sorted(("007", m, i + 1, n, s, q) for m in (1, 2) for i, (n, s, q) in enumerate(recs))
    assert got == want


def test_fasta_multiline_crlf_and_empty_records(spark):
    d = _scratch()
    path = os.path.join(d, "contigs.fa")
    with open(path, "w", newline="") as f:
        f.write(">NODE_1_length_8_cov_2\r\nACGT\r\nacgt\r\n>NODE_2_length_0_cov_1\n>NODE_3_length_3_cov_1\nNNR")
    files = spark.createDataFrame([(path, "14E7")], "path STRING, isolate STRING")
    got = sorted(tuple(r) for r in L.land_assemblies(spark, files)
                 .select("isolate", "record_no", "header", "seq").collect())
    assert got == [("14E7", 1, "NODE_1_length_8_cov_2", "ACGT\r\nacgt"),
                   ("14E7", 2, "NODE_2_length_0_cov_1", ""),
                   ("14E7", 3, "NODE_3_length_3_cov_1", "NNR")]


def test_text_reports_are_numbered_lines(spark):
    d = _scratch()
    a, b = os.path.join(d, "mlst.tsv"), os.path.join(d, "typer.tsv")
    with open(a, "w", newline="") as f:
        f.write("x.fa\tecoli\t11\tadk(1)\n")
    with open(b, "w", newline="") as f:
        f.write("FILE\tST\r\nx.fa\t-\r\n\r\nlast")
    files = spark.createDataFrame([(a, "2021-0000001", "mlst"), (b, "2021-0000001", "ngmaster")],
                                  "path STRING, isolate STRING, tool STRING")
    got = sorted(tuple(r) for r in L.land_text_reports(spark, files)
                 .select("tool", "line_no", "line").collect())
    assert got == [("mlst", 1, "x.fa\tecoli\t11\tadk(1)"),
                   ("ngmaster", 1, "FILE\tST"), ("ngmaster", 2, "x.fa\t-"),
                   ("ngmaster", 3, ""), ("ngmaster", 4, "last")]


def test_files_are_read_where_they_are_listed(spark):
    d = _scratch()
    rows = []
    for i in range(12):
        path = os.path.join(d, f"report {i}%20+.txt")
        with open(path, "w") as f:
            f.write("é\n\n" * i)
        rows += [(path, f"isolate {i}", "typer", i), (path, "shared", "typer", i)]
    files = spark.createDataFrame(rows, "path STRING, isolate STRING, tool STRING, run INT")
    landed = L.land_text_reports(spark, files)
    assert "Join" not in landed._jdf.queryExecution().toString()
    got = sorted(tuple(r) for r in landed.select("report_file", "isolate", "run", "line_no", "line").collect())
    assert got == sorted((p, isolate, i, n + 1, "" if n % 2 else "é") for p, isolate, _, i in rows for n in range(2 * i))
    assert L.land_reads(spark, files.limit(0).selectExpr("*", "1 AS mate")).count() == 0
