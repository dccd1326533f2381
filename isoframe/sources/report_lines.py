"""Landed report lines to typed tables.

Screening and classification tools write tab-separated text. Landing keeps the lines as they
are, beside the isolate and file they belong to; the functions here give them the columns
that the gene and species jobs start from. Text stays as written, an empty field is NULL, and
a number that cannot be read is NULL rather than the end of a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isoframe.functions.text import null_if_empty

#: Column and type of every named field of a screening report.
GENE_FIELDS = {
    "DATABASE": ("db", "string"), "SEQUENCE": ("seq_id", "string"), "START": ("start_pos", "bigint"),
    "END": ("end_pos", "bigint"), "STRAND": ("strand", "string"), "GENE": ("gene", "string"),
    "%COVERAGE": ("pct_coverage", "double"), "%IDENTITY": ("pct_identity", "double"),
    "ACCESSION": ("accession", "string"), "PRODUCT": ("product", "string")}
#: Fields that only a header names all together.
HEADER_FIELDS = ("GENE", "%COVERAGE", "%IDENTITY")


def gene_hits_from_lines(lines: DataFrame) -> DataFrame:
    """Gene hits of screening reports, exact copies of a line once.

    ``lines`` has ``isolate, report_file, line_no, run_at, landed_at, line``. Fields are found
    by the header of their own report run, so reports of different tool versions can be
    mixed; a field that the header does not name is NULL.
    """
    fields = F.split("line", "\t", -1)
    is_header = F.forall(F.array(*map(F.lit, HEADER_FIELDS)), lambda name: F.array_contains(fields, name))
    run = Window.partitionBy("isolate", "report_file", "run_at")
    hits = lines.select("isolate", "report_file", "line_no", "run_at", "landed_at", fields.alias("_fields"),
                        is_header.alias("_is_header")) \
        .withColumn("_header", F.max(F.when(F.col("_is_header"), F.col("_fields"))).over(run)) \
        .where("NOT _is_header").dropDuplicates()

    typed = {column: null_if_empty(F.get("_fields", F.array_position("_header", name) - 1)).try_cast(kind).alias(column)
             for name, (column, kind) in GENE_FIELDS.items()}
    return hits.select("isolate", "report_file", typed.pop("db"), "line_no", *typed.values(), "run_at", "landed_at")


def taxon_report_from_lines(lines: DataFrame) -> DataFrame:
    """Lines of classification reports: share, reads, rank, taxon id and indented name.

    ``lines`` has ``isolate, source, report_file, line_no, run_at, line``. The share may be padded
    and carry a percent sign. The leading spaces of a name tell its depth and are kept.
    """
    f = F.split("line", "\t", 6)

    def number(at: int, kind: str):
        return F.regexp_replace(F.get(f, at), "[ %]", "").try_cast(kind)
    return lines.select(
        "isolate", "source", "report_file", "line_no", number(0, "double").alias("pct"),
        number(1, "bigint").alias("clade_reads"), number(2, "bigint").alias("taxon_reads"),
        null_if_empty(F.get(f, 3)).alias("rank_code"), number(4, "bigint").alias("taxid"),
        null_if_empty(F.get(f, 5)).alias("taxon"), "run_at")
