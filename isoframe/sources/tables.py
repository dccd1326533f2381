"""Typed readers for the cohort tables.

Each table is one Parquet dataset named ``<root>/<table>.parquet``. Reading
always passes an explicit schema: isolate ids such as ``007`` or ``14E7`` are
text and must never be inferred as numbers. Column pruning and filter pushdown
reach the Parquet scan because every job selects before it computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "isolate_manifest": "isolate STRING, path_contigs STRING, path_reads1 STRING, path_reads2 STRING",
    "file_listing": "path STRING, size_bytes BIGINT, modified_at TIMESTAMP",
    "contig_seqs": "isolate STRING, file_path STRING, record_no INT, header STRING, seq STRING",
    "read_records": ("isolate STRING, file_path STRING, mate INT, record_no BIGINT, "
                     "read_name STRING, seq STRING, qual STRING"),
    "gene_hits": ("isolate STRING, report_file STRING, db STRING, line_no INT, seq_id STRING, "
                  "start_pos BIGINT, end_pos BIGINT, strand STRING, gene STRING, "
                  "pct_coverage DOUBLE, pct_identity DOUBLE, accession STRING, product STRING, "
                  "run_at TIMESTAMP, landed_at TIMESTAMP"),
    "taxon_report": ("isolate STRING, source STRING, report_file STRING, line_no INT, pct DOUBLE, "
                     "clade_reads BIGINT, taxon_reads BIGINT, rank_code STRING, taxid BIGINT, "
                     "taxon STRING, run_at TIMESTAMP"),
    "mlst_lines": "isolate STRING, line_no INT, line STRING, run_at TIMESTAMP",
    "typer_reports": "isolate STRING, tool STRING, report_text STRING, run_at TIMESTAMP",
    "cluster_reports": "isolate STRING, db STRING, csv_text STRING, run_at TIMESTAMP",
    "isolate_metadata": ("sample_key STRING, received_at TIMESTAMP, site STRING, "
                         "specimen_type STRING, notes STRING"),
    "ref_seqs": "ref_set STRING, header STRING, seq STRING",
    "scheme_routes": "taxon STRING, scheme STRING, ord INT",
    "distance_matrix_lines": "matrix_file STRING, line_no BIGINT, line STRING",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one cohort table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).gene_hits`` reads on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def table_glob(root: str, name: str) -> str:
    """A path pattern matching exactly one table's dataset (a file or a folder).

    Streaming file sources need a folder or a pattern; this lets one landed
    Parquet file be streamed as well as a landing folder.
    """
    return f"{root.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
