"""Streaming and incremental jobs over a table folder.

Each job streams (or refreshes from) the tables of ``root`` into fresh
folders below the session's checkpoint root and returns the maintained table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isoframe.operators.genes import HIT_COLUMNS
from isoframe.session import scratch_path
from isoframe.sources.tables import read_table, table_glob
from isoframe.streaming.incremental import refresh_summaries
from isoframe.streaming.upsert import (consensus_view, gene_reports_upsert_stream, read_maintained, read_metrics_stream,
                                       read_metrics_view, species_consensus_stream)


def gene_reports_upsert_stream_job(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "gene_reports_stream")
    gene_reports_upsert_stream(spark, table_glob(root, "gene_hits"), f"{base}/table", f"{base}/checkpoint")
    return read_maintained(spark, f"{base}/table").select(*HIT_COLUMNS)


def species_consensus_stream_job(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "species_stream")
    species_consensus_stream(spark, table_glob(root, "taxon_report"), f"{base}/lines", f"{base}/calls",
                             f"{base}/checkpoint")
    isolates = read_table(spark, root, "isolate_manifest").select("isolate").distinct()
    return consensus_view(spark, isolates, f"{base}/calls")


def read_metrics_stream_job(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "read_metrics_stream")
    read_metrics_stream(spark, table_glob(root, "read_records"), f"{base}/table", f"{base}/checkpoint")
    return read_metrics_view(spark, f"{base}/table")


def summary_incremental_job(spark: SparkSession, root: str) -> DataFrame:
    """Build both cohort tables, then refresh again: the second pass recomputes nothing."""
    base = scratch_path(spark, "summary_incremental")
    refresh_summaries(spark, root, base)
    refresh_summaries(spark, root, base)
    return read_maintained(spark, f"{base}/detailed")
