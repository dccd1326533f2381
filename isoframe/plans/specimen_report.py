"""One line per isolate for the laboratory: the specimen beside what was found in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoframe.operators import genes, manifest, qc, species, typing
from isoframe.session import materialise, scratch_path
from isoframe.sources.tables import Tables

#: Column of the confirmed genes of each reported database.
GENE_COLUMNS = {"ncbi": "resistance_genes", "plasmidfinder": "plasmid_genes", "vfdb": "virulence_genes"}


def sequence_types(lines: DataFrame) -> DataFrame:
    """The ``scheme:type`` calls of each isolate, without failed ones."""
    return typing.mlst_long(lines).where("st NOT IN ('-', '')").groupBy("isolate").agg(
        F.array_sort(F.collect_set(F.concat("scheme", F.lit(":"), "st"))).alias("sequence_types"))


def gene_columns(hits: DataFrame) -> DataFrame:
    """Confirmed genes by kind of database, and ``db:gene`` for all that remain to be checked."""
    lists = genes.gene_lists(genes.latest_reports(hits.where(F.col("db").isin(*GENE_COLUMNS))))
    to_check = F.transform("unconfirmed", lambda gene: F.concat("db", F.lit(":"), gene))
    return lists.groupBy("isolate").agg(
        *[F.max(F.when(F.col("db") == db, F.col("confirmed"))).alias(name) for db, name in GENE_COLUMNS.items()],
        F.array_sort(F.flatten(F.collect_list(to_check))).alias("genes_to_check"))


def specimen_report(t: Tables) -> DataFrame:
    """Specimen, species, sequence types, sequencing depth and genes of every isolate of the manifest.

    An isolate has its line whatever is missing for it. Confirmed genes are NULL without a report of
    their database; sequence types and genes to check are then empty lists.
    """
    isolates = t.isolate_manifest.select("isolate").distinct()
    called = species.species_consensus(isolates, t.taxon_report).select("isolate", F.col("final_call").alias("species"))
    depth = qc.isolate_qc(isolates, qc.contig_metrics(qc.contig_composition(qc.contig_records(t.contig_seqs))),
                          qc.read_metrics(t.read_records)).select("isolate", "depth")
    report = manifest.metadata_merge(isolates, t.isolate_metadata)
    for part in (called, sequence_types(t.mlst_lines), depth, gene_columns(t.gene_hits)):
        report = report.join(part, "isolate", "left")
    none = F.array().cast("array<string>")
    return report.select(
        "left_id", "isolate", "received_at", "site", "specimen_type", "species",
        F.coalesce("sequence_types", none).alias("sequence_types"), "depth", *GENE_COLUMNS.values(),
        F.coalesce("genes_to_check", none).alias("genes_to_check"))


def specimen_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The report, also written as CSV below the checkpoint root with the specimen keys that are repeated."""
    t = Tables(spark, root)
    report = materialise(specimen_report(t))
    manifest.write_merge(report, t.isolate_metadata, scratch_path(spark, "specimen_report"))
    return report


#: DuckDB, for the tests.
SPECIMEN_REPORT_SQL = f"""
WITH st AS (SELECT isolate, list_sort(list(DISTINCT scheme || ':' || st)) AS sequence_types
  FROM ({typing.MLST_LONG_SQL}) WHERE st NOT IN ('-', '') GROUP BY 1),
l AS (SELECT * FROM ({genes.GENE_LISTS_SQL}) WHERE db IN ('ncbi', 'plasmidfinder', 'vfdb')),
u AS (SELECT isolate, list_sort(list(DISTINCT db || ':' || g)) AS genes_to_check
  FROM (SELECT isolate, db, unnest(unconfirmed) AS g FROM l) GROUP BY 1)
SELECT m.left_id, m.isolate, m.received_at, m.site, m.specimen_type, c.final_call AS species,
  coalesce(st.sequence_types, []) AS sequence_types, q.depth,
  (SELECT confirmed FROM l WHERE l.isolate = m.isolate AND db = 'ncbi') AS resistance_genes,
  (SELECT confirmed FROM l WHERE l.isolate = m.isolate AND db = 'plasmidfinder') AS plasmid_genes,
  (SELECT confirmed FROM l WHERE l.isolate = m.isolate AND db = 'vfdb') AS virulence_genes,
  coalesce(u.genes_to_check, []) AS genes_to_check
FROM ({manifest.METADATA_MERGE_PREFIX_SQL}) m LEFT JOIN ({species.SPECIES_CONSENSUS_SQL}) c USING (isolate)
LEFT JOIN ({qc.ISOLATE_QC_SQL}) q USING (isolate) LEFT JOIN st USING (isolate) LEFT JOIN u USING (isolate)
"""
