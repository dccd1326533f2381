"""What several kinds of reports say together about an isolate's genes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoframe.operators import genes
from isoframe.operators.catalogue import safe_identifier
from isoframe.operators.typing import mapped_clusters
from isoframe.sources.tables import read_table

RESISTANCE_DB, REPLICON_DB = "ncbi", "plasmidfinder"


def plasmid_linked_genes(hits: DataFrame, min_cov: float = genes.DEFAULT_MIN_COV,
                         min_id: float = genes.DEFAULT_MIN_ID) -> DataFrame:
    """Resistance genes on a contig that also carries a plasmid replicon.

    Such genes may spread between bacteria. Both kinds of hits come from the latest report of
    their database and must pass the cutoffs; where they lie on the contig does not matter.
    """
    return genes_with_replicons(genes.latest_reports(hits.where(F.col("db").isin(RESISTANCE_DB, REPLICON_DB)))
                                .where(genes.passes(min_cov, min_id))).select(
        "isolate", "seq_id", "gene", "n_copies", "replicons")


def genes_with_replicons(passing: DataFrame, contig: tuple[str, ...] = ("isolate", "seq_id")) -> DataFrame:
    """Resistance genes that share a ``contig`` with a replicon, with their copies and the replicons."""
    resistance = passing.where(F.col("db") == RESISTANCE_DB).groupBy(*contig, "gene") \
        .agg(F.count("*").alias("n_copies"))
    replicons = passing.where(F.col("db") == REPLICON_DB).groupBy(*contig) \
        .agg(F.array_sort(F.collect_set("gene")).alias("replicons"))
    return resistance.join(replicons, list(contig))


def gene_evidence_agreement(hits: DataFrame, mapping: DataFrame) -> DataFrame:
    """Genes that assembly screening, read mapping or both found in the same database.

    Only isolates and databases with both kinds of reports are compared. Mapping reports carry
    file-safe gene names, so the names of both sides are made file-safe. When clusters of a
    mapping report share a name, the smallest cluster counts.
    """
    pair = ["isolate", "db"]
    mapped = mapping.where(F.col("csv_text").isNotNull())
    screened = hits.join(mapped.select(*pair).distinct(), pair, "left_semi")
    contigs = genes.gene_status(genes.latest_reports(screened)) \
        .groupBy(*pair, safe_identifier(F.col("gene")).alias("gene")) \
        .agg(F.when(F.bool_or(F.col("status") == "yes"), "yes").otherwise("maybe").alias("contigs_status")) \
        .withColumn("_contigs", F.lit(True))
    reads = mapped_clusters(mapped.join(hits.select(*pair).distinct(), pair, "left_semi")) \
        .where("ref_seq != ''").groupBy(*pair, safe_identifier(F.col("ref_seq")).alias("gene")) \
        .agg(F.min_by("assembled", "cluster").alias("reads_assembled")).withColumn("_reads", F.lit(True))
    found_by = F.when(F.col("_contigs") & F.col("_reads"), "both").when(F.col("_contigs"), "contigs").otherwise("reads")
    return contigs.join(reads, [*pair, "gene"], "full").select(
        *pair, "gene", found_by.alias("found_by"), "contigs_status", "reads_assembled")


# --- jobs over a table folder -------------------------------------------------

def plasmid_linked_genes_job(spark: SparkSession, root: str) -> DataFrame:
    return plasmid_linked_genes(read_table(spark, root, "gene_hits"))


def gene_evidence_agreement_job(spark: SparkSession, root: str) -> DataFrame:
    return gene_evidence_agreement(read_table(spark, root, "gene_hits"), read_table(spark, root, "cluster_reports"))


# --- reference SQL (DuckDB) for the tests --------------------------------------

PLASMID_LINKED_GENES_SQL = f"""
WITH p AS (SELECT * FROM ({genes.LATEST_HITS_SQL}) WHERE pct_coverage >= 0 AND pct_identity >= 75),
r AS (SELECT isolate, seq_id, list_sort(list(DISTINCT gene)) AS replicons FROM p WHERE db = 'plasmidfinder' GROUP BY 1, 2)
SELECT isolate, seq_id, gene, CAST(count(*) AS BIGINT) AS n_copies, any_value(replicons) AS replicons
FROM p JOIN r USING (isolate, seq_id) WHERE db = 'ncbi' GROUP BY 1, 2, 3
"""

GENE_EVIDENCE_AGREEMENT_SQL = f"""
WITH pairs AS (SELECT isolate, db FROM gene_hits INTERSECT SELECT isolate, db FROM cluster_reports WHERE csv_text IS NOT NULL),
s AS (SELECT isolate, db, regexp_replace(gene, '[^A-Za-z0-9._]', '_', 'g') AS gene, max(status) AS status
  FROM ({genes.GENE_STATUS_SQL}) SEMI JOIN pairs USING (isolate, db) GROUP BY 1, 2, 3),
l AS (SELECT isolate, db, string_split(replace(csv_text, chr(13), ''), chr(10)) AS l
  FROM cluster_reports SEMI JOIN pairs USING (isolate, db) WHERE csv_text IS NOT NULL),
e AS (SELECT isolate, db, unnest(string_split(l[1], ',')) AS name, unnest(string_split(l[2], ',')) AS val FROM l),
c AS (SELECT isolate, db, split_part(name, '.', 1) AS cluster, max(val) FILTER (WHERE name LIKE '%.assembled') AS assembled,
  max(val) FILTER (WHERE name LIKE '%.ref_seq') AS ref_seq FROM e WHERE name LIKE '%.%' GROUP BY 1, 2, 3),
m AS (SELECT isolate, db, regexp_replace(ref_seq, '[^A-Za-z0-9._]', '_', 'g') AS gene, arg_min(assembled, cluster) AS assembled
  FROM c WHERE ref_seq <> '' GROUP BY 1, 2, 3)
SELECT isolate, db, gene,
  CASE WHEN m.assembled IS NULL THEN 'contigs' WHEN s.status IS NULL THEN 'reads' ELSE 'both' END AS found_by,
  s.status AS contigs_status, m.assembled AS reads_assembled
FROM s FULL JOIN m USING (isolate, db, gene)
"""
