"""What the k-mer jobs say where reports are missing or doubtful.

The k-mer gene screen stands in for the screening reports of isolates that have none,
and the k-mer species votes are held against the species agreed from the
classification reports, which shows mislabelled and mixed samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoframe.operators import genes, sketch, species
from isoframe.operators.catalogue import TAXA_SET
from isoframe.operators.qc import contig_records
from isoframe.sources.tables import read_table


def screened_hits(records: DataFrame, ref: DataFrame) -> DataFrame:
    """The k-mer gene screen as screening hits, one per isolate, database and gene."""
    return sketch.kmer_gene_screen(records, ref).select(
        "isolate", "db", F.lit(1).alias("line_no"), "gene",
        F.col("coverage").alias("pct_coverage"), F.col("identity").alias("pct_identity"))


def screen_gene_calls(records: DataFrame, ref: DataFrame, min_cov: float = genes.DEFAULT_MIN_COV,
                      min_id: float = genes.DEFAULT_MIN_ID) -> DataFrame:
    """All, confirmed and to-be-confirmed genes per (isolate, db) from the assemblies alone."""
    return genes.gene_lists(screened_hits(records, ref), min_cov, min_id)


def reported_or_screened(hits: DataFrame, contigs: DataFrame, ref: DataFrame) -> DataFrame:
    """The latest screening reports, and screened hits for isolates without any report."""
    missing = contigs.join(hits.select("isolate").distinct(), "isolate", "left_anti")
    return genes.latest_reports(hits).unionByName(
        screened_hits(contig_records(missing), ref), allowMissingColumns=True)


def _winner(votes: DataFrame, count: str, name: str) -> DataFrame:
    """The taxid with the most votes per isolate; ties go to the smallest."""
    return votes.where("taxid IS NOT NULL").groupBy("isolate").agg(
        F.max_by("taxid", F.struct(F.col(count), -F.col("taxid"))).alias(name))


def species_vote_agreement(consensus: DataFrame, contig_votes: DataFrame, read_votes: DataFrame,
                           ref: DataFrame) -> DataFrame:
    """Per isolate, whether the species votes of contigs and reads bear out the final call.

    A taxid bears a species name when one of its references is called so, alone or
    followed by more words. ``suspect`` marks isolates with a vote against the call or
    with two different votes; missing evidence is no reason for suspicion.
    """
    names = ref.where(F.col("ref_set") == TAXA_SET).where("instr(header, ' ') > 0").select(
        F.split("header", "\\|").getItem(1).cast("bigint").alias("taxid"),
        F.expr("substring(header, instr(header, ' ') + 1)").alias("name")).distinct()
    voted = consensus.select("isolate", "final_call") \
        .join(_winner(contig_votes, "n_contigs", "contigs_taxid"), "isolate", "left") \
        .join(_winner(read_votes, "n_reads", "reads_taxid"), "isolate", "left")
    pairs = voted.select("final_call", F.explode(F.array("contigs_taxid", "reads_taxid")).alias("taxid")).distinct()
    borne = pairs.join(names, "taxid").where(
        (F.col("name") == F.col("final_call")) | F.col("name").startswith(F.concat("final_call", F.lit(" ")))) \
        .select("final_call", "taxid").distinct()
    for source in ("contigs", "reads"):
        taxid = f"{source}_taxid"
        voted = voted.join(borne.select("final_call", F.col("taxid").alias(taxid), F.lit(True).alias("_borne")),
                           ["final_call", taxid], "left") \
            .withColumn(f"{source}_agree", F.when(F.col("final_call").isNotNull() & F.col(taxid).isNotNull(),
                                                  F.coalesce("_borne", F.lit(False)))).drop("_borne")
    against = ~F.col("contigs_agree"), ~F.col("reads_agree"), F.col("contigs_taxid") != F.col("reads_taxid")
    suspect = F.lit(False)
    for reason in against:
        suspect = suspect | F.coalesce(reason, F.lit(False))
    return voted.select("isolate", "final_call", "contigs_taxid", "reads_taxid", "contigs_agree", "reads_agree",
                        suspect.alias("suspect"))


# --- jobs over a table folder -------------------------------------------------

def screen_gene_calls_job(spark: SparkSession, root: str) -> DataFrame:
    return screen_gene_calls(contig_records(read_table(spark, root, "contig_seqs")), read_table(spark, root, "ref_seqs"))


def species_vote_agreement_job(spark: SparkSession, root: str) -> DataFrame:
    return species_vote_agreement(
        species.consensus_job(spark, root), sketch.kmer_species_vote_job(spark, root),
        sketch.read_species_vote_job(spark, root), read_table(spark, root, "ref_seqs"))


# --- reference SQL (DuckDB) for the tests --------------------------------------

SCREEN_GENE_CALLS_SQL = f"""
WITH hits AS (SELECT isolate, db, coverage >= 0 AND identity >= 75 AS ok,
                     CASE WHEN db = 'resfinder' THEN regexp_replace(gene, '_[^_]*$', '') ELSE gene END AS name
              FROM ({sketch.KMER_GENE_SCREEN_SQL}))
SELECT isolate, db, list_sort(list(DISTINCT name)) AS all_genes,
  list_sort(list(DISTINCT name) FILTER (ok)) AS confirmed,
  coalesce(list_sort(list(DISTINCT name) FILTER (NOT ok)), []) AS unconfirmed
FROM hits GROUP BY isolate, db
"""

SPECIES_VOTE_AGREEMENT_SQL = f"""
WITH c AS (SELECT isolate, taxid FROM ({sketch.KMER_SPECIES_VOTE_SQL}) WHERE taxid IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY isolate ORDER BY n_contigs DESC, taxid) = 1),
r AS (SELECT isolate, taxid FROM ({sketch.READ_SPECIES_VOTE_SQL}) WHERE taxid IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY isolate ORDER BY n_reads DESC, taxid) = 1),
names AS (SELECT CAST(split_part(header, '|', 2) AS BIGINT) AS taxid, substr(header, strpos(header, ' ') + 1) AS name
          FROM ref_seqs WHERE ref_set = 'taxa' AND strpos(header, ' ') > 0),
v AS (SELECT f.isolate, f.final_call, c.taxid AS contigs_taxid, r.taxid AS reads_taxid
      FROM ({species.SPECIES_CONSENSUS_SQL}) f LEFT JOIN c USING (isolate) LEFT JOIN r USING (isolate)),
borne AS (SELECT DISTINCT v.final_call, n.taxid FROM (SELECT DISTINCT final_call FROM v) v
          JOIN names n ON n.name = v.final_call OR starts_with(n.name, v.final_call || ' ')),
a AS (SELECT v.*,
        CASE WHEN v.final_call IS NOT NULL AND contigs_taxid IS NOT NULL THEN x.taxid IS NOT NULL END AS contigs_agree,
        CASE WHEN v.final_call IS NOT NULL AND reads_taxid IS NOT NULL THEN y.taxid IS NOT NULL END AS reads_agree
      FROM v LEFT JOIN borne x ON x.final_call = v.final_call AND x.taxid = contigs_taxid
             LEFT JOIN borne y ON y.final_call = v.final_call AND y.taxid = reads_taxid)
SELECT isolate, final_call, contigs_taxid, reads_taxid, contigs_agree, reads_agree,
  coalesce(NOT contigs_agree, false) OR coalesce(NOT reads_agree, false)
    OR coalesce(contigs_taxid <> reads_taxid, false) AS suspect
FROM a
"""
