"""Cohort reports that combine gene calls with species calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoframe.operators.genes import GENE_LISTS_SQL, gene_lists, latest_reports
from isoframe.operators.species import SPECIES_CONSENSUS_SQL, species_consensus
from isoframe.sources.tables import read_table


def gene_prevalence_by_species(consensus: DataFrame, lists: DataFrame) -> DataFrame:
    """Share of screened isolates of each called species holding each confirmed gene.

    The species call of an isolate without one (or outside the manifest) is
    NULL and forms its own group. Both aggregates are per (species, db), whose
    number of groups is bounded by species x databases.
    """
    calls = consensus.select("isolate", F.col("final_call").alias("species"))
    screened = lists.join(calls, "isolate", "left")
    n_screened = screened.groupBy("species", "db").agg(F.countDistinct("isolate").alias("n_screened"))
    confirmed = (screened.select("species", "db", "isolate", F.explode("confirmed").alias("gene_name"))
                 .groupBy("species", "db", "gene_name").agg(F.countDistinct("isolate").alias("n_confirmed")))
    return (confirmed.join(n_screened, (confirmed["db"] == n_screened["db"])
                           & confirmed["species"].eqNullSafe(n_screened["species"]))
            .select(confirmed["species"], confirmed["db"], "gene_name", "n_confirmed", "n_screened",
                    (F.col("n_confirmed") / F.col("n_screened")).alias("share")))


def gene_prevalence_by_species_job(spark: SparkSession, root: str) -> DataFrame:
    isolates = read_table(spark, root, "isolate_manifest").select("isolate").distinct()
    consensus = species_consensus(isolates, read_table(spark, root, "taxon_report"))
    lists = gene_lists(latest_reports(read_table(spark, root, "gene_hits")))
    return gene_prevalence_by_species(consensus, lists)


GENE_PREVALENCE_BY_SPECIES_SQL = f"""
WITH c AS ({SPECIES_CONSENSUS_SQL}), l AS ({GENE_LISTS_SQL}),
s AS (SELECT l.*, c.final_call AS species FROM l LEFT JOIN c USING (isolate)),
n AS (SELECT species, db, count(DISTINCT isolate) AS n_screened FROM s GROUP BY 1, 2),
g AS (SELECT species, db, gene_name, count(DISTINCT isolate) AS n_confirmed
      FROM (SELECT species, db, isolate, unnest(confirmed) AS gene_name FROM s) GROUP BY 1, 2, 3)
SELECT g.species, g.db, g.gene_name, CAST(n_confirmed AS BIGINT) AS n_confirmed,
  CAST(n_screened AS BIGINT) AS n_screened, n_confirmed / n_screened AS share
FROM g JOIN n ON g.db = n.db AND g.species IS NOT DISTINCT FROM n.species
"""
