"""Alerts for genes that matter in one branch of the tree of species.

A classification report lists taxa as a tree: a taxon's descendants follow it, indented further,
up to the next line that is not. A rule names any taxon, such as a family, and words of a gene's
product; it fires for isolates whose agreed species lies below that taxon and that carry such a gene.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoframe.operators.evidence import RESISTANCE_DB
from isoframe.operators.genes import LATEST_HITS_SQL, latest_reports
from isoframe.operators.species import SPECIES_CONSENSUS_SQL, species_consensus
from isoframe.sources.tables import read_table


class AlertRule(NamedTuple):
    """``alert`` is reported for genes whose product contains ``words``, in species below ``taxon``."""

    alert: str
    words: str
    taxon: str


#: Carbapenemase producers and methyltransferases that make aminoglycosides useless, in one family of gut bacteria.
DEFAULT_RULES = (AlertRule("CPE_ALERT", "beta-lactamase", "Salmoaceae"), AlertRule("CARALERT", "methyltransferase", "Salmoaceae"))


def species_below(report: DataFrame, taxa: list[str]) -> DataFrame:
    """(``isolate``, ``species``, ``taxon``) for every species line below one of the ``taxa`` in the same report."""
    name = F.ltrim("taxon")
    lines = report.dropDuplicates(["isolate", "source", "line_no"]).select(
        "isolate", "source", "line_no", "rank_code", name.alias("name"), (F.length("taxon") - F.length(name)).alias("indent"))
    tops = lines.where(F.col("name").isin(taxa)).select(
        "isolate", "source", F.col("name").alias("taxon"), F.col("line_no").alias("top"), F.col("indent").alias("top_indent"))
    after = lines.join(tops, ["isolate", "source"]).where("line_no > top")
    branch = ["isolate", "source", "taxon", "top"]
    ends = after.groupBy(*branch).agg(F.min(F.when(F.col("indent") <= F.col("top_indent"), F.col("line_no"))).alias("end"))
    return after.where("rank_code = 'S'").join(ends, branch).where("end IS NULL OR line_no < end") \
        .select("isolate", F.col("name").alias("species"), "taxon").distinct()


def gene_alerts(consensus: DataFrame, report: DataFrame, hits: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """One row per isolate and alert that fires, with the genes behind it.

    All hits of the latest reports count, also weak ones. Isolates without an agreed species get no alert.
    """
    fitting = F.array(*[F.when(F.contains(F.lower("product"), F.lit(rule.words.lower())),
                               F.struct(F.lit(rule.alert).alias("alert"), F.lit(rule.taxon).alias("taxon"))) for rule in rules])
    genes = latest_reports(hits.where(F.col("db") == RESISTANCE_DB)).select("isolate", "gene", F.inline(F.array_compact(fitting)))
    called = consensus.where("final_call IS NOT NULL AND final_call != 'indet'").select("isolate", F.col("final_call").alias("species"))
    below = species_below(report, sorted({rule.taxon for rule in rules})).join(called, ["isolate", "species"])
    return genes.join(below, ["isolate", "taxon"]).groupBy("isolate", "alert", "species") \
        .agg(F.array_sort(F.collect_set("gene")).alias("genes"))


def gene_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    report = read_table(spark, root, "taxon_report")
    isolates = read_table(spark, root, "isolate_manifest").select("isolate").distinct()
    return gene_alerts(species_consensus(isolates, report), report, read_table(spark, root, "gene_hits"))


# --- reference SQL (DuckDB) for the tests --------------------------------------

GENE_ALERTS_SQL = f"""
WITH RECURSIVE l AS (SELECT DISTINCT isolate, source, line_no, rank_code, ltrim(taxon, ' ') AS name,
                            length(taxon) - length(ltrim(taxon, ' ')) AS indent FROM taxon_report),
up AS (SELECT c.isolate, c.source, c.line_no, max(p.line_no) AS parent
       FROM l c JOIN l p ON p.isolate = c.isolate AND p.source = c.source AND p.line_no < c.line_no AND p.indent < c.indent
       GROUP BY 1, 2, 3),
above AS (SELECT isolate, source, line_no, parent FROM up
          UNION SELECT a.isolate, a.source, a.line_no, u.parent FROM above a
                JOIN up u ON u.isolate = a.isolate AND u.source = a.source AND u.line_no = a.parent),
below AS (SELECT DISTINCT s.isolate, s.name AS species, t.name AS taxon FROM above a
          JOIN l s ON s.isolate = a.isolate AND s.source = a.source AND s.line_no = a.line_no AND s.rank_code = 'S'
          JOIN l t ON t.isolate = a.isolate AND t.source = a.source AND t.line_no = a.parent),
rules AS (SELECT * FROM (VALUES {", ".join(str(tuple(rule)) for rule in DEFAULT_RULES)}) r(alert, words, taxon))
SELECT h.isolate, alert, species, list_sort(list(DISTINCT gene)) AS genes
FROM ({LATEST_HITS_SQL}) h JOIN rules r ON contains(lower(product), lower(words))
JOIN below b ON b.isolate = h.isolate AND b.taxon = r.taxon
JOIN ({SPECIES_CONSENSUS_SQL}) c ON c.isolate = h.isolate AND c.final_call = b.species
WHERE db = 'ncbi' AND final_call <> 'indet' GROUP BY ALL
"""
