"""Species calls from classification reports, species gates and scheme routing.

A classification report (one per isolate and evidence source, ``reads`` or
``contigs``) lists clades with the percent of sequences they hold. Species
lines are ranked per report; the rank-1 species of the two sources are agreed
into one call per isolate, which then decides which species-specific typing
tools run and which allele-typing schemes apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isoframe.functions.text import genus
from isoframe.operators.manifest import input_gating, path_nulling
from isoframe.sources.tables import read_table

# Species-specific typing tools and the species call that lets each one run.
# The last one is gated on the genus (first word of the call) instead.
SPECIES_TOOLS = [
    ("ngmaster", "Neisseria gonorrhoeae"),
    ("meningotype", "Neisseria meningitidis"),
    ("legsta", "Legionella pneumophila"),
    ("lissero", "Listeria monocytogenes"),
]
GENUS_TOOLS = [("sistr", "Salmonella")]


def species_lines(report: DataFrame) -> DataFrame:
    """Species-rank lines (rank code exactly ``S``), names left-trimmed."""
    return (report.where(F.col("rank_code") == "S")
            .select("isolate", "source", "line_no", "pct", "clade_reads", "taxid",
                    F.ltrim("taxon").alias("taxon"), F.col("taxon").alias("_raw"),
                    "taxon_reads"))


def species_ranked(report: DataFrame, top: int = 3) -> DataFrame:
    """Top species per (isolate, source) by percent.

    Ties in percent fall back to a descending text comparison of the rest of
    the report line: clade reads, taxon reads and taxid as decimal text, then
    the name. ``row_number() <= top`` lets Spark cut each window early.
    """
    w = Window.partitionBy("isolate", "source").orderBy(
        F.col("pct").desc(), F.col("clade_reads").cast("string").desc(),
        F.col("taxon_reads").cast("string").desc(), F.col("taxid").cast("string").desc(),
        F.col("_raw").desc())
    return (species_lines(report).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("isolate", "source", F.col("rank").cast("int").alias("rank"), "taxon", "pct"))


def species_top3_wide(ranked: DataFrame) -> DataFrame:
    """Ranks 1..3 flattened into one row per (isolate, source)."""
    aggs = []
    for k in (1, 2, 3):
        aggs += [F.max(F.when(F.col("rank") == k, F.col("taxon"))).alias(f"sp_{k}"),
                 F.max(F.when(F.col("rank") == k, F.col("pct"))).alias(f"pct_{k}")]
    return ranked.groupBy("isolate", "source").agg(*aggs)


def final_call(reads_call, contigs_call):
    return (F.when(reads_call.isNull(), contigs_call)
            .when(contigs_call.isNull(), reads_call)
            .when(reads_call == contigs_call, reads_call)
            .otherwise(F.lit("indet")))


def species_consensus(isolates: DataFrame, report: DataFrame) -> DataFrame:
    """One call per isolate from the rank-1 species of reads and contigs."""
    top = species_ranked(report, 1)
    calls = top.groupBy("isolate").agg(
        F.max(F.when(F.col("source") == "reads", F.col("taxon"))).alias("reads_call"),
        F.max(F.when(F.col("source") == "contigs", F.col("taxon"))).alias("contigs_call"))
    return (isolates.join(calls, "isolate", "left")
            .select("isolate", "reads_call", "contigs_call",
                    final_call(F.col("reads_call"), F.col("contigs_call")).alias("final_call")))


def species_gate(consensus: DataFrame, gating: DataFrame) -> DataFrame:
    """(isolate, tool) for every species-specific tool an isolate qualifies for."""
    spark = consensus.sparkSession
    exact = spark.createDataFrame(SPECIES_TOOLS, "tool STRING, taxon STRING")
    by_genus = spark.createDataFrame(GENUS_TOOLS, "tool STRING, taxon STRING")
    base = consensus.join(gating.where("contig_tasks"), "isolate", "left_semi") \
        .where(F.col("final_call").isNotNull())
    a = base.join(F.broadcast(exact), base["final_call"] == exact["taxon"]).select("isolate", "tool")
    b = base.join(F.broadcast(by_genus), genus(base["final_call"]) == by_genus["taxon"]) \
        .select("isolate", "tool")
    return a.unionByName(b)


def scheme_route(consensus: DataFrame, routes: DataFrame) -> DataFrame:
    """Typing schemes per isolate: exact species match, else genus match, else NULL.

    Each call is expanded into its two lookup keys (species, genus) and joined
    once with the route table, which is a fixed-size reference table and is
    broadcast. The best match kind per isolate wins.
    """
    keys = consensus.select(
        "isolate", F.explode_outer(F.array(
            F.struct(F.col("final_call").alias("key"), F.lit(1).alias("kind")),
            F.struct(genus("final_call").alias("key"), F.lit(2).alias("kind")))).alias("k")) \
        .select("isolate", "k.key", "k.kind")
    r = routes.select(F.col("taxon").alias("key"), "scheme", "ord").dropDuplicates(["key", "ord"])
    matched = keys.join(F.broadcast(r), "key")
    best = matched.withColumn("_best", F.min("kind").over(Window.partitionBy("isolate"))) \
        .where(F.col("kind") == F.col("_best")) \
        .select("isolate", F.col("ord").cast("int").alias("ord"), "scheme").dropDuplicates(["isolate", "ord"])
    unrouted = consensus.select("isolate").join(best, "isolate", "left_anti") \
        .select("isolate", F.lit(1).cast("int").alias("ord"), F.lit(None).cast("string").alias("scheme"))
    return best.unionByName(unrouted)


def species_counts(consensus: DataFrame) -> DataFrame:
    agree = F.col("reads_call").isNotNull() & F.col("contigs_call").isNotNull() & \
        (F.col("reads_call") == F.col("contigs_call"))
    return consensus.groupBy("final_call").agg(
        F.count(F.lit(1)).alias("n_isolates"), F.count(F.when(agree, 1)).alias("n_agreeing"))


# --- jobs over a table folder -------------------------------------------------

def _isolates(spark, root):
    return read_table(spark, root, "isolate_manifest").select("isolate").distinct()


def consensus_job(spark: SparkSession, root: str) -> DataFrame:
    return species_consensus(_isolates(spark, root), read_table(spark, root, "taxon_report"))


def species_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return species_lines(read_table(spark, root, "taxon_report")).drop("_raw", "taxon_reads")


def species_top3_job(spark: SparkSession, root: str) -> DataFrame:
    return species_ranked(read_table(spark, root, "taxon_report"), 3)


def species_top3_wide_job(spark: SparkSession, root: str) -> DataFrame:
    return species_top3_wide(species_top3_job(spark, root))


def species_gate_job(spark: SparkSession, root: str) -> DataFrame:
    gating = input_gating(path_nulling(read_table(spark, root, "isolate_manifest"),
                                       read_table(spark, root, "file_listing")))
    return species_gate(consensus_job(spark, root), gating)


def scheme_route_job(spark: SparkSession, root: str) -> DataFrame:
    return scheme_route(consensus_job(spark, root), read_table(spark, root, "scheme_routes"))


def species_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return species_counts(consensus_job(spark, root))


# --- reference SQL (DuckDB) for the tests --------------------------------------

SPECIES_LINES_SQL = """
SELECT isolate, source, line_no, pct, clade_reads, taxid, ltrim(taxon, ' ') AS taxon
FROM taxon_report WHERE rank_code = 'S'
"""

SPECIES_TOP3_SQL = """
WITH r AS (SELECT isolate, source, ltrim(taxon, ' ') AS taxon, pct,
  row_number() OVER (PARTITION BY isolate, source ORDER BY pct DESC, CAST(clade_reads AS VARCHAR) DESC,
    CAST(taxon_reads AS VARCHAR) DESC, CAST(taxid AS VARCHAR) DESC, taxon DESC) AS rank
  FROM taxon_report WHERE rank_code = 'S')
SELECT isolate, source, CAST(rank AS INTEGER) AS rank, taxon, pct FROM r WHERE rank <= 3
"""

SPECIES_TOP3_WIDE_SQL = f"""
WITH t AS ({SPECIES_TOP3_SQL})
SELECT isolate, source,
  max(taxon) FILTER (WHERE rank = 1) AS sp_1, max(pct) FILTER (WHERE rank = 1) AS pct_1,
  max(taxon) FILTER (WHERE rank = 2) AS sp_2, max(pct) FILTER (WHERE rank = 2) AS pct_2,
  max(taxon) FILTER (WHERE rank = 3) AS sp_3, max(pct) FILTER (WHERE rank = 3) AS pct_3
FROM t GROUP BY isolate, source
"""

SPECIES_CONSENSUS_SQL = f"""
WITH t AS ({SPECIES_TOP3_SQL}),
c AS (SELECT i.isolate,
  (SELECT taxon FROM t WHERE t.isolate = i.isolate AND source = 'reads' AND rank = 1) AS reads_call,
  (SELECT taxon FROM t WHERE t.isolate = i.isolate AND source = 'contigs' AND rank = 1) AS contigs_call
  FROM (SELECT DISTINCT isolate FROM isolate_manifest) i)
SELECT isolate, reads_call, contigs_call,
  CASE WHEN reads_call IS NULL THEN contigs_call WHEN contigs_call IS NULL THEN reads_call
       WHEN reads_call = contigs_call THEN reads_call ELSE 'indet' END AS final_call
FROM c
"""

SPECIES_GATE_SQL = f"""
WITH c AS ({SPECIES_CONSENSUS_SQL}),
n AS (SELECT isolate, path_contigs IN (SELECT path FROM file_listing) AS has_contigs FROM isolate_manifest),
g AS (SELECT isolate FROM n GROUP BY 1 HAVING bool_or(coalesce(has_contigs, false))),
t AS (SELECT * FROM (VALUES ('ngmaster', 'Neisseria gonorrhoeae'), ('meningotype', 'Neisseria meningitidis'),
  ('legsta', 'Legionella pneumophila'), ('lissero', 'Listeria monocytogenes')) v(tool, taxon))
SELECT c.isolate, t.tool FROM c JOIN g USING (isolate) JOIN t ON t.taxon = c.final_call
UNION ALL
SELECT c.isolate, 'sistr' FROM c JOIN g USING (isolate) WHERE split_part(c.final_call, ' ', 1) = 'Salmonella'
"""

SCHEME_ROUTE_SQL = f"""
WITH c AS ({SPECIES_CONSENSUS_SQL}),
e AS (SELECT c.isolate, r.ord, r.scheme FROM c JOIN scheme_routes r ON r.taxon = c.final_call),
g AS (SELECT c.isolate, r.ord, r.scheme FROM c JOIN scheme_routes r ON r.taxon = split_part(c.final_call, ' ', 1)
      WHERE c.isolate NOT IN (SELECT isolate FROM e))
SELECT isolate, ord, scheme FROM e UNION ALL SELECT isolate, ord, scheme FROM g
UNION ALL SELECT isolate, 1, NULL FROM c WHERE isolate NOT IN (SELECT isolate FROM e UNION SELECT isolate FROM g)
"""

SPECIES_COUNTS_SQL = f"""
WITH c AS ({SPECIES_CONSENSUS_SQL})
SELECT final_call, CAST(count(*) AS BIGINT) AS n_isolates,
  CAST(count(*) FILTER (WHERE reads_call = contigs_call) AS BIGINT) AS n_agreeing
FROM c GROUP BY final_call
"""
