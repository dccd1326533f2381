"""Where reference genes lie on the contigs of an assembly.

A contig and a gene that share a run of ``k`` letters are aligned by it. All shared runs with the
same offset between the two sequences belong to one place of the gene, whose ends are those of
its outermost runs; an insertion or deletion thus splits a copy into two places. The letters
between the ends are then compared one by one.

Genes are looked up as written (strand ``+``) and as their reverse complement (``-``). Contigs are
cut into pieces, so one long contig is spread over many tasks, and shared runs are counted
together before they are shuffled. A contig's text moves once, however many genes lie on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoframe.functions.kmers import canonical_kmers, equal_letters
from isoframe.operators.catalogue import gene_catalogue
from isoframe.operators.evidence import genes_with_replicons
from isoframe.operators.genes import DEFAULT_MIN_COV, DEFAULT_MIN_ID
from isoframe.operators.qc import clean_sequence, contig_records
from isoframe.operators.sketch import DEFAULT_K
from isoframe.session import lookup, scratch_path, stored
from isoframe.sources.tables import read_table

CONTIG = ["isolate", "file_path", "record_no"]
#: Percentage of a gene that must lie on a contig to link the gene to a plasmid.
LINK_MIN_COV = 80
# IUPAC codes and their complements; other letters stay.
_CODES, _COMPLEMENTS = "ACGTRYKMBVDH", "TGCAYRMKVBHD"


def stranded_genes(ref: DataFrame) -> DataFrame:
    """Every gene sequence as written and as its reverse complement, with a number for each (``gid``)."""
    genes = gene_catalogue(ref).join(ref.select("ref_set", "header", "seq"), ["ref_set", "header"]).select(
        "db", "gene", "accession", clean_sequence(F.col("seq")).alias("_seq")).distinct()
    turned = F.reverse(F.translate("_seq", _CODES, _COMPLEMENTS))
    strands = F.inline(F.array(F.struct(F.lit("+").alias("strand"), F.col("_seq").alias("gene_seq")),
                               F.struct(F.lit("-").alias("strand"), turned.alias("gene_seq"))))
    return genes.select("db", "gene", "accession", F.xxhash64("db", "gene", "accession", "_seq").alias("gid"), strands)


def gene_places(records: DataFrame, ref: DataFrame, k: int = DEFAULT_K, min_cov: float = DEFAULT_MIN_COV,
                min_id: float = DEFAULT_MIN_ID) -> DataFrame:
    """One row per place of a gene on a contig that reaches both limits, parts of genes included.

    ``start_pos`` and ``end_pos`` count from 1 on the contig. ``pct_coverage`` is the share of the
    gene between them and ``pct_identity`` the share of equal letters there.
    """
    genes = stored(stranded_genes(ref), "genes")
    gene_runs = stored(canonical_kmers(genes, "gene_seq", k, ["gid", "strand"], pos_col="gene_pos", canonical=False), "gene-runs")
    runs = canonical_kmers(records, "seq", k, CONTIG, canonical=False).join(lookup(gene_runs), "code")
    places = runs.groupBy(*CONTIG, "gid", "strand", (F.col("pos") - F.col("gene_pos")).alias("_offset")) \
        .agg((F.min("pos") + 1).alias("start_pos"), (F.max("pos") + k).alias("end_pos"))
    size = F.col("end_pos") - F.col("start_pos") + 1
    long_enough = places.join(genes, ["gid", "strand"]) \
        .withColumn("pct_coverage", size * 100.0 / F.length("gene_seq")).where(F.col("pct_coverage") >= min_cov) \
        .withColumn("_gene_part", F.expr("substring(gene_seq, int(start_pos - _offset), int(end_pos - start_pos + 1))")) \
        .drop("gene_seq")
    compared = long_enough.join(records.select(*CONTIG, "contig_id", "seq"), CONTIG) \
        .withColumn("_part", F.expr("substring(seq, int(start_pos), int(end_pos - start_pos + 1))")).drop("seq") \
        .withColumn("pct_identity", equal_letters("_part", "_gene_part") * 100.0 / size)
    return compared.where(F.col("pct_identity") >= min_id).select(
        *CONTIG, "contig_id", "start_pos", "end_pos", "strand", "db", "gene", "accession",
        "pct_coverage", "pct_identity").distinct()


def plasmid_links(places: DataFrame, hits: DataFrame, min_cov: float = LINK_MIN_COV) -> DataFrame:
    """Resistance genes on a contig with a plasmid replicon, for isolates without any screening report."""
    found = places.join(hits.select("isolate").distinct(), "isolate", "left_anti").where(F.col("pct_coverage") >= min_cov)
    return genes_with_replicons(found, (*CONTIG, "contig_id")).select(
        *CONTIG, F.col("contig_id").alias("seq_id"), "gene", "n_copies", "replicons")


# --- jobs over a table folder -------------------------------------------------

def screened_gene_places_job(spark: SparkSession, root: str) -> DataFrame:
    """All gene places; the plasmid-linked genes of unreported isolates are written below the checkpoint root."""
    records = contig_records(read_table(spark, root, "contig_seqs"))
    places = stored(gene_places(records, read_table(spark, root, "ref_seqs")), "gene-places")
    plasmid_links(places, read_table(spark, root, "gene_hits")).write.parquet(scratch_path(spark, "plasmid-linked-genes"))
    return places


# --- reference SQL (DuckDB) for the tests --------------------------------------

_CLEAN_SQL = "upper(replace(replace(seq, chr(13), ''), chr(10), ''))"


def _runs_sql(source: str, columns: str, k: int = DEFAULT_K, piece: int = 512) -> str:
    """Every run of ``k`` letters A, C, G or T of ``s`` and its place from 0; long texts are cut first."""
    return f"""SELECT {columns}, pos, w FROM (
  SELECT {columns}, p * {piece} + i - 1 AS pos, substr(ps, i, {k}) AS w FROM (
    SELECT {columns}, p, ps, unnest(generate_series(1, least({piece}, length(ps) - {k - 1}))) AS i FROM (
      SELECT {columns}, p, substr(s, p * {piece} + 1, {piece + k - 1}) AS ps FROM (
        SELECT *, unnest(generate_series(0, (length(s) - 1) // {piece})) AS p FROM {source}))))
WHERE length(w) = {k} AND translate(w, 'ACGT', '') = ''"""


SCREENED_GENE_PLACES_SQL = f"""
WITH g AS (SELECT DISTINCT string_split(header, '~~~')[1] AS db, string_split(header, '~~~')[2] AS gene,
                  string_split(header, '~~~')[3] AS accession, {_CLEAN_SQL} AS t FROM ref_seqs WHERE ref_set <> 'taxa'),
genes AS (SELECT *, row_number() OVER () AS gid FROM (
  SELECT db, gene, accession, '+' AS strand, t AS s FROM g UNION ALL
  SELECT db, gene, accession, '-', reverse(translate(t, '{_CODES}', '{_COMPLEMENTS}')) FROM g)),
contigs AS (SELECT isolate, file_path, record_no, regexp_extract(header, '^\\S*') AS contig_id, {_CLEAN_SQL} AS s
            FROM (SELECT DISTINCT * FROM contig_seqs)),
places AS (SELECT isolate, file_path, record_no, gid, c.pos - r.pos AS shift, min(c.pos) + 1 AS start_pos,
                  max(c.pos) + {DEFAULT_K} AS end_pos
           FROM ({_runs_sql('contigs', 'isolate, file_path, record_no')}) c
           JOIN ({_runs_sql('genes', 'gid')}) r USING (w) GROUP BY ALL),
compared AS (SELECT p.*, contig_id, strand, db, gene, accession, end_pos - start_pos + 1 AS size, length(g.s) AS gene_length,
                    string_split(substr(c.s, start_pos, size), '') AS x, string_split(substr(g.s, start_pos - shift, size), '') AS y
             FROM places p JOIN contigs c USING (isolate, file_path, record_no) JOIN genes g USING (gid))
SELECT DISTINCT isolate, file_path, record_no, contig_id, CAST(start_pos AS BIGINT) AS start_pos,
  CAST(end_pos AS BIGINT) AS end_pos, strand, db, gene, accession, size * 100.0 / gene_length AS pct_coverage,
  len(list_filter(list_zip(x, y), lambda e: e[1] = e[2])) * 100.0 / size AS pct_identity
FROM compared WHERE len(list_filter(list_zip(x, y), lambda e: e[1] = e[2])) * 100.0 / size >= {DEFAULT_MIN_ID}
"""
