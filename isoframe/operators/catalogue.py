"""Reference gene databases: catalogue, file-safe ids, available sets, headers.

Gene database headers read ``<db>~~~<gene>~~~<accession>[~~~<product>]``.
Reference tables are of fixed size (they grow with the databases, not with
the cohort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isoframe.sources.tables import read_table

DEFAULT_DATABASES = ("ncbi", "plasmidfinder", "vfdb")
TAXA_SET = "taxa"


def gene_catalogue(ref: DataFrame) -> DataFrame:
    parts = F.split(F.col("header"), "~~~", -1)
    return ref.where(F.col("ref_set") != TAXA_SET).select(
        "ref_set", "header",
        F.try_element_at(parts, F.lit(1)).alias("db"),
        F.try_element_at(parts, F.lit(2)).alias("gene"),
        F.try_element_at(parts, F.lit(3)).alias("accession"),
        F.try_element_at(parts, F.lit(4)).alias("product"),
        F.length("seq").cast("bigint").alias("length"))


def safe_identifier(c):
    """Every character outside ``A-Za-z0-9._`` becomes one ``_``."""
    return F.regexp_replace(c, "[^A-Za-z0-9._]", "_")


def gene_id_sanitise(catalogue: DataFrame) -> DataFrame:
    genes = catalogue.select("db", "gene").distinct().withColumn("renamed", safe_identifier(F.col("gene")))
    w = Window.partitionBy("db", "renamed")
    return genes.withColumn("collides", F.count(F.lit(1)).over(w) > 1)


def db_catalogue(ref: DataFrame, wanted=DEFAULT_DATABASES) -> DataFrame:
    return (ref.where(F.col("ref_set").isin(*wanted)).groupBy("ref_set")
            .agg(F.count(F.lit(1)).alias("n_seqs"), F.sum(F.length("seq")).cast("bigint").alias("total_bases"))
            .select(F.col("ref_set").alias("name"), "n_seqs", "total_bases"))


def fasta_header_rewrite(ref: DataFrame) -> DataFrame:
    """New FASTA identifier and description of every gene header.

    ``db~~~gene~~~accession~~~product`` gives ``gene-accession`` and the product. A header
    of words, ``VFG0676 (lef) lethal factor``, gives the bracketed symbol before the first
    word, ``lef-VFG0676``, and the words from the third on; ``_`` in the first word becomes
    ``-``. A header of a single word cannot be rewritten: identifier NULL.
    """
    header = F.trim("header")
    parts, words = F.split(header, "~~~", -1), F.split(header, "\\s+")
    by_part, by_word = F.size(parts) >= 3, F.size(words) >= 2
    ident = F.when(by_part, F.concat_ws("-", F.get(parts, 1), F.get(parts, 2))).when(by_word, F.concat_ws(
        "-", F.regexp_replace(F.get(words, 1), "[()]", ""), F.replace(F.get(words, 0), F.lit("_"), F.lit("-"))))
    desc = F.when(by_part, F.coalesce(F.get(parts, 3), F.lit(""))) \
        .when(by_word, F.array_join(F.slice(words, 3, F.size(words)), " "))
    return ref.where(F.col("ref_set") != TAXA_SET).select(
        "ref_set", "header", ident.alias("identifier"), desc.alias("description"),
        F.length("seq").cast("bigint").alias("length"))


def fasta_text(rewritten: DataFrame, seqs: DataFrame, width: int = 60) -> DataFrame:
    """FASTA records as text rows (``>id description`` then wrapped sequence)."""
    joined = rewritten.where(F.col("identifier").isNotNull()).join(seqs, ["ref_set", "header"])
    body = F.regexp_replace(F.col("seq"), f"(.{{{width}}})(?!$)", "$1\n")
    head = F.concat(F.lit(">"), F.col("identifier"),
                    F.when(F.col("description") != "", F.concat(F.lit(" "), F.col("description")))
                    .otherwise(F.lit("")))
    return joined.select(F.concat(head, F.lit("\n"), body).alias("value"))


# --- jobs over a table folder -------------------------------------------------

def ref_gene_catalogue_job(spark: SparkSession, root: str) -> DataFrame:
    return gene_catalogue(read_table(spark, root, "ref_seqs"))


def gene_id_sanitise_job(spark: SparkSession, root: str) -> DataFrame:
    return gene_id_sanitise(ref_gene_catalogue_job(spark, root))


def db_catalogue_job(spark: SparkSession, root: str) -> DataFrame:
    return db_catalogue(read_table(spark, root, "ref_seqs"))


def fasta_header_rewrite_job(spark: SparkSession, root: str) -> DataFrame:
    return fasta_header_rewrite(read_table(spark, root, "ref_seqs"))


# --- reference SQL (DuckDB) for the tests --------------------------------------

REF_GENE_CATALOGUE_SQL = """
SELECT ref_set, header, string_split(header, '~~~')[1] AS db, string_split(header, '~~~')[2] AS gene,
  string_split(header, '~~~')[3] AS accession, string_split(header, '~~~')[4] AS product,
  CAST(length(seq) AS BIGINT) AS length
FROM ref_seqs WHERE ref_set <> 'taxa'
"""

GENE_ID_SANITISE_SQL = f"""
WITH g AS (SELECT DISTINCT db, gene, regexp_replace(gene, '[^A-Za-z0-9._]', '_', 'g') AS renamed
  FROM ({REF_GENE_CATALOGUE_SQL}))
SELECT db, gene, renamed, count(*) OVER (PARTITION BY db, renamed) > 1 AS collides FROM g
"""

DB_CATALOGUE_SQL = """
SELECT ref_set AS name, CAST(count(*) AS BIGINT) AS n_seqs, CAST(sum(length(seq)) AS BIGINT) AS total_bases
FROM ref_seqs WHERE ref_set IN ('ncbi', 'plasmidfinder', 'vfdb') GROUP BY ref_set
"""

FASTA_HEADER_REWRITE_SQL = """
SELECT ref_set, header, split_part(header, '~~~', 2) || '-' || split_part(header, '~~~', 3) AS identifier,
  split_part(header, '~~~', 4) AS description, CAST(length(seq) AS BIGINT) AS length
FROM ref_seqs WHERE ref_set <> 'taxa'
"""
