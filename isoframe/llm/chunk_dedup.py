"""Exact duplicates by recipes of content-defined chunks.

Texts are equal when they are identical without their ASCII white space. Each
normalised text is cut where its own content says so, so equal texts give equal
chunks. A chunk's identifier is its hash, verified by comparing the chunks
themselves: every different chunk text travels once, and a hash that stands for two
texts is spelled out wherever it occurs. Two documents are then equal exactly
when their ordered identifier lists are, and only those short lists are grouped.

Of a group, the row with the longest original text stays, then the smallest
``doc_id``. A null text counts as empty, and all empty texts are equal. Rows that
agree in both text and ``doc_id`` get the same answer; a row without a ``doc_id``
stays only if no equal text of its length has one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isoframe.llm.sieve import keep_one_row
from isoframe.session import materialise
from isoframe.sources.tables import table_path

#: A chunk ends between an "e" and one of "nrst" after 1,000 characters, or else after 4,000.
CHUNK = r"(?s).{1000,4000}?(?<=e)(?=[nrst])|.{1,4000}"


def normalised(text: str = "text") -> Column:
    """The text without ASCII white space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+", "")


def _recipes(docs: DataFrame, chunk_hash: Callable[[Column], Column]) -> DataFrame:
    rows = docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                       normalised().alias("norm"))
    rows = rows.withColumn("chunks", F.regexp_extract_all("norm", F.lit(CHUNK), F.lit(0)))
    chunks = rows.select(F.explode("chunks").alias("chunk")).select(chunk_hash(F.col("chunk")).alias("id"), "chunk")
    ambiguous = chunks.distinct().groupBy("id").count().where("count > 1").agg(F.collect_list("id").alias("ids"))
    return rows.withColumn("ambiguous", ambiguous.scalar()).select(
        "doc_id", "n_chars", F.sha2("norm", 256).alias("text_sha256"),
        F.transform("chunks", lambda c: F.struct(
            chunk_hash(c).alias("id"),
            F.when(F.array_contains("ambiguous", chunk_hash(c)), c).alias("spelled_out"))).alias("recipe"))


def exact_duplicates(docs: DataFrame, chunk_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) the row that stays in its place.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``
    of the normalised text.
    """
    recipes = materialise(_recipes(docs, chunk_hash))
    groups = recipes.groupBy("recipe", "n_chars").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n")) \
        .groupBy("recipe").agg(F.max_by("keep_id", "n_chars").alias("keep_id"), F.sum("n").alias("group_size"))
    repeated = groups.where("group_size > 1").withColumnRenamed("recipe", "same")
    return recipes.join(repeated, F.col("recipe") == F.col("same"), "left").select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, row_id: str | None = None) -> DataFrame:
    """One row of ``docs`` for each text, also where rows share a ``doc_id`` or have none.

    ``row_id`` names a column that tells the rows apart, see ``keep_one_row``.
    """
    return keep_one_row(docs, lambda rows: exact_duplicates(rows).where(~F.col("kept")), row_id)


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group."""
    return exact_duplicates(spark.read.parquet(table_path(root, "documents")))
