"""Turn a table of documents into packed training sequences, stage by stage.

Every stage reads what the one before it wrote, so a run can be inspected after any
stage and a lost executor re-reads a table instead of repeating the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoframe.llm import chunk_dedup, contamination, packing, quality, signature_tree
from isoframe.llm.tokens import tokenizer_path
from isoframe.session import scratch_path
from isoframe.sources.tables import table_path


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier finds more likely good than bad.

    Each row gets a ``row_id``, by which the next two stages tell rows apart once it is written.
    """
    return quality.keep_good(docs, quality.quality_model(spark, sf_dir)).withColumn("row_id", F.monotonically_increasing_id())


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal text."""
    return chunk_dedup.drop_exact_duplicates(docs, "row_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return signature_tree.keep_one_of_each(docs, row_id="row_id").drop("row_id")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark that make up 5% of their words."""
    return contamination.remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of power-of-two length, each of one document, from buckets of equal length."""
    return packing.in_buckets(packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json")))


STAGES = [
    ("quality", reject_poor),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
