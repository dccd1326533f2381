"""Keyed upserts into plain Parquet tables and the streaming jobs built on them.

Tables maintained here are partitioned by ``_bucket = pmod(xxhash64(key), B)``.
An upsert rewrites only the buckets touched by the new rows: it reads those
buckets, drops the rows whose key is being replaced, adds the new rows, cuts
the lineage with a reliable checkpoint and overwrites the touched partitions
(dynamic partition overwrite). Replaying the same micro-batch after a failure
gives the same table, so with the stream checkpoint a restart neither loses
nor double counts rows.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoframe.operators.genes import HIT_COLUMNS, latest_reports
from isoframe.operators.qc import READ_KEY, count_chars, quality_sum, read_fingerprint
from isoframe.operators.species import final_call, species_ranked
from isoframe.session import checkpoint_root
from isoframe.sources.tables import SCHEMAS

BUCKETS = 64


def bucket(keys: list[str], buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def replace_keys(new_rows: DataFrame, path: str, keys: list[str], buckets: int = BUCKETS,
                 delete: DataFrame | None = None) -> None:
    """Make the table at ``path`` hold ``new_rows`` for every key they carry.

    Keys listed in ``delete`` lose their rows; rows of other keys are kept.
    Only the touched buckets are rewritten.
    """
    spark = new_rows.sparkSession
    new_b = new_rows.withColumn("_bucket", bucket(keys, buckets))
    current = read_if_exists(spark, path)
    if current is None:
        content = new_b
    else:
        replaced = new_b.select(*keys)
        if delete is not None:
            replaced = replaced.unionByName(delete.select(*keys))
        replaced = replaced.distinct().withColumn("_bucket", bucket(keys, buckets))
        touched = replaced.select("_bucket").distinct()
        kept = (current.join(touched, "_bucket", "left_semi")
                .join(replaced.drop("_bucket"), keys, "left_anti"))
        content = kept.where(F.col(keys[0]).isNotNull()).unionByName(new_b.select(*current.columns))
        # A bucket that loses its last row would keep its old file: a row without keys takes its place.
        emptied = touched.join(content.select("_bucket").distinct(), "_bucket", "left_anti")
        content = content.unionByName(emptied, allowMissingColumns=True)
    checkpoint_root(spark)
    content = content.checkpoint(eager=True)
    (content.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_bucket").parquet(path))


def read_maintained(spark: SparkSession, path: str, key: str = "isolate") -> DataFrame:
    """The rows of a maintained table, without its bucket column."""
    return spark.read.parquet(path).where(F.col(key).isNotNull()).drop("_bucket")


def rows_for_keys(spark: SparkSession, path: str, keys_df: DataFrame, keys: list[str]) -> DataFrame | None:
    current = read_if_exists(spark, path)
    if current is None:
        return None
    return current.join(keys_df, keys, "left_semi").drop("_bucket")


def table_stream(spark: SparkSession, source: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table as they land (``source`` is a folder or glob)."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def run_available(stream_writer) -> None:
    """Process everything that has landed, then stop (restartable from the checkpoint)."""
    q = stream_writer.trigger(availableNow=True).start()
    q.awaitTermination()


# --- latest gene reports ------------------------------------------------------

GENE_KEYS = ["isolate", "db"]


def apply_gene_batch(batch: DataFrame, table: str) -> None:
    spark = batch.sparkSession
    batch = batch.select(*HIT_COLUMNS)
    keys = batch.select(*GENE_KEYS).distinct()
    existing = rows_for_keys(spark, table, keys, GENE_KEYS)
    merged = batch if existing is None else existing.select(*HIT_COLUMNS).unionByName(batch)
    replace_keys(latest_reports(merged), table, GENE_KEYS)


def gene_reports_upsert_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                               max_files: int | None = None) -> None:
    """Keep ``table`` equal to the latest report per (isolate, db) of all landed lines.

    A late line of an older run never replaces a newer run; exact copies count once.
    """
    stream = table_stream(spark, source, "gene_hits", max_files)
    run_available(stream.writeStream.foreachBatch(lambda df, _id: apply_gene_batch(df, table))
                  .option("checkpointLocation", checkpoint))


# --- species consensus --------------------------------------------------------

REPORT_KEYS = ["isolate", "source"]
REPORT_COLUMNS = ["isolate", "source", "report_file", "line_no", "pct", "clade_reads", "taxon_reads",
                  "rank_code", "taxid", "taxon", "run_at"]


def apply_species_batch(batch: DataFrame, lines_table: str, calls_table: str) -> None:
    spark = batch.sparkSession
    lines = batch.where(F.col("rank_code") == "S").select(*REPORT_COLUMNS)
    if lines.isEmpty():      # nothing to merge, and the tables may not exist yet
        return
    keys = lines.select(*REPORT_KEYS).distinct()
    existing = rows_for_keys(spark, lines_table, keys, REPORT_KEYS)
    merged = lines if existing is None else existing.select(*REPORT_COLUMNS).unionByName(lines)
    replace_keys(merged.dropDuplicates(), lines_table, REPORT_KEYS)
    isolates = lines.select("isolate").distinct()
    all_lines = spark.read.parquet(lines_table).join(isolates, "isolate", "left_semi").drop("_bucket")
    top = species_ranked(all_lines, 1)
    calls = top.groupBy("isolate").agg(
        F.max(F.when(F.col("source") == "reads", F.col("taxon"))).alias("reads_call"),
        F.max(F.when(F.col("source") == "contigs", F.col("taxon"))).alias("contigs_call"))
    replace_keys(calls, calls_table, ["isolate"])


def species_consensus_stream(spark: SparkSession, source: str, lines_table: str, calls_table: str,
                             checkpoint: str, max_files: int | None = None) -> None:
    stream = table_stream(spark, source, "taxon_report", max_files)
    run_available(stream.writeStream.foreachBatch(
        lambda df, _id: apply_species_batch(df, lines_table, calls_table))
        .option("checkpointLocation", checkpoint))


def consensus_view(spark: SparkSession, isolates: DataFrame, calls_table: str) -> DataFrame:
    """The maintained calls joined to the (static) manifest isolates."""
    calls = read_if_exists(spark, calls_table)
    if calls is None:
        calls = spark.createDataFrame([], "isolate STRING, reads_call STRING, contigs_call STRING")
    out = isolates.join(calls.select("isolate", "reads_call", "contigs_call"), "isolate", "left")
    return out.select("isolate", "reads_call", "contigs_call",
                      final_call(F.col("reads_call"), F.col("contigs_call")).alias("final_call"))


# --- read metrics ---------------------------------------------------------------

DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession):
    """Queries started within keep their state on the executors' disks instead of in their memory."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, DISK_STATE)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_metrics_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        max_files: int | None = None) -> None:
    """Per-isolate read sums, exact copies counted once even across micro-batches.

    The de-duplication state holds one key per distinct record (record key and
    a 128-bit fingerprint), not the record text. It grows with the reads and is therefore
    kept on disk. The per-isolate aggregate is stateful; each micro-batch upserts the isolates it changed.
    """
    stream = read_fingerprint(table_stream(spark, source, "read_records", max_files))
    feats = stream.select(*READ_KEY, "_fp1", "_fp2", F.length("seq").alias("len"),
                          count_chars(F.col("seq"), "CG").alias("gc"), quality_sum(F.col("qual")).alias("qsum"))
    distinct = feats.dropDuplicates(READ_KEY + ["_fp1", "_fp2"])
    sums = distinct.groupBy("isolate").agg(
        F.count(F.lit(1)).alias("n_reads"), F.sum("len").alias("yield_bases"), F.sum("qsum").alias("q_sum"),
        F.sum("gc").alias("gc_sum"), F.min("len").alias("min_len"), F.max("len").alias("max_len"))
    with state_on_disk(spark):
        run_available(sums.writeStream.outputMode("update")
                      .foreachBatch(lambda df, _id: replace_keys(df, table, ["isolate"]))
                      .option("checkpointLocation", checkpoint))


def read_metrics_view(spark: SparkSession, table: str) -> DataFrame:
    t = spark.read.parquet(table)
    return t.select(
        "isolate", "n_reads", F.col("yield_bases").cast("bigint").alias("yield_bases"),
        F.try_divide(F.col("q_sum"), F.col("yield_bases")).alias("avg_qual"),
        F.try_divide(F.col("gc_sum") * 100.0, F.col("yield_bases")).alias("gc_pct"),
        F.col("min_len").cast("int").alias("min_len"), F.col("max_len").cast("int").alias("max_len"),
        F.try_divide(F.col("yield_bases"), F.col("n_reads")).alias("avg_len"))
