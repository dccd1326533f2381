"""Keep the cohort tables current without recomputing unchanged isolates.

Change detection does not trust timestamps (a re-run report can carry an old
run time, a late landing can arrive after newer ones): each refresh computes a
digest per (isolate, input table) -- a count and a sum of row hashes, a plain
partial aggregation -- and compares it with the digests stored by the previous
refresh. Only isolates whose digest changed, appeared or vanished are
recomputed, and their rows are upserted into the two tables.

The tables that all isolates share have one digest each. New typing routes can concern every
isolate; new reference sequences concern those without screening reports, whose genes come
from their contigs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoframe.plans.summary import both_summaries
from isoframe.session import checkpoint_root, lookup
from isoframe.sources.tables import SCHEMAS, Tables
from isoframe.streaming.upsert import read_if_exists, replace_keys

ISOLATE_TABLES = ["isolate_manifest", "contig_seqs", "read_records", "gene_hits", "taxon_report",
                  "mlst_lines", "typer_reports", "cluster_reports"]
SHARED_TABLES = ["scheme_routes", "ref_seqs"]
_MOD = 2147483647


def _row_hash(df: DataFrame):
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(_MOD))


def input_digests(t: Tables) -> DataFrame:
    """(isolate, source, n, digest) over every input that shapes an isolate's row."""
    parts = []
    for name in ISOLATE_TABLES:
        df = getattr(t, name)
        parts.append(df.groupBy("isolate").agg(F.count(F.lit(1)).alias("n"), F.sum(_row_hash(df)).alias("digest"))
                     .withColumn("source", F.lit(name)))
    man = t.isolate_manifest
    paths = man.select("isolate", F.explode(F.array("path_contigs", "path_reads1", "path_reads2")).alias("path"))
    listing = t.file_listing
    files = paths.join(listing, "path").groupBy("isolate").agg(
        F.count(F.lit(1)).alias("n"), F.sum(_row_hash(listing.select(*SCHEMAS_COLUMNS))).alias("digest")) \
        .withColumn("source", F.lit("file_listing"))
    parts.append(files)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("isolate", "source", "n", F.col("digest").cast("bigint").alias("digest"))


SCHEMAS_COLUMNS = [c.split()[0] for c in SCHEMAS["file_listing"].split(", ")]


def changed_isolates(current: DataFrame, previous: DataFrame | None) -> DataFrame:
    if previous is None:
        return current.select("isolate").distinct()
    prev = previous.select("isolate", "source", F.col("n").alias("_pn"), F.col("digest").alias("_pd"))
    both = current.join(prev, ["isolate", "source"], "full_outer")
    differs = ~(F.col("n").eqNullSafe(F.col("_pn")) & F.col("digest").eqNullSafe(F.col("_pd")))
    return both.where(differs).select("isolate").distinct()


def shared_digests(t: Tables) -> DataFrame:
    """(source, n, digest) of each table that all isolates share."""
    parts = [getattr(t, name) for name in SHARED_TABLES]
    digests = [df.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_hash(df)).cast("bigint").alias("digest"))
               .select(F.lit(name).alias("source"), "n", "digest") for name, df in zip(SHARED_TABLES, parts)]
    return digests[0].unionByName(digests[1])


def concerned_by(t: Tables, sources: set[str]) -> DataFrame:
    """The isolates whose rows depend on one of the changed shared tables."""
    isolates = t.isolate_manifest.select("isolate").distinct()
    if "scheme_routes" in sources:
        return isolates
    if "ref_seqs" in sources:
        return isolates.join(t.gene_hits, "isolate", "left_anti")
    return isolates.where("false")


def refresh_summaries(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Bring ``out/detailed`` and ``out/simplified`` up to date; returns the changed isolates."""
    checkpoint_root(spark)
    t = Tables(spark, root)
    current, shared = input_digests(t).checkpoint(eager=True), shared_digests(t).checkpoint(eager=True)
    previous, earlier = read_if_exists(spark, f"{out}/digests"), read_if_exists(spark, f"{out}/shared_digests")
    changed = changed_isolates(current, previous)
    if previous is not None:
        sources = shared if earlier is None else shared.exceptAll(earlier)
        changed = changed.union(concerned_by(t, {r.source for r in sources.collect()})).distinct()
    changed = changed.checkpoint(eager=True)
    if previous is not None and changed.isEmpty():
        shared.write.mode("overwrite").parquet(f"{out}/shared_digests")
        return changed
    manifest_ids = t.isolate_manifest.select("isolate").distinct()
    gone = changed.join(manifest_ids, "isolate", "left_anti")
    # Counted and copied to the inputs, which would else be moved to be reduced to the changed isolates.
    for name, fresh in both_summaries(t, lookup(changed)).items():
        replace_keys(fresh, f"{out}/{name}", ["isolate"], delete=gone)
    current.write.mode("overwrite").parquet(f"{out}/digests")
    shared.write.mode("overwrite").parquet(f"{out}/shared_digests")
    return changed
