"""Input manifest: ids, discovery on the data root, validation and gating.

The data root is described by ``file_listing`` (one row per file). Folders are
``<root>/<year>/<isolate>/``. All lookups are equi-joins between the id list
and the parsed listing; the prefix ("wildcard") lookup explodes every folder
name into its prefixes (folder names are short) so that it, too, is an
equi-join instead of a nested loop over ids x files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoframe.functions.text import py_list_text
from isoframe.session import materialise, scratch_path
from isoframe.sources.tables import read_table

PATH_COLUMNS = ["path_contigs", "path_reads1", "path_reads2"]
DEFAULT_ASSEMBLY = "contigs.fa"


def isolate_ids(manifest: DataFrame) -> DataFrame:
    """Distinct requested ids: trailing white space removed, empty ones dropped."""
    ident = F.regexp_replace(F.col("isolate"), "\\s+$", "")
    return manifest.select(ident.alias("isolate")).where(F.col("isolate") != "").distinct()


def duplicate_isolates(manifest: DataFrame) -> DataFrame:
    """Isolates on two or more manifest rows, exactly as stored."""
    return (manifest.groupBy("isolate").agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


class DuplicateIsolatesError(ValueError):
    pass


def require_unique_isolates(manifest: DataFrame, report: str) -> None:
    """Stop a run when the manifest names an isolate more than once.

    All such isolates are written to the table ``report``, which the error names
    together with their number and the first few.
    """
    duplicate_isolates(manifest).write.mode("overwrite").parquet(report)
    dups = manifest.sparkSession.read.schema("isolate STRING, n_rows BIGINT").parquet(report)
    total = dups.count()
    if total:
        names = ", ".join(f"{r.isolate!r} ({r.n_rows} rows)" for r in dups.orderBy("isolate").limit(20).collect())
        raise DuplicateIsolatesError(f"{total} isolates listed more than once, all in {report}: {names}")


def listing_parts(listing: DataFrame) -> DataFrame:
    """Listing with parent folder, folder name and file name parsed out."""
    parent = F.regexp_extract(F.col("path"), "^(.*)/[^/]*$", 1)
    return listing.select(
        "path", "modified_at",
        parent.alias("folder"),
        F.substring_index(parent, "/", -1).alias("folder_name"),
        F.substring_index(F.col("path"), "/", -1).alias("file_name"))


def path_nulling(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Manifest rows with every path that is not a listed file set to NULL."""
    known = listing.select(F.col("path").alias("_p")).distinct()
    out = manifest.select("isolate", *PATH_COLUMNS)
    for c in PATH_COLUMNS:
        hit = known.select(F.col("_p").alias(f"_{c}"))
        out = (out.join(hit, out[c] == hit[f"_{c}"], "left")
               .withColumn(c, F.col(f"_{c}")).drop(f"_{c}"))
    return out.select("isolate", *PATH_COLUMNS)


def input_gating(nulled: DataFrame) -> DataFrame:
    """Per isolate: contig tasks need contigs, read tasks need both mates."""
    reads = F.col("path_reads1").isNotNull() & F.col("path_reads2").isNotNull()
    return nulled.groupBy("isolate").agg(
        F.coalesce(F.max(F.col("path_contigs").isNotNull()), F.lit(False)).alias("contig_tasks"),
        F.coalesce(F.max(reads), F.lit(False)).alias("read_tasks"))


def assembly_lookup_exact(ids: DataFrame, listing: DataFrame,
                          assembly_name: str = DEFAULT_ASSEMBLY) -> DataFrame:
    """The assembly file in a folder named exactly as the id, smallest path if several."""
    files = (listing_parts(listing).where(F.col("file_name") == assembly_name)
             .groupBy("folder_name").agg(F.min("path").alias("path_contigs")))
    return (ids.join(files, ids["isolate"] == files["folder_name"], "left")
            .select("isolate", "path_contigs"))


def assembly_lookup_prefix(ids: DataFrame, listing: DataFrame,
                           assembly_name: str = DEFAULT_ASSEMBLY) -> DataFrame:
    """Assembly files of every folder whose name starts with the id, one row per file.

    Folders of one name below different parents each give a row.

    Each folder name is exploded into all of its prefixes, which turns
    ``startswith`` into an equi-join on the prefix.
    """
    files = listing_parts(listing).where(F.col("file_name") == assembly_name) \
        .select("folder_name", F.col("path").alias("path_contigs"))
    prefixes = files.select(
        "folder_name", "path_contigs",
        F.explode(F.sequence(F.lit(1), F.length("folder_name"))).alias("_n")) \
        .where(F.length("folder_name") > 0) \
        .select("folder_name", "path_contigs",
                F.expr("substring(folder_name, 1, _n)").alias("_prefix"))
    return (ids.join(prefixes, ids["isolate"] == prefixes["_prefix"], "left")
            .select("isolate", "folder_name", "path_contigs"))


def read_file_pairs(ids: DataFrame, listing: DataFrame) -> DataFrame:
    """Compressed files directly in the id's folder; a pair only when exactly two."""
    files = (listing_parts(listing).where(F.col("file_name").endswith(".gz"))
             .groupBy("folder_name").agg(F.array_sort(F.collect_list("path")).alias("_files")))
    joined = ids.join(files, ids["isolate"] == files["folder_name"], "left")
    n = F.coalesce(F.size("_files"), F.lit(0)).cast("int")
    two = n == 2
    return joined.select(
        "isolate", n.alias("n_read_files"),
        F.when(two, F.col("_files")[0]).alias("path_reads1"),
        F.when(two, F.col("_files")[1]).alias("path_reads2"))


def manifest_build(ids: DataFrame, listing: DataFrame,
                   assembly_name: str = DEFAULT_ASSEMBLY) -> DataFrame:
    """For each id: its contigs file and its two read files, sorted by id."""
    asm = assembly_lookup_exact(ids, listing, assembly_name)
    reads = read_file_pairs(ids, listing)
    return (asm.join(reads, "isolate")
            .select("isolate", "path_contigs", "path_reads1", "path_reads2", "n_read_files")
            .orderBy("isolate"))


def manifest_from_specimens(meta: DataFrame, listing: DataFrame, assembly_name: str = DEFAULT_ASSEMBLY) -> DataFrame:
    """Every assembled isolate whose folder name starts with a specimen key, with its read files.

    A key without any gives one row under its own name. A folder that several keys match
    appears once for each, and folders of one name below different parents each give a row.
    """
    keys = isolate_ids(meta.select(F.col("sample_key").alias("isolate")))
    found = assembly_lookup_prefix(keys, listing, assembly_name).select(
        F.col("isolate").alias("sample_key"), F.coalesce("folder_name", "isolate").alias("isolate"), "path_contigs")
    reads = read_file_pairs(found.select("isolate").distinct(), listing)
    return found.join(reads, "isolate").select("sample_key", "isolate", "path_contigs", "path_reads1", "path_reads2",
                                               "n_read_files")


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Headerless tab-separated manifest, rows sorted by isolate, then contigs path, across files."""
    fields = [F.coalesce(c, F.lit("")) for c in ("isolate", *PATH_COLUMNS)]
    manifest.orderBy("isolate", "path_contigs").select(F.concat_ws("\t", *fields)).write.text(path)


def rerun_candidates(manifest: DataFrame, listing: DataFrame, report_tables: list[DataFrame]) -> DataFrame:
    """Isolates whose inputs changed after their last report, or with no report."""
    paths = manifest.select("isolate", F.explode(F.array(*[F.col(c) for c in PATH_COLUMNS])).alias("path")) \
        .where(F.col("path").isNotNull())
    changed = (paths.join(listing.select("path", "modified_at"), "path")
               .groupBy("isolate").agg(F.max("modified_at").alias("inputs_changed_at")))
    latest = None
    for t in report_tables:
        part = t.groupBy("isolate").agg(F.max("run_at").alias("_t"))
        latest = part if latest is None else latest.unionByName(part)
    last = latest.groupBy("isolate").agg(F.min("_t").alias("last_result_at"))
    ids = manifest.select("isolate").distinct()
    out = ids.join(changed, "isolate", "left").join(last, "isolate", "left")
    needs = F.col("last_result_at").isNull() | F.coalesce(
        F.col("inputs_changed_at") > F.col("last_result_at"), F.lit(False))
    return out.select("isolate", "inputs_changed_at", "last_result_at", needs.alias("needs_run"))


# --- metadata merge -----------------------------------------------------------

META_COLUMNS = ["received_at", "site", "specimen_type", "notes"]


def specimen_key(isolate: str = "isolate", prefix: bool = True):
    """Specimen key of an isolate id: the text before its second ``-``."""
    return F.substring_index(F.col(isolate), "-", 2) if prefix else F.col(isolate)


def duplicate_metadata_keys(meta: DataFrame) -> DataFrame:
    return meta.groupBy("sample_key").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def metadata_merge(results: DataFrame, meta: DataFrame, prefix: bool = True) -> DataFrame:
    """Results LEFT JOIN metadata on the specimen key; results drive.

    Metadata keys that occur more than once match nothing (see
    ``duplicate_metadata_keys`` for the report). Unmatched metadata rows are
    dropped; unmatched results get NULL metadata.
    """
    one = (meta.groupBy("sample_key")
           .agg(F.count(F.lit(1)).alias("_n"), *[F.any_value(c).alias(c) for c in META_COLUMNS])
           .where(F.col("_n") == 1).drop("_n"))
    keyed = results.withColumn("left_id", specimen_key("isolate", prefix))
    clash = set(keyed.columns) & set(one.columns) - {"left_id"}
    if clash:
        raise ValueError(f"results and metadata share columns: {sorted(clash)}")
    return (keyed.join(one, keyed["left_id"] == one["sample_key"], "left")
            .drop("sample_key"))


def write_merged(merged: DataFrame, path: str) -> None:
    """CSV with a header, ``left_id`` and ``isolate`` first; lists are written as text."""
    first = ["left_id", "isolate"]
    lists = {name for name, kind in merged.dtypes if kind == "array<string>"}
    merged.select(*first, *[py_list_text(c).alias(c) if c in lists else c for c in merged.columns if c not in first]) \
        .write.csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def write_merge(merged: DataFrame, meta: DataFrame, out: str) -> None:
    """The merged table below ``out/merged``, and below ``out/repeated_keys`` the keys left out for being repeated."""
    write_merged(merged, f"{out}/merged")
    duplicate_metadata_keys(meta).write.parquet(f"{out}/repeated_keys")


# --- jobs over a table folder -------------------------------------------------

def _ids(spark, root):
    return isolate_ids(read_table(spark, root, "isolate_manifest"))


def isolate_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return _ids(spark, root)


def duplicate_isolates_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_isolates(read_table(spark, root, "isolate_manifest"))


def path_nulling_job(spark: SparkSession, root: str) -> DataFrame:
    return path_nulling(read_table(spark, root, "isolate_manifest"), read_table(spark, root, "file_listing"))


def input_gating_job(spark: SparkSession, root: str) -> DataFrame:
    return input_gating(path_nulling_job(spark, root))


def assembly_lookup_exact_job(spark: SparkSession, root: str) -> DataFrame:
    return assembly_lookup_exact(_ids(spark, root), read_table(spark, root, "file_listing"))


def assembly_lookup_prefix_job(spark: SparkSession, root: str) -> DataFrame:
    return assembly_lookup_prefix(_ids(spark, root), read_table(spark, root, "file_listing"))


def read_file_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return read_file_pairs(_ids(spark, root), read_table(spark, root, "file_listing"))


def manifest_build_job(spark: SparkSession, root: str) -> DataFrame:
    """The manifest, also written as text below the checkpoint root."""
    built = materialise(manifest_build(_ids(spark, root), read_table(spark, root, "file_listing")))
    write_manifest(built, scratch_path(spark, "manifest"))
    return built.orderBy("isolate")


def manifest_from_specimens_job(spark: SparkSession, root: str) -> DataFrame:
    """The specimens' manifest, also written as text below the checkpoint root."""
    built = materialise(manifest_from_specimens(
        read_table(spark, root, "isolate_metadata"), read_table(spark, root, "file_listing")))
    write_manifest(built, scratch_path(spark, "specimen_manifest"))
    return built


def rerun_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    return rerun_candidates(
        read_table(spark, root, "isolate_manifest"), read_table(spark, root, "file_listing"),
        [read_table(spark, root, t) for t in ("gene_hits", "taxon_report", "mlst_lines")])


def _results(spark, root):
    return read_table(spark, root, "isolate_manifest").select("isolate").distinct()


def _merge_job(spark: SparkSession, root: str, prefix: bool) -> DataFrame:
    meta = read_table(spark, root, "isolate_metadata")
    merged = materialise(metadata_merge(_results(spark, root), meta, prefix).select("isolate", "left_id", *META_COLUMNS))
    write_merge(merged, meta, scratch_path(spark, "metadata_merge"))
    return merged


def metadata_merge_prefix_job(spark: SparkSession, root: str) -> DataFrame:
    """Results with specimen metadata, also written below the checkpoint root with the repeated keys."""
    return _merge_job(spark, root, prefix=True)


def metadata_merge_exact_job(spark: SparkSession, root: str) -> DataFrame:
    """As ``metadata_merge_prefix_job``, with the whole isolate id as the specimen key."""
    return _merge_job(spark, root, prefix=False)


# --- reference SQL (DuckDB) for the tests --------------------------------------

ISOLATE_IDS_SQL = """
SELECT DISTINCT regexp_replace(isolate, '\\s+$', '') AS isolate FROM isolate_manifest
WHERE regexp_replace(isolate, '\\s+$', '') <> ''
"""

DUPLICATE_ISOLATES_SQL = """
SELECT isolate, CAST(count(*) AS BIGINT) AS n_rows FROM isolate_manifest GROUP BY isolate HAVING count(*) > 1
"""

PATH_NULLING_SQL = """
SELECT isolate,
  CASE WHEN path_contigs IN (SELECT path FROM file_listing) THEN path_contigs END AS path_contigs,
  CASE WHEN path_reads1 IN (SELECT path FROM file_listing) THEN path_reads1 END AS path_reads1,
  CASE WHEN path_reads2 IN (SELECT path FROM file_listing) THEN path_reads2 END AS path_reads2
FROM isolate_manifest
"""

INPUT_GATING_SQL = f"""
WITH n AS ({PATH_NULLING_SQL})
SELECT isolate, coalesce(bool_or(path_contigs IS NOT NULL), false) AS contig_tasks,
       coalesce(bool_or(path_reads1 IS NOT NULL AND path_reads2 IS NOT NULL), false) AS read_tasks
FROM n GROUP BY isolate
"""

_LISTING_SQL = """
listing AS (SELECT path, modified_at, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
  regexp_extract(regexp_extract(path, '^(.*)/[^/]*$', 1), '[^/]*$') AS folder_name,
  regexp_extract(path, '[^/]*$') AS file_name FROM file_listing)
"""

ASSEMBLY_LOOKUP_EXACT_SQL = f"""
WITH ids AS ({ISOLATE_IDS_SQL}), {_LISTING_SQL}
SELECT i.isolate, (SELECT min(path) FROM listing l WHERE l.folder_name = i.isolate AND l.file_name = 'contigs.fa')
  AS path_contigs FROM ids i
"""

ASSEMBLY_LOOKUP_PREFIX_SQL = f"""
WITH ids AS ({ISOLATE_IDS_SQL}), {_LISTING_SQL},
f AS (SELECT folder_name, path AS path_contigs FROM listing WHERE file_name = 'contigs.fa')
SELECT i.isolate, f.folder_name, f.path_contigs FROM ids i LEFT JOIN f ON starts_with(f.folder_name, i.isolate)
"""

READ_FILE_PAIRS_SQL = f"""
WITH ids AS ({ISOLATE_IDS_SQL}), {_LISTING_SQL},
f AS (SELECT folder_name, list_sort(list(path)) AS files FROM listing WHERE ends_with(file_name, '.gz') GROUP BY 1)
SELECT i.isolate, CAST(coalesce(len(f.files), 0) AS INTEGER) AS n_read_files,
  CASE WHEN len(f.files) = 2 THEN f.files[1] END AS path_reads1,
  CASE WHEN len(f.files) = 2 THEN f.files[2] END AS path_reads2
FROM ids i LEFT JOIN f ON f.folder_name = i.isolate
"""

MANIFEST_BUILD_SQL = f"""
WITH a AS ({ASSEMBLY_LOOKUP_EXACT_SQL}), r AS ({READ_FILE_PAIRS_SQL})
SELECT a.isolate, a.path_contigs, r.path_reads1, r.path_reads2, r.n_read_files
FROM a JOIN r USING (isolate)
"""

MANIFEST_FROM_SPECIMENS_SQL = f"""
WITH keys AS (SELECT DISTINCT regexp_replace(sample_key, '\\s+$', '') AS sample_key FROM isolate_metadata
  WHERE regexp_replace(sample_key, '\\s+$', '') <> ''), {_LISTING_SQL},
a AS (SELECT folder_name, path FROM listing WHERE file_name = 'contigs.fa'),
r AS (SELECT folder_name, list_sort(list(path)) AS files FROM listing WHERE ends_with(file_name, '.gz') GROUP BY 1),
f AS (SELECT k.sample_key, coalesce(a.folder_name, k.sample_key) AS isolate, a.path AS path_contigs
  FROM keys k LEFT JOIN a ON starts_with(a.folder_name, k.sample_key))
SELECT f.sample_key, f.isolate, f.path_contigs, CASE WHEN len(r.files) = 2 THEN r.files[1] END AS path_reads1,
  CASE WHEN len(r.files) = 2 THEN r.files[2] END AS path_reads2, CAST(coalesce(len(r.files), 0) AS INTEGER) AS n_read_files
FROM f LEFT JOIN r ON r.folder_name = f.isolate
"""

RERUN_CANDIDATES_SQL = """
WITH ids AS (SELECT DISTINCT isolate FROM isolate_manifest),
p AS (SELECT isolate, path_contigs AS path FROM isolate_manifest UNION ALL
      SELECT isolate, path_reads1 FROM isolate_manifest UNION ALL SELECT isolate, path_reads2 FROM isolate_manifest),
c AS (SELECT p.isolate, max(l.modified_at) AS t FROM p JOIN file_listing l ON l.path = p.path GROUP BY 1),
r AS (SELECT isolate, min(t) AS t FROM (
  SELECT isolate, max(run_at) AS t FROM gene_hits GROUP BY 1 UNION ALL
  SELECT isolate, max(run_at) FROM taxon_report GROUP BY 1 UNION ALL
  SELECT isolate, max(run_at) FROM mlst_lines GROUP BY 1) GROUP BY 1)
SELECT ids.isolate, c.t AS inputs_changed_at, r.t AS last_result_at,
  (r.t IS NULL OR coalesce(c.t > r.t, false)) AS needs_run
FROM ids LEFT JOIN c USING (isolate) LEFT JOIN r USING (isolate)
"""

_MERGE_SQL = """
WITH res AS (SELECT DISTINCT isolate, {key} AS left_id FROM isolate_manifest),
m AS (SELECT * FROM isolate_metadata WHERE sample_key IN
      (SELECT sample_key FROM isolate_metadata GROUP BY 1 HAVING count(*) = 1))
SELECT res.isolate, res.left_id, m.received_at, m.site, m.specimen_type, m.notes
FROM res LEFT JOIN m ON m.sample_key = res.left_id
"""

METADATA_MERGE_PREFIX_SQL = _MERGE_SQL.format(
    key="CASE WHEN length(isolate) - length(replace(isolate, '-', '')) >= 2 "
        "THEN split_part(isolate, '-', 1) || '-' || split_part(isolate, '-', 2) ELSE isolate END")
METADATA_MERGE_EXACT_SQL = _MERGE_SQL.format(key="isolate")
