"""Readers for the small text inputs of a run: the manifest, id lists and metadata tables.

All keys stay text (``007``, ``14E7`` and ``2021-0004567`` are ids, not
numbers) and empty fields become NULL. Every reader is a plain Spark text
scan, so a manifest of millions of isolates is read and checked in parallel.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isoframe.functions.text import null_if_empty

MANIFEST_COLUMNS = ["isolate", "path_contigs", "path_reads1", "path_reads2"]


class ManifestWidthError(ValueError):
    """Raised when manifest lines do not have exactly four tab-separated fields."""


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with their 0-based line number within the file.

    Rows of one file split are read in order, so a line's position inside its
    split plus the number of lines in the earlier splits of the same file is
    its line number. Only per-split line counts (a few rows) are aggregated.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_id"), F.regexp_replace("value", "\r$", "").alias("line"))
    splits = raw.groupBy("file", "block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return raw.join(F.broadcast(offsets.select("file", "block", "_first", "_before")), ["file", "block"]) \
        .select("file", (F.col("_id") - F.col("_first") + F.col("_before")).alias("line_no"), "line")


def read_manifest(spark: SparkSession, path: str, shown: int = 20) -> DataFrame:
    """Headerless tab-separated manifest: isolate, contigs path, read 1 path, read 2 path.

    Lines with another number of fields are reported with their true width
    (up to ``shown`` of them) and stop the read; blank lines are ignored.
    """
    lines = _numbered_lines(spark, path).where(F.length(F.trim("line")) > 0)
    fields = F.split("line", "\t", -1)
    wrong = lines.where(F.size(fields) != len(MANIFEST_COLUMNS)) \
        .select("file", (F.col("line_no") + 1).alias("line"), F.size(fields).alias("fields"))
    bad = wrong.limit(shown).collect()
    if bad:
        where = ", ".join(f"{r.file}:{r.line} has {r.fields}" for r in bad)
        raise ManifestWidthError(f"manifest lines must have {len(MANIFEST_COLUMNS)} tab-separated fields; {wrong.count()} do not: {where}")
    return lines.select(*[F.when(F.trim(fields.getItem(i)) != "", fields.getItem(i)).alias(c)
                          for i, c in enumerate(MANIFEST_COLUMNS)])


def read_isolate_ids(spark: SparkSession, path: str, whitespace: bool = False) -> DataFrame:
    """Distinct isolate ids of a text file.

    One id per line, right-trimmed, blank lines dropped; with
    ``whitespace=True`` any run of spaces, tabs or line breaks separates ids
    (the form of a pasted list).
    """
    text = spark.read.text(path)
    if whitespace:
        ids = text.select(F.explode(F.split(F.trim("value"), "\\s+")).alias("isolate"))
    else:
        ids = text.select(F.regexp_replace("value", "\\s+$", "").alias("isolate"))
    return ids.where(F.length("isolate") > 0).distinct()


def read_metadata_table(spark: SparkSession, path: str, sep: str = ",", skip_rows: int = 0,
                        key: str | None = None) -> DataFrame:
    """A delimited metadata table whose header follows ``skip_rows`` leading lines.

    Every column is read as text (the first column is the specimen key and
    must never become a number). Quoted fields follow CSV rules and may hold
    line breaks, so a file is read by one task. ``key`` renames the first column.
    """
    leading = _numbered_lines(spark, path).where((F.col("line_no") <= skip_rows) & (F.length("line") > 0))
    header_rows = leading.where(F.col("line_no") == skip_rows).select("line").limit(1).collect()
    if not header_rows:
        raise ValueError(f"{path}: no header after {skip_rows} skipped lines")
    names = [n.strip() for n in _split_header(header_rows[0].line, sep)]
    columns = [f"c{i}" for i in range(len(names))]
    records = spark.read.schema(", ".join(f"{c} STRING" for c in columns)).csv(path, sep=sep, escape='"', multiLine=True) \
        .select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("_id"), *columns)
    # The reader passes over empty lines, so the leading records are as many as the other leading lines.
    skipped = leading.groupBy("file").agg(F.count("*").alias("_skipped"))
    first = records.groupBy("file").agg(F.min("_id").alias("_first"))
    kept = records.join(first.join(skipped, "file"), "file").where(F.col("_id") - F.col("_first") >= F.col("_skipped"))
    out = kept.select(*[null_if_empty(F.col(c)).alias(n) for c, n in zip(columns, names)])
    return out.withColumnRenamed(names[0], key) if key else out


def _split_header(line: str, sep: str) -> list[str]:
    return next(csv.reader([line], delimiter=sep))
