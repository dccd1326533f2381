"""Assembly and read quality: base composition, contig and read metrics.

Contig sequences are cleaned once (line breaks removed, ASCII upper case) and
measured with string built-ins, never split into characters. Reads are the
largest table: per-read features (length, G+C, quality sum) are computed in
the scan stage and the exact-copy removal shuffles only those small features
keyed by the record and a 128-bit fingerprint of its text, not the text
itself. Per-isolate aggregates are partial/final so a dominant isolate is
pre-aggregated on every task before the shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isoframe.session import scratch_path
from isoframe.sources.tables import read_table

_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase


def clean_sequence(c):
    """Remove CR/LF and upper-case ASCII letters only (lengths never change)."""
    return F.translate(c, _LOWER + "\r\n", _UPPER)


def count_chars(seq, chars: str):
    return (F.length(seq) - F.length(F.translate(seq, chars, ""))).cast("bigint")


def contig_records(contigs: DataFrame) -> DataFrame:
    """One clean record per (isolate, file, record); exact repeated rows once."""
    return (contigs.dropDuplicates()
            .select("isolate", "file_path", "record_no",
                    F.regexp_extract("header", "^\\S*", 0).alias("contig_id"),
                    clean_sequence(F.col("seq")).alias("seq"))
            .withColumn("length", F.length("seq").cast("bigint")))


def contig_composition(records: DataFrame) -> DataFrame:
    s = F.col("seq")
    return records.select(
        "isolate", "file_path", "record_no", "length",
        count_chars(s, "A").alias("n_a"), count_chars(s, "C").alias("n_c"),
        count_chars(s, "G").alias("n_g"), count_chars(s, "T").alias("n_t"),
        count_chars(s, "RYSWKM").alias("n_2"), count_chars(s, "BDHV").alias("n_3"),
        count_chars(s, "N").alias("n_n"),
        ((F.length(s) - F.length(F.replace(s, F.lit("CG"), F.lit("")))) / 2).cast("bigint").alias("n_cpg"))


def contig_metrics(composition: DataFrame) -> DataFrame:
    """Assembly metrics per isolate.

    ``n50`` is the length-weighted median: the median of the multiset where
    each contig length L occurs L times (the two middle values averaged, then
    truncated). ``percentile`` with a frequency argument computes it exactly
    with memory in the number of distinct lengths.
    """
    return (composition.groupBy("isolate")
            .agg(F.count(F.lit(1)).alias("n_contigs"),
                 F.sum("length").alias("total_bp"),
                 F.max("length").alias("max_len"),
                 F.min("length").alias("min_len"),
                 F.sum("n_n").alias("n_ns"),
                 F.percentile(F.col("length"), F.lit(0.5), F.col("length")).alias("_med"))
            .select("isolate", "n_contigs", "total_bp",
                    (F.col("total_bp") / F.col("n_contigs")).alias("avg_len"),
                    "max_len", "min_len", "n_ns",
                    (F.col("total_bp") - F.col("n_ns")).alias("ok_bp"),
                    F.col("_med").cast("bigint").alias("n50")))


# --- reads --------------------------------------------------------------------

READ_KEY = ["isolate", "file_path", "mate", "record_no"]


def quality_sum(qual):
    """Sum of (code - 33) over the quality characters of one read; 0 for an empty read."""
    total = F.aggregate(F.split(qual, ""), F.lit(0).cast("bigint"),
                        lambda acc, ch: acc + F.ascii(ch) - 33)
    return F.when(F.length(qual) > 0, total).otherwise(F.lit(0).cast("bigint"))


def read_fingerprint(df: DataFrame) -> DataFrame:
    """Add a 128-bit fingerprint of the record text (name, sequence, quality)."""
    return df.withColumn("_fp1", F.xxhash64("read_name", "seq", "qual")) \
        .withColumn("_fp2", F.xxhash64(F.lit("fp"), "qual", "seq", "read_name"))


def read_features(reads: DataFrame) -> DataFrame:
    """Distinct records reduced to their metric features.

    Exact copies are removed on (record key, fingerprint); only integers cross
    the shuffle.
    """
    feats = read_fingerprint(reads).select(
        *READ_KEY, "_fp1", "_fp2",
        F.length("seq").alias("len"),
        count_chars(F.col("seq"), "CG").alias("gc"),
        quality_sum(F.col("qual")).alias("qsum"))
    return feats.dropDuplicates(READ_KEY + ["_fp1", "_fp2"])


def read_metrics_from_features(feats: DataFrame) -> DataFrame:
    return (feats.groupBy("isolate")
            .agg(F.count(F.lit(1)).alias("n_reads"),
                 F.sum("len").alias("yield_bases"),
                 F.sum("qsum").alias("_q"), F.sum("gc").alias("_gc"),
                 F.min("len").alias("min_len"), F.max("len").alias("max_len"),
                 F.avg("len").alias("avg_len"))
            .select("isolate", "n_reads", F.col("yield_bases").cast("bigint").alias("yield_bases"),
                    F.try_divide("_q", "yield_bases").alias("avg_qual"),
                    F.try_divide(F.col("_gc") * 100.0, F.col("yield_bases")).alias("gc_pct"),
                    F.col("min_len").cast("int").alias("min_len"),
                    F.col("max_len").cast("int").alias("max_len"), "avg_len"))


def read_metrics(reads: DataFrame) -> DataFrame:
    """Per-isolate read metrics over both mates, exact copies once."""
    return read_metrics_from_features(read_features(reads))


def read_metrics_r2x2(reads: DataFrame) -> DataFrame:
    """Read count over both mates; the other metrics from mate 2 with yield doubled.

    This matches reports of a read-QC tool that only saw the second mate file.
    """
    feats = read_features(reads)
    m2 = F.col("mate") == 2
    agg = feats.groupBy("isolate").agg(
        F.count(F.lit(1)).alias("n_reads"),
        F.sum(F.when(m2, F.col("len"))).alias("_y"),
        F.sum(F.when(m2, F.col("qsum"))).alias("_q"),
        F.sum(F.when(m2, F.col("gc"))).alias("_gc"),
        F.min(F.when(m2, F.col("len"))).alias("min_len"),
        F.max(F.when(m2, F.col("len"))).alias("max_len"),
        F.avg(F.when(m2, F.col("len"))).alias("avg_len"))
    return agg.select(
        "isolate", "n_reads", (F.col("_y") * 2).cast("bigint").alias("yield_bases"),
        F.try_divide("_q", "_y").alias("avg_qual"),
        F.try_divide(F.col("_gc") * 100.0, F.col("_y")).alias("gc_pct"),
        F.col("min_len").cast("int").alias("min_len"), F.col("max_len").cast("int").alias("max_len"),
        "avg_len")


def modal_read_length(reads: DataFrame) -> DataFrame:
    """The most frequent read length per isolate, shortest on ties."""
    counts = read_features(reads).groupBy("isolate", "len").agg(F.count(F.lit(1)).alias("n_reads"))
    w = Window.partitionBy("isolate").orderBy(F.col("n_reads").desc(), F.col("len").asc())
    return (counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("isolate", F.col("len").cast("int").alias("modal_len"), "n_reads"))


def read_position_quality(reads: DataFrame) -> DataFrame:
    """Per (isolate, 1-based position): bases, mean quality, C/G/N shares, error rate.

    Each distinct record is exploded into its positions inside the scan stage
    and immediately pre-aggregated per (isolate, position), so the shuffle
    carries at most one row per isolate, position and task.
    """
    distinct = read_fingerprint(reads).dropDuplicates(READ_KEY + ["_fp1", "_fp2"])
    pos = distinct.select(
        "isolate",
        F.posexplode(F.arrays_zip(*[F.slice(F.split(c, ""), F.lit(1), F.length("seq")).alias(n)
                                    for c, n in (("seq", "b"), ("qual", "q"))])))
    per = pos.select("isolate", (F.col("pos") + 1).cast("int").alias("pos"),
                     F.col("col.b").alias("b"), (F.ascii(F.col("col.q")) - 33).alias("q"))
    return (per.groupBy("isolate", "pos")
            .agg(F.count(F.lit(1)).alias("n_bases"),
                 F.avg("q").alias("avg_qual"),
                 (F.avg((F.col("b") == "C").cast("int")) * 100).alias("pct_c"),
                 (F.avg((F.col("b") == "G").cast("int")) * 100).alias("pct_g"),
                 (F.avg((F.col("b") == "N").cast("int")) * 100).alias("pct_n"),
                 F.avg(F.pow(F.lit(10.0), -F.col("q") / 10.0)).alias("err_rate")))


def bad_read(seq="seq", qual="qual", mate="mate"):
    """A malformed record: length mismatch, empty, foreign base or quality letter, odd mate."""
    s, q, m = F.col(seq), F.col(qual), F.col(mate)
    return ((F.length(s) != F.length(q)) | (F.length(s) == 0)
            | (F.length(F.translate(s, "ACGTN", "")) > 0)
            | q.rlike("[^!-~]") | ~m.isin(1, 2) | m.isNull())


def read_record_check(reads: DataFrame) -> DataFrame:
    """Per isolate: records, distinct records and malformed records."""
    fp = read_fingerprint(reads).withColumn("_bad", bad_read())
    per_row = fp.groupBy(*READ_KEY, "_fp1", "_fp2").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("_bad").cast("int")).alias("_b"))
    return per_row.groupBy("isolate").agg(
        F.sum("_n").cast("bigint").alias("n_records"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum("_b").cast("bigint").alias("n_bad"))


def quarantine_bad_reads(reads: DataFrame, path: str) -> None:
    """Write malformed records, with the reason flags, to a Parquet table."""
    (reads.where(bad_read())
     .withColumn("length_mismatch", F.length("seq") != F.length("qual"))
     .withColumn("bad_base", F.length(F.translate("seq", "ACGTN", "")) > 0)
     .withColumn("bad_quality", F.col("qual").rlike("[^!-~]"))
     .write.mode("overwrite").parquet(path))


def isolate_qc(isolates: DataFrame, cmetrics: DataFrame, rmetrics: DataFrame) -> DataFrame:
    out = (isolates.join(cmetrics.select("isolate", "n_contigs", "total_bp", "n50"), "isolate", "left")
           .join(rmetrics.select("isolate", "n_reads", "yield_bases", "avg_qual"), "isolate", "left"))
    depth = F.when(F.col("total_bp") > 0, F.col("yield_bases") / F.col("total_bp"))
    return out.select("isolate", "n_contigs", "total_bp", "n50", "n_reads", "yield_bases", "avg_qual",
                      depth.alias("depth"))


# --- jobs over a table folder -------------------------------------------------

def contig_records_job(spark: SparkSession, root: str) -> DataFrame:
    return contig_records(read_table(spark, root, "contig_seqs"))


def contig_composition_job(spark: SparkSession, root: str) -> DataFrame:
    return contig_composition(contig_records_job(spark, root))


def contig_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return contig_metrics(contig_composition_job(spark, root))


def read_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return read_metrics(read_table(spark, root, "read_records"))


def read_metrics_r2x2_job(spark: SparkSession, root: str) -> DataFrame:
    return read_metrics_r2x2(read_table(spark, root, "read_records"))


def modal_read_length_job(spark: SparkSession, root: str) -> DataFrame:
    return modal_read_length(read_table(spark, root, "read_records"))


def read_position_quality_job(spark: SparkSession, root: str) -> DataFrame:
    return read_position_quality(read_table(spark, root, "read_records"))


def read_record_check_job(spark: SparkSession, root: str) -> DataFrame:
    reads = read_table(spark, root, "read_records")
    quarantine_bad_reads(reads, scratch_path(spark, "read_quarantine"))
    return read_record_check(reads)


def isolate_qc_job(spark: SparkSession, root: str) -> DataFrame:
    isolates = read_table(spark, root, "isolate_manifest").select("isolate").distinct()
    return isolate_qc(isolates, contig_metrics_job(spark, root), read_metrics_job(spark, root))


# --- reference SQL (DuckDB) for the tests --------------------------------------

_CLEAN_CONTIGS_SQL = """
clean AS (SELECT isolate, file_path, record_no, regexp_extract(header, '^\\S*') AS contig_id,
  translate(seq, 'abcdefghijklmnopqrstuvwxyz' || chr(13) || chr(10), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS seq
  FROM (SELECT DISTINCT * FROM contig_seqs))
"""

CONTIG_RECORDS_SQL = f"""
WITH {_CLEAN_CONTIGS_SQL}
SELECT isolate, file_path, record_no, contig_id, seq, CAST(length(seq) AS BIGINT) AS length FROM clean
"""

CONTIG_COMPOSITION_SQL = f"""
WITH {_CLEAN_CONTIGS_SQL}
SELECT isolate, file_path, record_no, CAST(length(seq) AS BIGINT) AS length,
  CAST(length(seq) - length(replace(seq, 'A', '')) AS BIGINT) AS n_a,
  CAST(length(seq) - length(replace(seq, 'C', '')) AS BIGINT) AS n_c,
  CAST(length(seq) - length(replace(seq, 'G', '')) AS BIGINT) AS n_g,
  CAST(length(seq) - length(replace(seq, 'T', '')) AS BIGINT) AS n_t,
  CAST(length(seq) - length(regexp_replace(seq, '[RYSWKM]', '', 'g')) AS BIGINT) AS n_2,
  CAST(length(seq) - length(regexp_replace(seq, '[BDHV]', '', 'g')) AS BIGINT) AS n_3,
  CAST(length(seq) - length(replace(seq, 'N', '')) AS BIGINT) AS n_n,
  CAST((length(seq) - length(replace(seq, 'CG', ''))) / 2 AS BIGINT) AS n_cpg
FROM clean
"""

CONTIG_METRICS_SQL = f"""
WITH comp AS ({CONTIG_COMPOSITION_SQL}),
lens AS (SELECT isolate, length AS l, sum(length) AS w FROM comp GROUP BY 1, 2),
cum AS (SELECT isolate, l, sum(w) OVER (PARTITION BY isolate ORDER BY l) AS c,
  sum(w) OVER (PARTITION BY isolate) AS tot FROM lens WHERE w > 0),
mid AS (SELECT isolate,
  min(l) FILTER (WHERE c > floor((tot - 1) / 2)) AS lo,
  min(l) FILTER (WHERE c > ceil((tot - 1) / 2)) AS hi FROM cum GROUP BY 1)
SELECT c.isolate, CAST(count(*) AS BIGINT) AS n_contigs, CAST(sum(length) AS BIGINT) AS total_bp,
  sum(length) / count(*) AS avg_len, max(length) AS max_len, min(length) AS min_len,
  CAST(sum(n_n) AS BIGINT) AS n_ns, CAST(sum(length) - sum(n_n) AS BIGINT) AS ok_bp,
  CAST(trunc((any_value(m.lo) + any_value(m.hi)) / 2) AS BIGINT) AS n50
FROM comp c LEFT JOIN mid m USING (isolate) GROUP BY c.isolate
"""

_READS_SQL = """
r AS (SELECT DISTINCT * FROM read_records),
f AS (SELECT isolate, mate, length(seq) AS len,
  length(seq) - length(regexp_replace(seq, '[CG]', '', 'g')) AS gc,
  list_sum(list_transform(string_split(qual, ''), lambda c: ascii(c) - 33)) AS qsum FROM r)
"""

READ_METRICS_SQL = f"""
WITH {_READS_SQL}
SELECT isolate, CAST(count(*) AS BIGINT) AS n_reads, CAST(sum(len) AS BIGINT) AS yield_bases,
  sum(qsum) / sum(len) AS avg_qual, 100.0 * sum(gc) / sum(len) AS gc_pct,
  CAST(min(len) AS INTEGER) AS min_len, CAST(max(len) AS INTEGER) AS max_len, avg(len) AS avg_len
FROM f GROUP BY isolate
"""

READ_METRICS_R2X2_SQL = f"""
WITH {_READS_SQL}
SELECT isolate, CAST(count(*) AS BIGINT) AS n_reads,
  CAST(2 * sum(len) FILTER (WHERE mate = 2) AS BIGINT) AS yield_bases,
  sum(qsum) FILTER (WHERE mate = 2) / sum(len) FILTER (WHERE mate = 2) AS avg_qual,
  100.0 * sum(gc) FILTER (WHERE mate = 2) / sum(len) FILTER (WHERE mate = 2) AS gc_pct,
  CAST(min(len) FILTER (WHERE mate = 2) AS INTEGER) AS min_len,
  CAST(max(len) FILTER (WHERE mate = 2) AS INTEGER) AS max_len,
  avg(len) FILTER (WHERE mate = 2) AS avg_len
FROM f GROUP BY isolate
"""

MODAL_READ_LENGTH_SQL = f"""
WITH {_READS_SQL},
c AS (SELECT isolate, len, count(*) AS n FROM f GROUP BY 1, 2),
o AS (SELECT *, row_number() OVER (PARTITION BY isolate ORDER BY n DESC, len) AS rn FROM c)
SELECT isolate, CAST(len AS INTEGER) AS modal_len, CAST(n AS BIGINT) AS n_reads FROM o WHERE rn = 1
"""

READ_POSITION_QUALITY_SQL = """
WITH r AS (SELECT DISTINCT * FROM read_records),
p AS (SELECT isolate, seq, qual, unnest(range(1, length(seq) + 1)) AS pos FROM r),
b AS (SELECT isolate, pos, substr(seq, pos, 1) AS b, ascii(substr(qual, pos, 1)) - 33 AS q FROM p)
SELECT isolate, CAST(pos AS INTEGER) AS pos, CAST(count(*) AS BIGINT) AS n_bases, avg(q) AS avg_qual,
  100.0 * avg(CASE WHEN b = 'C' THEN 1 ELSE 0 END) AS pct_c,
  100.0 * avg(CASE WHEN b = 'G' THEN 1 ELSE 0 END) AS pct_g,
  100.0 * avg(CASE WHEN b = 'N' THEN 1 ELSE 0 END) AS pct_n,
  avg(pow(10.0, -q / 10.0)) AS err_rate
FROM b GROUP BY isolate, pos
"""

READ_RECORD_CHECK_SQL = """
WITH b AS (SELECT *, (length(seq) <> length(qual) OR length(seq) = 0 OR regexp_matches(seq, '[^ACGTN]')
  OR regexp_matches(qual, '[^!-~]') OR mate NOT IN (1, 2)) AS bad FROM read_records)
SELECT isolate, CAST(count(*) AS BIGINT) AS n_records,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM read_records d WHERE d.isolate = b.isolate)) AS BIGINT)
    AS n_distinct,
  CAST(sum(CASE WHEN bad THEN 1 ELSE 0 END) AS BIGINT) AS n_bad
FROM b GROUP BY isolate
"""

ISOLATE_QC_SQL = f"""
WITH cm AS ({CONTIG_METRICS_SQL}), rm AS ({READ_METRICS_SQL})
SELECT i.isolate, cm.n_contigs, cm.total_bp, cm.n50, rm.n_reads, rm.yield_bases, rm.avg_qual,
  CASE WHEN cm.total_bp > 0 THEN rm.yield_bases / cm.total_bp END AS depth
FROM (SELECT DISTINCT isolate FROM isolate_manifest) i
LEFT JOIN cm USING (isolate) LEFT JOIN rm USING (isolate)
"""
