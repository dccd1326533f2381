"""Gene calls from gene-screening reports.

A screening report lists hits (gene, coverage, identity) in file order for one
isolate and database. Reports may be re-run (a second full set of lines with a
later ``run_at``) and lines may land twice, so every call starts from the
latest run of each (isolate, db) with exact copies removed.

Rules for one (isolate, db), hits in ``line_no`` order, a hit *passes* when
``pct_coverage >= min_cov and pct_identity >= min_id``:

* status of a raw gene: ``yes`` when it has exactly one hit and that hit
  passes, else ``maybe``;
* a gene is *confirmed* when its first hit passes and exactly one of its hits
  passes (so a gene can be both confirmed and to-be-confirmed);
* ``gene_name`` strips the ``_<n>`` allele suffix for ``resfinder`` only.

Everything is a window or aggregate over (isolate, db) groups, whose size is a
single report (bounded by the size of the gene database), so no group grows
with the cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isoframe.functions.text import (double_text, product_class, py_list_text,
                                     strip_last_suffix)
from isoframe.sources.tables import read_table

HIT_COLUMNS = ["isolate", "report_file", "db", "line_no", "seq_id", "start_pos", "end_pos",
               "strand", "gene", "pct_coverage", "pct_identity", "accession", "product",
               "run_at", "landed_at"]

DEFAULT_MIN_COV = 0
DEFAULT_MIN_ID = 75


def latest_reports(hits: DataFrame) -> DataFrame:
    """Lines of the most recent run per (isolate, db), exact copies once.

    One shuffle on (isolate, db): the window and the de-duplication both run
    on that partitioning (the de-duplication keys include the window keys).
    """
    w = Window.partitionBy("isolate", "db")
    return (hits.select(*HIT_COLUMNS)
            .withColumn("_latest", F.max("run_at").over(w))
            .where(F.col("run_at") == F.col("_latest"))
            .drop("_latest")
            .dropDuplicates())


def passes(min_cov: float = DEFAULT_MIN_COV, min_id: float = DEFAULT_MIN_ID):
    return (F.col("pct_coverage") >= F.lit(min_cov)) & (F.col("pct_identity") >= F.lit(min_id))


def gene_name(db: str = "db", gene: str = "gene"):
    return F.when(F.col(db) == "resfinder", strip_last_suffix(gene)).otherwise(F.col(gene))


def gene_facts(latest: DataFrame, min_cov=DEFAULT_MIN_COV, min_id=DEFAULT_MIN_ID) -> DataFrame:
    """One row per (isolate, db, raw gene): hit count, passing count, first-hit pass."""
    ok = passes(min_cov, min_id).cast("int")
    return (latest.groupBy("isolate", "db", "gene")
            .agg(F.count(F.lit(1)).alias("n_hits"),
                 F.sum(ok).alias("n_pass"),
                 F.min_by(ok, F.col("line_no")).alias("first_pass"))
            .withColumn("status", F.when((F.col("n_hits") == 1) & (F.col("n_pass") == 1),
                                         F.lit("yes")).otherwise(F.lit("maybe")))
            .withColumn("gene_name", gene_name()))


def gene_status(latest: DataFrame, min_cov=DEFAULT_MIN_COV, min_id=DEFAULT_MIN_ID) -> DataFrame:
    return gene_facts(latest, min_cov, min_id).select("isolate", "db", "gene", "n_hits", "status")


def gene_lists(latest: DataFrame, min_cov=DEFAULT_MIN_COV, min_id=DEFAULT_MIN_ID) -> DataFrame:
    """All, confirmed and to-be-confirmed gene names per (isolate, db), sorted."""
    facts = gene_facts(latest, min_cov, min_id)
    confirmed = (F.col("first_pass") == 1) & (F.col("n_pass") == 1)
    return (facts.groupBy("isolate", "db")
            .agg(F.array_sort(F.collect_set("gene_name")).alias("all_genes"),
                 F.when(F.max("first_pass") == 1,
                        F.array_sort(F.collect_set(F.when(confirmed, F.col("gene_name")))))
                 .alias("confirmed"),
                 F.array_sort(F.collect_set(F.when(F.col("status") == "maybe", F.col("gene_name"))))
                 .alias("unconfirmed")))


def _remove_scanning(lst, name):
    """Remove entries equal to ``name`` the way an index loop that pops while
    it walks does: after each removal the next entry is passed over."""
    start = F.struct(F.array().cast("array<string>").alias("out"), F.lit(False).alias("skip"))
    return F.aggregate(
        lst, start,
        lambda acc, x: F.when((~acc["skip"]) & (x == name),
                              F.struct(acc["out"].alias("out"), F.lit(True).alias("skip")))
        .otherwise(F.struct(F.concat(acc["out"], F.array(x)).alias("out"),
                            F.lit(False).alias("skip"))),
        lambda acc: acc["out"])


def gene_lists_ordered(latest: DataFrame, min_cov=DEFAULT_MIN_COV,
                       min_id=DEFAULT_MIN_ID) -> DataFrame:
    """Gene lists by replaying the hits of a report in file order.

    State per report: the raw genes seen, the confirmed list (with repeats)
    and the unconfirmed list. A passing hit of an unseen raw gene appends its
    name to the confirmed list; any later hit of a seen raw gene (passing)
    removes that *name* from the confirmed list, which for ``resfinder`` can
    also drop the copy confirmed through another allele of the same gene.
    Lists are reported sorted and distinct; confirmed is NULL when nothing was
    ever confirmed. The fold runs over one report's hits (a bounded array).
    """
    ok = passes(min_cov, min_id)
    hit = F.struct(F.col("line_no").alias("line_no"), F.col("gene").alias("gene"),
                   gene_name().alias("name"), ok.alias("ok"))
    grouped = latest.groupBy("isolate", "db").agg(F.array_sort(F.collect_list(hit)).alias("hits"))
    start = F.struct(
        F.array().cast("array<string>").alias("seen"),
        F.array().cast("array<string>").alias("conf"),
        F.lit(False).alias("has_conf"),
        F.array().cast("array<string>").alias("unconf"))

    def step(acc, h):
        seen = F.array_contains(acc["seen"], h["gene"])
        new_seen = F.when(seen, acc["seen"]).otherwise(F.concat(acc["seen"], F.array(h["gene"])))
        first_ok = h["ok"] & ~seen
        repeat_ok = h["ok"] & seen
        conf = (F.when(first_ok, F.concat(acc["conf"], F.array(h["name"])))
                .when(repeat_ok & F.array_contains(acc["conf"], h["name"]),
                      _remove_scanning(acc["conf"], h["name"]))
                .otherwise(acc["conf"]))
        unconf = F.when(first_ok, acc["unconf"]).otherwise(F.concat(acc["unconf"], F.array(h["name"])))
        return F.struct(new_seen.alias("seen"), conf.alias("conf"),
                        (acc["has_conf"] | first_ok).alias("has_conf"), unconf.alias("unconf"))

    folded = grouped.select("isolate", "db", "hits",
                            F.aggregate("hits", start, step).alias("st"))
    return folded.select(
        "isolate", "db",
        F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["name"]))).alias("all_genes"),
        F.when(F.col("st.has_conf"), F.array_sort(F.array_distinct("st.conf"))).alias("confirmed"),
        F.array_sort(F.array_distinct("st.unconf")).alias("unconfirmed"))


def gene_product_classes(latest: DataFrame) -> DataFrame:
    """Genes grouped by product class for databases that carry products."""
    return (latest.where(F.col("db").isin("ncbi", "ncbibetalactamase") & F.col("product").isNotNull())
            .withColumn("product_class", product_class("product"))
            .groupBy("isolate", "db", "product_class")
            .agg(F.array_sort(F.collect_set("gene")).alias("genes")))


def hit_cells(latest: DataFrame) -> DataFrame:
    """One detailed cell per hit; repeats of a gene are numbered ``.1``, ``.2`` in file order."""
    w = Window.partitionBy("isolate", "db", "gene").orderBy("line_no")
    r = F.row_number().over(w) - 1
    return (latest.withColumn("_r", r)
            .select("isolate", "db",
                    F.concat(F.lit("abricate_"), F.col("db"), F.lit("_"), F.col("gene"),
                             F.when(F.col("_r") > 0, F.concat(F.lit("."), F.col("_r").cast("string")))
                             .otherwise(F.lit(""))).alias("cell_key"),
                    F.concat(F.lit("COV_"), double_text("pct_coverage"), F.lit("_ID_"),
                             double_text("pct_identity")).alias("cell_value")))


def status_cells(latest: DataFrame, min_cov=DEFAULT_MIN_COV, min_id=DEFAULT_MIN_ID) -> DataFrame:
    """Long form of the simplified gene block: (isolate, cell_key, cell_value)."""
    return gene_status(latest, min_cov, min_id).select(
        "isolate", F.concat(F.lit("abricate_"), F.col("db"), F.lit("_"), F.col("gene")).alias("cell_key"),
        F.col("status").alias("cell_value"))


def gene_status_matrix(latest: DataFrame, min_cov=DEFAULT_MIN_COV, min_id=DEFAULT_MIN_ID) -> DataFrame:
    """One row per isolate: a map of all its gene status cells and counts by status."""
    cells = status_cells(latest, min_cov, min_id)
    return (cells.groupBy("isolate")
            .agg(F.map_from_entries(F.collect_list(F.struct("cell_key", "cell_value"))).alias("cells"),
                 F.count(F.when(F.col("cell_value") == "yes", 1)).alias("n_yes"),
                 F.count(F.when(F.col("cell_value") == "maybe", 1)).alias("n_maybe")))


def gene_cols_aggregate(latest: DataFrame, min_cov=DEFAULT_MIN_COV, min_id=DEFAULT_MIN_ID) -> DataFrame:
    """Colon-joined gene names and names still to be confirmed, per (isolate, db)."""
    st = gene_status(latest, min_cov, min_id)
    item = F.struct(F.col("gene"), strip_last_suffix("gene").alias("name"),
                    (F.col("status") == "maybe").alias("maybe"))
    grouped = st.groupBy("isolate", "db").agg(F.array_sort(F.collect_list(item)).alias("g"))
    maybe_names = F.transform(F.filter("g", lambda x: x["maybe"]), lambda x: x["name"])
    return grouped.select(
        "isolate", "db",
        F.array_join(F.transform("g", lambda x: x["name"]), ":").alias("all_genes"),
        F.when(F.size(maybe_names) > 0, F.array_join(maybe_names, ":")).alias("genes_to_be_confirmed"))


def list_cells(lists: DataFrame) -> DataFrame:
    return lists.select("isolate", "db", py_list_text("all_genes").alias("all_genes"),
                        py_list_text("confirmed").alias("confirmed"),
                        py_list_text("unconfirmed").alias("unconfirmed"))


def provenance_columns(hits: DataFrame, min_cov: int = DEFAULT_MIN_COV, min_id: int = DEFAULT_MIN_ID,
                       version: str | None = None) -> DataFrame:
    """The settings cell written beside each database's gene columns."""
    settings = f"COV{int(min_cov)}_ID{int(min_id)}"
    return (hits.groupBy("db").agg(F.countDistinct("isolate").alias("n_isolates"))
            .select("db", F.lit(settings).alias("settings"),
                    F.lit(version).cast("string").alias("version"), "n_isolates"))


# --- jobs over a table folder -------------------------------------------------

def _latest(spark: SparkSession, root: str) -> DataFrame:
    return latest_reports(read_table(spark, root, "gene_hits"))


def latest_gene_reports_job(spark: SparkSession, root: str) -> DataFrame:
    return _latest(spark, root)


def gene_status_job(spark: SparkSession, root: str) -> DataFrame:
    return gene_status(_latest(spark, root))


def gene_lists_job(spark: SparkSession, root: str) -> DataFrame:
    return gene_lists(_latest(spark, root))


def gene_lists_ordered_job(spark: SparkSession, root: str) -> DataFrame:
    return gene_lists_ordered(_latest(spark, root))


def gene_product_classes_job(spark: SparkSession, root: str) -> DataFrame:
    return gene_product_classes(_latest(spark, root))


def hit_cells_job(spark: SparkSession, root: str) -> DataFrame:
    return hit_cells(_latest(spark, root))


def gene_status_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return gene_status_matrix(_latest(spark, root))


def gene_cols_aggregate_job(spark: SparkSession, root: str) -> DataFrame:
    return gene_cols_aggregate(_latest(spark, root))


def list_cell_render_job(spark: SparkSession, root: str) -> DataFrame:
    return list_cells(gene_lists(_latest(spark, root)))


def provenance_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return provenance_columns(read_table(spark, root, "gene_hits"))


# --- reference SQL (DuckDB) for the tests --------------------------------------

LATEST_HITS_SQL = """
WITH d AS (SELECT DISTINCT * FROM gene_hits)
SELECT * FROM d
WHERE run_at = (SELECT max(run_at) FROM gene_hits g WHERE g.isolate = d.isolate AND g.db = d.db)
"""

_GENE_FACTS_SQL = f"""
WITH latest AS ({LATEST_HITS_SQL}),
facts AS (
  SELECT isolate, db, gene, count(*) AS n_hits,
         sum(CASE WHEN pct_coverage >= 0 AND pct_identity >= 75 THEN 1 ELSE 0 END) AS n_pass,
         arg_min(CASE WHEN pct_coverage >= 0 AND pct_identity >= 75 THEN 1 ELSE 0 END, line_no) AS first_pass,
         CASE WHEN db = 'resfinder' THEN regexp_replace(gene, '_[^_]*$', '') ELSE gene END AS gene_name
  FROM latest GROUP BY isolate, db, gene)
"""

GENE_STATUS_SQL = _GENE_FACTS_SQL + """
SELECT isolate, db, gene, CAST(n_hits AS BIGINT) AS n_hits,
       CASE WHEN n_hits = 1 AND n_pass = 1 THEN 'yes' ELSE 'maybe' END AS status
FROM facts
"""

GENE_LISTS_SQL = _GENE_FACTS_SQL + """
SELECT isolate, db,
  list_sort(list_distinct(list(gene_name))) AS all_genes,
  CASE WHEN max(first_pass) = 1 THEN
    coalesce(list_sort(list_distinct(list(gene_name) FILTER (WHERE first_pass = 1 AND n_pass = 1))), [])
  END AS confirmed,
  coalesce(list_sort(list_distinct(list(gene_name) FILTER (WHERE NOT (n_hits = 1 AND n_pass = 1)))), [])
    AS unconfirmed
FROM facts GROUP BY isolate, db
"""

GENE_PRODUCT_CLASSES_SQL = f"""
WITH latest AS ({LATEST_HITS_SQL})
SELECT isolate, db, regexp_replace(product, ' \\p{{Lu}}[^ ]*$', '') AS product_class,
       list_sort(list_distinct(list(gene))) AS genes
FROM latest WHERE db IN ('ncbi', 'ncbibetalactamase') AND product IS NOT NULL
GROUP BY 1, 2, 3
"""

HIT_CELLS_SQL = f"""
WITH latest AS ({LATEST_HITS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY isolate, db, gene ORDER BY line_no) - 1 AS r FROM latest)
SELECT isolate, db,
  'abricate_' || db || '_' || gene || CASE WHEN r > 0 THEN '.' || CAST(r AS VARCHAR) ELSE '' END AS cell_key,
  'COV_' || CAST(pct_coverage AS VARCHAR) || '_ID_' || CAST(pct_identity AS VARCHAR) AS cell_value
FROM r
"""

GENE_STATUS_MATRIX_SQL = f"""
WITH s AS ({GENE_STATUS_SQL})
SELECT isolate, map_from_entries(list(struct_pack(k := 'abricate_' || db || '_' || gene, v := status))) AS cells,
  CAST(count(*) FILTER (WHERE status = 'yes') AS BIGINT) AS n_yes,
  CAST(count(*) FILTER (WHERE status = 'maybe') AS BIGINT) AS n_maybe
FROM s GROUP BY isolate
"""

GENE_COLS_AGGREGATE_SQL = f"""
WITH s AS ({GENE_STATUS_SQL})
SELECT isolate, db,
  string_agg(regexp_replace(gene, '_[^_]*$', ''), ':' ORDER BY gene) AS all_genes,
  string_agg(regexp_replace(gene, '_[^_]*$', ''), ':' ORDER BY gene) FILTER (WHERE status = 'maybe')
    AS genes_to_be_confirmed
FROM s GROUP BY isolate, db
"""

PROVENANCE_COLUMNS_SQL = """
SELECT db, 'COV0_ID75' AS settings, CAST(NULL AS VARCHAR) AS version,
       CAST(count(DISTINCT isolate) AS BIGINT) AS n_isolates
FROM gene_hits GROUP BY db
"""
