"""The cohort tables: one detailed and one simplified row per isolate.

Every block (paths, assembly and read metrics, species, typing, typer
attributes, mapping clusters, genes) is produced as long
``(isolate, cell_key, cell_value)`` rows. The blocks are unioned and folded
into one ``cells`` map per isolate, next to a few typed columns; no block is
joined wide and there is no per-isolate loop. Turning the map into one CSV
column per key happens only in the sink, with an explicit, sorted key list
(its size is bounded by the gene catalogue and schemes, not by the cohort).

``detail='full'`` carries one cell per gene hit (coverage and identity);
``detail='simple'`` carries one status cell per gene plus the gene lists. Isolates
without a screening report get their gene cells from a k-mer screen of their contigs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoframe.functions.text import double_text, py_list_text
from isoframe.operators import genes, manifest, qc, screening, species, typing
from isoframe.session import materialise, scratch_path
from isoframe.sources.tables import Tables

NO_INPUT = "No input file"
CELL = "isolate STRING, cell_key STRING, cell_value STRING"


def _cells(df: DataFrame, key_values: dict[str, object]) -> DataFrame:
    """Melt named columns of a one-row-per-isolate frame into cells."""
    entries = [F.struct(F.lit(k).alias("k"), (v if not isinstance(v, str) else F.col(v))
                        .cast("string").alias("v")) for k, v in key_values.items()]
    return df.select("isolate", F.explode(F.array(*entries)).alias("c")) \
        .select("isolate", F.col("c.k").alias("cell_key"), F.col("c.v").alias("cell_value"))


def path_cells(nulled: DataFrame) -> DataFrame:
    per = nulled.groupBy("isolate").agg(*[F.max(c).alias(c) for c in manifest.PATH_COLUMNS])
    return _cells(per, {c: F.coalesce(F.col(c), F.lit(NO_INPUT)) for c in manifest.PATH_COLUMNS})


def contig_metric_cells(metrics: DataFrame) -> DataFrame:
    names = {"metricsContigs_no": "n_contigs", "metricsContigs_bp": "total_bp",
             "metricsContigs_avg": "avg_len", "metricsContigs_Max": "max_len",
             "metricsContigs_Min": "min_len", "metricsContigs_Ns": "n_ns",
             "metricsContigs_ok": "ok_bp", "metricsContigs_N50": "n50"}
    return _cells(metrics, names)


def read_metric_cells(metrics: DataFrame) -> DataFrame:
    return _cells(metrics, {
        "metricsReads_TotalReads": "n_reads",
        "metricsReads_Yield": "yield_bases",
        "metricsReads_AvgQual": F.round("avg_qual", 2),
        "metricsReads_GeeCee": F.round("gc_pct", 2),
        "metricsReads_min_len": "min_len", "metricsReads_max_len": "max_len",
        "metricsReads_avg_len": F.round("avg_len", 2)})


def species_cells(top3_wide: DataFrame, consensus: DataFrame) -> DataFrame:
    parts = []
    for k in (1, 2, 3):
        parts.append(top3_wide.select(
            "isolate", F.concat(F.lit("Sp_krkn_"), F.col("source"), F.lit(f"_{k}")).alias("cell_key"),
            F.col(f"sp_{k}").alias("cell_value")))
        parts.append(top3_wide.select(
            "isolate", F.concat(F.lit("Sp_krkn_"), F.col("source"), F.lit(f"_{k}_pc")).alias("cell_key"),
            double_text(f"pct_{k}").alias("cell_value")))
    parts.append(consensus.select("isolate", F.lit("Sp_krkn_FinalCall").alias("cell_key"),
                                  F.col("final_call").alias("cell_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("cell_value").isNotNull())


def routing_cells(consensus: DataFrame, gating: DataFrame, routes: DataFrame) -> DataFrame:
    """The species-specific typers and the typing schemes that apply to an isolate's species."""
    def joined(df, column, key):
        return df.groupBy("isolate").agg(F.array_join(F.array_sort(F.collect_set(column)), ",").alias("cell_value")) \
            .where("cell_value != ''").select("isolate", F.lit(key).alias("cell_key"), "cell_value")
    return joined(species.species_gate(consensus, gating), "tool", "species_typers") \
        .unionByName(joined(species.scheme_route(consensus, routes), "scheme", "typing_schemes"))


def gene_cells(latest: DataFrame, detail: str, min_cov: float = genes.DEFAULT_MIN_COV,
               min_id: float = genes.DEFAULT_MIN_ID) -> DataFrame:
    """Gene cells of one kind of table, and the cutoffs that each database's calls were made with."""
    settings = latest.select(
        "isolate", F.concat(F.lit("softwareAbricateSettings_"), "db").alias("cell_key"),
        F.lit(f"COV{min_cov:g}_ID{min_id:g}").alias("cell_value")).distinct()
    if detail == "full":
        return genes.hit_cells(latest).select("isolate", "cell_key", "cell_value").unionByName(settings)
    lists = genes.gene_lists(latest, min_cov, min_id)
    list_cells = lists.select("isolate", F.explode(F.array(
        F.struct(F.concat(F.lit("0_Abricate_"), F.col("db"), F.lit("_all_genes")).alias("k"),
                 py_list_text("all_genes").alias("v")),
        F.struct(F.concat(F.lit("0_Abricate_"), F.col("db"), F.lit("_genes_confirmed")).alias("k"),
                 py_list_text("confirmed").alias("v")),
        F.struct(F.concat(F.lit("0_Abricate_"), F.col("db"), F.lit("_genes_unconfirmed")).alias("k"),
                 py_list_text("unconfirmed").alias("v")))).alias("c")) \
        .select("isolate", F.col("c.k").alias("cell_key"), F.col("c.v").alias("cell_value")) \
        .where(F.col("cell_value").isNotNull())
    return genes.status_cells(latest, min_cov, min_id).unionByName(list_cells).unionByName(settings)


def _only(isolates: DataFrame | None):
    def only(df: DataFrame) -> DataFrame:
        return df if isolates is None else df.join(isolates, "isolate", "left_semi")
    return only


def shared_cells(t: Tables, isolates: DataFrame | None = None) -> DataFrame:
    """Long cells of every block but the genes: the same in both cohort tables."""
    only = _only(isolates)
    man = only(t.isolate_manifest)
    nulled = manifest.path_nulling(man, t.file_listing)
    report = only(t.taxon_report)
    consensus = species.species_consensus(man.select("isolate").distinct(), report)
    blocks = [
        path_cells(nulled),
        contig_metric_cells(qc.contig_metrics(qc.contig_composition(qc.contig_records(only(t.contig_seqs))))),
        read_metric_cells(qc.read_metrics(only(t.read_records))),
        species_cells(species.species_top3_wide(species.species_ranked(report, 3)), consensus),
        routing_cells(consensus, manifest.input_gating(nulled), t.scheme_routes),
        typing.mlst_wide(only(t.mlst_lines)),
        typing.typer_attributes(only(t.typer_reports)).select(
            "isolate", F.col("key").alias("cell_key"), F.col("value").alias("cell_value")),
        typing.serovar_first(only(t.typer_reports)).select(
            "isolate", F.lit("sistr_serovar").alias("cell_key"), F.col("serovar").alias("cell_value")),
        typing.cluster_melt(only(t.cluster_reports)).select("isolate", "cell_key", "cell_value"),
    ]
    cells = blocks[0]
    for b in blocks[1:]:
        cells = cells.unionByName(b)
    return cells


def gene_evidence(t: Tables, isolates: DataFrame | None = None) -> DataFrame:
    """Gene hits of every isolate: reported, or screened where nothing was reported."""
    only = _only(isolates)
    return screening.reported_or_screened(only(t.gene_hits), only(t.contig_seqs), t.ref_seqs)


def summary_cells(t: Tables, detail: str = "full", isolates: DataFrame | None = None,
                  min_cov: float = genes.DEFAULT_MIN_COV, min_id: float = genes.DEFAULT_MIN_ID) -> DataFrame:
    """All long cells of the cohort table; ``isolates`` restricts every input first."""
    return shared_cells(t, isolates).unionByName(gene_cells(gene_evidence(t, isolates), detail, min_cov, min_id))


def _free_key(cell, again):
    """The key of a cell's value: a repeated header of a report counts on, ``x_2``, ``x_3``, past keys that exist."""
    numbers = F.sequence(F.lit(2), F.size(cell["values"]) + F.size("keys") + 1)
    free = F.filter(F.transform(numbers, lambda n: F.concat(cell["cell_key"], F.lit("_"), n.cast("string"))),
                    lambda key: ~F.array_contains(F.col("keys"), key))
    return F.when(again == 0, cell["cell_key"]).otherwise(F.get(free, again - 1))


def fold_summary(t: Tables, cells: DataFrame, isolates: DataFrame | None = None) -> DataFrame:
    """One row per manifest isolate: final species call, key metrics and all cells.

    Columns: isolate, final_call, n_contigs, total_bp, n50, n_reads,
    yield_bases, n_cells, cells MAP<STRING,STRING>. Cells without a key, such as those
    of a mapping cluster that names no reference, are left out.
    """
    ids = t.isolate_manifest.select("isolate").distinct()
    if isolates is not None:
        ids = ids.join(isolates, "isolate", "left_semi")
    values = cells.where("cell_key IS NOT NULL AND cell_value IS NOT NULL").groupBy("isolate", "cell_key") \
        .agg(F.array_sort(F.collect_list("cell_value")).alias("values"))
    found = values.groupBy("isolate").agg(F.array_sort(F.collect_list(F.struct("cell_key", "values"))).alias("found")) \
        .withColumn("keys", F.col("found.cell_key"))
    folded = found.select("isolate", F.map_from_entries(F.flatten(F.transform("found", lambda cell: F.transform(
        cell["values"], lambda value, again: F.struct(_free_key(cell, again), value))))).alias("cells"))
    row = ids.join(folded, "isolate", "left")
    m = F.col("cells")

    def num(key: str):
        return F.try_element_at(m, F.lit(key)).cast("bigint")

    return row.select(
        "isolate",
        F.try_element_at(m, F.lit("Sp_krkn_FinalCall")).alias("final_call"),
        num("metricsContigs_no").alias("n_contigs"), num("metricsContigs_bp").alias("total_bp"),
        num("metricsContigs_N50").alias("n50"), num("metricsReads_TotalReads").alias("n_reads"),
        num("metricsReads_Yield").alias("yield_bases"),
        F.coalesce(F.size(m), F.lit(0)).cast("bigint").alias("n_cells"), "cells")


def cohort_summary(t: Tables, detail: str = "full", isolates: DataFrame | None = None,
                   min_cov: float = genes.DEFAULT_MIN_COV, min_id: float = genes.DEFAULT_MIN_ID) -> DataFrame:
    """One cohort table (``detail`` 'full' or 'simple'), see ``fold_summary``."""
    return fold_summary(t, summary_cells(t, detail, isolates, min_cov, min_id), isolates)


def both_summaries(t: Tables, isolates: DataFrame | None = None, min_cov: float = genes.DEFAULT_MIN_COV,
                   min_id: float = genes.DEFAULT_MIN_ID) -> dict[str, DataFrame]:
    """The detailed and the simplified table, sharing one computation of their common parts.

    The non-gene cells and the latest gene reports are written once (reliable
    checkpoint) and read by both tables, so the largest inputs (reads,
    contigs) are scanned and aggregated once per run, not once per table.
    """
    base = materialise(shared_cells(t, isolates))
    latest = materialise(gene_evidence(t, isolates))
    return {name: fold_summary(t, base.unionByName(gene_cells(latest, detail, min_cov, min_id)), isolates)
            for detail, name in (("full", "detailed"), ("simple", "simplified"))}


def cell_keys(summary: DataFrame) -> list[str]:
    """Sorted distinct cell keys (bounded by catalogue and schemes, not by the cohort)."""
    keys = summary.select(F.explode(F.map_keys("cells")).alias("k")).distinct()
    return sorted(r.k for r in keys.collect())


def write_wide_csv(summary: DataFrame, path: str, keys: list[str] | None = None) -> None:
    """The cohort table as CSV: isolate first, then one column per cell key, sorted by name."""
    keys = keys if keys is not None else cell_keys(summary)
    cols = [F.try_element_at(F.col("cells"), F.lit(k)).alias(k) for k in keys]
    summary.select("isolate", *cols).orderBy("isolate") \
        .write.mode("overwrite").option("header", True).csv(path)


def write_summary(summary: DataFrame, path: str) -> None:
    summary.write.mode("overwrite").parquet(path)


# --- jobs over a table folder -------------------------------------------------

def cohort_summary_detailed_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_summary(Tables(spark, root), "full")


def cohort_summary_simplified_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_summary(Tables(spark, root), "simple")


def cohort_run(spark: SparkSession, root: str, out: str, on_duplicates: str = "stop",
               min_cov: float = genes.DEFAULT_MIN_COV, min_id: float = genes.DEFAULT_MIN_ID) -> dict[str, str]:
    """Run the whole characterisation and write both cohort tables.

    The manifest is validated first: repeated isolates stop the run
    (``on_duplicates='stop'``) or are written to a report and merged
    (``'report'``). A gene counts as confirmed from ``min_cov`` and ``min_id`` per cent on. Writes ``detailed/`` and ``simplified/`` (Parquet, with a
    cells map) and ``detailed_csv/``, ``simplified_csv/`` (wide CSV) below
    ``out``; returns the paths.
    """
    t = Tables(spark, root)
    if on_duplicates == "stop":
        manifest.require_unique_isolates(t.isolate_manifest, f"{out}/duplicates")
    else:
        manifest.duplicate_isolates(t.isolate_manifest).write.mode("overwrite").parquet(f"{out}/duplicates")
    paths = {}
    for name, summary in both_summaries(t, min_cov=min_cov, min_id=min_id).items():
        write_summary(summary, f"{out}/{name}")
        written = spark.read.parquet(f"{out}/{name}")
        write_wide_csv(written, f"{out}/{name}_csv")
        paths[name] = f"{out}/{name}"
    return paths


def cohort_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Full run into a fresh folder below the checkpoint root; returns the detailed table."""
    out = scratch_path(spark, "cohort_run")
    paths = cohort_run(spark, root, out, on_duplicates="report")
    return spark.read.parquet(paths["detailed"])
