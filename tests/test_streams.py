"""Streams over several files, stopped and started again, give the batch answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from isoframe.operators import genes, qc, species
from isoframe.sources.tables import read_table
from isoframe.streaming import upsert


def _gene_reports(spark, source, base):
    upsert.gene_reports_upsert_stream(spark, source, f"{base}/table", f"{base}/checkpoint", max_files=1)
    return upsert.read_maintained(spark, f"{base}/table").select(*genes.HIT_COLUMNS)


def _species(spark, source, base):
    upsert.species_consensus_stream(spark, source, f"{base}/lines", f"{base}/calls", f"{base}/checkpoint", max_files=1)
    return upsert.read_maintained(spark, f"{base}/calls").select("isolate", "reads_call", "contigs_call")


def _reads(spark, source, base):
    upsert.read_metrics_stream(spark, source, f"{base}/table", f"{base}/checkpoint", max_files=1)
    return upsert.read_metrics_view(spark, f"{base}/table").select("isolate", "n_reads", "yield_bases", "min_len", "max_len")


CASES = {
    "gene_hits": (_gene_reports, genes.latest_reports),
    "taxon_report": (_species, lambda rows: species.species_consensus(rows.select("isolate").distinct(), rows)
                     .where("final_call IS NOT NULL").select("isolate", "reads_call", "contigs_call")),
    "read_records": (_reads, lambda rows: qc.read_metrics(rows).select("isolate", "n_reads", "yield_bases", "min_len", "max_len")),
}


@pytest.mark.parametrize("table", CASES)
def test_restart_over_several_files(spark, odd, tmp_path, table):
    stream, batch = CASES[table]
    rows = read_table(spark, odd, table)
    if table == "read_records":
        rows = rows.where(F.col("isolate").isin([r.isolate for r in rows.select("isolate").distinct().orderBy("isolate").limit(4).collect()]))
    source = str(tmp_path / "landed")
    early, late = rows.randomSplit([0.5, 0.5], seed=3)
    early.repartition(2).write.parquet(source)
    stream(spark, source, str(tmp_path))
    # Some rows land twice.
    late.unionByName(early.limit(20)).repartition(2).write.mode("append").parquet(source)
    got, want = stream(spark, source, str(tmp_path)), batch(rows)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
