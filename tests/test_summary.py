"""Cohort tables: the incremental refresh equals the batch answer, the run writes both tables."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from isoframe.operators import manifest
from isoframe.plans import summary
from isoframe.sources.tables import SCHEMAS, Tables, read_table
from isoframe.streaming import incremental
from isoframe.streaming.incremental import refresh_summaries
from isoframe.streaming.upsert import read_maintained


def _rows(df):
    cols = [c for c in df.columns if c != "_bucket"]
    return sorted((r.isolate, repr(sorted((r.cells or {}).items())), tuple(r[c] for c in cols if c != "cells"))
                  for r in df.select(*cols).collect())


def test_incremental_equals_batch(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = refresh_summaries(spark, sf001, out)
    assert first.count() > 0
    again = refresh_summaries(spark, sf001, out)
    assert again.count() == 0
    t = Tables(spark, sf001)
    for name, detail in (("detailed", "full"), ("simplified", "simple")):
        assert _rows(spark.read.parquet(f"{out}/{name}")) == _rows(summary.cohort_summary(t, detail))


def test_run_writes_both_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = summary.cohort_run(spark, sf001, out, on_duplicates="report")
    t = Tables(spark, sf001)
    n = t.isolate_manifest.select("isolate").distinct().count()
    for name in ("detailed", "simplified"):
        assert spark.read.parquet(paths[name]).count() == n
        wide = spark.read.option("header", True).csv(f"{out}/{name}_csv")
        assert wide.columns[0] == "isolate" and wide.columns[1:] == sorted(wide.columns[1:])
        assert wide.count() == n
    simple = spark.read.parquet(paths["simplified"])
    keys = simple.select(F.explode(F.map_keys("cells")).alias("k")).where(F.col("k").startswith("abricate_"))
    assert keys.where(~F.col("k").rlike("^abricate_[^_]+_")).count() == 0


@pytest.fixture
def own_tables():
    """A copy of the smallest tables that a test may change."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in SCHEMAS:
        shutil.copyfile(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    return root


def _change(spark, root, name, change):
    """Put the changed table in place of the one that ``root`` holds."""
    table = change(read_table(spark, root, name)).toPandas()
    table.to_parquet(os.path.join(root, f"{name}.parquet"), coerce_timestamps="us")
    spark.catalog.refreshByPath(root)


def test_refresh_follows_every_input(spark, own_tables):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    isolates = {r.isolate for r in refresh_summaries(spark, own_tables, out).collect()}
    gone = min(isolates)
    reported = {r.isolate for r in read_table(spark, own_tables, "gene_hits").select("isolate").distinct().collect()}

    def refreshed(name, change):
        _change(spark, own_tables, name, change)
        return {r.isolate for r in refresh_summaries(spark, own_tables, out).collect()}

    assert refreshed("isolate_manifest", lambda df: df.where(F.col("isolate") != gone)) == {gone}
    now = {r.isolate for r in read_table(spark, own_tables, "isolate_manifest").select("isolate").collect()}
    assert refreshed("scheme_routes", lambda df: df.withColumn("scheme", F.concat("scheme", F.lit("_new")))) == now
    assert refreshed("ref_seqs", lambda df: df.where("ref_set != 'ncbi'")) == now - reported
    assert _rows(read_maintained(spark, f"{out}/detailed")) == _rows(summary.cohort_summary(Tables(spark, own_tables), "full"))


def test_refresh_does_not_move_inputs_to_find_changed_isolates(spark, sf001, monkeypatch):
    given = []
    monkeypatch.setattr(incremental, "both_summaries", lambda t, isolates: given.append((t, isolates)) or {})
    refresh_summaries(spark, sf001, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    (t, isolates), = given
    plan = t.read_records.join(isolates, "isolate", "left_semi")._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_odd_reports_do_not_stop_the_cohort(spark, own_tables):
    isolate = read_table(spark, own_tables, "isolate_manifest").first().isolate
    typer = spark.createDataFrame([(isolate, "legsta", "f\ta\ta\ta_2\ta\nx\t1\t2\t3\t4", None)], SCHEMAS["typer_reports"])
    mapped = spark.createDataFrame([(isolate, "card", "name,c1.assembled,c2.assembled,c2.ref_seq,c2.pct_id\nx,yes,yes,g,99", None)],
                                   SCHEMAS["cluster_reports"])
    _change(spark, own_tables, "typer_reports", lambda df: typer)
    _change(spark, own_tables, "cluster_reports", lambda df: mapped)
    t = Tables(spark, own_tables)
    cells = {r.isolate: r.cells for r in summary.cohort_summary(t, "simple").collect()}
    assert len(cells) == t.isolate_manifest.select("isolate").distinct().count()
    found = {k: v for k, v in cells[isolate].items() if k.startswith(("legsta", "ariba"))}
    assert found == {"legsta_a": "1", "legsta_a_3": "2", "legsta_a_4": "4", "legsta_a_2": "3", "ariba_card_g": "ASSMBLD_yes_PCTID_99"}


def test_repeated_isolates_stop_a_run(spark, own_tables):
    with pytest.raises(manifest.DuplicateIsolatesError):
        manifest.require_unique_isolates(
            read_table(spark, own_tables, "isolate_manifest").unionAll(read_table(spark, own_tables, "isolate_manifest")), own_tables + "/repeated")
