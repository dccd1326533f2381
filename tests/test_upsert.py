"""Maintained tables: removed keys go, even when they were alone in their bucket."""

from __future__ import annotations

from isoframe.operators import qc
from isoframe.streaming.upsert import read_maintained, replace_keys


def test_removing_the_last_row_of_a_bucket(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "isolate STRING, n INT"
    replace_keys(spark.createDataFrame([("a", 1), ("b", 2)], schema), path, ["isolate"])
    none = spark.createDataFrame([], schema)
    replace_keys(none, path, ["isolate"], delete=spark.createDataFrame([("a",)], "isolate STRING"))
    assert [tuple(r) for r in read_maintained(spark, path).collect()] == [("b", 2)]
    replace_keys(spark.createDataFrame([("a", 3)], schema), path, ["isolate"])
    assert sorted(map(tuple, read_maintained(spark, path).collect())) == [("a", 3), ("b", 2)]


def test_empty_reads_do_not_shift_the_metrics(spark):
    # Reads made up for the test: one of quality 40, and empty ones.
    rows = [("x", "f", 1, 1, "r1", "ACGT", "IIII"), ("x", "f", 1, 2, "r2", "", ""), ("y", "g", 1, 1, "r3", "", "")]
    reads = spark.createDataFrame(rows, "isolate STRING, file_path STRING, mate INT, record_no LONG, "
                                        "read_name STRING, seq STRING, qual STRING")
    assert {r.isolate: r.avg_qual for r in qc.read_metrics(reads).collect()} == {"x": 40.0, "y": None}
    assert [(r.isolate, r.pos, r.n_bases) for r in qc.read_position_quality(reads).orderBy("pos").collect()] == \
        [("x", i, 1) for i in range(1, 5)]
