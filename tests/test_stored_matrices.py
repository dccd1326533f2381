"""Stored distance matrices, with made-up lines for the odd cases."""

from isoframe.operators import sketch, stored_matrices as m
from tests.oracle import assert_same


def matrix(spark, *lines, name="m"):
    return spark.createDataFrame([(name, i, line) for i, line in enumerate(lines, 1)], "matrix_file STRING, line_no BIGINT, line STRING")


def distances(lines):
    return {(r.a, r.b): r.distance for r in m.pair_distances(lines, m.matrix_columns(lines)).collect()}


def test_each_line_follows_its_own_files_columns(spark):
    lines = matrix(spark, ".\tb_contigs.fa\t007_contigs.fa\ta", "a\t0.1\t0.2\t0", "b_contigs.fa\t0\t0.3\t0.9\r", "007_contigs.fa\t0.3\t0\t0.8")
    # The line of the first name of a pair counts, whatever the second one says.
    assert distances(lines) == {("007", "a"): 0.8, ("007", "b"): 0.3, ("a", "b"): 0.1}


def test_missing_cells_and_repeated_names(spark):
    lines = matrix(spark, ".\ta\tb\ta\tc", "b\t0.5\t0", "a\t0\t-\t0.7\t", "a\t0\t0.6\t0\t0.6", "x\t1\t1\t1\t1")
    assert distances(lines) == {("a", "b"): 0.5, ("a", "c"): None, ("b", "c"): None}


def test_only_exactly_the_same_isolates_are_current(spark):
    lines = matrix(spark, ".\ta\tb", name="same").union(matrix(spark, ".\ta", name="less")) \
        .union(matrix(spark, ".\ta\tb\tc", name="more")).union(matrix(spark, ".\ta\tc", name="other")).union(matrix(spark, ".", name="empty"))
    isolates = spark.createDataFrame([("b",), ("a",), ("a",)], "isolate STRING")
    got = m.current_matrices(lines, m.matrix_columns(lines), isolates).collect()
    assert {r.matrix_file for r in got if r.current} == {"same"} and len(got) == 5


def test_reads_back_a_written_matrix(spark):
    pairs = [("a", "b", 0.25), ("b", "d", 0.5)]
    isolates = spark.createDataFrame([(i,) for i in "abcd"], "isolate STRING")
    written = sketch.sketch_matrix_lines(isolates, spark.createDataFrame(pairs, "a STRING, b STRING, distance DOUBLE"))
    lines = written.selectExpr("'m' AS matrix_file", "line_no", "line")
    assert distances(lines) == {(a, b): 1.0 for a in "abcd" for b in "abcd" if a < b} | {(a, b): d for a, b, d in pairs}


def test_matches_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same(m.stored_distances_job(spark, root), root, m.STORED_DISTANCES_SQL)
