"""Distance matrices of earlier runs, read back from their text lines.

A matrix names its columns in its first line; every further line is a name and its distances in
that order. Each line is read by itself, with the column names beside it, so the lines of one
large matrix are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isoframe.operators.manifest import path_nulling
from isoframe.operators.sketch import TIP_SUFFIX
from isoframe.session import scratch_path, stored
from isoframe.sources.tables import read_table


def _fields(line: str = "line") -> Column:
    return F.split(F.regexp_replace(line, "\r$", ""), "\t", -1)


def _name(label: Column, suffix: str = TIP_SUFFIX) -> Column:
    """The isolate that a label of a matrix stands for."""
    return F.when(F.endswith(label, F.lit(suffix)), F.left(label, F.length(label) - len(suffix))).otherwise(label)


def matrix_columns(lines: DataFrame) -> DataFrame:
    """Every isolate that a matrix names as a column, and the first ``place`` where it does."""
    labels = lines.where("line_no = 1").select("matrix_file", F.posexplode(_fields()).alias("place", "label")).where("place > 0")
    return labels.groupBy("matrix_file", _name(F.col("label")).alias("name")).agg(F.min("place").alias("place"))


def pair_distances(lines: DataFrame, columns: DataFrame) -> DataFrame:
    """``matrix_file``, ``a``, ``b`` and ``distance`` of every pair of a matrix's ``columns``, ``a`` before ``b``.

    The distance stands in the line of ``a``, else in the line of ``b``; it is NULL where neither holds
    a number. Of the lines of one name the first counts.
    """
    first = Window.partitionBy("matrix_file", "name").orderBy("line_no")
    rows = lines.where("line_no > 1").select("matrix_file", "line_no", _fields().alias("fields")) \
        .withColumn("name", _name(F.col("fields")[0])).withColumn("_n", F.row_number().over(first)).where("_n = 1")
    headers = columns.groupBy("matrix_file").agg(F.collect_list(F.struct("name", "place")).alias("columns"))
    cells = columns.select("matrix_file", "name").join(rows.select("matrix_file", "name", "fields"), ["matrix_file", "name"], "left") \
        .join(headers, "matrix_file").select("matrix_file", F.col("name").alias("row"), F.inline(F.transform("columns", lambda c: F.struct(
            c["name"].alias("column"), F.get("fields", c["place"]).try_cast("double").alias("value")))))
    ahead = F.col("row") < F.col("column")
    return cells.where("row != column").groupBy("matrix_file", F.least("row", "column").alias("a"), F.greatest("row", "column").alias("b")) \
        .agg(F.coalesce(F.max(F.when(ahead, F.col("value"))), F.max(F.when(~ahead, F.col("value")))).alias("distance"))


def current_matrices(lines: DataFrame, columns: DataFrame, isolates: DataFrame) -> DataFrame:
    """Per matrix, whether its columns are exactly the ``isolate`` values of ``isolates``."""
    isolates = stored(isolates.select(F.col("isolate").alias("name")).distinct().withColumn("known", F.lit(1)), "current-isolates")
    counts = columns.join(isolates, "name", "left").groupBy("matrix_file") \
        .agg(F.count("*").alias("named"), F.count("known").alias("shared"))
    exact = (F.col("named") == F.col("shared")) & (F.col("named") == isolates.count())
    return lines.select("matrix_file").distinct().join(counts, "matrix_file", "left") \
        .select("matrix_file", F.coalesce(exact, F.lit(False)).alias("current"))


# --- jobs over a table folder -------------------------------------------------

def stored_distances_job(spark: SparkSession, root: str) -> DataFrame:
    """Every stored distance and whether its matrix can be reused; the names of those that can't are written as text."""
    lines = read_table(spark, root, "distance_matrix_lines")
    with_contigs = path_nulling(read_table(spark, root, "isolate_manifest"), read_table(spark, root, "file_listing")) \
        .where("path_contigs IS NOT NULL")
    columns = stored(matrix_columns(lines), "matrix-columns")
    current = stored(current_matrices(lines, columns, with_contigs), "current-matrices")
    current.where("NOT current").select("matrix_file").write.text(scratch_path(spark, "matrices-to-set-aside"))
    return pair_distances(lines, columns).join(current, "matrix_file").select("matrix_file", "a", "b", "distance", "current")


# --- reference SQL (DuckDB) for the tests --------------------------------------

STORED_DISTANCES_SQL = """
WITH l AS (SELECT DISTINCT matrix_file, line_no, string_split(replace(line, chr(13), ''), chr(9)) AS f FROM distance_matrix_lines),
h AS (SELECT matrix_file, unnest(f[2:]) AS label, unnest(generate_series(2, len(f))) AS place FROM l WHERE line_no = 1),
c AS (SELECT matrix_file, regexp_replace(label, '_contigs\\.fa$', '') AS name, min(place) AS place FROM h GROUP BY 1, 2),
r AS (SELECT matrix_file, regexp_replace(f[1], '_contigs\\.fa$', '') AS name, arg_min(f, line_no) AS f
      FROM l WHERE line_no > 1 GROUP BY 1, 2),
now AS (SELECT DISTINCT isolate AS name FROM isolate_manifest WHERE path_contigs IN (SELECT path FROM file_listing)),
s AS (SELECT matrix_file, list_sort(list(name)) = (SELECT list_sort(list(name)) FROM now) AS current FROM c GROUP BY 1)
SELECT a.matrix_file, a.name AS a, b.name AS b,
  coalesce(TRY_CAST(x.f[b.place] AS DOUBLE), TRY_CAST(y.f[a.place] AS DOUBLE)) AS distance, current
FROM c a JOIN c b ON a.matrix_file = b.matrix_file AND a.name < b.name JOIN s ON s.matrix_file = a.matrix_file
LEFT JOIN r x ON x.matrix_file = a.matrix_file AND x.name = a.name
LEFT JOIN r y ON y.matrix_file = b.matrix_file AND y.name = b.name
"""
