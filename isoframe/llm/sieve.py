"""Pick or leave out rows by id without moving the texts of the others.

A join on ids that are too many to broadcast moves every text. The ids' hash buckets are
never more than ``BUCKETS`` and can always be broadcast; they tell most documents that
are not concerned, and only the others take part in the join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isoframe.session import materialise

BUCKETS = 1 << 20


def _sieved(docs: DataFrame, ids: DataFrame, how: str, key: str) -> DataFrame:
    def bucket(c):
        return F.pmod(F.xxhash64(c), F.lit(BUCKETS))
    buckets = ids.select(bucket(key).alias("_bucket")).distinct()
    return docs.join(F.broadcast(buckets), bucket(docs[key]) == buckets["_bucket"], how)


def concerned(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` may be among ``ids``, all that are included."""
    return _sieved(docs, ids, "left_semi", "doc_id")


def keep_one_row(docs: DataFrame, copies: Callable[[DataFrame], DataFrame], row_id: str | None = None) -> DataFrame:
    """The rows of ``docs`` that are not among the ``copies``, with their own columns.

    ``copies`` gets the texts with a ``doc_id`` of their own for every row and returns
    the ``doc_id`` of those to leave out. These ids sort as those of ``docs`` do, rows
    without one last. ``row_id`` names a column that tells all rows apart and is the same
    whenever ``docs`` is read; without it, the rows are numbered and written down first.
    """
    columns, key = docs.columns, row_id or "_".join(["row", *docs.columns])      # no column is called so
    if row_id is None:
        docs = materialise(docs.withColumn(key, F.monotonically_increasing_id()))
    own_id = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("name"), F.col(key).alias("row"))
    ids = materialise(copies(docs.select(own_id.alias("doc_id"), "text")).select(F.col("doc_id.row").alias(key)))
    return _sieved(docs, ids, "left_anti", key).unionByName(
        _sieved(docs, ids, "left_semi", key).join(ids, key, "left_anti").select(docs.columns)).select(columns)
