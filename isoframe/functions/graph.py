"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isoframe.session import materialise


def _undirected(e: DataFrame) -> DataFrame:
    """Edge rows (u, v) in both directions, without loops or repeats."""
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.where(F.col("u") != F.col("v")).distinct()


def _beside_smallest(e: DataFrame, m: DataFrame) -> DataFrame:
    """Edges with the smallest neighbour of u. Merged, as each round would leave copies of ``m`` in the driver's memory."""
    return e.join(m.hint("merge"), "u")


def _large_star(e: DataFrame) -> DataFrame:
    """Every neighbour larger than u is linked to the smallest of u and its neighbours."""
    m = e.groupBy("u").agg(F.min("v").alias("_m")).withColumn("_m", F.least("_m", "u"))
    out = _beside_smallest(e, m).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("_m").alias("v"))
    return _undirected(out)


def _small_star(e: DataFrame) -> DataFrame:
    """u and its neighbours not larger than u are linked to the smallest of them."""
    low = e.where(F.col("v") <= F.col("u"))
    m = low.groupBy("u").agg(F.min("v").alias("_m")).withColumn("_m", F.least("_m", "u"))
    out = _beside_smallest(low, m).select(F.col("v").alias("u"), F.col("_m").alias("v")) \
        .unionByName(m.select("u", F.col("_m").alias("v")))
    return _undirected(out)


def _fingerprint(e: DataFrame):
    return e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex`` and ``label``, the smallest vertex of its component, for every vertex with an edge.

    ``edges`` has columns ``u`` and ``v`` of one type. Alternating large-star and
    small-star steps (Kiveris et al., 2014) turn every component into a star
    around its smallest vertex in O(log^2 n) rounds, however long its chains
    are; the edge count never grows beyond the input's. Each round is written with
    a reliable checkpoint, so lineage stays short, and the rounds end when one
    changes nothing.
    """
    e = materialise(_undirected(edges))
    before = None
    while (now := _fingerprint(e)) != before:
        before = now
        e = materialise(_small_star(_large_star(e)))
    return e.groupBy("u").agg(F.min("v").alias("v")).select(
        F.col("u").alias("vertex"), F.least("u", "v").alias("label"))
