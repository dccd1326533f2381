"""A manifest that proves every row of a dataset: Merkle trees of digests with a fixed fanout.

Rows are leaves. The leaves of a group (such as a source) stand in the order of a key, and
every ``FANOUT`` neighbours become one node above them until one is left, the group's subroot.
The subroots, in the order of their groups, become the root in the same way.

A level is made by a pivot: conditional aggregates spread the children of a node over one
column per slot. All columns together give the node's digest; all but a child's own column
are its siblings. A row's siblings from its level up to the root are its proof, with which
anyone who holds the root can check the row without the rest of the dataset.

Places within a group come from a sort by ranges and the counts of each range, so a group that
holds most rows is spread over many tasks. Texts are read once; only digests are shuffled.

A null group is a group of its own, which comes first. Null fields are told apart from empty
ones. Rows with equal keys follow each other in the order of their digests, and repeated rows
are leaves of their own. The time for a row grows with its length alone. An empty dataset has
no rows and no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isoframe.session import stored

FANOUT = 16
_ROW_BITS = 33            # monotonically_increasing_id keeps the row number in these bits


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or ``-`` for null."""
    fields = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]), 256)


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` (``tree``, ``key``, ``digest``, ...) with their ``place`` in their tree and its ``size``."""
    order = ["tree", "key", "digest"]
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("_at", F.monotonically_increasing_id()), "leaves") \
        .withColumn("_range", F.shiftright("_at", _ROW_BITS))
    ranges = rows.groupBy("tree", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy("tree").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("tree", "_range", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_rows").over(Window.partitionBy("tree")).alias("size"))
    return rows.join(ranges, ["tree", "_range"]).withColumn("place", F.col("_at") + F.col("_shift")) \
        .drop("_at", "_range", "_shift", "key")


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The nodes of all trees, level by level from the leaves up; a tree ends where its ``size`` is 1."""
    levels, most = [leaves], leaves.agg(F.max("size")).first()[0] or 1
    slot = F.col("place") % fanout
    while most > 1:
        children = [F.max(F.when(slot == i, F.col("digest"))).alias(f"slot{i}") for i in range(fanout)]
        names = [f"slot{i}" for i in range(fanout)]
        nodes = levels[-1].where("size > 1") \
            .groupBy("tree", F.ceil(F.col("size") / fanout).alias("size"), F.floor(F.col("place") / fanout).alias("place")) \
            .agg(*children)
        levels.append(stored(nodes.select(
            "tree", "size", "place", F.sha2(F.concat_ws("", *names), 256).alias("digest"), F.struct(*names).alias("slots")), "nodes"))
        most = -(-most // fanout)
    return levels


def _siblings(slot: Column, fanout: int) -> Column:
    """The digests before and after a child's own slot."""
    def joined(wanted):
        return F.concat_ws("", *[F.when(wanted(i), F.col(f"_slots.slot{i}")) for i in range(fanout)])
    return F.struct(joined(lambda i: slot > i).alias("left"), joined(lambda i: slot < i).alias("right"))


def _proofs(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The leaves with their proofs; ``tops`` has the proof of every tree's top and what else holds for the tree."""
    known, common = None, [c for c in tops.columns if c != "tree"]
    for level in reversed(levels):
        here = level.where("size = 1").join(tops, "tree")
        if known is not None:
            parents = known.select("tree", F.col("place").alias("_up"), F.col("slots").alias("_slots"), *common)
            below = level.where("size > 1").withColumn("_up", F.floor(F.col("place") / fanout)).join(parents, ["tree", "_up"])
            proof = F.concat(F.array(_siblings(F.col("place") % fanout, fanout)), "proof")
            here = here.unionByName(below.withColumn("proof", proof).drop("_up", "_slots"))
        known = here
    return known


def prove(rows: DataFrame, group: str, key: str, digest: str, fanout: int = FANOUT) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``, the digests left and right of each node on the way to the root.

    ``digest`` names the column with the rows' digests (see ``row_digest``); the other columns stay.
    """
    leaves = _placed(stored(rows.select(
        F.struct(F.col(group).alias("name")).alias("tree"), F.struct(F.col(key).alias("value")).alias("key"),
        F.col(digest).alias("digest"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")), "digests"))
    leaves = stored(leaves, "placed")
    levels = _levels(leaves, fanout)
    subroots = levels[0].where("size = 1").select("tree", "digest")
    for level in levels[1:]:
        subroots = subroots.unionByName(level.where("size = 1").select("tree", "digest"))
    upper = _levels(stored(_placed(subroots.select(
        F.struct(F.lit(0).alias("name")).alias("tree"), F.col("tree").alias("key"), "digest", F.col("tree").alias("group"))), "placed"), fanout)
    no_proof = F.array().cast("array<struct<left: string, right: string>>")
    root = upper[-1].select("tree", F.col("digest").alias("root"), no_proof.alias("proof"))
    tops = stored(_proofs(upper, root, fanout).select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"), "subroots")
    return _proofs(levels, tops, fanout).select("row.*", "subroot", "root", "proof")


def folded_root(digest: str | Column, proof: str | Column = "proof") -> Column:
    """The root that a row's digest leads to through its proof: the true one only if the row is unchanged."""
    return F.aggregate(proof, F.col(digest) if isinstance(digest, str) else digest,
                       lambda below, level: F.sha2(F.concat(level["left"], below, level["right"]), 256))


def proof_digest(proof: str | Column = "proof") -> Column:
    """SHA-256 of all digests of a proof, from the leaf's level up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)
