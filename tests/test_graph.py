"""Connected components on long chains and repeated edges."""

from __future__ import annotations

import random

from isoframe.functions import graph
from isoframe.functions.graph import connected_components


def test_components_of_long_chains(spark):
    order = [f"i{j:04d}" for j in range(300)]
    random.Random(1).shuffle(order)
    chains = order[:150], order[150:299]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    got = connected_components(spark.createDataFrame(edges + edges[:9], "u STRING, v STRING")).collect()
    assert sorted(map(tuple, got)) == sorted((v, min(chain)) for chain in chains for v in chain)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "u LONG, v LONG")).count() == 0


def test_rounds_copy_no_table_to_every_executor(spark):
    edges = graph._undirected(spark.createDataFrame([("a", "b"), ("b", "c"), ("d", "e")], "u STRING, v STRING"))
    for step in (graph._large_star, graph._small_star):
        done = step(edges)
        done.collect()
        plan = done._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
