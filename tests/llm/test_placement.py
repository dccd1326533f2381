"""Shard placement: even shares, few moves, and the same answer for the same key."""

from __future__ import annotations

from collections import Counter

import pytest

from isoframe.llm import placement


def test_shares_are_even_and_few_slots_move():
    shards = [f"s{i}" for i in range(50)]
    before, after = placement.fill_slots(shards, 10_007), placement.fill_slots(shards[:-1], 10_007)
    sizes = Counter(before).values()
    assert max(sizes) - min(sizes) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 49)
    assert moved < 0.05 * 10_007
    with pytest.raises(ValueError):
        placement.fill_slots(["a", "a"])


def test_rows_are_placed_by_key(spark, odd):
    rows = placement.document_shards(spark, odd)
    assert rows.count() == rows.select("doc_id").distinct().count() == 1000
    frame = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d")], "key LONG, shard STRING")
    placed = placement.place(frame, "key", ["x", "y", "z"], 101).collect()
    owners = placement.fill_slots(["x", "y", "z"], 101)
    assert len(placed) == 4 and all(r.shard == "xyz"[owners[r.slot]] for r in placed)
    assert len({(r.key, r.slot) for r in placed}) == 2
    assert placement.place(frame.where("false"), "key", ["x"], 3).count() == 0
