"""Near duplicates against comparing all pairs of sets."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from isoframe.llm import signature_tree as st

LOWER = {i: i + 32 for i in range(65, 91)}


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))} if words else set()


def brute(rows, k, percent):
    """(doc_id, n_shingles, component_id) by comparing every pair."""
    sets = {d: shingles(t, k) for d, t in rows}
    label = {d: d for d in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {d: low if c == high else c for d, c in label.items()}
    return sorted((d, len(sets[d]), label[d]) for d, _ in rows)


def made_up(n=150, seed=4):
    """Families of edited copies around the threshold, chains, short texts and exact copies."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghijklmnop") + rng.choice("xyz")
    rows = []
    for _ in range(n // 10):
        text = [word() for _ in range(rng.choice([3, 6, 9, 40, 90]))]
        for _ in range(10):
            rows.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = word()
    rows += ["", None, " \n", "a", "A", "a b", "b a"]
    return list(enumerate(rows))


@pytest.mark.parametrize("tree_docs", [2048, 20])
def test_components_equal_comparing_all_pairs(spark, monkeypatch, tree_docs):
    monkeypatch.setattr(st, "TREE_DOCS", tree_docs)
    monkeypatch.setattr(st, "CARRIED_DOCS", tree_docs)
    rows = made_up()
    if tree_docs < 2048:     # one family that needs several trees
        rng = random.Random(9)
        base = [rng.choice("abcdefgh") + rng.choice("stuvwxyz") for _ in range(60)]
        for i in range(90):
            text = list(base)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(60)] = "new" + str(i)
            rows.append((1000 + i, " ".join(text)))
    frame = spark.createDataFrame(rows, "doc_id LONG, text STRING").selectExpr("*", "1 AS label", "2 AS component_id")
    got = st.near_duplicates(frame, words=4, percent=85)
    assert sorted(map(tuple, got.collect())) == brute(rows, 4, 85)


def test_walk_keeps_every_similar_pair():
    sets = [s for s in st.shingle_sets(pa.array([t for _, t in made_up(300)]), 4) if len(s)]
    tree = st.SignatureTree(sets, np.arange(len(sets)), 512)
    half, rest = st.SignatureTree(sets, np.arange(100), 512), st.SignatureTree(sets, np.arange(100, len(sets)), 512)
    similar = {(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets))
               if 100 * (both := len(np.intersect1d(sets[a], sets[b]))) >= 85 * (len(sets[a]) + len(sets[b]) - both)}
    pairs = {tuple(sorted(p)) for p in zip(*map(np.ndarray.tolist, st.candidate_pairs(tree, tree, 85)))}
    across = set(zip(*map(np.ndarray.tolist, st.candidate_pairs(half, rest, 85))))
    assert similar <= pairs and len(pairs) < len(sets) ** 2 / 4
    assert {p for p in similar if p[0] < 100 <= p[1]} <= across


def test_odd_rows_and_whole_tables(spark, odd):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()]
    assert sorted(map(tuple, st.document_near_duplicates(spark, odd).collect())) == brute(rows, 4, 85)


def test_rows_without_id_and_repeated_rows(spark):
    text = "one two three four five six seven"
    rows = [(None, text), (5, text), (5, text), (5, "other words"), (7, text), (3, None)]
    frame = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    got = sorted(map(str, map(tuple, st.near_duplicates(frame).collect())))
    assert got == sorted(map(str, [(None, 3, None), (5, 3, 5), (5, 3, 5), (5, 1, 5), (7, 3, 5), (3, 0, 3)]))
    kept = st.keep_one_of_each(frame).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(5, text), (5, "other words"), (3, None)]))
    nameless = spark.createDataFrame([(None, text), (None, text + " eight nine ten eleven"), (None, text)], frame.schema)
    assert sorted(r.text for r in st.keep_one_of_each(nameless).collect()) == sorted({r.text for r in nameless.collect()})


def test_long_copies_are_joined_when_the_first_tree_is_empty(spark, monkeypatch):
    monkeypatch.setattr(st, "TREE_SHINGLES", 80)         # four trees for three texts of 96 shingles
    ids = [r.id for r in spark.range(100).groupBy(F.expr("pmod(xxhash64(id), 4)").alias("tree")).agg(
        F.min("id").alias("id")).where("tree > 0").collect()]
    text = " ".join(f"word{i}" for i in range(99))
    frame = spark.createDataFrame([(i, f"{text} end{i}") for i in ids], "doc_id LONG, text STRING")
    assert sorted(map(tuple, st.near_duplicates(frame).collect())) == [(i, 96, min(ids)) for i in sorted(ids)]


def test_empty_table(spark):
    assert st.near_duplicates(spark.createDataFrame([], "doc_id LONG, text STRING")).count() == 0
