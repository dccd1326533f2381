"""Exact duplicates against grouping whole texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from isoframe.llm import chunk_dedup


def brute(rows):
    """Rows of the answer, from a dictionary of whole normalised texts."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return sorted((d, min(members)[1], len(members), d == min(members)[1], hashlib.sha256(norm.encode()).hexdigest())
                  for norm, members in groups.items() for _, d in members)


def made_up():
    rng = random.Random(2)
    base = ["".join(rng.choice("enrst aé\n") for _ in range(n)) for n in (0, 5, 1500, 9000, 40_000)]
    base += ["ab" * 4000, "ab" * 4000 + "c"]
    rows = [(i, rng.choice(base).replace(" ", rng.choice([" ", "  ", "\t"]))) for i in range(60)]
    return rows + [(60, None), (61, " \n"), (62, "\xa0")]


@pytest.mark.parametrize("chunk_hash", [F.xxhash64, lambda c: F.char_length(c) % 3], ids=["usual", "ambiguous"])
def test_groups_equal_those_of_whole_texts(spark, chunk_hash):
    rows = made_up()
    frame = spark.createDataFrame(rows, "doc_id LONG, text STRING").selectExpr("*", "0 AS kept", "1 AS norm")
    got = chunk_dedup.exact_duplicates(frame, chunk_hash)
    assert sorted(map(tuple, got.collect())) == brute(rows)


def test_dropping_keeps_one_row_of_each_group(spark):
    rows = made_up()
    frame = spark.createDataFrame(rows, "doc_id LONG, text STRING").selectExpr("text", "doc_id", "0 AS kept")
    kept = chunk_dedup.drop_exact_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in brute(rows) if r[3])


@pytest.mark.parametrize("row_id", [None, "row_id"])
def test_dropping_decides_by_row(spark, row_id):
    rows = [(5, "one text"), (5, "one text"), (7, "one text"), (None, "one text"), (None, "no id"), (None, "no id"),
            (7, "only here"), (3, "two"), (2, "t wo")]
    frame = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id LONG, text STRING, row_id LONG")
    kept = chunk_dedup.drop_exact_duplicates(frame, row_id)
    assert kept.columns == frame.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(5, "one text"), (None, "no id"), (7, "only here"), (2, "t wo")}
    assert kept.count() == 4


def test_whole_tables(spark, odd):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()]
    assert sorted(map(tuple, chunk_dedup.document_duplicates(spark, odd).collect())) == brute(rows)


def test_empty_table(spark):
    assert chunk_dedup.exact_duplicates(spark.createDataFrame([], "doc_id LONG, text STRING")).count() == 0
