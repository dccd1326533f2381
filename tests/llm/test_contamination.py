"""Benchmark matches against a word-by-word search."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from isoframe.llm import contamination as c

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def brute(text, items, window):
    """(n_words, n_hit, ids of the items found), trying every window at every place."""
    words = WORD.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for item_id, item in items:
        item_words = WORD.findall((item or "").translate(LOWER))
        size = min(window, len(item_words))
        windows = {tuple(item_words[i:i + size]) for i in range(len(item_words) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(words), len(hit), ",".join(sorted(found))


def made_up():
    """Texts over a tiny vocabulary, so that matches overlap, repeat and touch the ends."""
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "B", "c1", "é"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([3, 5, 8, 12, 1, 20])] + [(6, ""), (7, None), (10, "zz, Zz")]
    docs = [(i, text(rng.randrange(60))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "..."), (63, "zz zz"), (63, "zz zz"), (None, items[5][1] * 3)]
    return docs, items


@pytest.mark.parametrize("block_words", [c.BLOCK_WORDS, 30])
def test_matches_equal_a_word_by_word_search(spark, block_words):
    docs, items = made_up()
    frame = spark.createDataFrame(docs, "doc_id LONG, text STRING").selectExpr("*", "1 AS n_hit")
    found = c.find_matches(frame, spark.createDataFrame(items, "item_id LONG, text STRING"), 5, block_words).collect()
    got = sorted((str(r.document.doc_id), r.n_words, r.n_hit, ",".join(sorted({m.item_id for m in r.matches})))
                 for r in found)
    assert got == sorted((str(d), *brute(t, items, 5)) for d, t in docs)
    item_text = dict(items)
    for row in found:
        words = WORD.findall((row.document.text or "").translate(LOWER))
        for m in row.matches:
            source = WORD.findall(item_text[int(m.item_id)].translate(LOWER))
            assert words[m.start:m.start + m.length] == source[m.item_start:m.item_start + m.length]


def test_suffix_array_orders_suffixes():
    rng = np.random.default_rng(3)
    words = np.append(rng.integers(1, 4, 400), 0).astype(np.uint64)
    got = c.suffix_array(words)
    assert sorted(got) == list(range(len(words)))
    suffixes = [words[i:].tolist() for i in got]
    assert suffixes == sorted(suffixes)


def test_removal_keeps_the_columns_of_clean_documents(spark):
    docs, items = made_up()
    frame = spark.createDataFrame(docs, "doc_id LONG, text STRING").selectExpr("doc_id", "text", "'x' AS matches")
    kept = c.remove_contaminated(frame, spark.createDataFrame(items, "item_id LONG, text STRING"), window=5, percent=50)
    assert kept.columns == frame.columns
    want = [d for d in docs for n, h, _ in [brute(d[1], items, 5)] if not (h and 2 * h >= n)]
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, want))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id LONG, text STRING")
    items = spark.createDataFrame([], "item_id LONG, text STRING")
    assert c.find_matches(none, items).count() == 0
    assert [r.n_hit for r in c.find_matches(spark.createDataFrame([(1, "a b")], none.schema), items).collect()] == [0]


def test_report_of_whole_tables(spark, odd):
    rows = c.benchmark_contamination(spark, odd).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()}
    items = [(r.item_id, r.text) for r in spark.read.parquet(os.path.join(odd, "benchmark.parquet")).collect()]
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in rows[:150] + [r for r in rows if r.n_hit]:
        words, hit, found = brute(texts[r.doc_id], items, 13)
        assert (r.n_words, r.n_hit, r.items_sha256) == (words, hit, hashlib.sha256(found.encode()).hexdigest())
        assert r.contaminated == (hit > 0 and 20 * hit >= words)
