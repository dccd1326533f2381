"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

from isoframe.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def all_scores(docs, queries, top=10):
    counts = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    filled = [c for _, c in counts if c]
    total = sum(sum(c.values()) for c in filled)
    held = Counter(w for c in filled for w in c)
    out = []
    for name, text in queries:
        scores = []
        for doc_id, c in counts:
            if c:
                m = 10 + 90 * sum(c.values()) * len(filled) // total
                weight = {w: math.floor(1000 * math.log((2 * len(filled) + 2) / (2 * held[w] + 1))) for w in set(words(text))}
                scores.append((-sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in weight), doc_id))
        out += [(name, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(x for x in scores if x[0] < 0)[:top], 1)]
    return sorted(out, key=str)


def search(spark, docs, queries, **options):
    got = ranked_search.search(spark.createDataFrame(docs, "doc_id BIGINT, text STRING, query_id STRING, score STRING"),
                               spark.createDataFrame(queries, "item_id STRING, text STRING"), **options)
    assert got.columns == ["query_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, got.collect()), key=str)


def made_up(rng, n):
    return " ".join(rng.choice(["The", "of", "é", "x"] + [f"w{int(rng.paretovariate(0.6))}" for _ in range(9)]) for _ in range(n))


def test_equals_scoring_every_document(spark):
    rng = random.Random(5)
    docs = [(i, made_up(rng, rng.choice([1, 5, 40, 300]))) for i in range(400)]
    docs += [(400 + i, docs[7][1]) for i in range(30)] + [(500, None), (501, ""), (502, "- . !"), (503, made_up(rng, 60_000))]
    queries = [(f"q{i}", made_up(rng, 12)) for i in range(20)] + [("copy", docs[7][1]), ("none", None), ("rare", "nowhere")]
    rows = [(*d, "a", "b") for d in docs]
    expected = all_scores(docs, queries)
    assert search(spark, rows, queries) == expected
    assert search(spark, rows, queries, block_words=500) == expected      # many blocks of queries


def test_repeated_and_unnamed_rows(spark):
    docs = [(1, "red fox"), (1, "red fox"), (2, "red"), (None, "red fox"), (3, "blue")]
    got = search(spark, [(*d, None, None) for d in docs], [("q", "red"), ("q", "fox"), (None, "blue")])
    assert [(q, d) for q, _, d, _ in got] == [("q", 1), ("q", 2), (None, 3)]


def test_empty_tables(spark):
    assert search(spark, [], [("q", "red")]) == []
    assert search(spark, [(1, "red", None, None)], []) == []
    assert search(spark, [(1, None, None, None)], [("q", "red")]) == []
