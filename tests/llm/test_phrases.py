"""Phrase fingerprints against plain phrase sets."""

import random
import re

from isoframe.llm import phrases

def units(text):
    """Words with what follows them; marks before the first word are a unit of their own."""
    return re.findall(r"^[\x00-/:-@\[-`{-\x7f]+|(?:[ࠀ-\U0010FFFF][0-9A-Za-z\x80-߿]*|[0-9A-Za-z\x80-߿]+)[\x00-/:-@\[-`{-\x7f]*", text)


def phrase_set(text):
    known, run = set(), ()
    for unit in units(text):
        run += (unit,)
        if run not in known:
            known.add(run)
            run = ()
    return {"".join(run) for run in known}


def fingerprints(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "n INT, text STRING").select("n", phrases.fingerprint("text").alias("f"))
    return [r.f for r in df.orderBy("n").collect()]


def likenesses(spark, pairs):
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "n INT, a STRING, b STRING")
    df = df.select("n", phrases.fingerprint("a").alias("a"), phrases.fingerprint("b").alias("b"))
    return [r.l for r in df.select("n", phrases.likeness("a", "b").alias("l")).orderBy("n").collect()]


def made_up(rng, n):
    return " ".join(rng.choice(["the", "of", "été,", "Fox", "文字列"]) + str(int(rng.paretovariate(0.5))) for _ in range(n))


def test_phrases_are_new_runs_in_order():
    rng = random.Random(1)
    for n, letters in [(0, 1), (1, 1), (9, 1), (500, 3), (5000, 200)]:
        row = [rng.randrange(letters) for _ in range(n)]
        ends = phrases.phrase_ends(row)
        runs = [tuple(row[a:b]) for a, b in zip([0, *ends], ends)]
        assert len(set(runs)) == len(runs)
        assert all(len(run) == 1 or run[:-1] in runs[:i] for i, run in enumerate(runs))
        assert tuple(row[ends[-1] if ends else 0:]) in {(), *runs}


def test_new_dictionary_when_full():
    ends = phrases.phrase_ends([1] * 1000, most_phrases=10)
    assert max(b - a for a, b in zip([0, *ends], ends)) == 10 and ends[-1] > 900


def test_likeness_estimates_shared_phrases(spark):
    rng = random.Random(2)
    texts = [made_up(rng, 800) for _ in range(20)]
    pairs = [(a, a[:int(len(a) * rng.random())] + b) for a, b in zip(texts, texts[1:])]
    errors = []
    for (a, b), got in zip(pairs, likenesses(spark, pairs)):
        x, y = phrase_set(a), phrase_set(b)
        errors.append(got - len(x & y) / len(x | y))
    assert max(map(abs, errors)) < 0.2 and abs(sum(errors) / len(errors)) < 0.04


def test_odd_texts(spark):
    long = "x" * 3_000_000 + " y" * 1_000_000
    assert likenesses(spark, [("same é", "same é"), ("", None), ("", "!"), ("a", "b"), (long, long)]) == [1, 1, 0, 0, 1]
    a, b, c, d = fingerprints(spark, ["Text", "text", None, ""])
    assert a != b and c == d and len(a) == 4 * phrases.BINS
    assert fingerprints(spark, []) == []


def test_missing_fingerprint(spark):
    df = spark.createDataFrame([(None, "00" * 256), ("00" * 256, "00" * 256)], "a STRING, b STRING")
    assert [r[0] for r in df.select(phrases.likeness("a", "b")).collect()] == [None, 1.0]
