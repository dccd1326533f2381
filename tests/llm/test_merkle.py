"""Merkle manifests against a plain tree over the same rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from isoframe.llm import merkle

SCHEMA = "doc_id BIGINT, source STRING, text STRING, tree STRING"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes, fanout):
    """The top of a list of digests and, per digest, its siblings level by level."""
    proofs, above = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        for i, at in enumerate(above):
            run = runs[at // fanout]
            proofs[i] += "".join(run[:at % fanout] + run[at % fanout + 1:])
            above[i] = at // fanout
        nodes = [sha("".join(run)) for run in runs]
    return nodes[0], proofs


def expected(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], sha("".join(map(field, row)))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = {name: climb([leaf for _, leaf in sorted(groups[name])], fanout) for name in names}
    root, upper = climb([tops[name][0] for name in names], fanout)
    return sorted((doc_id, leaf, tops[name][0], root, sha(tops[name][1][i] + upper[n]), root)
                  for n, name in enumerate(names) for i, (doc_id, leaf) in enumerate(sorted(groups[name])))


def proved(spark, rows, fanout):
    docs = spark.createDataFrame(rows, SCHEMA)
    leaves = docs.withColumn("leaf", merkle.row_digest(*docs.columns))
    return merkle.prove(leaves, "source", "doc_id", "leaf", fanout)


def test_matches_plain_tree(spark):
    rows = [(i, "hot", f"text {i}", "x") for i in range(70)] + [(100 + i, f"s{i}", None, None) for i in range(5)] \
        + [(200, None, "", "é"), (201, None, "-", None), (202, "S", "long " * 50_000, None), (203, "", "a", "b")]
    got = proved(spark, rows, 4).select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest().alias("p"), merkle.folded_root("leaf").alias("f"))
    assert sorted(map(tuple, got.collect())) == expected(rows, 4)


@pytest.mark.parametrize("n", [1, 16, 17, 257])
def test_one_group(spark, n):
    rows = [(i, "only", f"text {i}", None) for i in range(n)]
    got = proved(spark, rows, 16).select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest().alias("p"), merkle.folded_root("leaf").alias("f"))
    assert sorted(map(tuple, got.collect())) == expected(rows, 16)


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = [(1, "a", "same", None)] * 5 + [(2, "a", "other", None)]
    got = proved(spark, rows, 4).select(merkle.folded_root("leaf").alias("folded"), "root").collect()
    assert len(got) == 6 and all(r.folded == r.root for r in got)


def test_changed_row_leads_elsewhere(spark):
    rows = [(i, "a", f"Text {i}", None) for i in range(20)]
    changed = F.when(F.col("doc_id") == 7, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf"))
    got = proved(spark, rows, 4).select("doc_id", (merkle.folded_root(changed) == F.col("root")).alias("fits")).collect()
    assert [r.doc_id for r in got if not r.fits] == [7]


def test_no_rows(spark):
    assert proved(spark, [], 16).collect() == []
