"""Manifest, id-list and metadata readers on small files written by the test.

The ids, paths and specimen records below are made up for the test.
"""

import os
import tempfile

import pytest

from isoframe.sources import text_tables as R


def _file(name, text):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(d, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_manifest_keeps_text_keys_and_nulls_empty_fields(spark):
    path = _file("m.tsv", "007\t/d/007/contigs.fa\t/d/007/r1.fq.gz\t/d/007/r2.fq.gz\r\n"
                          "14E7\t\t/d/14E7/r1.fq.gz\t\n\n2021-0004567-2\t/d/x.fa\t\t\n")
    got = sorted(tuple(r) for r in R.read_manifest(spark, path).collect())
    assert got == [("007", "/d/007/contigs.fa", "/d/007/r1.fq.gz", "/d/007/r2.fq.gz"),
                   ("14E7", None, "/d/14E7/r1.fq.gz", None),
                   ("2021-0004567-2", "/d/x.fa", None, None)]


def test_manifest_reports_true_width(spark):
    path = _file("m.tsv", "a\tb\tc\td\nbad\tonly\n")
    with pytest.raises(R.ManifestWidthError, match=r"m.tsv:2 has 2"):
        R.read_manifest(spark, path)


def test_isolate_ids_distinct_and_trimmed(spark):
    path = _file("ids.txt", "007  \n\n14E7\n007\n  2021-1\n")
    assert sorted(r.isolate for r in R.read_isolate_ids(spark, path).collect()) == ["  2021-1", "007", "14E7"]
    path = _file("ids2.txt", "007 14E7\t007\n2021-1\n")
    assert sorted(r.isolate for r in R.read_isolate_ids(spark, path, whitespace=True).collect()) == \
        ["007", "14E7", "2021-1"]


def test_metadata_skips_leading_lines_and_keeps_keys_text(spark):
    path = _file("meta.csv", "exported 2024-06-01\nby lab system\nkey,site,notes\n"
                             "0012,north,\"a, quoted note\"\n2021-0004567,south,\n")
    df = R.read_metadata_table(spark, path, sep=",", skip_rows=2, key="sample_key")
    assert df.columns == ["sample_key", "site", "notes"]
    assert sorted(tuple(r) for r in df.collect()) == [("0012", "north", "a, quoted note"),
                                                      ("2021-0004567", "south", None)]
    tab = _file("meta.tsv", "key\tsite\n007\teast\n")
    assert [tuple(r) for r in R.read_metadata_table(spark, tab, sep="\t").collect()] == [("007", "east")]


def test_metadata_fields_may_hold_line_breaks(spark):
    path = _file("meta.csv", "exported 2024-06-01\n\nkey,site,notes\n007,north,\"first line\nsecond, \"\"quoted\"\" line\"\n008,,x\n")
    df = R.read_metadata_table(spark, path, skip_rows=2)
    assert sorted(map(tuple, df.collect())) == [("007", "north", 'first line\nsecond, "quoted" line'), ("008", None, "x")]
