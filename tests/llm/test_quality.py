"""The quality model: held-out accuracy, odd rows, and the fit of small cases."""

from __future__ import annotations

import os

import numpy as np

from isoframe.llm import quality


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(os.path.join(root, "labels.parquet")).where("quality IS NOT NULL")
    rows = quality.document_quality(spark, root).where("held_out").join(labels, "doc_id").collect()
    score, good = np.array([r.score for r in rows]), np.array([r.quality == 1 for r in rows])
    above = (score[good][:, None] > score[~good]).mean()
    assert above > 0.99 and ((score >= 0.7) == good).mean() > 0.97


def made_up(spark):
    """Good texts are plain, bad ones shout; some rows lack text or label."""
    rows = [(i, f"some plain words number {i}", 1) for i in range(40)] + [(i + 50, f"BUY!! NOW!! {i}", 0) for i in range(20)]
    return spark.createDataFrame(rows + [(90, None, 1), (91, "x", None), (92, "", 0), (1, "some plain words number 1", 1)],
                                 "doc_id LONG, text STRING, label INT")


def test_small_case_and_odd_rows(spark):
    model = quality.train(made_up(spark))
    rows = spark.createDataFrame([(1, "other plain words"), (2, "LOOK!! HERE!!"), (3, None), (3, None), (None, "")],
                                 "doc_id LONG, text STRING").selectExpr("*", "0 AS score")
    scores = {r.doc_id: r.score for r in quality.score_quality(rows, model).collect()}
    assert scores[1] > 0.5 > scores[2] and scores[3] == scores[None] and 0 < scores[3] < 1
    kept = quality.keep_good(rows, model, scores[1])
    assert kept.columns == rows.columns and 1 in {r.doc_id for r in kept.collect()} and kept.where("doc_id = 2").isEmpty()


def test_without_labels_and_without_rows(spark):
    model = quality.train(made_up(spark).where("label IS NULL"))
    assert [r.score for r in quality.score_quality(made_up(spark).limit(1), model).collect()] == [0.5]
    assert quality.score_quality(made_up(spark).where("false"), model).count() == 0


def test_sample_is_bounded_and_the_same_in_every_run(spark):
    labels = spark.range(20_000).selectExpr("id AS doc_id", "CAST(id % 2 AS INT) AS label")
    first = quality.sampled(labels, 500)
    assert 400 < first.count() < 600 and first.exceptAll(quality.sampled(labels.repartition(7), 500)).isEmpty()
    assert quality.sampled(labels.unionByName(spark.sql("SELECT 1L AS doc_id, CAST(NULL AS INT) AS label"))).where("label IS NULL").isEmpty()
