"""Score text quality with naive Bayes features in a linear support vector machine.

A text is the set of its n-grams, hashed to ``BUCKETS`` features. Each feature is
scaled by the log of how much more often it occurs in good than in bad labelled
texts. On the texts so scaled, dual coordinate descent fits a linear model with
hinge loss, and a logistic curve fitted on labelled texts set aside turns its
margins into scores from 0 to 1.

The model is fitted on the driver on about ``SAMPLE`` labelled texts at most. They are chosen
among the labels by a hash of their ids, so the labels that are broadcast to the texts are few
however many there are. Scoring needs one array of weights and moves no text.

A null text is an empty one, without features, and gets the score of the
constant term. Rows whose label is null are not learnt from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isoframe.llm.words import BLANK_SEPARATED, row_slices, text_bytes, word_hashes, word_spans
from isoframe.sources.tables import table_path

BUCKETS = 1 << 17
#: Most labelled texts that a model is fitted on.
SAMPLE = 10_000
THRESHOLD = 0.7
SMOOTHING = 1.0
COST = 1.0
EPOCHS = 20

# Letters by kind, so that an n-gram can tell how a word is written whatever it says.
_SHAPE = np.array([ord("A") if 65 <= b <= 90 else ord("a") if chr(b).islower() or b > 127 else ord("0") if 48 <= b <= 57
                   else b for b in range(256)], dtype=np.uint32)


def _features(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The distinct features of one text: runs of 3 bytes, of 5 letter kinds, and how 4 words repeat."""
    flags = np.zeros(BUCKETS, dtype=bool)
    for letters, n, seed in ((data.astype(np.uint32), 3, 1), (_SHAPE[data], 5, 2)):
        size = len(data) - n + 1
        if size > 0:
            grams = np.full(size, seed, dtype=np.uint32)
            for i in range(n):
                grams = (grams ^ letters[i:i + size]) * np.uint32(0x9E3779B1)
                grams ^= grams >> np.uint32(15)
            flags[grams % np.uint32(BUCKETS - 8)] = True
    again = words[1:] == words[:-1]
    if len(again) > 2:
        flags[BUCKETS - 8 + again[2:] * 4 + again[1:-1] * 2 + again[:-2]] = True
    return np.flatnonzero(flags)


def text_features(column):
    """The feature numbers of each text of a column."""
    for first, last in row_slices(column):
        data, offsets = text_bytes(column.slice(first, last - first))
        starts, ends, counts = word_spans(data, offsets, BLANK_SEPARATED)
        words = word_hashes(data, starts, ends)
        for row in range(last - first):
            yield _features(data[offsets[row]:offsets[row + 1]], words[counts[row]:counts[row + 1]])


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per feature, the log of its share in good over its share in bad texts."""
    counts = np.full((2, BUCKETS), SMOOTHING)
    for found, label in zip(texts, good.astype(int)):
        counts[label, found] += 1
    bad, good = np.log(counts) - np.log(counts.sum(axis=1, keepdims=True))
    return good - bad


def _scaled(found: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios[found]
    return values / max(np.sqrt(values @ values), 1e-9)


def fit_margins(texts: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and constant term of the least regularised hinge loss, by dual coordinate descent."""
    signs, rng = np.where(good, 1.0, -1.0), np.random.default_rng(0)
    values = [_scaled(found, ratios) for found in texts]
    weights, constant, duals = np.zeros(BUCKETS), 0.0, np.zeros(len(texts))
    for _ in range(EPOCHS):
        for i in rng.permutation(len(texts)):
            slope = signs[i] * (weights[texts[i]] @ values[i] + constant) - 1
            step = min(max(duals[i] - slope / 2, 0.0), COST) - duals[i]      # each scaled text has length 1, the constant 1
            if step:
                duals[i] += step
                weights[texts[i]] += step * signs[i] * values[i]
                constant += step * signs[i]
    return weights, constant


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to scores, by Newton's method."""
    targets = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    inputs, curve = np.stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        scores = 1 / (1 + np.exp(-curve @ inputs))
        steep = (inputs * (scores * (1 - scores))) @ inputs.T + 1e-3 * np.eye(2)
        curve -= np.linalg.solve(steep, inputs @ (scores - targets) + 1e-3 * curve)
    return max(curve[0], 0.0), curve[1]


class QualityModel:
    """Log ratios and the fitted line and curve; ``score`` works on a column of texts."""

    def __init__(self, ratios, weights, constant, curve):
        self.ratios, self.weights, self.constant, self.curve = ratios, weights, constant, curve

    def margins(self, texts) -> np.ndarray:
        return np.array([self.weights[found] @ _scaled(found, self.ratios) + self.constant for found in texts])

    def score(self, column) -> np.ndarray:
        return 1 / (1 + np.exp(-self.curve[0] * self.margins(text_features(column)) - self.curve[1]))


def sampled(labels: DataFrame, most: int = SAMPLE) -> DataFrame:
    """About ``most`` of the ``labels`` (``doc_id``, ``label`` 1 for good and 0 for bad), the same ones in every run."""
    labels = labels.where("label IN (0, 1)")
    share = int(min(1.0, most / max(labels.count(), 1)) * (1 << 20))
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share)


def train(labelled: DataFrame) -> QualityModel:
    """Fit a model to ``labelled`` (``doc_id``, ``text``, ``label``), all of which goes to the driver as features."""
    def extract(batches):
        for batch in batches:
            found = pa.array([f.astype(np.int32) for f in text_features(batch.column(0))], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([found, batch.column(1), batch.column(2)], names=["features", "label", "place"])

    rows = labelled.where("label IN (0, 1)").select("text", F.col("label").cast("int"), F.xxhash64("doc_id", "text")) \
        .mapInArrow(extract, "features ARRAY<INT>, label INT, place BIGINT").toArrow().sort_by("place")
    texts = [row.values.to_numpy() for row in rows.column("features")]
    good = rows.column("label").to_numpy() == 1
    aside = np.arange(len(texts)) % 5 == 0
    ratios = log_count_ratios(texts, good)
    weights, constant = fit_margins([t for t, a in zip(texts, aside) if not a], good[~aside], ratios)
    model = QualityModel(ratios, weights, constant, (0.0, 0.0))
    model.curve = fit_curve(model.margins(t for t, a in zip(texts, aside) if a), good[aside])
    return model


def _with_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``document`` (a struct of the columns of ``docs``) and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = ["text"] + [c for c in docs.columns if c != "text"]
    nested = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("document"))

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shared.value.score(batch.column(0).field("text")), pa.float64())],
                names=["document", "score"])

    return nested.mapInArrow(score, f"document {nested.schema['document'].dataType.simpleString()}, score DOUBLE")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``; higher is better."""
    return _with_scores(docs.select("doc_id", "text"), model).select(F.col("document.doc_id").alias("doc_id"), "score")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that are as likely good as ``least`` says, with their own columns."""
    return _with_scores(docs, model).where(F.col("score") >= least).select(
        *[F.col("document").getField(c).alias(c) for c in docs.columns])


def is_held_out() -> Column:
    """A quarter of the documents, never learnt from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def quality_model(spark: SparkSession, root: str) -> QualityModel:
    """A model of a sample of the labelled documents that are not held out."""
    labels = spark.read.parquet(table_path(root, "labels")).select("doc_id", F.col("quality").alias("label"))
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return train(docs.join(F.broadcast(sampled(labels.where(~is_held_out()))), "doc_id"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, with a prediction at ``THRESHOLD``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return score_quality(docs, quality_model(spark, root)).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
