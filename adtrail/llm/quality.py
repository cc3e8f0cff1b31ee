"""Score texts for quality by regularised quadratic discriminant analysis.

A text is described by statistics of its characters, words and lines, shares as log-odds
and sizes as logarithms, so that each is roughly normal within a class.  Both classes get
a mean and a covariance of their own, the latter shrunk towards what the classes have in
common.  The score follows from the difference of the two log-densities.

Counts, sums and products of the statistics are all that training needs.  Spark adds them
up over every labelled text, so no sample is drawn.  Each text is read once, for its few
statistics, which then stand for it in training and scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.llm import hashing

# Kinds of characters whose share of a text counts.
KINDS = {
    "capital": [*range(65, 91)],
    "digit": [*range(48, 58)],
    "space": [9, 32],
    "line end": [10, 13],
    "stop": [33, 46, 63],
    "comma": [34, 39, 40, 41, 44, 45, 58, 59],
    "symbol": [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in "!.?\"'(),-:;"],
    "beyond ASCII": [*range(192, 256)],
}
LINES = np.zeros(256, bool)
LINES[[10, 13]] = True
# Weight of the covariance that both classes share, and of its diagonal, in each class's own.
SHARED, DIAGONAL = 0.2, 0.05
# Steps in which differences of log-densities are counted to calibrate scores.
STEP, FARTHEST = 0.5, 200.0


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between one offset and the next."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _distinct(owner: np.ndarray, values: np.ndarray, n_texts: int) -> np.ndarray:
    kept, _ = hashing.distinct_per_text(owner, values, n_texts)
    return np.bincount(kept, minlength=n_texts)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; null reads as empty."""
    data, offsets = hashing.text_bytes(texts)
    n, size = len(texts), np.diff(offsets)

    def odds(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log((part + 0.5) / (whole - part + 0.5))

    found = [np.log1p(size)]
    for codes in KINDS.values():
        member = np.zeros(256, bool)
        member[codes] = True
        found.append(odds(_per_text(member[data], offsets), size))
    sums = hashing.prefix_sums(data, hashing.BYTE_CODES)
    owner, starts, ends = hashing.word_bounds(data, offsets, hashing.SPACES)
    words = hashing.range_hash(sums, starts, ends)
    n_words = np.bincount(owner, minlength=n)
    lengths = (ends - starts).astype(float)
    mean = np.bincount(owner, lengths, n) / np.maximum(n_words, 1)
    spread = np.bincount(owner, lengths ** 2, n) / np.maximum(n_words, 1) - mean ** 2
    letters = np.ones(256, bool)
    letters[hashing.NON_LETTERS] = False
    found += [np.log1p(mean), np.log1p(np.maximum(spread, 0)),
              odds(np.bincount(owner[~letters[data[ends - 1]]], minlength=n), n_words),
              odds(_distinct(owner, words, n), n_words)]
    runs = hashing.shingles(owner, words, n, 3)
    found.append(odds(_distinct(*runs, n), np.bincount(runs[0], minlength=n)))
    owner, starts, ends = hashing.word_bounds(data, offsets, LINES)
    lines = hashing.range_hash(sums, starts, ends)
    found.append(odds(_distinct(owner, lines, n), np.bincount(owner, minlength=n)))
    return np.stack(found, 1)


@dataclass
class QualityModel:
    """For each class: mean, inverse Cholesky factor and log-determinant of its covariance."""

    means: np.ndarray
    factors: np.ndarray
    determinants: np.ndarray
    prior: float  # log-odds of class 1 before a text is seen
    scale: float = 1.0  # what the log-density difference is multiplied by
    constant: float | None = None  # the score of every text if there is nothing to tell apart

    def difference(self, rows: np.ndarray) -> np.ndarray:
        """How much more the log-density of class 1 is than that of class 0."""
        # Unlike a matrix product, einsum rounds a row alike wherever it stands in a batch.
        density = [-0.5 * (np.einsum("ij,kj->ik", rows - mean, factor) ** 2).sum(1) - 0.5 * determinant
                   for mean, factor, determinant in zip(
                       self.means, self.factors, self.determinants)]
        return density[1] - density[0]

    def score(self, rows: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(rows), self.constant)
        logit = self.scale * self.difference(rows) + self.prior
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _shrunk(own: np.ndarray, pooled: np.ndarray, n: float) -> np.ndarray:
    """A class's covariance, moved towards the pooled one the more, the fewer texts it has."""
    trust = (1 - SHARED - DIAGONAL) * n / (n + 5 * len(own))
    diagonal = np.diag(np.diag(pooled) + 1e-3)
    return trust * own + (1 - trust - DIAGONAL) * pooled + DIAGONAL * diagonal


def _calibrate(difference: np.ndarray, good: np.ndarray, bad: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the log-odds of class 1, from counts of texts by difference.

    Both classes weigh alike.  A few texts are taken as mislabelled, which keeps the slope
    finite where the classes don't overlap.
    """
    x = np.stack([difference / 10, np.ones(len(difference))], 1)
    weights = np.concatenate([good / good.sum(), bad / bad.sum()])
    doubt = [1 / (n.sum() + 2) for n in (good, bad)]
    target = np.repeat([1 - doubt[0], doubt[1]], len(difference))
    x, theta = np.concatenate([x, x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        curve = x.T @ (x * (weights * p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (weights * (target - p)) - 1e-6 * theta)
        theta += np.clip(step, -2, 2)
    return max(theta[0], 1e-3) / 10, theta[1]


def describe_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Put ``statistics``, an array of doubles, in place of each row's text.

    A null text reads as empty.  An existing column named statistics is replaced.
    """
    docs = docs.drop(*{"statistics"} - {text}).withColumnRenamed(text, "_text")
    kept = [f for f in docs.schema.fields if f.name != "_text"]
    schema = T.StructType([*kept, T.StructField("statistics", T.ArrayType(T.DoubleType()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in hashing.chunks(batches, "_text"):
            rows = text_statistics(part.column("_text"))
            packed = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1])
            yield pa.record_batch([*(part.column(f.name) for f in kept),
                                   packed.cast(pa.list_(pa.float64()))], names=schema.names)

    return docs.mapInArrow(describe, schema)


def _statistics(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("statistics").flatten()).reshape(batch.num_rows, -1)


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Learn from all rows of ``labelled``: statistics, and quality (0 or 1; others are left out).

    With texts of one class alone, or of none, there is nothing to tell apart, and every
    text gets the same score: the share of class 1, with one more text of each class.
    """
    labelled = labelled.select(F.col("quality").cast("int").alias("quality"), "statistics").where(
        "quality in (0, 1)")
    width = text_statistics(pa.array([""])).shape[1]

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, width + 1, width + 1))
        for batch in batches:
            if batch.num_rows:
                label, rows = np.asarray(batch.column("quality")), _statistics(batch)
                rows = np.concatenate([np.ones((len(rows), 1)), rows], 1)
                for k in (0, 1):
                    sums[k] += rows[label == k].T @ rows[label == k]
        yield pa.record_batch([pa.array(np.arange(sums.size)), pa.array(sums.ravel())],
                              names=["place", "value"])

    found = labelled.mapInArrow(moments, "place long, value double").groupBy("place").agg(
        F.sum("value").alias("value")).toPandas()
    sums = np.zeros(2 * (width + 1) ** 2)
    sums[found["place"]] = found["value"]
    sums = sums.reshape(2, width + 1, width + 1)
    n = sums[:, 0, 0]
    if not n.all():
        return QualityModel(*np.zeros((3, 2)), 0.0, constant=float((n[1] + 1) / (n.sum() + 2)))
    means = sums[:, 0, 1:] / n[:, None]
    own = [sums[k, 1:, 1:] / n[k] - np.outer(means[k], means[k]) for k in (0, 1)]
    pooled = (own[0] * n[0] + own[1] * n[1]) / n.sum()
    lower = [np.linalg.cholesky(_shrunk(own[k], pooled, n[k])) for k in (0, 1)]
    model = QualityModel(means, np.stack([np.linalg.inv(x) for x in lower]),
                         np.array([2 * np.log(np.diag(x)).sum() for x in lower]), 0.0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = np.clip(model.difference(_statistics(batch)), -FARTHEST, FARTHEST)
                yield pa.record_batch(
                    [batch.column("quality"), pa.array(np.round(far / STEP).astype(int))],
                    names=["quality", "step"])

    counts = labelled.mapInArrow(place, "quality int, step long").groupBy("step").agg(
        F.sum("quality").alias("good"), F.count("*").alias("all")).toPandas()
    good = counts["good"].to_numpy(float)
    model.scale, model.prior = _calibrate(counts["step"].to_numpy() * STEP, good,
                                          counts["all"].to_numpy(float) - good)
    return model


def score_quality(described: DataFrame, model: QualityModel) -> DataFrame:
    """Put ``score`` (0 to 1) and ``predicted`` in place of statistics (see ``describe_texts``).

    ``predicted`` is 1 if the score is 0.7 or more.  Existing columns of these names are
    replaced.
    """
    described = described.drop("score", "predicted")
    kept = [f for f in described.schema.fields if f.name != "statistics"]
    schema = T.StructType([*kept, T.StructField("score", T.DoubleType()),
                           T.StructField("predicted", T.IntegerType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.score(_statistics(batch))
                yield pa.record_batch(
                    [*(batch.column(f.name) for f in kept), pa.array(scores),
                     pa.array((scores >= 0.7).astype(np.int32))], names=schema.names)

    return described.mapInArrow(score, schema)
