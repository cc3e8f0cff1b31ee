"""Tell a text's language by multinomial logistic regression on character n-grams.

Features are hashed runs of one to three characters, weighted by TF-IDF with term
frequencies relative to the text's length.  Follow-the-regularised-leader with elastic-net
penalties keeps most weights at zero, and a temperature fitted on held-out texts turns
the scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.llm import hashing
from adtrail.llm.tables import class_sample

BITS = 16
SIZES = (1, 2, 3)
SCALE = 20.0
# All that isn't a letter reads as one kind of gap.
_CODES = np.where(hashing.NON_LETTERS, hashing.BYTE_CODES[32], hashing.BYTE_CODES)


def _features(texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Text numbers and features of the character n-grams: a pair of arrays for each size."""
    data, offsets = hashing.text_bytes(pc.utf8_lower(texts))
    sums = hashing.prefix_sums(data, _CODES)
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    owner = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    inverse = hashing.powers(len(data) + 1)[1][starts]
    bounds = np.append(starts, len(data))
    owners, features = [], []
    for n in SIZES:
        count = max(0, len(starts) - n + 1)
        value = (sums[bounds[n:n + count]] - sums[bounds[:count]]) * inverse[:count]
        whole = owner[:count] == owner[n - 1:n - 1 + count]
        hashed = (value * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BITS)
        owners.append(owner[:count][whole])
        features.append(hashed[whole].astype(np.int64))
    return owners, features


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # features x languages, idf included
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        total = np.zeros((len(texts), len(self.languages)))
        lengths = np.zeros(len(texts))
        for owner, features in zip(*_features(texts)):
            counts = np.bincount(owner, minlength=len(texts))
            filled = np.flatnonzero(counts)
            if len(filled):
                starts = (np.cumsum(counts) - counts)[filled]
                total[filled] += np.add.reduceat(self.weights[features], starts)
            lengths += counts
        return _softmax((total * SCALE / np.maximum(lengths, 1)[:, None] + self.bias)
                        / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train_ftrl(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_classes: int,
               epochs: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02,
               l2: float = 0.1, seed: int = 5) -> np.ndarray:
    """Weights of a sparse classifier over (features, values) texts; the last row is the bias."""
    z = np.zeros(((1 << BITS) + 1, n_classes))
    squares = np.zeros_like(z)

    def weights(rows):
        shrunk = np.sign(z[rows]) * l1 - z[rows]
        return np.where(np.abs(z[rows]) <= l1, 0,
                        shrunk / ((beta + np.sqrt(squares[rows])) / alpha + l2))

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in rng.permutation(len(texts)):
            rows, values = texts[k]
            current = weights(rows)
            error = _softmax(values @ current)
            error[labels[k]] -= 1
            step = values[:, None] * error
            grown = squares[rows] + step**2
            z[rows] += step - (np.sqrt(grown) - np.sqrt(squares[rows])) / alpha * current
            squares[rows] = grown
    return weights(slice(None))


def fit_language(labelled: DataFrame, per_language: int = 1500) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); rows with a null lang are left out.

    Document frequencies count all rows; the weights come from about ``per_language`` texts
    of each language.  Without rows the model knows no language.
    """
    labelled = labelled.where("lang IS NOT NULL")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << BITS) + 1, np.int64)
        for part in hashing.chunks(batches, limit=256 << 10):
            seen = np.zeros((part.num_rows, 1 << BITS), bool)
            for owner, features in zip(*_features(part.column("text"))):
                seen[owner, features] = True
            total[:-1] += np.count_nonzero(seen, axis=0)
            total[-1] += part.num_rows
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["feature", "n"])

    counted = labelled.select("text").mapInArrow(count, "feature long, n long").groupBy(
        "feature").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros((1 << BITS) + 1)
    frequency[counted["feature"].to_numpy(np.int64)] = counted["n"]
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in hashing.chunks(batches):
            owners, features = (np.concatenate(x) for x in _features(part.column("text")))
            keys, counts = np.unique(owners << BITS | features, return_counts=True)
            cuts = np.searchsorted(keys >> BITS, np.arange(1, part.num_rows))
            packed = keys & ((1 << BITS) - 1) | counts << BITS
            yield pa.record_batch([part.column("lang"), pa.array(
                [x.tobytes() for x in np.split(packed, cuts)], pa.binary())], names=["lang", "grams"])

    rows = class_sample(labelled.select("doc_id", "text", "lang"), "lang", per_language,
                        "doc_id").select("text", "lang").mapInArrow(
                            encode, "lang string, grams binary").toPandas()
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0)), np.zeros(0))
    rows = rows.sort_values(["lang", "grams"]).sample(frac=1, random_state=2)
    texts = []
    for grams in rows["grams"]:
        packed = np.frombuffer(grams, np.int64)
        feature, n = packed & ((1 << BITS) - 1), packed >> BITS
        texts.append((np.append(feature, 1 << BITS),
                      np.append(n * idf[feature] * SCALE / max(n.sum(), 1), 1.0)))
    labels = rows["lang"].map({x: k for k, x in enumerate(languages)}).to_numpy()
    held = len(texts) // 5
    found = train_ftrl(texts[held:], labels[held:], len(languages))
    model = LanguageModel(languages, (found[:-1] * idf[:, None]).astype(np.float32), found[-1])
    if held:
        logits = np.array([v @ found[r] for r, v in texts[:held]])
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(held), labels[:held]] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.1, 10, 41), key=loss))
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``docs`` (doc_id, text) as doc_id, lang_pred and score, the probability of it.

    Whole texts are read.  A null text or one without a letter gets ``und`` with score 0,
    as does every text if the model knows no language.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"], object)
        for part in hashing.chunks(batches):
            known = np.asarray(part.column("letters")) & bool(model.languages)
            best, score = np.full(len(known), len(names) - 1), np.zeros(len(known))
            if known.any():
                p = model.probabilities(part.column("text"))
                best = np.where(known, p.argmax(1), best)
                score = np.where(known, p.max(1), 0)
            yield pa.record_batch([part.column("doc_id"), pa.array(names[best], pa.string()),
                                   pa.array(score)], names=schema.names)

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", letters.alias("letters")).mapInArrow(predict, schema)
