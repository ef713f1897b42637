"""Text quality by a factorisation machine over hashed words and structure statistics.

The model gives each feature a weight and a short vector; every pair of features interacts
by the product of their vectors.  The interactions' sum equals half the difference between
the squared sum and the sum of squares, so a text is scored in time linear in its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_FEATURES = 1 << 14
FACTORS = 8
# The model is fitted on at most this many labelled documents, chosen by a hash of their ids.
FITTED_DOCUMENTS = 20_000
EPOCHS, BATCH, STEP, DECAY = 10, 256, 0.01, 1e-4

# Classes of bytes whose shares describe a text's structure.
STRUCTURE = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?,.;:", b"\n", b" \t"]
FEATURES = WORD_FEATURES + len(STRUCTURE) + 3


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text: its distinct words, hashed, and shares between 0 and
    1.  Null counts as empty; an empty text has the structure features alone."""
    data = (text or "").encode()
    words = data.split()
    distinct = set(words)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(1, len(data))
    hashed = np.unique(np.fromiter((xxhash.xxh3_64_intdigest(w) % WORD_FEATURES for w in distinct), np.int32, len(distinct)))
    structure = [*(min(1.0, 4 * counts[list(c)].sum()) for c in STRUCTURE), len(distinct) / max(1, len(words)),
                 min(1.0, len(data) / max(1, len(words)) / 20), min(1.0, np.log1p(len(words)) / 12)]
    return (np.concatenate((hashed, np.arange(WORD_FEATURES, FEATURES, dtype=np.int32))),
            np.concatenate((np.full(len(hashed), 1 / np.sqrt(max(1, len(hashed)))), structure)))


@dataclass
class FactorisationMachine:
    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def sums(self, features: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score before the logistic function and summed vectors of each text.  The texts' features
        follow each other; ``starts`` says where each text's begin."""
        parts = self.vectors[features] * values[:, None]
        total = np.add.reduceat(parts, starts)
        pairs = (total ** 2 - np.add.reduceat(parts ** 2, starts)).sum(1) / 2
        return self.bias[0] + np.add.reduceat(self.weights[features] * values, starts) + pairs, total

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good quality of each text."""
        if not texts:
            return np.empty(0)
        rows = [text_features(text) for text in texts]
        lengths = np.array([len(f) for f, _ in rows])
        raw, _ = self.sums(*map(np.concatenate, zip(*rows)), np.cumsum(lengths) - lengths)
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> FactorisationMachine:
    """A model fitted by Adam on the logistic loss; the same rows give the same model."""
    random = np.random.default_rng(3)
    model = FactorisationMachine(np.zeros(1), np.zeros(FEATURES), random.normal(0, 0.05, (FEATURES, FACTORS)))
    parameters = [model.bias, model.weights, model.vectors]
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    step = 0
    for _ in range(EPOCHS):
        for chosen in np.array_split(random.permutation(len(rows)), -(-len(rows) // BATCH)) if rows else []:
            features, values = map(np.concatenate, zip(*(rows[k] for k in chosen)))
            lengths = np.array([len(rows[k][0]) for k in chosen])
            raw, total = model.sums(features, values, np.cumsum(lengths) - lengths)
            wrong = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) / len(chosen)
            error = np.repeat(wrong, lengths) * values
            inner = np.repeat(total, lengths, axis=0) - model.vectors[features] * values[:, None]
            slopes = [wrong.sum(keepdims=True), np.bincount(features, error, FEATURES),
                      np.stack([np.bincount(features, error * column, FEATURES) for column in inner.T], 1)]
            step += 1
            for p, slope, mean, square in zip(parameters, slopes, means, squares):
                slope = slope + DECAY * p
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                p -= STEP * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return model


def fit(docs: DataFrame, labels: DataFrame, most: int = FITTED_DOCUMENTS) -> FactorisationMachine:
    """A model of ``quality`` (0 or 1) in ``labels`` from the ``text`` of at most ``most`` of its
    ``doc_id``, chosen from the labels alone, so that texts are read in place.  Only their
    features reach the driver; rows without a label are ignored, and without labelled ones
    every text scores near one half."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(text.as_py()) for text in batch.column("text")]
            features, values = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([
                batch.column("place"), batch.column("quality"), pa.array((f.tobytes() for f in features), pa.binary()),
                pa.array((v.astype(np.float32).tobytes() for v in values), pa.binary())], ["place", "quality", "features", "shares"])

    chosen = (labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("double"), F.xxhash64("doc_id").alias("place"))
              .orderBy("place", "quality").limit(most))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("place", "quality", "text")
    rows = sorted(texts.mapInArrow(run, "place long, quality double, features binary, shares binary").collect())
    return train([(np.frombuffer(r["features"], np.int32), np.frombuffer(r["shares"], np.float32).astype(float)) for r in rows],
                 np.array([r["quality"] for r in rows]))


def score(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for better texts) and ``predicted`` of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(model.score(part.column("text").to_pylist()), pa.float64())],
                    ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
