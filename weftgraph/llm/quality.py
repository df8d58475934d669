"""A text quality classifier: a factorisation machine over words and structure.

A text becomes one vector: the shares of its hashed words, and its structure
(symbols, capitals, repetition, line shape and others) in steps.  The model
adds to a linear score the interactions of all pairs of features through
low-rank factors, computed in linear time as half of the square of the sum
minus the sum of squares (Rendle, 2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.llm.labelled import training_texts
from weftgraph.llm.words import counts_in, folding, shingle_hashes, table, text_bytes, word_hashes

WORD_BUCKETS = 512
STEPS = 8
_FOLD = folding()
_BYTES = {
    "capitals": table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "digits": table("0123456789"),
    "symbols": table("#*$%&|<>"),
    "ends": table(".!?"),
    "loud": table("!"),
    "lines": table("\n"),
}
_TEXTS_AT_ONCE = 1024


def distinct_share(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Distinct values over all values, per text; 1 for none."""
    n = np.diff(bounds)
    owner = np.repeat(np.arange(len(n), dtype=np.uint64), n)
    keys = np.sort((owner << np.uint64(44)) | (hashes >> np.uint64(20)))
    new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    distinct = np.bincount((keys[new] >> np.uint64(44)).astype(np.int64), minlength=len(n))
    return np.where(n > 0, distinct / np.maximum(n, 1), 1.0)


def structure(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Structure statistics of each text, and its shares of hashed words."""
    data, bounds = text_bytes(texts)
    size = np.maximum(np.diff(bounds), 1)
    hashes, words = word_hashes(texts, _FOLD)
    n = np.diff(words)
    rates = [counts_in(data, bounds, members) / size for members in _BYTES.values()]
    rates += [distinct_share(hashes, words), distinct_share(*shingle_hashes(hashes, words))]
    rates += [np.log1p(n), size / np.maximum(n, 1), n / (1 + counts_in(data, bounds, _BYTES["lines"]))]
    cell = np.repeat(np.arange(len(n)) * WORD_BUCKETS, n) + (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    shares = np.bincount(cell, minlength=len(n) * WORD_BUCKETS).reshape(len(n), WORD_BUCKETS)
    return np.stack(rates, axis=1).astype(np.float32), (shares / np.maximum(n, 1)[:, None]).astype(np.float32)


@dataclass
class FactorisationMachine:
    """``edges`` cut each statistic into steps; the rest scores the features."""

    edges: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def features(self, statistics: np.ndarray, shares: np.ndarray) -> np.ndarray:
        steps = (statistics[:, :, None] > self.edges[None]).reshape(len(statistics), -1)
        return np.concatenate([steps.astype(np.float32), np.sqrt(shares)], axis=1)

    def margin(self, x: np.ndarray) -> np.ndarray:
        pairs = (x @ self.factors) ** 2 - (x**2) @ (self.factors**2)
        return self.bias + x @ self.weights + 0.5 * pairs.sum(axis=1)

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(self.features(*structure(texts)))))


def fit(statistics: np.ndarray, shares: np.ndarray, label: np.ndarray, rank: int = 6, epochs: int = 30) -> FactorisationMachine:
    """Train by Adam on the log loss; the same rows give the same model.

    Without rows of both labels the score is their share, or 1 for no rows.
    """
    edges = np.zeros((statistics.shape[1], STEPS), np.float32)
    if len(label):
        edges = np.quantile(statistics, np.linspace(0.02, 0.98, STEPS), axis=0).T.astype(np.float32)
    random = np.random.default_rng(7)
    width = edges.size + shares.shape[1]
    share = np.clip(label.mean() if len(label) else 1.0, 1e-6, 1 - 1e-6)
    model = FactorisationMachine(edges, float(np.log(share / (1 - share))), np.zeros(width, np.float32), np.zeros((width, rank), np.float32))
    if len(np.unique(label)) < 2:
        return model
    model.factors = random.normal(0, 0.05, (width, rank)).astype(np.float32)
    x = model.features(statistics, shares)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (np.zeros(1), model.weights, model.factors)]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(x))
        for at in range(0, len(x), 256):
            rows = order[at : at + 256]
            part = x[rows]
            off = (1 / (1 + np.exp(-model.margin(part))) - label[rows]).astype(np.float32) / len(rows)
            summed = part @ model.factors
            of_factors = part.T @ (off[:, None] * summed) - ((part**2).T @ off)[:, None] * model.factors
            gradients = (np.array([off.sum()]), part.T @ off + 1e-5 * model.weights, of_factors + 1e-5 * model.factors)
            step += 1
            moves = []
            for (mean, square), gradient in zip(state, gradients, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                moves.append(0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8))
            model.bias -= float(moves[0][0])
            model.weights -= moves[1].astype(np.float32)
            model.factors -= moves[2].astype(np.float32)
    return model


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            part = batch.slice(at, _TEXTS_AT_ONCE)
            both = np.concatenate(structure(part["text"]), axis=1)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].cast(pa.string()), part["label"], pa.array([row.tobytes() for row in both], pa.binary())], ["doc_id", "label", "row"]
            )


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = 8000) -> FactorisationMachine:
    """A model of ``labels.quality``, fitted on at most ``rows`` labelled documents."""
    texts = training_texts(docs, labels, "quality", rows)
    sample = texts.mapInArrow(_described, "doc_id string, label double, row binary").toPandas().sort_values(["doc_id", "row"])
    width = len(_BYTES) + 5
    x = np.frombuffer(b"".join(sample["row"]), np.float32).reshape(len(sample), width + WORD_BUCKETS)
    return fit(x[:, :width], x[:, width:], sample["label"].to_numpy(dtype=float))


def _score(model: FactorisationMachine):
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(texts.slice(at, _TEXTS_AT_ONCE)) for at in range(0, len(texts), _TEXTS_AT_ONCE)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return score


def with_quality(docs: DataFrame, model: FactorisationMachine, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with ``score_column``: the chance from 0 to 1 that the text is of good quality.

    Whole texts are read.  Null and empty texts are scored as texts without
    words.  An existing column of that name is replaced.
    """
    return docs.withColumn(score_column, _score(model)(F.col(text_column).cast("string")))


def quality_documents(docs: DataFrame, model: FactorisationMachine, least: float, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, unchanged."""
    return docs.where(_score(model)(F.col(text_column).cast("string")) >= least)
