"""Quality classifier: linear support vectors over n-gram indicators scaled by Naive Bayes ratios.

Each document is the set of its hashed n-grams (words, word pairs, and written shapes of one to three
words). An n-gram weighs the log-ratio of how often good and bad training texts contain it. A
linear hinge-loss model on these scaled indicators is fitted by dual coordinate descent, and its margin
is mapped to a probability on training rows that it has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxstrike.llm.learning import bucket, fit_logistic, labelled_sample, pairs, sigmoid, word_features
from wxstrike.llm.text import Texts, slices

BITS = 18


def indicators(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram numbers of each document, in a row, and where each document's start."""
    words, shapes = word_features(texts)
    offsets = texts.word_offsets
    two = pairs(shapes, offsets)
    kinds = (words, pairs(words, offsets), shapes, two, pairs(two, offsets))
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets)) << BITS
    found = np.unique(np.concatenate([owner | bucket(x, kind, BITS) for kind, x in enumerate(kinds)]))
    return found & ((1 << BITS) - 1), np.searchsorted(found, np.arange(len(texts) + 1) << BITS)


@dataclass
class QualityModel:
    weights: np.ndarray
    slope: float
    intercept: float

    def margins(self, texts: Texts) -> np.ndarray:
        ids, offsets = indicators(texts)
        return margins(self.weights, ids, offsets)


def margins(weights: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean weight of each document's n-grams; zero for a text without words."""
    total = np.concatenate([[0.0], np.cumsum(weights[ids])])
    return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)


def class_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Log-ratio of the share of good and of bad texts that hold each n-gram, smoothed by one text."""
    seen = [np.bincount(np.concatenate([r for r, y in zip(rows, labels, strict=True) if y == side] or [np.zeros(0, np.int64)]), minlength=1 << BITS) for side in (1, 0)]
    good, bad = (labels == 1).sum(), (labels == 0).sum()
    return np.log((seen[0] + 1) / (good + 2)) - np.log((seen[1] + 1) / (bad + 2))


def dual_coordinate_descent(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Weights minimising |w|^2 / 2 + cost * hinge loss, one dual variable at a time.

    Rows have unit length after scaling; both classes carry the same total cost.
    """
    ratios = ratios.astype(np.float64)
    norms = np.array([np.sqrt((ratios[r] ** 2).sum()) or 1.0 for r in rows])
    signs = np.where(labels == 1, 1.0, -1.0)
    share = np.where(labels == 1, (labels == 1).mean(), (labels == 0).mean())
    upper, alpha, weights = cost / (2 * share), np.zeros(len(rows)), np.zeros(len(ratios))
    order = np.random.default_rng(7)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)):
            ids = rows[i]
            x = ratios[ids] / norms[i]
            gradient = signs[i] * (weights[ids] @ x) - 1
            new = min(max(alpha[i] - gradient, 0.0), upper[i])
            if new != alpha[i]:
                weights[ids] += (new - alpha[i]) * signs[i] * x
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    return weights * ratios  # a text's indicators then need no further scaling


def _sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for texts in slices(batch.column("text")):
            ids, offsets = indicators(texts)
            found += np.split(ids.astype(np.int32), offsets[1:-1])
        yield pa.record_batch([batch.column("doc_id"), batch.column("label"), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "label", "ids"])


def fit(sample: DataFrame) -> QualityModel:
    """Train on rows (doc_id, text, label); a fifth of them is kept back to calibrate the probability.

    Without rows of both classes every text gets the same score, the smoothed share of label 1.
    """
    seen = sample.mapInArrow(_sample_rows, "doc_id long, label int, ids array<int>").toPandas().sort_values("doc_id", ignore_index=True)
    rows, labels = [np.asarray(x, np.int64) for x in seen.ids], seen.label.to_numpy()
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(1 << BITS), *fit_logistic(np.zeros(len(labels)), labels))
    held = np.arange(len(rows)) % 5 == 0

    def train(chosen: np.ndarray) -> np.ndarray:
        own, y = [r for r, c in zip(rows, chosen, strict=True) if c], labels[chosen]
        return dual_coordinate_descent(own, y, class_ratios(own, y))

    kept = rows if len(set(labels[held])) < 2 else [r for r, h in zip(rows, held, strict=True) if h]
    truth = labels if len(kept) == len(rows) else labels[held]
    offsets = np.cumsum([0, *map(len, kept)])
    unseen = margins(train(~held if len(set(labels[~held])) > 1 else held | True), np.concatenate(kept), offsets)
    return QualityModel(train(held | True), *fit_logistic(unseen, truth))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5) of every document.

    Null and empty texts have no n-grams and get the calibrated score of a zero margin. Repeated rows
    are scored alike. Other columns of ``docs`` are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margin = np.concatenate([np.zeros(0), *(model.margins(texts) for texts in slices(batch.column("text")))])
            score = sigmoid(model.slope * margin + model.intercept)
            yield pa.record_batch([batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def quality(docs: DataFrame, labels: DataFrame, allowed: Column | None = None, limit: int = 8_000) -> DataFrame:
    """Train on at most ``limit`` labelled rows that ``allowed`` admits, then score every document."""
    sample = labelled_sample(docs, labels, "quality", F.lit(True) if allowed is None else allowed, limit)
    return score_quality(docs, fit(sample))
