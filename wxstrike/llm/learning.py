"""What the trained text scorers share: labelled samples, hashed features and calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxstrike.llm.text import Texts, last_items, mix


def remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a stable split of documents."""
    return F.crc32(F.col(doc_id).cast("string")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, limit: int) -> DataFrame:
    """Texts of at most ``limit`` labelled documents, as columns doc_id, text, label.

    The rows are the first in the order of a hash of the id, so every run picks the same ones. Only
    their ids are broadcast, at most ``limit`` of them; the texts are not shuffled. A document
    labelled more than once takes its largest label; null labels are left out.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & allowed)
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_logistic(margin: np.ndarray, label: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and intercept that turn margins into probabilities of label 1.

    Targets are drawn in slightly from 0 and 1, which keeps the slope finite on separable rows.
    """
    ones, zeros = float((label == 1).sum()), float((label == 0).sum())
    if not ones or not zeros:
        return 0.0, float(np.log((ones + 0.5) / (zeros + 0.5)))
    target = np.where(label == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    scale = float(np.abs(margin).mean()) or 1.0
    x = np.column_stack([margin / scale, np.ones(len(margin))])
    beta = np.zeros(2)

    def loss(b: np.ndarray) -> float:
        z = x @ b
        return float(np.sum(np.logaddexp(0, z) - target * z) + 1e-6 * b @ b)

    for _ in range(rounds):
        p = sigmoid(x @ beta)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (target - p) - 1e-6 * beta)
        size = 1.0
        while size > 1e-6 and loss(beta + size * step) > loss(beta):
            size /= 2
        beta = beta + size * step
        if np.abs(step).max() * size < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


_SHAPE = np.zeros(256, np.uint64)
_SHAPE[33:127] = np.arange(33, 127)  # marks stand for themselves
_SHAPE[48:58] = 1
_SHAPE[65:91] = 2
_SHAPE[97:123] = 3
_SHAPE[128:] = 4


def word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Words, and their written shape, as fingerprints.

    A word equal to the one before it counts as one special word, "the same again", so that
    repetition is a feature whatever is repeated. A shape holds the kind of the first two and the
    last two bytes: upper case, lower case, digit, other letter, or the mark itself.
    """
    starts, ends = texts.words
    words = texts.spans(starts, ends)
    words = np.where(words == last_items(words, texts.word_offsets), np.uint64(1), words)
    data, inner = texts.data, ends - starts > 1
    shape = _SHAPE[data[starts]] << np.uint64(24) | _SHAPE[data[np.where(inner, starts + 1, starts)]] << np.uint64(16)
    shape |= _SHAPE[data[np.where(inner, ends - 2, starts)]] << np.uint64(8) | _SHAPE[data[ends - 1]]
    return words, mix(shape)


def pairs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Fingerprint of each item with the one before it in the same document."""
    return mix(values * np.uint64(3) + last_items(values, offsets) * np.uint64(0x9E3779B97F4A7C15))


def bucket(values: np.ndarray, kind: int, bits: int) -> np.ndarray:
    """Hash features of one kind into 2^bits numbers."""
    return (mix(values + np.uint64(kind)) >> np.uint64(64 - bits)).astype(np.int64)
