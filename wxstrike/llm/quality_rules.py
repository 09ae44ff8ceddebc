"""Quality rules: counts with fixed limits, then a calibrated n-gram classifier.

The base rules reject short and repetitive texts from exact counts. What passes is judged by a
logistic regression over relative frequencies of hashed word and character n-grams, trained on
labelled rows, calibrated to probabilities and compared with a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxstrike.llm.learning import bucket, fit_logistic, labelled_sample, pairs, sigmoid, word_features
from wxstrike.llm.text import Texts, mix, slices, sums, windows

BITS = 16
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def base_counts(texts: Texts) -> dict[str, np.ndarray]:
    """The counts that the base rules judge, for each document."""
    starts, ends = texts.words
    offsets, data = texts.word_offsets, texts.data
    in_words = np.zeros(len(data) + 1, np.int64)
    np.add.at(in_words, starts, 1)
    np.subtract.at(in_words, ends, 1)
    first_bytes = (np.cumsum(in_words)[:-1] > 0) & ((data & 0xC0) != 0x80)  # one for each code point

    # a document's place goes into the fingerprints, so that only repeats inside one text meet
    own = mix(np.arange(1, len(texts) + 1, dtype=np.uint64))
    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - ((data[line_ends - 1] == 10) if len(data) else 0)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_offsets = np.searchsorted(line_starts, texts.offsets)
    lines = texts.spans(line_starts, line_ends) ^ np.repeat(own, np.diff(line_offsets))
    later = np.ones(len(lines), bool)
    later[np.unique(lines, return_index=True)[1]] = False

    found, at = windows(texts.spans(starts, ends), offsets, WINDOW)
    counts = np.maximum(np.diff(offsets) - WINDOW + 1, 0)
    at = at[repeated(found ^ np.repeat(own, counts))]
    covered = np.zeros(len(starts) + 1, np.int64)
    np.add.at(covered, at, 1)
    np.subtract.at(covered, at + WINDOW, 1)
    values = (
        np.diff(offsets), sums(first_bytes.astype(np.int64), texts.offsets), sums(SYMBOLS[data].astype(np.int64), texts.offsets),
        sums(later.astype(np.int64), line_offsets), sums((np.cumsum(covered)[:-1] > 0).astype(np.int64), offsets),
    )
    return dict(zip(COUNTS, values, strict=True))


def grams(texts: Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-grams by kind (words, word pairs, three characters), each with its document offsets."""
    words, _ = word_features(texts)
    offsets, data = texts.word_offsets, texts.data.astype(np.uint64)
    chars = np.zeros(len(data), np.uint64)
    chars[2:] = data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]
    chars = (chars * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.int64)
    return [(bucket(words, 1, BITS), offsets), (bucket(pairs(words, offsets), 2, BITS) + (1 << BITS), offsets), (chars + (2 << BITS), texts.offsets)]


@dataclass
class GramModel:
    weights: np.ndarray
    slope: float
    intercept: float

    def probabilities(self, texts: Texts) -> np.ndarray:
        total = np.zeros(len(texts))
        for ids, offsets in grams(texts):
            total += sums(self.weights[ids], offsets) / np.maximum(np.diff(offsets), 1)
        return sigmoid(self.slope * total + self.intercept)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, values = [], []
        for texts in slices(batch.column("text")):
            kinds = grams(texts)
            for i in range(len(texts)):
                own = [np.unique(x[o[i] : o[i + 1]], return_counts=True) for x, o in kinds]
                ids.append(np.concatenate([x for x, _ in own]).astype(np.int32))
                values.append(np.concatenate([n / max(n.sum(), 1) for _, n in own]).astype(np.float32))
        yield pa.record_batch([batch.column("doc_id"), batch.column("label"), pa.array(ids, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))], ["doc_id", "label", "ids", "shares"])


def descend(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 8, rate: float = 0.5) -> np.ndarray:
    """Logistic regression by stochastic gradients whose steps adapt to each n-gram; classes weigh the same."""
    weights, squares, bias = np.zeros(3 << BITS), np.full(3 << BITS, 1e-8), 0.0
    cost = np.where(labels == 1, 0.5 / max((labels == 1).mean(), 1e-9), 0.5 / max((labels == 0).mean(), 1e-9))
    order = np.random.default_rng(11)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            ids, shares = rows[i]
            error = cost[i] * (1 / (1 + np.exp(-np.clip(weights[ids] @ shares + bias, -50, 50))) - labels[i])
            step = error * shares
            squares[ids] += step * step
            weights[ids] -= rate * step / np.sqrt(squares[ids])
            bias -= 0.01 * error
    return weights


def fit(sample: DataFrame) -> GramModel:
    """Train on rows (doc_id, text, label); every fifth row is kept back to calibrate the probability.

    Without rows of both classes every text gets the same probability, the smoothed share of label 1.
    """
    seen = sample.mapInArrow(_frequencies, "doc_id long, label int, ids array<int>, shares array<float>").toPandas().sort_values("doc_id", ignore_index=True)
    rows, labels = [(np.asarray(a, np.int64), np.asarray(b, np.float64)) for a, b in zip(seen.ids, seen.shares, strict=True)], seen.label.to_numpy()
    held = np.arange(len(rows)) % 5 == 0
    if len(set(labels)) < 2:
        return GramModel(np.zeros(3 << BITS), *fit_logistic(np.zeros(len(labels)), labels))
    if min(len(set(labels[held])), len(set(labels[~held]))) < 2:
        held[:] = False
    weights = descend([r for r, h in zip(rows, held, strict=True) if not h], labels[~held])
    judged = held if held.any() else ~held
    margins = np.array([weights[ids] @ shares for (ids, shares), j in zip(rows, judged, strict=True) if j])
    return GramModel(weights, *fit_logistic(margins, labels[judged]))


def judge(docs: DataFrame, model: GramModel, threshold: float = 0.5) -> DataFrame:
    """The base counts of every document, base_failed, the model's quality and kept.

    base_failed holds below 20 words or when over 30% of the words stand in repeated eight-word windows.
    Null and empty texts have no words and fail. Repeated rows are judged alike. Other columns of
    ``docs`` are ignored.
    """

    def rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(*base_counts(texts).values(), model.probabilities(texts)) for texts in slices(batch.column("text"))]
            *counts, quality = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else [np.zeros(0, np.int64)] * 5 + [np.zeros(0)]
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in counts), pa.array(quality, pa.float64())], ["doc_id", *COUNTS, "quality"])

    judged = docs.select("doc_id", "text").mapInArrow(rules, f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, quality double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def quality_rules(docs: DataFrame, labels: DataFrame, allowed: Column | None = None, limit: int = 2_000, threshold: float = 0.5) -> DataFrame:
    """Train on at most ``limit`` labelled rows that ``allowed`` admits, then judge every document."""
    sample = labelled_sample(docs, labels, "quality", F.lit(True) if allowed is None else allowed, limit)
    return judge(docs, fit(sample), threshold)
