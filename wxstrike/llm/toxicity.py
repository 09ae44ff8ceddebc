"""Toxic passages: maximum-scoring segments over token log-odds, with calibrated significance.

Every word carries the log-odds that it comes from a toxic text. The log-odds are smoothed by
Dirichlet priors in a chain: a word leans on its five-byte stem, the stem on its four-byte stem, that
on even odds, so unseen forms of an insult still count. A linear scan then finds all maximal segments
whose summed log-odds are positive after a drift is taken off. Extreme-value theory says how high
the best segment of a clean text of the same length would score; what exceeds that is significance,
summed over a text's passages and mapped to a probability on labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxstrike.llm.learning import bucket, fit_logistic, labelled_sample, sigmoid
from wxstrike.llm.text import Texts, slices

BITS = 20
LEVELS = (4, 5, 64)  # bytes of a word that each level of the prior chain looks at
LETTERS = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
PASSAGES = "array<struct<from_byte:int,to_byte:int,score:float>>"


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of letters and digits in lower case: start, end, first index per document, features by level."""
    low = texts.lowered()
    inside = np.zeros(len(low.data) + 1, bool)
    inside[:-1] = LETTERS[low.data]
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    before[low.offsets] = False  # a document's first byte starts a run
    starts = np.flatnonzero(inside & ~before)
    after = ~inside
    after[low.offsets] = True
    breaks = np.flatnonzero(after)
    ends = breaks[np.searchsorted(breaks, starts, "right")]
    features = np.stack([bucket(low.spans(starts, np.minimum(ends, starts + n)), n, BITS) for n in LEVELS])
    return starts, ends, np.searchsorted(starts, low.offsets), features


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, last, score) of a sequence, in linear time.

    Candidates are kept with the running total before and after them; a new positive score is joined
    with the earlier candidates that it dominates. Each candidate knows the nearest earlier one that starts from a
    lower total, so the search never looks at those in between again.
    """
    held: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        first, low, j = i, before, len(held) - 1
        while True:
            while j >= 0 and held[j][2] >= low:
                j = held[j][4]
            if j < 0 or held[j][3] >= total:
                break
            first, _, low, _, lower = held[j]
            del held[j:]
            j = lower
        held.append((first, i, low, total, j))
    return [(first, last, high - low) for first, last, low, high, _ in held]


@dataclass
class ToxicityModel:
    """Log-odds by level and hash bucket, the extreme-value parameters and the calibration."""

    odds: np.ndarray  # of the deepest level that a bucket was seen at; not seen is NaN
    drift: float = 1.0
    decay: float = 1.0
    rate: float = 0.1
    slope: float = 1.0
    intercept: float = 0.0

    def token_scores(self, features: np.ndarray) -> np.ndarray:
        out = np.zeros(features.shape[1], np.float32)
        for level, ids in zip(self.odds, features, strict=True):
            known = level[ids]
            out = np.where(np.isnan(known), out, known)
        return out - np.float32(self.drift)

    def passages(self, texts: Texts) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Number of tokens and the segments (from byte, to byte, score) of each document."""
        starts, ends, offsets, features = tokens(texts)
        scores = self.token_scores(features)
        up = scores > 0
        turn = np.ones(len(scores), bool)  # neighbours of one sign act as one score
        turn[1:] = up[1:] != up[:-1]
        turn[offsets[:-1][offsets[:-1] < len(scores)]] = True
        runs = np.flatnonzero(turn)
        totals = np.add.reduceat(scores, runs) if len(runs) else scores[:0]
        last = np.append(runs[1:], len(scores)) - 1
        bounds = np.searchsorted(runs, offsets)
        for i in range(len(texts)):
            a, b = bounds[i], bounds[i + 1]
            found = maximal_segments(totals[a:b].tolist()) if b - a > 1 or (b > a and totals[a] > 0) else []
            base = texts.offsets[i]
            yield int(offsets[i + 1] - offsets[i]), [(int(starts[runs[a + x]] - base), int(ends[last[a + y]] - base), s) for x, y, s in found]

    def excess(self, n: int, found: list[tuple[int, int, float]]) -> list[float]:
        """How far each segment lies above the best one expected of a clean text with n tokens."""
        expected = np.log(self.rate * max(n, 1))
        return [self.decay * score - expected for _, _, score in found]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        label, fold = batch.column("label").to_numpy(), batch.column("fold").to_numpy()
        for texts in slices(batch.column("text")):
            _, _, offsets, features = tokens(texts)
            kind = (2 * fold + label)[texts.first : texts.first + len(texts)]
            keys, at, n = np.unique(features[-1] * 4 + np.repeat(kind, np.diff(offsets)), return_index=True, return_counts=True)
            yield pa.record_batch([pa.array(x) for x in (*features[:, at], keys % 4, n)], ["stem4", "stem5", "word", "kind", "n"])


def _learn_odds(ids: np.ndarray, toxic: np.ndarray, clean: np.ndarray, strength: float) -> ToxicityModel:
    """Log-odds of every word and stem, and the decay of clean segment scores.

    Classes count as if they were equally large; each level's prior is the level above it.
    """
    model = ToxicityModel(np.full((len(LEVELS), 1 << BITS), np.nan, np.float32))
    if not toxic.sum() or not clean.sum():
        return model
    scale = clean.sum() / toxic.sum()
    parent = np.full(len(toxic), 0.5)
    for level, own in enumerate(ids):
        ones, zeros = (np.bincount(own, x, 1 << BITS)[own] for x in (toxic, clean))
        balanced = (ones + zeros) * ones * scale / np.maximum(ones * scale + zeros, 1e-9)
        parent = (balanced + strength * parent) / (ones + zeros + strength)
        model.odds[level, own] = np.log(parent / (1 - parent))
    scores, share = np.log(parent / (1 - parent)) - model.drift, clean / clean.sum()
    low, high = 0.0, 5.0  # the decay solves sum(share * exp(decay * score)) = 1
    for _ in range(60):
        model.decay = (low + high) / 2
        low, high = (low, model.decay) if share @ np.exp(model.decay * scores) > 1 else (model.decay, high)
    return model


def fit(sample: DataFrame, strength: float = 4.0) -> ToxicityModel:
    """Learn from rows (doc_id, text, label); ``strength`` is the weight of each Dirichlet prior in tokens.

    Significance and probability are calibrated on scores that each half of the sample gets from the
    other half's log-odds, so they hold for texts the model has not seen. Without rows of both
    classes every text gets about the same score.
    """
    sample = sample.select("text", "label", (F.xxhash64("doc_id") % 2 != 0).cast("int").alias("fold"))
    counts = (
        sample.mapInArrow(_count_tokens, "stem4 long, stem5 long, word long, kind long, n long")
        .groupBy("stem4", "stem5", "word", "kind").agg(F.sum("n").alias("n")).toPandas()
    )
    ids, kind, n = counts[["stem4", "stem5", "word"]].to_numpy().T, counts.kind.to_numpy(), counts.n.to_numpy(float)
    halves = [_learn_odds(ids, n * (kind == 2 * other + 1), n * (kind == 2 * other), strength) for other in (1, 0)]
    model = _learn_odds(ids, n * (kind % 2 == 1), n * (kind % 2 == 0), strength)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[(n, [s for _, _, s in x]) for texts in slices(batch.column("text")) for n, x in half.passages(texts)] for half in halves]
            rows = [found[fold][i] for i, fold in enumerate(batch.column("fold").to_pylist())]
            yield pa.record_batch([batch.column("label"), pa.array([n for n, _ in rows], pa.int64()), pa.array([s for _, s in rows], pa.list_(pa.float64()))], ["label", "n", "segments"])

    seen = sample.mapInArrow(measure, "label int, n long, segments array<double>").toPandas()
    label, n = seen.label.to_numpy(), seen.n.to_numpy()
    best = np.array([max(s, default=0.0) for s in seen.segments])
    normal = (label == 0) & (n > 0)
    if normal.any():
        model.rate = float(normal.sum() / (n[normal] * np.exp(-model.decay * best[normal])).sum())
    totals = np.array([significance(model, n, [(0, 0, s) for s in found]) for n, found in zip(n, seen.segments, strict=True)])
    model.slope, model.intercept = fit_logistic(totals, label)
    return model


def significance(model: ToxicityModel, n: int, found: list[tuple[int, int, float]]) -> float:
    """Summed excess of a text's significant segments, on a log scale; without any, how far the best falls short."""
    excess = model.excess(n, found)
    above = sum(x for x in excess if x > 0)
    if above:
        return float(np.log1p(above))
    return max(excess, default=-float(np.log(model.rate * max(n, 1) + 1) + 1)) / 10


def _totals(model: ToxicityModel, column: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
    """Probability of label 1 and the significant passages of each text."""
    totals, passages = [], []
    for texts in slices(column):
        for n, found in model.passages(texts):
            totals.append(significance(model, n, found))
            passages.append([{"from_byte": a, "to_byte": b, "score": s} for (a, b, s), x in zip(found, model.excess(n, found), strict=True) if x > 0])
    return sigmoid(model.slope * np.array(totals) + model.intercept), passages


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1), predicted (1 from 0.5) and significant passages of every document.

    Null and empty texts hold no passage and get the score of a text without any. Repeated rows are
    scored alike. Other columns of ``docs`` are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score, passages = _totals(model, batch.column("text"))
            kind = pa.list_(pa.struct([("from_byte", pa.int32()), ("to_byte", pa.int32()), ("score", pa.float32())]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(score, pa.float64()), pa.array((score >= 0.5).astype(np.int32)), pa.array(passages, kind)], ["doc_id", "score", "predicted", "passages"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id long, score double, predicted int, passages {PASSAGES}")


def toxicity(docs: DataFrame, labels: DataFrame, allowed: Column | None = None, limit: int = 6_000) -> DataFrame:
    """Train on at most ``limit`` labelled rows that ``allowed`` admits, then score every document."""
    sample = labelled_sample(docs, labels, "toxic", F.lit(True) if allowed is None else allowed, limit)
    return score_toxicity(docs, fit(sample))


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: int = 6_000) -> DataFrame:
    """The documents that are not predicted toxic, with all their columns; ids play no part in it."""
    model = fit(labelled_sample(docs, labels, "toxic", F.lit(True), limit))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_totals(model, batch.column("text"))[0] < 0.5))

    return docs.mapInArrow(keep, docs.schema)
