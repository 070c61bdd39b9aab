"""Text quality by naive Bayes support vectors.

Features are indicators of runs of one to three word shapes, and of words and word
pairs. A shape tells which kinds of characters meet within a word and whether the
word repeats the one before, so shouting, symbol noise, menus and loops show in any
language; the words themselves tell advertising from prose. Each
indicator is scaled by the log ratio of its smoothed counts in good and bad texts,
and a linear model with hinge loss is fitted to them by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.llm import training
from reelhouse.llm.batches import with_results
from reelhouse.llm.words import SPACED, mixed, words_of


def _kind(byte: int) -> int:
    """Lower-case and non-ASCII letters, capitals, digits and white space by group; each symbol for itself."""
    if 0x61 <= byte <= 0x7A or byte >= 0x80:
        return 0x61
    if 0x41 <= byte <= 0x5A:
        return 0x41
    if 0x30 <= byte <= 0x39:
        return 0x30
    return byte if SPACED[byte] else 0x20


KINDS = np.array([_kind(b) for b in range(256)], dtype=np.uint32)


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text index, fingerprint) of the runs of one to three word shapes and one or two words."""
    words = words_of(texts, SPACED)
    if not len(words.hashes):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[: len(texts) + 1]
    kinds = KINDS[np.frombuffer(texts.buffers()[2], dtype=np.uint8)[: offsets[-1]]]
    row = np.repeat(np.arange(len(texts)), words.counts())
    start, end = words.start + offsets[row], words.end + offsets[row]
    before = np.concatenate([[np.uint32(0x20)], kinds[:-1]])
    before[start] = 0x20
    turns = mixed((before.astype(np.uint64) << np.uint64(8)) + kinds + np.uint64(1))
    turns[before == kinds] = 0
    running = np.concatenate([[np.uint64(0)], np.cumsum(turns)])
    shapes = running[end] - running[start]
    again = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])
    shapes[1:][again] ^= np.uint64(0x5555)
    pairs = mixed(shapes[:-1] * np.uint64(5) + shapes[1:])
    triples = mixed(pairs[:-1] * np.uint64(7) + shapes[2:])
    word_pairs = mixed(words.hashes[:-1] * np.uint64(9) + words.hashes[1:])
    rows, values = [row, row], [mixed(shapes), words.hashes]
    for size, runs in ((2, pairs), (3, triples), (2, word_pairs)):
        within = row[size - 1 :] == row[: len(row) - size + 1]
        rows.append(row[size - 1 :][within])
        values.append(runs[within])
    return training.distinct_pairs(np.concatenate(rows), np.concatenate(values))


@dataclass(frozen=True)
class QualityModel:
    """N-gram fingerprints in ascending order, their weights and the intercept."""

    vocabulary: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, at = training.lookup(self.vocabulary, *ngram_features(texts))
        norm = np.sqrt(np.maximum(training.sums_by_row(rows, np.ones(len(rows)), len(texts)), 1))
        margin = self.intercept + training.sums_by_row(rows, self.weights[at], len(texts)) / norm
        return 1 / (1 + np.exp(-np.clip(2 * margin, -50, 50)))


def log_count_ratios(counts: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """For each feature the log of its share among good texts' counts over its share among bad ones'."""
    shares = (counts + smoothing) / (counts + smoothing).sum(axis=0)
    return np.log(shares[:, 1] / shares[:, 0])


def dual_coordinate_descent(texts: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, size: int, cost: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights, the intercept last, that minimise squared length plus `cost` times hinge loss.

    Each step solves the dual problem exactly for one text, in a fixed shuffled
    order; it stops when no step of a round moves.
    """
    weights, dual = np.zeros(size + 1), np.zeros(len(texts))
    rows = [(np.append(t, size), np.append(v, 1.0)) for t, v in zip(texts, values, strict=True)]
    lengths = np.array([v @ v for _, v in rows])
    order = np.random.default_rng(7)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)):
            at, value = rows[i]
            slope = signs[i] * (weights[at] @ value) - 1
            new = min(max(dual[i] - slope / lengths[i], 0.0), cost[i])
            if new != dual[i]:
                weights[at] += (new - dual[i]) * signs[i] * value
                moved = max(moved, abs(new - dual[i]))
                dual[i] = new
        if moved < 1e-3:
            break
    return weights


def fit_quality(documents: DataFrame, labels: DataFrame, per_label: int = 4000) -> QualityModel:
    """Fit on at most `per_label` rows of each label. Without both labels every document scores 0.5 or its one label's side."""
    sample = training.labelled_sample(documents, labels, "quality", per_label)
    vocabulary, counts = training.class_counts(sample, ngram_features, 3)
    texts, label = training.sample_matrix(sample, ngram_features, vocabulary)
    ratios = log_count_ratios(counts)
    values = [ratios[t] / max(len(t), 1) ** 0.5 for t in texts]
    share = np.array([max((label == k).mean(), 1e-9) if len(label) else 1.0 for k in (0, 1)])
    weights = dual_coordinate_descent(texts, values, 2 * label - 1, len(vocabulary), 0.5 / share[label.astype(int)])
    return QualityModel(vocabulary, weights[:-1] * ratios, float(weights[-1]))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score): how likely each whole text is good; null and empty texts have the intercept's score."""
    return with_results(documents, ["doc_id"], "score double", lambda texts: [model.scores(texts)])
