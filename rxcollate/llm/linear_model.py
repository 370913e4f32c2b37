"""Sparse logistic regression on hashed text features, trained by FTRL-proximal.

Training runs in one Spark task over a bounded sample; the model is a short list
of non-zero weights, small enough to send to every task that scores.
"""

from __future__ import annotations

import numpy as np

from rxcollate.llm.words import LETTERS, hashed_words, ngram_hashes

BITS = 20


def ngram_features(words: np.ndarray, begins: np.ndarray, grams) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature) of every run of n words taken ``gap`` apart, for each (n, gap)
    in ``grams``, over a block whose document i has the words from ``begins[i]`` on."""
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    docs, features = [], []
    for n, gap in grams:
        found = (ngram_hashes(words, n, gap) >> np.uint64(64 - BITS)).astype(np.int64)
        first = owner[: len(found)]
        inside = first == owner[len(owner) - len(found) :]  # the run ends in the same document
        docs.append(first[inside])
        features.append(found[inside])
    return np.concatenate(docs), np.concatenate(features)


def feature_lists(data: np.ndarray, offsets: np.ndarray, grams, in_word: np.ndarray = LETTERS) -> list[np.ndarray]:
    """Distinct features of every document of a block, for training."""
    docs, features = ngram_features(*hashed_words(data, offsets, in_word), grams)
    pairs = np.unique((docs << BITS) | features)
    ends = np.searchsorted(pairs, np.arange(len(offsets)) << BITS)
    return [(pairs[a:b] & ((1 << BITS) - 1)).astype(np.int32) for a, b in zip(ends[:-1], ends[1:])]


def seen_often(rows: list[np.ndarray], least: int) -> list[np.ndarray]:
    """The rows without the features that fewer than ``least`` of them have."""
    if not rows:
        return rows
    keep = np.bincount(np.concatenate(rows), minlength=1 << BITS) >= least
    return [r[keep[r]] for r in rows]


def probability(logit):
    return 1 / (1 + np.exp(-np.clip(logit, -35, 35)))


class Ftrl:
    """FTRL-proximal: every coordinate has its own learning rate, and ``l1`` keeps the
    weights of features without steady evidence at exactly 0."""

    def __init__(self, size: int = 1 << BITS, alpha: float = 2.0, beta: float = 1.0, l1: float = 16.0, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.bias = 0.0
        self.bias_n = 0.0

    def weights(self, at) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, features: np.ndarray, label: float, importance: float = 1.0) -> None:
        weights = self.weights(features)
        slope = (probability(weights.sum() + self.bias) - label) * importance
        seen = self.n[features]
        grown = seen + slope * slope
        self.z[features] += slope - (np.sqrt(grown) - np.sqrt(seen)) / self.alpha * weights
        self.n[features] = grown
        self.bias_n += slope * slope
        self.bias -= self.alpha * slope / (self.beta + np.sqrt(self.bias_n))

    def fit(self, rows: list[np.ndarray], labels, passes: int = 6, seed: int = 3, importance=None) -> Ftrl:
        """Passes over the rows in shuffled order; both classes weigh the same in total."""
        labels = np.asarray(labels, dtype=float)
        share = min(max(labels.mean(), 1e-6), 1 - 1e-6) if len(labels) else 0.5
        weigh = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)) if importance is None else importance
        rng = np.random.default_rng(seed)
        for _ in range(passes):
            for i in rng.permutation(len(rows)).tolist():
                self.learn(rows[i], labels[i], weigh[i])
        return self

    def sparse(self) -> tuple[np.ndarray, np.ndarray, float]:
        """Features with a weight other than 0, their weights, and the bias."""
        weights = self.weights(slice(None))
        at = np.flatnonzero(weights)
        return at, weights[at], self.bias


class SparseScorer:
    """Scores documents with the non-zero weights of a model."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.dense = np.zeros(1 << BITS)
        self.dense[features] = weights
        self.bias = bias

    def logits(self, rows: list[np.ndarray]) -> np.ndarray:
        """Scores of feature lists."""
        return np.array([self.dense[r].sum() + self.bias for r in rows])

    def block_logits(self, data: np.ndarray, offsets: np.ndarray, grams, in_word: np.ndarray = LETTERS) -> np.ndarray:
        """Scores of the documents of a block; each feature counts once a document."""
        docs, features = ngram_features(*hashed_words(data, offsets, in_word), grams)
        hits = np.flatnonzero(self.dense[features])
        pairs = np.unique((docs[hits] << BITS) | features[hits])
        weights = self.dense[pairs & ((1 << BITS) - 1)]
        return np.bincount(pairs >> BITS, weights, minlength=len(offsets) - 1) + self.bias


def platt(logits: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """(slope, shift) that turn logits into calibrated ones, by Newton's method."""
    labels = np.asarray(labels, dtype=float)
    positive = labels.sum()
    # Softened targets keep the fit finite where the classes separate.
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    x = np.stack([logits, np.ones(len(logits))], axis=1)
    w = np.array([1.0, 0.0])
    for _ in range(steps):
        p = probability(x @ w)
        slope = x.T @ (p - target) + 1e-3 * (w - [1.0, 0.0])
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    return float(w[0]), float(w[1])
