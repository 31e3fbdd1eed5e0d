"""Small logistic regressions on sparse features, for models that score text word by word.

Training sets are bounded samples of labelled rows, so fits run in one process; scoring runs in
Spark tasks over all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Sparse:
    """Rows of (column, value) entries, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def take(self, chosen: np.ndarray) -> Sparse:
        """The chosen rows (a boolean mask), renumbered."""
        held = chosen[self.rows]
        place = np.cumsum(chosen) - 1
        return Sparse(place[self.rows[held]], self.columns[held], self.values[held], (int(chosen.sum()), self.shape[1]))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.shape[0])

    def dot_rows(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * weights[self.rows], self.shape[1])


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_logistic(x: Sparse, y: np.ndarray, l1: float = 0.0, l2: float = 0.0, steps: int = 80) -> tuple[np.ndarray, float]:
    """Weights and intercept by accelerated proximal gradient steps; ``l1`` sets weights of
    uninformative features to exactly zero."""
    n, d = x.shape
    guess = np.ones(d)
    for _ in range(8):  # the largest curvature, by power iteration
        guess = x.dot_rows(x.dot(guess))
        norm = float(np.linalg.norm(guess)) or 1.0
        guess /= norm
    rate = 1 / (0.3 * (norm / n + 1) + l2)
    weights = momentum = np.zeros(d)
    intercept = pull = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    t = 1.0
    for _ in range(steps):
        error = sigmoid(x.dot(momentum) + pull) - y
        moved = momentum - rate * (x.dot_rows(error) / n + l2 * momentum)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - rate * l1, 0)
        level = pull - rate * float(error.mean())
        t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        momentum, pull = moved + (before - 1) / t * (moved - weights), level + (before - 1) / t * (level - intercept)
        weights, intercept = moved, level
    return weights, intercept


def calibrate(scores: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept that turn scores of rows unseen in training into probabilities."""
    slope, level = 1.0, 0.0
    for _ in range(steps):
        p = sigmoid(slope * scores + level)
        w = np.maximum(p * (1 - p), 1e-6)
        g = np.array([((p - y) * scores).sum() + 1e-2 * (slope - 1), (p - y).sum() + 1e-2 * level])
        h = np.array([[(w * scores * scores).sum() + 1e-2, (w * scores).sum()], [(w * scores).sum(), w.sum() + 1e-2]])
        slope, level = np.array([slope, level]) - np.clip(np.linalg.solve(h, g), -2, 2)
    return float(slope), float(level)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labelled documents: (doc_id, text, y), the same in every run.

    Documents are picked by a hash of their id; rows without an id or a label are not used, and
    repeated labels of a document count once. The picked labels are few enough to broadcast."""
    picked = (labels.select("doc_id", F.col(label).cast("int").alias("y")).dropna()
              .groupBy("doc_id").agg(F.min("y").alias("y")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"])
