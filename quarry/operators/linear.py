"""Least-squares models with a penalty, from one pass over the rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.vectors import gram_matrix

STEPS, TOLERANCE = 200_000, 1e-12


@dataclass(frozen=True)
class Moments:
    """What a least-squares fit needs to know of the rows: covariances of the features, with each other
    and with the target, and the means of all."""

    features: np.ndarray
    target: np.ndarray
    feature_means: np.ndarray
    target_mean: float


def moments(rows: DataFrame, features: str, target: str, width: int) -> Moments:
    """Sums of products over all rows in one pass. They are taken around the values of any one row, so that a large
    mean costs no digits."""
    every = F.concat(features, F.array(F.col(target).cast("double")))
    near = rows.select(every.alias("row")).first()
    if near is None:
        raise ValueError("no rows to fit")
    around = F.zip_with(every, F.lit(near["row"]), lambda x, m: x - m)
    sums = gram_matrix(rows.select(F.concat(around, F.array(F.lit(1.0))).alias("row")), "row", width + 2)
    away = sums[:-1, -1] / sums[-1, -1]
    spread = sums[:-1, :-1] / sums[-1, -1] - np.outer(away, away)
    means = np.array(near["row"]) + away
    return Moments(spread[:width, :width], spread[:width, width], means[:width], float(means[width]))


def penalised_fit(of: Moments, penalty: float, kind: str, start: np.ndarray | None = None) -> tuple[float, np.ndarray]:
    """Intercept and coefficients with the least mean squared error / 2 + penalty * size, where size is the
    sum of absolute coefficients ("l1") or half the sum of their squares ("l2").

    Each step goes down the slope of the error, then towards zero by the penalty. With "l1", coefficients that the
    penalty outweighs become exactly zero. ``start`` shortens the way but doesn't change where it ends."""
    if kind not in ("l1", "l2"):
        raise ValueError("kind must be 'l1' or 'l2'")
    weights = np.zeros(len(of.target)) if start is None else np.array(start, float)
    ahead, momentum = weights, 1.0
    step = 1 / max(float(np.linalg.eigvalsh(of.features)[-1]), 1e-12)
    for _ in range(STEPS):
        moved = ahead - step * (of.features @ ahead - of.target)
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0) if kind == "l1" else moved / (1 + step * penalty)
        change = new - weights
        if (ahead - new) @ change > 0:  # overshot: begin again without momentum
            momentum = 1.0
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, weights, momentum = new + (momentum - 1) / faster * change, new, faster
        if np.abs(change).max() <= TOLERANCE * max(1.0, np.abs(weights).max()) and np.abs(ahead - new).max() <= TOLERANCE * max(1.0, np.abs(weights).max()):
            break
    return float(of.target_mean - of.feature_means @ weights), weights
