"""Helpers for fitting a small linear classifier on a bounded sample of labelled rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_features(
    labelled: DataFrame, featurize: Callable[[DataFrame], DataFrame], sample_rows: int
) -> pa.Table:
    """Collect the output of ``featurize`` for at most ``sample_rows`` distinct (text, label) pairs.

    Rows are sampled by text hash, so the sample is independent of ids and partitioning.
    ``featurize`` must replace ``text`` and pass the other columns through.
    """
    uniform_hash = F.pmod(F.xxhash64("text"), F.lit(1 << 53)) / (1 << 53)
    sampled = labelled.withColumn("draw", uniform_hash)
    sampled = sampled.where(F.col("draw") < sample_rows / max(labelled.count(), 1))
    return (
        featurize(sampled)
        .distinct()
        .orderBy("draw", "label")
        .limit(sample_rows)
        .toArrow()
    )


def to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a 2D array."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), width)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, pull: float
) -> np.ndarray:
    """Fit a logistic regression with an L2 penalty of strength ``pull``, centred on ``prior``.

    The penalty guarantees a unique optimum for any number of rows, including zero. Uses Newton's
    method with a backtracking line search, and stops when the step size is negligible.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.logaddexp(0, logits) - labels * logits
        return log_loss.sum() + pull / 2 * np.square(weights - prior).sum()

    weights = prior.astype(float)
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + pull * (weights - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features + pull * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while np.abs(step).max() > 1e-7 and loss(weights - step) >= current_loss:
            step /= 2
        if np.abs(step).max() <= 1e-7:
            return weights
        weights = weights - step
