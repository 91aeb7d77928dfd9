"""Utilities for fitting small models to a bounded sample of labelled documents."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmill.llm.columns import coalesce_empty
from segmill.sources.scratch import materialize


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout split used for evaluation. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by hash, returning ``doc_id``, ``label`` and the full ``text``.

    Labels other than 0 and 1 are ignored, and documents with conflicting labels are dropped. Returns one row per id.
    """
    label = F.col(label_col).cast("int")
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sampled_docs = docs.select("doc_id", coalesce_empty("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return materialize(
        sampled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise a convex ``objective``, which returns ``(loss, gradient)``, using L-BFGS.

    Stops when the relative improvement in the loss is at most ``tolerance``.
    """
    x, history = x0, deque(maxlen=20)
    loss, gradient = objective(x)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )
        while (trial := objective(x + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if not loss - trial[0] > tolerance * max(abs(loss), 1):
            return x + direction
        history.append((direction, trial[1] - gradient))
        x, (loss, gradient) = x + direction, trial


def fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weight: np.ndarray | float,
    ridge: float,
) -> np.ndarray:
    """Fit an L2-regularised logistic regression, weighting each row by ``sample_weight``."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        loss = (
            np.sum(sample_weight * (np.logaddexp(0, log_odds) - labels * log_odds))
            + ridge * weights @ weights / 2
        )
        return (
            loss,
            features.T @ (sample_weight * (sigmoid(log_odds) - labels))
            + ridge * weights,
        )

    return minimise(objective, np.zeros(features.shape[1]))


@dataclass(frozen=True)
class Calibration:
    """Platt scaling, which maps a raw score to the probability of label 1."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, ridge: float = 0.01
    ) -> "Calibration":
        weights = fit_logistic_regression(
            np.column_stack((scores, np.ones(len(labels)))), labels, 1.0, ridge
        )
        return cls(*weights.tolist())

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)
