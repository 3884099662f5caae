"""Shared utilities for corpus classifiers: a holdout split, bounded sampling and logistic regression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, shiftrightunsigned, xxhash64

FOLDS = 5
_NEWTON_ITERATIONS = 25


def is_held_out() -> Column:
    """Return whether a ``doc_id`` is in the 20% whose labels are held out for testing."""
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def resolve_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``. Nulls are ignored and conflicts resolve to 1."""
    return (
        labels.select(
            "doc_id", (col(label_col).cast("int") != 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom value in [0, 1) that is stable across runs and retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        sample_weight: np.ndarray | float = 1.0,
    ) -> "Logistic":
        """Fit with damped Newton steps. A unit L2 penalty keeps the solution finite for any sample."""
        design_matrix = np.column_stack([features, np.ones(len(features))])
        theta = np.zeros(design_matrix.shape[1])

        def loss(candidate: np.ndarray) -> float:
            log_odds = design_matrix @ candidate
            log_loss = sample_weight * (np.logaddexp(0, log_odds) - labels * log_odds)
            return log_loss.sum() + candidate @ candidate / 2

        for _ in range(_NEWTON_ITERATIONS):
            probs = sigmoid(design_matrix @ theta)
            gradient = design_matrix.T @ (sample_weight * (probs - labels)) + theta
            hessian = (
                design_matrix.T * (sample_weight * probs * (1 - probs))
            ) @ design_matrix
            step = np.linalg.solve(hessian + np.eye(len(theta)), gradient)
            if step @ gradient < 1e-8:
                break
            theta = min((theta - step / 2**halvings for halvings in range(6)), key=loss)
        return cls(theta[:-1], float(theta[-1]))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias
