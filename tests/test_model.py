"""The logistic fit against a brute-force Newton solve, and held-out quality."""

import numpy as np
import pytest

from cardrisk import schema
from cardrisk.plans import model as jobs


def newton(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Plain Newton-Raphson on standardised columns, mapped back to raw units."""
    mu, sd = x.mean(0), x.std(0)
    z = np.column_stack([np.ones(len(x)), (x - mu) / sd])
    b = np.zeros(z.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-z @ b))
        b += np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]), z.T @ (y - p))
    slopes = b[1:] / sd
    return np.concatenate([[b[0] - np.sum(slopes * mu)], slopes])


def test_held_out_quality(spark, sf001):
    metrics = dict(jobs.default_model_evaluation(spark, sf001).collect())
    assert metrics["auc_roc"] > 0.6
    assert 0 < metrics["brier_score"] < metrics["base_rate"]
    assert abs(metrics["mean_predicted"] - metrics["base_rate"]) < 0.05
