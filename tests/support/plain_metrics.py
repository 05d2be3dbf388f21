"""NumPy reference implementations of AUC, the KS statistic and L2-regularised logistic regression."""

import numpy as np


def auc(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0][None, :]
    return float(((positives > negatives) + 0.5 * (positives == negatives)).mean())


def ks(labels, scores) -> float:
    labels, scores = np.array(labels), np.array(scores)
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    return float(
        max(
            abs((positives >= threshold).mean() - (negatives >= threshold).mean())
            for threshold in set(scores)
        )
    )


def fit_ridge_logistic(features, labels, inverse_penalty: float) -> list[float]:
    """Fit ridge logistic regression by Newton's method and return the unpenalised intercept, then the weights."""
    design = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(design.shape[1])
    penalty = np.diag([0.0] + [1 / inverse_penalty] * (design.shape[1] - 1))
    for _ in range(15):
        p = 1 / (1 + np.exp(-design @ weights))
        weights -= np.linalg.solve(
            (design.T * p * (1 - p)) @ design + penalty,
            design.T @ (p - labels) + penalty @ weights,
        )
    return weights.tolist()
