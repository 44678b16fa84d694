"""Train a classifier from noisy labeling functions, without ground-truth labels.

The label model and the classifier are both fitted on distinct vote patterns and their counts, so
cost is independent of the number of candidates. The label model follows Dawid and Skene (1979), as
used in Ratner et al., "Data Programming", 2016.
"""

from __future__ import annotations

import numpy as np

# Accuracy prior for each labeling function, as pseudo-counts: 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_ACCURACY_RANGE = (0.55, 0.99)
_MAX_PASSES, _TOLERANCE = 500, 1e-9


def log_odds(probability: np.ndarray) -> np.ndarray:
    """Convert probabilities to log odds. This is the inverse of `logistic`."""
    return np.log(probability / (1 - probability))


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate the accuracy of each labeling function by expectation-maximisation.

    ``votes`` has one row per pattern and one column per labeling function: 1 for positive, -1 for
    negative and 0 for abstain. Abstentions do not count towards accuracy.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_MAX_PASSES):
        posterior = logistic(votes @ log_odds(accuracies))[:, None]
        expected_correct = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        estimate = (expected_correct + _PRIOR_RIGHT) / (
            counts @ np.abs(votes) + _PRIOR_VOTES
        )
        previous = accuracies
        accuracies = estimate.clip(*_ACCURACY_RANGE)
        if np.abs(accuracies - previous).max() < _TOLERANCE:
            break
    return accuracies


def fit_logistic_regression(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit weights to soft labels using damped Newton steps and an L2 penalty around ``prior``."""
    weights = prior.astype(float)
    for _ in range(_MAX_PASSES):
        predicted = logistic(features @ weights)
        gradient = features.T @ (counts * (predicted - soft_labels)) + weights - prior
        variance = counts * predicted * (1 - predicted)
        step = np.linalg.solve(
            (features.T * variance) @ features + np.eye(len(prior)), gradient
        )
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
