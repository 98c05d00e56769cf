"""Estimate labeler reliabilities without ground truth, and train a classifier on the resulting soft labels.

This is data programming (Ratner et al., 2016) with the one-coin model of Dawid and Skene (1979).
"""

import numpy as np

from daymill.llm.ragged import Ragged

# Prior pseudocounts: each labeler starts with 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16.0, 20.0
# Assume labelers are better than chance, which makes the two classes identifiable, but never perfect.
_RELIABILITY_RANGE = (0.55, 0.99)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def compute_vote_weights(reliabilities: np.ndarray) -> np.ndarray:
    """Return the contribution of each labeler's vote to a span's log odds."""
    return np.log(reliabilities / (1 - reliabilities))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, iterations: int = 1000
) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, using expectation-maximisation.

    ``votes`` has one row per distinct vote pattern, and ``counts`` holds the number of spans with each pattern.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    total_votes = counts @ np.abs(votes)
    for _ in range(iterations):
        posterior = sigmoid(votes @ compute_vote_weights(reliabilities))
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        previous = reliabilities
        reliabilities = np.clip(
            (expected_correct + _PRIOR_RIGHT) / (total_votes + _PRIOR_VOTES),
            *_RELIABILITY_RANGE
        )
        if np.abs(reliabilities - previous).max() < 1e-7:
            break
    return reliabilities


def train_classifier(
    features: Ragged,
    soft_labels: np.ndarray,
    logit_offsets: np.ndarray,
    sample_weights: np.ndarray,
    buckets: int,
    l2_penalty: float = 0.01,
    iterations: int = 150,
) -> np.ndarray:
    """Fit logistic regression weights to soft labels using AdaGrad, with ``logit_offsets`` added to the log odds."""
    weights = np.zeros(buckets)
    squared_gradient_sum = np.full(buckets, 1e-3)
    row_indices = features.owners()
    for _ in range(iterations):
        errors = sample_weights * (
            sigmoid(
                logit_offsets
                + Ragged(weights[features.values], features.offsets).sums()
            )
            - soft_labels
        )
        gradient = (
            np.bincount(features.values, errors[row_indices], buckets)
            + l2_penalty * weights
        )
        squared_gradient_sum += gradient**2
        weights -= 0.2 * gradient / np.sqrt(squared_gradient_sum)
    return weights
