"""Weak supervision: train a classifier from noisy labeler votes, without hand-labeled data.

See Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm",
1979, and Ratner et al., "Data Programming", NeurIPS 2016. Both steps need only the count of each
combination of votes and features, which Spark aggregates over the whole corpus.
"""

from typing import NamedTuple

import numpy as np

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.75, 20
# Labelers are assumed to be better than random, which also prevents label switching.
_LEAST_ACCURACY, _MOST_ACCURACY = 0.55, 0.99
_MAX_STEPS, _TOLERANCE = 500, 1e-9


class VoteModel(NamedTuple):
    """Labeler accuracies, and logistic regression weights for the votes, features and intercept."""

    accuracies: list[float]
    weights: list[float]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(prob: np.ndarray) -> np.ndarray:
    return np.log(prob / (1 - prob))


def estimate_accuracies(
    votes: np.ndarray, is_known_positive: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeler accuracies and each row's soft label by expectation-maximization.

    A vote is 1 (positive), -1 (negative) or 0 (abstain). A soft label is the probability that the
    row is positive, and is fixed at 1 where ``is_known_positive`` is set.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    total_votes = counts @ (votes != 0) + _PRIOR_VOTES
    for _ in range(_MAX_STEPS):
        soft_labels = np.where(
            is_known_positive, 1, _sigmoid(votes @ _logit(accuracies))
        )
        correct = (counts * soft_labels) @ (votes > 0) + (
            counts * (1 - soft_labels)
        ) @ (votes < 0)
        estimate = (correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / total_votes
        previous = accuracies
        accuracies = np.clip(estimate, _LEAST_ACCURACY, _MOST_ACCURACY)
        if np.abs(accuracies - previous).max() < _TOLERANCE:
            break
    return accuracies, soft_labels


def fit_vote_model(
    votes: np.ndarray,
    features: np.ndarray,
    is_known_positive: np.ndarray,
    counts: np.ndarray,
) -> VoteModel:
    """Estimate labeler accuracies, then fit a logistic regression to the resulting soft labels.

    Weights are regularized towards the labelers' log odds, so the model follows the labelers where
    data is sparse.
    """
    accuracies, soft_labels = estimate_accuracies(votes, is_known_positive, counts)
    inputs = np.column_stack([votes, features, np.ones(len(votes))])
    prior = np.concatenate([_logit(accuracies), np.zeros(features.shape[1] + 1)])
    # Use an upper bound on the Hessian of the loss so that no step can overshoot.
    inv_hessian_bound = np.linalg.inv(
        inputs.T * counts @ inputs / 4 + np.eye(len(prior))
    )
    weights = prior
    for _ in range(_MAX_STEPS):
        errors = counts * (_sigmoid(inputs @ weights) - soft_labels)
        weights = weights - inv_hessian_bound @ (errors @ inputs + weights - prior)
    return VoteModel(accuracies.tolist(), weights.tolist())
