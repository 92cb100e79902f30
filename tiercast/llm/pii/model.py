"""Train a span classifier from aggregated labeler votes, without hand-labelled data.

Expectation-maximisation estimates each labeler's accuracy from the agreements and disagreements
between labelers (Dawid and Skene, 1979; Ratner et al., 2016). The resulting soft labels train a
logistic regression. Both steps need only the count of each distinct feature vector, a table of
bounded size.
"""

from dataclasses import dataclass

import numpy as np

from tiercast.llm.pii.labelers import LABELERS

# Prior on each labeler's reliability, and its strength as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.9
PRIOR_VOTE_COUNT = 20
# Assume labelers are better than chance, and cap reliability so that any one can be outvoted.
RELIABILITY_RANGE = (0.55, 0.96)
# Fraction of training weight on copies with one vote masked, used to learn the non-vote features.
VOTE_DROPOUT = 0.3
RIDGE_PENALTY = 2.0


@dataclass(frozen=True)
class SpanClassifier:
    """Labeler ``reliabilities`` and logistic regression coefficients for one PII kind."""

    reliabilities: dict[str, float]
    weights: tuple[float, ...]
    bias: float


def fit_span_classifier(
    features: np.ndarray, counts: np.ndarray, prior: float
) -> SpanClassifier:
    """Fit to distinct feature vectors and their counts; empty input falls back to the priors."""
    n_votes = len(LABELERS)
    reliabilities = estimate_reliabilities(features[:, :n_votes], counts)
    label_model = np.zeros(features.shape[1] + 1)
    label_model[:n_votes], label_model[-1] = _logit(reliabilities), _logit(prior)

    inputs = np.column_stack([features, np.ones(len(features))])
    soft_labels = _sigmoid(inputs @ label_model)
    masks = np.vstack(
        [np.ones(len(label_model)), 1 - np.eye(n_votes, len(label_model))]
    )
    mask_weights = np.array([1 - VOTE_DROPOUT] + [VOTE_DROPOUT / n_votes] * n_votes)
    *weights, bias = _fit_logistic_regression(
        np.concatenate([inputs * mask for mask in masks]),
        np.tile(soft_labels, len(masks)),
        np.outer(mask_weights, counts).ravel(),
        label_model,
    ).tolist()
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())), tuple(weights), bias
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate the probability that each labeler's vote is correct.

    A single vote carries no information about its labeler, so only candidates with multiple votes
    are used. A uniform class prior is assumed for those candidates.
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    total = counts @ np.abs(votes) + PRIOR_VOTE_COUNT
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    while True:
        posterior = _sigmoid(votes @ _logit(reliabilities))
        correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        updated = np.clip(
            (correct + PRIOR_RELIABILITY * PRIOR_VOTE_COUNT) / total, *RELIABILITY_RANGE
        )
        if np.abs(updated - reliabilities).max() < 1e-6:
            return updated
        reliabilities = updated


def _fit_logistic_regression(
    inputs: np.ndarray,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    prior_mean: np.ndarray,
) -> np.ndarray:
    """Fit by Newton's method with step halving and a ridge penalty centred on ``prior_mean``."""

    def loss(weights: np.ndarray) -> float:
        margins = inputs @ weights
        penalty = RIDGE_PENALTY / 2 * np.square(weights - prior_mean).sum()
        return sample_weight @ (np.logaddexp(0, margins) - labels * margins) + penalty

    weights = prior_mean
    while True:
        scores = _sigmoid(inputs @ weights)
        gradient = (sample_weight * (scores - labels)) @ inputs + RIDGE_PENALTY * (
            weights - prior_mean
        )
        hessian = (inputs.T * (sample_weight * scores * (1 - scores))) @ inputs
        step = np.linalg.solve(
            hessian + RIDGE_PENALTY * np.eye(len(prior_mean)), gradient
        )
        while np.abs(step).max() >= 1e-8 and loss(weights - step) >= loss(weights):
            step /= 2
        if np.abs(step).max() < 1e-8:
            return weights
        weights = weights - step


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _logit(probabilities: np.ndarray | float) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
