"""A label model that estimates labelling function accuracies without ground-truth labels.

Each labelling function has separate accuracies on good and bad items (Dawid and Skene, 1979).
Both are estimated from the agreement between functions that vote on the same items.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1
# Initial value and smoothing prior for every estimate, weighted as one observation.
_PRIOR_ACCURACY = 0.8


class LabelModel(NamedTuple):
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the item is good for each row of votes."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_logit = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_logit + (votes == GOOD) @ good_weights - (votes == BAD) @ bad_weights
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> LabelModel:
    """Fit by expectation-maximisation over the distinct rows of `votes`, weighted by `counts`."""
    initial_accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    model = LabelModel(_PRIOR_ACCURACY, initial_accuracies, initial_accuracies)
    for _ in range(iterations):
        good_counts = counts * model.posterior(votes)
        bad_counts = counts - good_counts
        model = LabelModel(
            _smoothed_ratio(good_counts.sum(), counts.sum()),
            _smoothed_ratio(
                good_counts @ (votes == GOOD), good_counts @ (votes != ABSTAIN)
            ),
            _smoothed_ratio(
                bad_counts @ (votes == BAD), bad_counts @ (votes != ABSTAIN)
            ),
        )
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _smoothed_ratio(count, total):
    return (count + _PRIOR_ACCURACY) / (total + 1)
