"""Estimate the accuracy of noisy labellers from their agreement alone.

A labeller votes 1 (good) or -1 (bad), or abstains with 0. Votes are assumed to be conditionally
independent given the true label, with a separate accuracy per labeller (Dawid and Skene, 1979).
"""

from dataclasses import dataclass

import numpy as np

# Prior pseudo-counts for each labeller: 7 correct votes out of 10.
_PRIOR_RIGHT, _PRIOR_VOTES = 7, 10


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LabelModel:
    """A model of per-labeller `accuracies`, with equal class priors for good and bad."""

    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_steps: int = 500
    ) -> "LabelModel":
        """Fit by expectation-maximisation on the distinct rows of `votes`, weighted by `counts`.

        Accuracies are clamped to at least 0.5 to prevent label switching.
        """
        model = cls(np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES))
        for _ in range(max_steps):
            prob_good = sigmoid(votes @ model.weights)
            expected_correct = (counts * prob_good) @ (votes > 0) + (
                counts * (1 - prob_good)
            ) @ (votes < 0)
            accuracies = (expected_correct + _PRIOR_RIGHT) / (
                counts @ (votes != 0) + _PRIOR_VOTES
            )
            model, previous = cls(np.maximum(accuracies, 0.5)), model
            if np.allclose(model.accuracies, previous.accuracies, rtol=0, atol=1e-8):
                break
        return model

    @property
    def weights(self) -> np.ndarray:
        """The contribution of each labeller's vote to the log-odds that a document is good."""
        return np.log(self.accuracies / (1 - self.accuracies))
