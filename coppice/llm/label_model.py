"""Estimate labeler accuracies from their agreement, without ground truth (Dawid and Skene, 1979).

A labeler votes 1 for good, -1 for bad or 0 to abstain. Votes are assumed independent given the true label.
"""

from dataclasses import dataclass

import numpy as np

from coppice.llm.linear import sigmoid

# Each labeler starts with a prior of 8 correct votes out of 10. This breaks the symmetry between the good and bad
# classes, which the votes alone cannot do, and smooths the estimates for labelers that rarely vote.
PRIOR_VOTES, PRIOR_ACCURACY = 10, 0.8
MAX_ITERATIONS, TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each item is good, given one row of votes per item."""
        return sigmoid(
            _log_odds(self.good_share)
            + (votes * _log_odds(self.accuracies)).sum(axis=1)
        )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model by expectation-maximization, given the distinct vote patterns and their item counts."""
    model = LabelModel(0.5, np.full(votes.shape[1], PRIOR_ACCURACY))
    for _ in range(MAX_ITERATIONS):
        n_good = counts * model.posterior(votes)
        n_correct = n_good @ (votes > 0) + (counts - n_good) @ (votes < 0)
        accuracies = (n_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = model
        model = LabelModel((n_good.sum() + 1) / (counts.sum() + 2), accuracies)
        if np.allclose(previous.accuracies, accuracies, rtol=0, atol=TOLERANCE):
            break
    return model


def _log_odds(probability):
    return np.log(probability / (1 - probability))
