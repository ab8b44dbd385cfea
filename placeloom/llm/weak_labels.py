"""Learning from labelers that disagree: estimate how reliable each is, then train one classifier on what they imply.

Both steps work on counts of equal patterns.  There are few patterns however
many examples there are, so all examples take part.
"""

from __future__ import annotations

import numpy as np

ROUNDS = 60


def estimate(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The probability that each pattern of votes means yes, by expectation-maximisation.

    A row of ``votes`` has 1 for yes, 0 for no and -1 for no opinion of each
    labeler.  Labelers are taken to err independently, and more often right than wrong.
    """
    given, yes = votes >= 0, votes == 1
    belief = np.where(given.any(1), (yes.sum(1) + 0.5) / (given.sum(1) + 1), 0.5)
    for _ in range(ROUNDS):
        for_yes, for_no = (belief * counts)[:, None], ((1 - belief) * counts)[:, None]
        # Ten imagined examples, eight of them right, stand in for what few votes can't tell.
        hit = np.clip(((for_yes * yes).sum(0) + 8) / ((for_yes * given).sum(0) + 10), 0.5, 0.99)
        slip = np.clip(((for_no * yes).sum(0) + 2) / ((for_no * given).sum(0) + 10), 0.01, 0.5)
        prior = (for_yes.sum() + 1) / (counts.sum() + 2)
        odds = np.log(prior / (1 - prior)) + (given * np.where(yes, np.log(hit / slip), np.log((1 - hit) / (1 - slip)))).sum(1)
        belief = 1 / (1 + np.exp(-odds))
    return belief


def train(features: np.ndarray, belief: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic classifier, the last of them constant, by Newton's method with a little shrinkage."""
    x = np.column_stack([features, np.ones(len(features))]).astype(float)
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (p - belief)) + weights
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, slope)
    return weights
