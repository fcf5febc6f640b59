"""Estimate how accurate labellers are from their agreement alone (Dawid and Skene 1979).

Labellers are assumed to be conditionally independent given a text's true class, each with separate
accuracies on good and bad texts. Abstentions carry no information about the class.
"""

from dataclasses import dataclass

import numpy as np

from hyetal.llm.labellers import BAD, GOOD

# Pseudo-counts added to every estimate, assuming labellers are mostly right and texts mostly good.
# They prevent label switching and provide a default when the corpus has no evidence.
_PRIOR_HITS, _PRIOR_MISSES = 3.0, 1.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each labeller's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        max_iterations: int = 500,
        tolerance: float = 1e-8,
    ) -> "LabelModel":
        """Run expectation-maximisation on distinct rows of ``votes``, weighted by ``counts``.

        Posteriors are initialised so that each bad vote halves the probability that a text is good.
        """
        p_good = 0.5 ** (votes == BAD).sum(axis=1)
        for _ in range(max_iterations):
            good_weights = counts * p_good
            bad_weights = counts * (1 - p_good)
            model = cls(
                _smoothed_rate(good_weights.sum(), bad_weights.sum()),
                _smoothed_rate(
                    good_weights @ (votes == GOOD), good_weights @ (votes == BAD)
                ),
                _smoothed_rate(
                    bad_weights @ (votes == BAD), bad_weights @ (votes == GOOD)
                ),
            )
            p_good, prev_p_good = model.posterior(votes), p_good
            if np.abs(p_good - prev_p_good).max(initial=0) < tolerance:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each row of votes."""
        good_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_log_ratio = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_log_ratio
            - (votes == BAD) @ bad_log_ratio
        )


def _smoothed_rate(hits: np.ndarray, misses: np.ndarray) -> np.ndarray:
    return (hits + _PRIOR_HITS) / (hits + misses + _PRIOR_HITS + _PRIOR_MISSES)
