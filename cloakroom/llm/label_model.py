"""Estimate the accuracy of labeling functions from their agreement, without ground-truth labels.

Implements the model of Dawid and Skene (1979): conditional on the class (good or junk), each
labeling function fires independently at its own rate. Expectation-maximization (EM) needs only the
number of texts per vote pattern, so fitting the entire corpus takes a single aggregation.
"""

from dataclasses import dataclass

import numpy as np

# Prior firing rates of a labeling function on the class it votes for and on the opposite class,
# and the strength of that prior as a pseudocount of texts per class.
_PRIOR_RATES = (0.5, 0.02)
_PRIOR_TEXTS = 4

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good texts and each labeling function's firing rate per class."""

    votes_good: np.ndarray
    good_share: float
    rates_on_good: np.ndarray
    rates_on_junk: np.ndarray

    @classmethod
    def fit(
        cls, votes_good: np.ndarray, patterns: np.ndarray, counts: np.ndarray
    ) -> "LabelModel":
        """Fit by EM, given boolean firing ``patterns`` and the text ``counts`` per pattern."""
        p_good = 0.5 ** (2 * patterns[:, ~votes_good].sum(axis=1))
        for _ in range(_MAX_ITERATIONS):
            model = cls._most_likely(
                votes_good, patterns, counts * p_good, counts * (1 - p_good)
            )
            prev_p_good = p_good
            p_good = model.posterior(patterns)
            if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good for each vote pattern."""
        fired_log_ratio = np.log(self.rates_on_good / self.rates_on_junk)
        abstain_log_ratio = np.log((1 - self.rates_on_good) / (1 - self.rates_on_junk))
        prior = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior + np.where(patterns, fired_log_ratio, abstain_log_ratio).sum(axis=1)
        )

    def accuracies(self) -> np.ndarray:
        """Return the probability that each labeling function is correct when it fires."""
        joint_good = self.good_share * self.rates_on_good
        joint_junk = (1 - self.good_share) * self.rates_on_junk
        return np.where(self.votes_good, joint_good, joint_junk) / (
            joint_good + joint_junk
        )

    @classmethod
    def _most_likely(
        cls,
        votes_good: np.ndarray,
        patterns: np.ndarray,
        n_good: np.ndarray,
        n_junk: np.ndarray,
    ) -> "LabelModel":
        def estimate_rates(
            counts: np.ndarray, votes_for_class: np.ndarray
        ) -> np.ndarray:
            prior = _PRIOR_TEXTS * np.where(votes_for_class, *_PRIOR_RATES)
            return (counts @ patterns + prior) / (counts.sum() + _PRIOR_TEXTS)

        on_good = estimate_rates(n_good, votes_good)
        on_junk = estimate_rates(n_junk, ~votes_good)
        # A labeling function may be uninformative, but must never favor the class it votes against.
        on_junk = np.where(votes_good == (on_junk > on_good), on_good, on_junk)
        share = (n_good.sum() + _PRIOR_TEXTS) / (
            n_good.sum() + n_junk.sum() + 2 * _PRIOR_TEXTS
        )
        return cls(votes_good, share, on_good, on_junk)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
