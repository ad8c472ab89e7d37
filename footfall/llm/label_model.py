"""Weak supervision: estimate the reliability of labeling functions without ground truth.

Implements the model of Dawid and Skene (1979). Given a row's latent class, each labeling function
(LF) independently votes yes, votes no or abstains, with its own probabilities. Rows with the same
votes are indistinguishable to the model, so Spark counts the vote patterns of all rows and
expectation-maximisation (EM) runs on those counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import get, lit

from footfall.llm.learning import sigmoid, sigmoid_column

NO, ABSTAIN, YES = -1, 0, 1

# Smoothing counts by class and vote, for an LF that is 80% accurate when it does not abstain.
_PSEUDO_COUNTS = np.array([[0.8, 1.0, 0.2], [0.2, 1.0, 0.8]])
_MAX_ITERATIONS = 1_000


@dataclass(frozen=True)
class LabelModel:
    """Binary Dawid-Skene label model, where class 1 is positive.

    ``prior`` is P(class = 1), and ``chances[lf, class, vote + 1]`` is P(vote | class) for each LF.
    """

    prior: float
    chances: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model to patterns of ``votes`` (one column per LF) with frequencies ``counts``.

        During fitting, patterns whose non-abstaining votes all agree are treated as ground truth.
        This anchors the meaning of the classes; unconstrained EM would split even a clean corpus
        on some irrelevant feature.
        """
        n_yes = (votes == YES).sum(axis=1)
        n_no = (votes == NO).sum(axis=1)
        unanimous = (n_yes > 0) != (n_no > 0)
        one_hot_votes = votes[:, :, None] == np.array([NO, ABSTAIN, YES])
        probs = np.where(unanimous, n_yes > 0, (n_yes + 0.5) / (n_yes + n_no + 1))
        for _ in range(_MAX_ITERATIONS):
            class_counts = counts[:, None] * np.column_stack([1 - probs, probs])
            vote_counts = (
                np.einsum("pc,pvk->vck", class_counts, one_hot_votes) + _PSEUDO_COUNTS
            )
            prior = (class_counts[:, 1].sum() + 1) / (counts.sum() + 2)
            model = cls(
                float(prior), vote_counts / vote_counts.sum(axis=2, keepdims=True)
            )
            probs, prev_probs = (
                np.where(unanimous, n_yes > 0, model.posterior(votes)),
                probs,
            )
            if np.allclose(probs, prev_probs, rtol=0, atol=1e-7):
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each LF, excluding abstentions."""
        joint = self.chances * np.array([1 - self.prior, self.prior])[:, None]
        correct = joint[:, 0, 0] + joint[:, 1, 2]
        incorrect = joint[:, 0, 2] + joint[:, 1, 0]
        return correct / (correct + incorrect)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of votes."""
        prior_logit, log_ratios = self._log_odds()
        return sigmoid(
            prior_logit + log_ratios[np.arange(len(log_ratios)), votes + 1].sum(axis=1)
        )

    def posterior_column(self, votes: Sequence[Column]) -> Column:
        """Return :meth:`posterior` as a Spark expression over one vote column per LF."""
        prior_logit, log_ratios = self._log_odds()
        terms = (
            get(lit(row), vote + 1) for row, vote in zip(log_ratios.tolist(), votes)
        )
        return sigmoid_column(sum(terms, lit(prior_logit)))

    def _log_odds(self) -> tuple[float, np.ndarray]:
        prior_logit = float(np.log(self.prior / (1 - self.prior)))
        return prior_logit, np.log(self.chances[:, 1] / self.chances[:, 0])
