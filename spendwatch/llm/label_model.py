"""Weak supervision: estimate the accuracy of labelling rules from their agreement alone.

A rule votes 1 (good) or -1 (bad), or abstains with 0. Votes are assumed to be conditionally
independent given the latent true label, and each rule has its own accuracy (Dawid and Skene, 1979;
Ratner et al., "Data Programming", 2016).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp

# Limits the vote patterns collected to the driver to 3 ** MAX_RULES rows.
MAX_RULES = 12

# Pseudo-counts: each rule starts with 8 correct votes out of 10. This aligns the "good" class with
# the rules' positive votes, and keeps a rule that seldom votes from reaching perfect accuracy.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a row is good, and the accuracy of each rule by name."""

    prior: float
    accuracies: dict[str, float]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a row is good, given a struct with each rule's vote."""
        return 1 / (1 + exp(-self._log_odds([votes[rule] for rule in self.accuracies])))

    def refit(self, pattern_counts: dict[tuple[int, ...], int]) -> LabelModel:
        """Run one expectation-maximisation step, given the row count of each vote pattern."""
        p_good = {
            votes: 1 / (1 + math.exp(-self._log_odds(votes)))
            for votes in pattern_counts
        }
        accuracies = {}
        for i, rule in enumerate(self.accuracies):
            n_correct, n_votes = _PRIOR_RIGHT, _PRIOR_VOTES
            for votes, count in pattern_counts.items():
                if votes[i]:
                    n_correct += count * (
                        p_good[votes] if votes[i] > 0 else 1 - p_good[votes]
                    )
                    n_votes += count
            accuracies[rule] = n_correct / n_votes
        n_good = sum(count * p_good[votes] for votes, count in pattern_counts.items())
        return LabelModel((n_good + 1) / (sum(pattern_counts.values()) + 2), accuracies)

    def _log_odds(self, votes):
        weights = map(_logit, self.accuracies.values())
        return sum(
            (vote * weight for vote, weight in zip(votes, weights)), _logit(self.prior)
        )


def fit_label_model(
    votes_df: DataFrame, *, max_steps: int = 200, tolerance: float = 1e-7
) -> LabelModel:
    """Estimate rule accuracies from the ``votes`` struct column, without ground-truth labels.

    Rows with the same votes are interchangeable, so a single aggregation reduces the input to a
    count per vote pattern. On empty input, the model keeps its priors.
    """
    rules = votes_df.schema["votes"].dataType.names
    if len(rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can vote")
    count_rows = votes_df.select("votes.*").groupBy(*rules).count().collect()
    pattern_counts = {tuple(votes): count for *votes, count in sorted(count_rows)}
    model = LabelModel(0.5, dict.fromkeys(rules, _PRIOR_RIGHT / _PRIOR_VOTES))
    for _ in range(max_steps):
        prev, model = model, model.refit(pattern_counts)
        if all(
            abs(model.accuracies[rule] - prev.accuracies[rule]) < tolerance
            for rule in rules
        ):
            break
    return model
