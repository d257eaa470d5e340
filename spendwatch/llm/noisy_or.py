"""Multiple-instance logistic regression, fitted from bag-level labels with a noisy-OR model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_STEPS = 300
_STEP_SIZE = 0.2

# Prior means for the log-odds that a featureless instance is positive, and for the log of the leak
# rate: the rate at which bags are labelled positive independently of their instances.
_PRIOR_BIAS = -12.0
_PRIOR_LEAK = -4.0
# Regularization strength towards each parameter's prior mean: the inverse of the prior variance.
_PRIOR_PRECISION = 0.2


@dataclass(frozen=True)
class Bags:
    """A label and size for each bag, plus sparse (bag, instance, feature) entries."""

    labels: np.ndarray
    sizes: np.ndarray
    bag: np.ndarray
    instance: np.ndarray
    feature: np.ndarray


def fit_noisy_or(bags: Bags, suspicion: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the weights and bias of a model where a bag is positive if any of its instances is.

    ``suspicion`` is the prior probability that each feature makes an instance positive, or 0 for a
    neutral prior. Without it, one feature could explain away a bag and leave its other features
    unlearned. A per-bag leak term absorbs unexplained labels, so that they do not inflate the bias
    and make every large bag look positive.

    The posterior is maximised with full-batch Adam, so the fit is deterministic.
    """
    bag_offsets = np.cumsum(bags.sizes) - bags.sizes
    _, first_entries, instance_ids = np.unique(
        bag_offsets[bags.bag] + bags.instance, return_index=True, return_inverse=True
    )
    # Featureless instances are identical, so collapse them into one weighted instance per bag.
    n_bags = len(bags.sizes)
    bag_ids = np.concatenate([bags.bag[first_entries], np.arange(n_bags)])
    featureless_counts = bags.sizes - np.bincount(
        bags.bag[first_entries], minlength=n_bags
    )
    counts = np.concatenate([np.ones(len(first_entries)), featureless_counts])

    prior_features = np.flatnonzero(suspicion)
    prior = np.append(np.zeros(len(suspicion)), [_PRIOR_BIAS, _PRIOR_LEAK])
    prior[prior_features] = -np.log(1 / suspicion[prior_features] - 1) - _PRIOR_BIAS

    def compute_gradient(weights: np.ndarray, bias: float, leak: float) -> np.ndarray:
        log_odds = bias + np.bincount(instance_ids, weights[bags.feature], len(bag_ids))
        hazards = np.logaddexp(0, log_odds)
        bag_hazards = (
            np.bincount(bag_ids, counts * hazards, n_bags) + np.exp(leak)
        ).clip(max=700)
        bag_grad = np.where(bags.labels, -1 / np.expm1(bag_hazards), 1.0)
        instance_grad = bag_grad[bag_ids] * counts * np.exp(log_odds - hazards)
        weight_grad = np.bincount(
            bags.feature, instance_grad[instance_ids], len(weights)
        )
        return np.append(
            weight_grad, [instance_grad.sum(), bag_grad.sum() * np.exp(leak)]
        )

    params = prior.copy()
    first_moment = np.zeros_like(prior)
    second_moment = np.zeros_like(prior)
    for step in range(1, _STEPS + 1):
        grad = compute_gradient(params[:-2], *params[-2:]) + _PRIOR_PRECISION * (
            params - prior
        )
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.1 * (grad**2 - second_moment)
        learning_rate = _STEP_SIZE * (1 - step / _STEPS) / np.sqrt(1 - 0.9**step)
        params -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9)
    return params[:-2], float(params[-2])
