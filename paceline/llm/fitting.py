"""Lightweight optimisers for the models, all of which are fitted on bounded samples."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimize_adam(
    gradient: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    lr: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise a function using Adam, with learning rate decay to zero and a lower bound."""
    params = initial_params.astype(float)
    moment1 = 0.0
    moment2 = 0.0
    for step in range(1, steps + 1):
        grad = gradient(params)
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.95 * moment2 + 0.05 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-8)
        )
        params = np.maximum(
            lower_bound, params - lr * min(1, 2 - 2 * step / steps) * direction
        )
    return params


class SparseMatrix(NamedTuple):
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    prior_bias: float,
    prior_weights: np.ndarray,
    pull: float,
    l1_penalty: np.ndarray | float = 0.0,
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression and return its bias and non-negative weights.

    ``pull`` is the strength of the L2 regularisation towards the prior weights. ``l1_penalty``
    drives the weights of uninformative features to zero.
    """

    def gradient(features: SparseMatrix, params: np.ndarray) -> np.ndarray:
        bias, weights = params[0], params[1:]
        terms = weights[features.columns] * features.values
        errors = sigmoid(bias + np.bincount(features.rows, terms, len(labels))) - labels
        grad_terms = errors[features.rows] * features.values
        grads = np.bincount(features.columns, grad_terms, len(weights))
        grads = grads + l1_penalty + pull * (weights - prior_weights)
        return np.append(errors.sum() + (bias - prior_bias) / 2, grads)

    lower_bound = np.append(-np.inf, np.zeros(len(prior_weights)))
    params = np.append(prior_bias, prior_weights)
    # A short pass selects the few active features, then a longer pass fits their weights.
    for steps in (80, 500):
        params = minimize_adam(
            partial(gradient, features), params, steps, 0.15, lower_bound
        )
        is_active = (params[1:] + prior_weights > 0)[features.columns]
        features = SparseMatrix(*(array[is_active] for array in features))
    return float(params[0]), params[1:]
