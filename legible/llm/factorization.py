"""A second-order factorization machine (Rendle, 2010) over binary features.

A row's logit is the sum of a bias, a weight per active feature, and the dot product of the latent
factors of each feature pair, which models pairwise interactions. The parameters are stored in one
matrix: row 0 starts with the bias, and each later row holds one feature's weight and factors.

The last ``num_shared`` features have factors but no linear weight, so they only contribute through
interactions. A row may have thousands of them, so they are jointly scaled to unit L2 norm.
"""

import numpy as np

from legible.llm.ragged import Ragged

_BATCH_ROWS = 64
_LEARNING_RATE = 0.3
_FACTOR_SCALE = 0.1
_WEIGHT_PENALTY = 0.02
_FACTOR_PENALTY = 1.0


def initialize_parameters(num_features: int, num_factors: int) -> np.ndarray:
    parameters = np.zeros((1 + num_features, 1 + num_factors))
    parameters[1:, 1:] = np.random.default_rng(0).normal(
        0, _FACTOR_SCALE**2, (num_features, num_factors)
    )
    return parameters


def probabilities(
    parameters: np.ndarray, rows: Ragged, num_shared: int = 0
) -> np.ndarray:
    """Predict the probability of label 1 for each row of distinct feature indices."""
    return _forward(
        np.asfortranarray(parameters),
        rows,
        _compute_feature_values(parameters, rows, num_shared),
    )[0]


def run_adagrad(
    parameters: np.ndarray,
    rows: Ragged,
    labels: np.ndarray,
    num_examples: int,
    num_steps: int,
    seed: int,
    num_shared: int = 0,
) -> np.ndarray:
    """Run AdaGrad on the L2-regularized log loss. ``rows`` is a subset of all ``num_examples`` rows."""
    parameters = parameters.copy(order="F")
    grad_sq_sums = np.full_like(parameters, 1e-4)
    batches = np.resize(
        np.random.default_rng(seed).permutation(len(rows)), (num_steps, _BATCH_ROWS)
    )
    for batch in batches:
        gradients = _compute_gradients(
            parameters, rows.take(batch), labels[batch], num_shared
        )
        for column, gradient in enumerate(gradients):
            penalty, lr_scale = (
                (_FACTOR_PENALTY, _FACTOR_SCALE) if column else (_WEIGHT_PENALTY, 1)
            )
            gradient[1:] += penalty / num_examples * parameters[1:, column]
            grad_sq_sums[:, column] += gradient**2
            parameters[:, column] -= (
                _LEARNING_RATE * lr_scale * gradient / np.sqrt(grad_sq_sums[:, column])
            )
    return parameters


def _compute_feature_values(
    parameters: np.ndarray, rows: Ragged, num_shared: int
) -> np.ndarray:
    """Return feature values: 1 / sqrt(n) for each of a row's n shared features, and 1 otherwise."""
    is_shared = rows.values >= len(parameters) - 1 - num_shared
    scales = np.maximum(1, rows.holding(is_shared).sums()) ** -0.5
    return np.where(is_shared, np.repeat(scales, rows.lengths), 1.0)


def _forward(
    parameters: np.ndarray, rows: Ragged, feature_values: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each row's probability and per-factor sums, computing all interactions in one pass."""
    feature_ids = rows.values.astype(np.intp)
    factor_sums = []
    logits = parameters[0, 0] + rows.holding(parameters[1:, 0].take(feature_ids)).sums()
    for factor in parameters[1:, 1:].T:
        values = factor.take(feature_ids) * feature_values
        factor_sums.append(rows.holding(values).sums())
        logits += (factor_sums[-1] ** 2 - rows.holding(values**2).sums()) / 2
    return (1 + np.tanh(logits / 2)) / 2, factor_sums


def _compute_gradients(
    parameters: np.ndarray, rows: Ragged, labels: np.ndarray, num_shared: int
) -> list[np.ndarray]:
    """Compute the gradient of the mean log loss for each column of the parameter matrix."""
    feature_values = _compute_feature_values(parameters, rows, num_shared)
    predictions, factor_sums = _forward(parameters, rows, feature_values)
    errors = (predictions - labels) / len(labels)
    param_indices = rows.values.astype(np.intp) + 1

    def sum_by_feature(row_weights: np.ndarray, values: np.ndarray) -> np.ndarray:
        totals = np.bincount(
            param_indices,
            np.repeat(row_weights, rows.lengths) * values,
            len(parameters),
        )
        return totals.astype(np.float64, copy=False)

    weight_grad = sum_by_feature(errors, feature_values)
    self_terms = sum_by_feature(errors, feature_values**2)
    weight_grad[0], weight_grad[len(parameters) - num_shared :] = errors.sum(), 0
    factor_grads = (
        sum_by_feature(errors * factor_sum, feature_values) - self_terms * factor
        for factor_sum, factor in zip(factor_sums, parameters[:, 1:].T)
    )
    return [weight_grad, *factor_grads]
