"""A second-order factorization machine (Rendle, 2010) for binary classification of sparse rows.

The margin is ``bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j``. Each pairwise interaction
weight is the dot product of two latent vectors, so it is defined even for features that never co-occur
in the training data, and all interactions in a row can be summed in linear time.
"""

from typing import NamedTuple, Self

import numpy as np

from feedsift.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums

_BATCH_ROWS = 256
_LEARNING_RATE = 0.05
_DECAY_RATES = (0.9, 0.99)
_INIT_SCALE = 0.02
# Penalty multiplier for latent factors, so that interactions explain only what the linear weights cannot.
_PAIR_COST = 3


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``r`` is stored in ``columns`` and ``values`` from ``offsets[r]`` to ``offsets[r + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        """Return the rows at the given indices."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], lengths)
        return type(self)(
            lengths_to_offsets(lengths), self.columns[entries], self.values[entries]
        )


class FactorizationMachine(NamedTuple):
    """Model parameters: a global ``bias``, plus one entry of ``weights`` and one row of ``factors`` per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return _logistic(self.margins(rows))

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> Self:
        """Return the gradient of the mean logistic loss, with the same structure as the model."""
        margins, scaled_factors, factor_sums = self._forward(rows)
        errors = (_logistic(margins) - labels) / len(labels)
        lengths = np.diff(rows.offsets)
        weight_grads = np.repeat(errors, lengths) * rows.values
        entry_grads = np.column_stack(
            [
                weight_grads,
                weight_grads[:, None]
                * (np.repeat(factor_sums, lengths, axis=0) - scaled_factors),
            ]
        )
        feature_grads = np.stack(
            [
                np.bincount(rows.columns, grad, len(self.weights))
                for grad in entry_grads.T
            ],
            axis=1,
        )
        return type(self)(errors.sum(), feature_grads[:, 0], feature_grads[:, 1:])

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        penalties: np.ndarray,
        factor_count: int,
        steps: int,
    ) -> Self:
        """Minimise the logistic loss with mini-batch Adam, using a fixed seed.

        ``penalties`` sets each feature's regularization strength relative to the loss summed over all rows: L1 on
        its weight and a stronger L2 on its latent vector. Weights that do not offset their penalty stay at zero.
        """
        rng = np.random.default_rng(0)
        feature_params = np.column_stack(
            [
                np.zeros(len(penalties)),
                rng.normal(0, _INIT_SCALE, (len(penalties), factor_count)),
            ]
        )
        bias = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
        params = np.append(feature_params.ravel(), bias)
        feature_params = params[:-1].reshape(feature_params.shape)
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        for step in range(1, steps + 1):
            batch = rng.choice(
                len(labels), min(_BATCH_ROWS, len(labels)), replace=False
            )
            grad = cls(
                params[-1], feature_params[:, 0], feature_params[:, 1:]
            ).gradient(rows.take(batch), labels[batch])
            flat_grad = np.append(
                np.column_stack([grad.weights, grad.factors]).ravel(), grad.bias
            )
            first_moment += max(1 - _DECAY_RATES[0], 1 / step) * (
                flat_grad - first_moment
            )
            second_moment += max(1 - _DECAY_RATES[1], 1 / step) * (
                flat_grad**2 - second_moment
            )
            step_sizes = (
                _LEARNING_RATE
                * min(1, 2 - 2 * step / steps)
                / (np.sqrt(second_moment) + 1 / len(labels))
            )
            params -= step_sizes * first_moment
            _apply_regularization(
                feature_params,
                step_sizes[:-1].reshape(feature_params.shape)
                * penalties[:, None]
                / len(labels),
            )
        return cls(
            float(params[-1]), feature_params[:, 0].copy(), feature_params[:, 1:].copy()
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled_factors = self.factors[rows.columns] * rows.values[:, None]
        factor_sums = segment_sums(scaled_factors, rows.offsets, float)
        unary_terms = (
            self.weights[rows.columns] * rows.values
            - np.einsum("ij,ij->i", scaled_factors, scaled_factors) / 2
        )
        return (
            self.bias
            + segment_sums(unary_terms, rows.offsets, float)
            + (factor_sums**2).sum(axis=1) / 2,
            scaled_factors,
            factor_sums,
        )


def _logistic(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _apply_regularization(feature_params: np.ndarray, penalties: np.ndarray) -> None:
    """Apply L1 soft thresholding to the weights (first column) and L2 shrinkage to the factors, in place."""
    feature_params[:, 0] -= np.clip(
        feature_params[:, 0], -penalties[:, 0], penalties[:, 0]
    )
    feature_params[:, 1:] /= 1 + 2 * _PAIR_COST * penalties[:, 1:]
