"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are processed in batches: their items are the rows of one feature matrix, and ``offsets``
holds the start of each sequence followed by the end of the last one.
"""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np

_MAX_STEPS = 60
_TOLERANCE = 1e-5


class ChainModel(NamedTuple):
    """CRF parameters. Each true item scores ``features @ weights``, and each transition ``transitions[a, b]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding. Ties resolve to true."""
        (off_to_off, off_to_on), (on_to_off, on_to_on) = self.transitions.tolist()
        scores = (features @ self.weights).tolist()
        labels = []
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if start == end:
                continue
            off, on, backpointers = 0.0, scores[start], []
            for score in scores[start + 1 : end]:
                backpointers.append(
                    (
                        on + on_to_off >= off + off_to_off,
                        on + on_to_on >= off + off_to_on,
                    )
                )
                off, on = (
                    max(off + off_to_off, on + on_to_off),
                    max(off + off_to_on, on + on_to_on) + score,
                )
            path = [on >= off]
            for prev_labels in reversed(backpointers):
                path.append(prev_labels[path[-1]])
            labels.extend(reversed(path))
        return np.array(labels, bool)

    def fit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        reg_param: float = 1.0,
    ) -> Self:
        """Return the MAP estimate under a Gaussian prior centred on this model with precision ``reg_param``."""
        if not len(labels):
            return self
        lengths = np.diff(offsets)
        rows_by_step = [
            offsets[:-1][lengths > step] + step for step in range(1, lengths.max())
        ]
        next_rows = np.concatenate([np.zeros(0, np.int64), *rows_by_step])
        last_rows = np.repeat(offsets[1:] - 1, lengths)
        observed = np.append(
            labels @ features,
            np.bincount(2 * labels[next_rows - 1] + labels[next_rows], minlength=4),
        )
        prior = np.append(self.weights, self.transitions)

        def to_model(params: np.ndarray) -> Self:
            return self._replace(
                weights=params[:-4], transitions=params[-4:].reshape(2, 2)
            )

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = to_model(params)
            scores, forward, backward = model._messages(features, rows_by_step)
            log_z = np.logaddexp(*forward[last_rows].T)
            pair_log_probs = (
                forward[next_rows - 1, :, None]
                + model.transitions
                + (scores + backward - log_z[:, None])[next_rows, None]
            )
            expected = np.append(
                np.exp(forward[:, 1] + backward[:, 1] - log_z) @ features,
                np.exp(pair_log_probs).sum(0),
            )
            delta = params - prior
            loss = (
                log_z[offsets[:-1][lengths > 0]].sum()
                - params @ observed
                + reg_param * (delta @ delta) / 2
            )
            return loss, expected - observed + reg_param * delta

        initial_hessian = np.diag(
            np.append(np.zeros(len(self.weights)), np.full(4, len(next_rows) / 4))
            + reg_param
        )
        initial_hessian[:-4, :-4] += features.T @ features / 4
        return to_model(
            _minimise(loss_and_gradient, prior, np.linalg.inv(initial_hessian))
        )

    def _messages(
        self, features: np.ndarray, rows_by_step: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return emission scores and forward and backward log messages. ``rows_by_step`` groups rows by position."""
        scores = np.stack([np.zeros(len(features)), features @ self.weights], axis=1)
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for rows in rows_by_step:
            prev_scores = forward[rows - 1]
            forward[rows] += np.logaddexp(
                prev_scores[:, :1] + self.transitions[0],
                prev_scores[:, 1:] + self.transitions[1],
            )
        for rows in reversed(rows_by_step):
            next_scores = scores[rows] + backward[rows]
            to_off, to_on = self.transitions.T
            backward[rows - 1] = np.logaddexp(
                next_scores[:, :1] + to_off, next_scores[:, 1:] + to_on
            )
        return scores, forward, backward


def _minimise(
    objective: Callable, params: np.ndarray, inverse_hessian: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function with BFGS. ``objective`` must return the value and gradient."""
    value, gradient = objective(params)
    for _ in range(_MAX_STEPS):
        step = -inverse_hessian @ gradient
        if -gradient @ step <= _TOLERANCE * max(value, 1.0):
            break
        while (trial := objective(params + step))[0] > value + gradient @ step / 10:
            step /= 2
        grad_delta = trial[1] - gradient
        projection = np.eye(len(params)) - np.outer(step, grad_delta) / (
            step @ grad_delta
        )
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (step @ grad_delta)
        params, (value, gradient) = params + step, trial
    return params
