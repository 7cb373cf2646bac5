"""Logistic regression on sparse binary features, for samples of bounded size."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from orderlake.llm.words import sorted_distinct


@dataclass(frozen=True)
class SparseRows:
    """A sparse binary matrix in COO format. Entries ``(rows[i], features[i])`` are unique and sorted by row."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, n_rows: int, rows: np.ndarray, features: np.ndarray) -> "SparseRows":
        """Build a matrix from (row, feature) pairs, sorting and deduplicating them."""
        pairs = sorted_distinct(rows.astype(np.int64) << 32 | features)
        return cls(n_rows, pairs >> 32, pairs & (2**32 - 1))

    def bounds(self) -> np.ndarray:
        """Return CSR row offsets: row i has ``features[bounds[i]:bounds[i + 1]]``."""
        return np.searchsorted(self.rows, np.arange(self.n_rows + 1))


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier with one row of ``weights`` and one ``bias`` per class."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: SparseRows,
        targets: np.ndarray,
        n_features: int,
        penalty: float,
        steps: int = 100,
    ) -> "LinearModel":
        """Minimise cross-entropy with an L2 penalty. ``targets`` has a row of class probabilities per example."""
        n_classes = targets.shape[1]

        def build_model(parameters: np.ndarray) -> "LinearModel":
            return cls(
                parameters[n_classes:].reshape(n_classes, n_features),
                parameters[:n_classes],
            )

        def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            log_probs = log_softmax(build_model(parameters).logits(examples))
            errors = np.ascontiguousarray((np.exp(log_probs) - targets).T)
            weight_grads = [
                np.bincount(examples.features, error[examples.rows], n_features)
                for error in errors
            ]
            loss = penalty / 2 * parameters @ parameters - np.sum(targets * log_probs)
            return (
                loss,
                np.concatenate([errors.sum(axis=1), *weight_grads])
                + penalty * parameters,
            )

        return build_model(
            minimise(loss_and_gradient, np.zeros(n_classes * (n_features + 1)), steps)
        )

    def logits(self, examples: SparseRows) -> np.ndarray:
        """Return logits with one row per example and one column per class."""
        sums = [
            np.bincount(examples.rows, weights[examples.features], examples.n_rows)
            for weights in self.weights
        ]
        return np.array(sums).T + self.bias


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a convex ``objective`` that returns its value and gradient."""
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(steps):
        direction = _lbfgs_direction(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            next_loss, next_gradient = objective(x + step_size * direction)
            if next_loss < loss + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            break
        if direction @ (next_gradient - gradient) > 0:
            history.append((step_size * direction, next_gradient - gradient))
        improvement = loss - next_loss
        x = x + step_size * direction
        loss = next_loss
        gradient = next_gradient
        if improvement < 1e-6 * abs(loss):
            break
    return x


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ direction / (delta_x @ delta_grad))
        direction -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for delta_x, delta_grad in history:
        direction += (
            alphas.pop() - delta_grad @ direction / (delta_x @ delta_grad)
        ) * delta_x
    return direction
