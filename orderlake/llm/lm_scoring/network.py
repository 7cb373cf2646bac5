"""A feed-forward network that predicts the class of a masked token from its left and right context."""

import math
from dataclasses import dataclass

import numpy as np

from orderlake.llm.lm_scoring.vocabulary import BOUNDARY_ID, NUM_CLASSES, NUM_INPUTS


@dataclass(frozen=True)
class Shape:
    """Network dimensions. ``radius`` tokens on each side are embedded, concatenated and fed to one ReLU layer."""

    radius: int = 2
    embedding: int = 12
    hidden: int = 32

    def layers(self) -> list[tuple[int, int]]:
        window_dim = 2 * self.radius * self.embedding
        return [
            (NUM_INPUTS, self.embedding),
            (self.hidden, window_dim),
            (self.hidden, 1),
            (NUM_CLASSES, self.hidden),
            (NUM_CLASSES, 1),
        ]

    def contexts(self, input_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Return each token's context window, excluding the token itself. Windows never cross text boundaries."""
        positions = np.arange(len(input_ids)) + (text_indices + 1) * self.radius
        padded = np.full(
            positions.max(initial=0) + self.radius + 1, BOUNDARY_ID, input_ids.dtype
        )
        padded[positions] = input_ids
        offsets = [*range(-self.radius, 0), *range(1, self.radius + 1)]
        return np.column_stack([padded[positions + offset] for offset in offsets])


class WindowNetwork:
    """A network whose layers are views into one flat ``parameters`` vector. Activations have one column per token."""

    def __init__(self, shape: Shape, parameters: np.ndarray | None = None) -> None:
        sizes = [math.prod(layer_shape) for layer_shape in shape.layers()]
        self.shape = shape
        self.parameters = (
            np.zeros(sum(sizes), np.float32)
            if parameters is None
            else parameters.astype(np.float32)
        )
        views = map(
            np.reshape, np.split(self.parameters, np.cumsum(sizes)[:-1]), shape.layers()
        )
        (
            self.embeddings,
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        ) = views

    def __reduce__(self) -> tuple:
        return WindowNetwork, (self.shape, self.parameters)

    @classmethod
    def untrained(
        cls, shape: Shape, class_log_priors: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Initialise a network that predicts the class priors regardless of context."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        network.embeddings[:] = rng.normal(0, 0.3, network.embeddings.shape)
        fan_out, fan_in = network.hidden_weights.shape
        network.hidden_weights[:] = rng.normal(0, fan_in**-0.5, (fan_out, fan_in))
        network.output_bias[:, 0] = class_log_priors
        return network

    def log_probabilities(
        self, contexts: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return log P(class | context) for each token."""
        logits = self._forward(contexts)[-1]
        target_logits = logits[classes, np.arange(len(classes))]
        return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

    def gradient(self, contexts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood by backpropagation."""
        window, hidden, errors = self._forward(contexts)
        np.exp(errors, out=errors)
        errors *= 1 / errors.sum(axis=0)
        errors[classes, np.arange(len(classes))] -= 1
        hidden_errors = self.output_weights.T @ errors
        hidden_errors *= hidden > 0

        weights_by_dim = self.hidden_weights.reshape(
            self.shape.hidden, -1, self.shape.embedding
        ).T
        window_errors = (
            weights_by_dim.reshape(-1, self.shape.hidden) @ hidden_errors
        ).reshape(self.shape.embedding, -1)
        input_ids = contexts.T.ravel().astype(np.intp)
        gradients = [
            np.column_stack(
                [
                    np.bincount(input_ids, dim_errors, NUM_INPUTS)
                    for dim_errors in window_errors
                ]
            ),
            hidden_errors @ window,
            hidden_errors.sum(axis=1),
            errors @ hidden.T,
            errors.sum(axis=1),
        ]
        return np.concatenate(gradients, axis=None, dtype=np.float32) / len(classes)

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        window = self.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = self.hidden_weights @ window.T
        hidden += self.hidden_bias
        np.maximum(hidden, 0, out=hidden)
        logits = self.output_weights @ hidden
        logits += self.output_bias
        logits -= logits.max(axis=0)
        return window, hidden, logits


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates parameters in place."""

    _DECAYS = 0.9, 0.99

    def __init__(self, parameters: np.ndarray, learning_rate: float) -> None:
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        beta1, beta2 = self._DECAYS
        self._steps += 1
        self._mean += (1 - beta1) * (gradient - self._mean)
        self._square += (1 - beta2) * (gradient * gradient - self._square)
        step_size = (
            self._rate * math.sqrt(1 - beta2**self._steps) / (1 - beta1**self._steps)
        )
        self._parameters -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)
