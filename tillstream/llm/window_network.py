"""A small neural network that predicts a masked token's class from its context window."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from math import prod

import numpy as np


@dataclass(frozen=True)
class WindowNetwork:
    """Embeddings of `reach` tokens on each side, followed by a ReLU hidden layer and a softmax.

    The weights are stored as one flat vector so they can easily be averaged across tasks.
    """

    inputs: int = 2048
    classes: int = 64
    reach: int = 2
    embedding: int = 8
    hidden: int = 32
    batch_tokens: int = 1024
    learning_rate: float = 0.005

    def initial_weights(self, class_priors: np.ndarray) -> np.ndarray:
        """Return initial weights that predict the class priors regardless of context."""
        rng = np.random.default_rng(0)
        weights = np.zeros(sum(map(prod, self._shapes())), np.float32)
        embeddings, w_hidden, _, _, b_output = self._layers(weights)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        w_hidden[:] = rng.normal(0, w_hidden.shape[1] ** -0.5, w_hidden.shape)
        b_output[:, 0] = np.log(np.maximum(class_priors, 1e-9))
        return weights

    def log_probabilities(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target class, given its column of `contexts`."""
        *_, probabilities = self._forward(self._layers(weights), contexts)
        return np.log(
            np.maximum(probabilities[targets, np.arange(len(targets))], 1e-30)
        )

    def gradient(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood of the targets."""
        _, w_hidden, _, w_output, _ = layers = self._layers(weights)
        window, hidden, grad_logits = self._forward(layers, contexts)
        grad_logits[targets, np.arange(len(targets))] -= 1
        grad_hidden = (w_output.T @ grad_logits) * (hidden > 0)
        grad_window = (w_hidden.T @ grad_hidden).reshape(self.embedding, -1)
        ones = np.ones(len(targets), np.float32)
        layer_grads = [
            *(np.bincount(contexts.ravel(), row, self.inputs) for row in grad_window),
            grad_hidden @ window.T,
            grad_hidden @ ones,
            grad_logits @ hidden.T,
            grad_logits @ ones,
        ]
        return np.concatenate(layer_grads, axis=None, dtype=weights.dtype) / len(
            targets
        )

    def train(
        self, weights: np.ndarray, batches: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, int]:
        """Run one RMSProp step per batch and return the updated weights and the token count."""
        weights, square_avg, num_tokens = weights.copy(), np.zeros_like(weights), 0
        for step, (contexts, targets) in enumerate(batches, 1):
            gradient = self.gradient(weights, contexts, targets)
            gradient *= len(targets) / self.batch_tokens
            # The epsilon also keeps the moving average for unused weights from becoming subnormal.
            square_avg += (gradient * gradient + 1e-10 - square_avg) / min(step, 100)
            weights -= self.learning_rate * gradient / np.sqrt(square_avg)
            num_tokens += len(targets)
        return weights, num_tokens

    def _forward(self, layers: list[np.ndarray], contexts: np.ndarray):
        """Run the forward pass. Tokens are on the last axis so reductions combine whole rows."""
        embeddings, w_hidden, b_hidden, w_output, b_output = layers
        window = embeddings.take(contexts, axis=1, mode="wrap").reshape(
            -1, contexts.shape[1]
        )
        hidden = np.maximum(w_hidden @ window + b_hidden, 0)
        scores = w_output @ hidden
        scores += b_output
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores *= 1 / scores.sum(axis=0)
        return window, hidden, scores

    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.embedding, self.inputs),
            (self.hidden, 2 * self.reach * self.embedding),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        layers, offset = [], 0
        for shape in self._shapes():
            layers.append(weights[offset : offset + prod(shape)].reshape(shape))
            offset += prod(shape)
        return layers
