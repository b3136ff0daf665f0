"""A small neural network that predicts a masked symbol from its left and right context.

The context embeddings feed one hidden layer. The output is a hierarchical softmax: symbols are the
leaves of a tree, with a softmax over the branches at each node (Morin and Bengio, "Hierarchical
probabilistic neural network language model", 2005). Examples are stored as matrix columns, so each
softmax is vectorised over the whole batch.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

MIN_PROBABILITY = 1e-30
MAX_ACTIVATION = 6


class NetworkShape(NamedTuple):
    """Network dimensions, with ``reach`` context symbols per side and ``branching`` per tree level."""

    reach: int = 2
    embedding: int = 8
    hidden: int = 24
    branching: tuple[int, ...] = (8, 8, 16)

    @property
    def symbols(self) -> int:
        """The vocabulary size, which is also the id of the padding symbol."""
        return prod(self.branching)

    @property
    def layers(self) -> list[tuple[int, ...]]:
        """The shapes of the embeddings, hidden weights, hidden biases and each tree level."""
        node_counts = [
            prod(self.branching[:level]) for level in range(len(self.branching))
        ]
        return [
            (self.symbols + 1, self.embedding),
            (self.hidden, 2 * self.reach * self.embedding),
            (self.hidden, 1),
            *[
                (count, branches, self.hidden)
                for count, branches in zip(node_counts, self.branching)
            ],
        ]


class _SoftmaxLevel(NamedTuple):
    """One tree level: example slices per node, branch probabilities and flat target indices."""

    parts: list[slice]
    chances: np.ndarray
    taken: np.ndarray


class WindowNetwork:
    """A network whose layers are views of one flat array. The last hidden unit is a bias unit."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray | None = None):
        layer_ends = np.cumsum([prod(layer) for layer in shape.layers])
        self.shape = shape
        self.weights = (
            np.zeros(layer_ends[-1], np.float32) if weights is None else weights
        )
        self.embeddings, self.mix, self.bias, *self.levels = (
            view.reshape(layer)
            for view, layer in zip(np.split(self.weights, layer_ends), shape.layers)
        )

    @classmethod
    def from_counts(
        cls, shape: NetworkShape, counts: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Initialise a network that predicts the unigram distribution of positive ``counts``."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        network.embeddings[:] = rng.normal(0, 0.3, network.embeddings.shape)
        network.mix[:] = rng.normal(0, network.mix.shape[1] ** -0.5, network.mix.shape)
        network.bias[:] = 0.3
        for level in network.levels:
            subtree_counts = counts.reshape(*level.shape[:2], -1).sum(axis=2)
            level[:, :, -1] = np.log(
                subtree_counts / subtree_counts.sum(axis=1, keepdims=True)
            )
        return network

    def log_chances(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the log-probability of the symbol at each position, given only its context."""
        order = np.argsort(symbols[positions], kind="stable")
        _, hidden = self._activate(self._contexts(symbols, positions[order]))
        outputs = self._choose(hidden, symbols[positions[order]])
        probs = np.empty(len(positions), np.float32)
        probs[order] = prod(output.chances.take(output.taken) for output in outputs)
        return np.log(np.maximum(probs, MIN_PROBABILITY))

    def gradient(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood, laid out like ``weights``."""
        positions = positions[np.argsort(symbols[positions], kind="stable")]
        contexts = self._contexts(symbols, positions)
        inputs, hidden = self._activate(contexts)
        grads = WindowNetwork(self.shape, np.zeros_like(self.weights))
        hidden_grad = np.zeros_like(hidden)
        level_hidden_grad = np.empty_like(hidden)
        outputs = self._choose(hidden, symbols[positions])
        for level, level_grad, (node_slices, errors, target_indices) in zip(
            self.levels, grads.levels, outputs
        ):
            errors.ravel()[target_indices] -= 1
            for node, node_grad, node_slice in zip(level, level_grad, node_slices):
                np.matmul(errors[:, node_slice], hidden[:, node_slice].T, out=node_grad)
                np.matmul(
                    node.T, errors[:, node_slice], out=level_hidden_grad[:, node_slice]
                )
            hidden_grad += level_hidden_grad

        hidden_grad *= (hidden > 0) & (hidden < MAX_ACTIVATION)
        hidden_grad[-1] = 0
        grads.bias[:] = hidden_grad.sum(axis=1, keepdims=True)
        grads.mix[:] = hidden_grad @ inputs
        weights_by_dim = self.mix.T.reshape(
            -1, self.shape.embedding, len(hidden)
        ).swapaxes(0, 1)
        input_grad = weights_by_dim.reshape(-1, len(hidden)) @ hidden_grad
        context_ids = contexts.T.ravel().astype(np.intp)
        for column, errors in zip(
            grads.embeddings.T, input_grad.reshape(-1, len(context_ids))
        ):
            column[:] = np.bincount(context_ids, errors, len(column))
        return grads.weights

    def _contexts(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        offsets = [
            offset
            for offset in range(-self.shape.reach, self.shape.reach + 1)
            if offset
        ]
        return np.stack(
            [symbols.take(positions + offset) for offset in offsets], axis=1
        )

    def _activate(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = self.mix @ inputs.T
        hidden += self.bias
        np.clip(hidden, 0, MAX_ACTIVATION, out=hidden)
        hidden[-1] = 1
        return inputs, hidden

    def _choose(
        self, hidden: np.ndarray, sorted_targets: np.ndarray
    ) -> Iterator[_SoftmaxLevel]:
        batch_size = len(sorted_targets)
        leaves = np.arange(self.shape.symbols + 1)
        leaf_offsets = sorted_targets.searchsorted(leaves.astype(sorted_targets.dtype))
        for level in self.levels:
            nodes, branches, _ = level.shape
            branch_offsets = leaf_offsets[:: self.shape.symbols // (nodes * branches)]
            node_slices = [
                slice(*bounds)
                for bounds in pairwise(branch_offsets[::branches].tolist())
            ]
            logits = np.empty((branches, batch_size), hidden.dtype)
            for node, node_slice in zip(level, node_slices):
                np.matmul(node, hidden[:, node_slice], out=logits[:, node_slice])
            row_offsets = np.repeat(
                np.tile(np.arange(branches) * batch_size, nodes),
                np.diff(branch_offsets),
            )
            yield _SoftmaxLevel(
                node_slices, _softmax(logits), row_offsets + np.arange(batch_size)
            )


class RmsProp:
    """RMSProp optimiser: divides each weight's step by the RMS of its recent gradients."""

    def __init__(self, weights: np.ndarray, learning_rate: float, decay: float = 0.99):
        self.weights = weights
        self.rate = learning_rate
        self.memory = decay
        self.squares = np.zeros_like(weights)
        self.steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Update the weights in place."""
        self.steps += 1
        self.squares += max(1 - self.memory, 1 / self.steps) * (
            gradient**2 - self.squares
        )
        self.weights -= self.rate * gradient / np.sqrt(self.squares + 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits
