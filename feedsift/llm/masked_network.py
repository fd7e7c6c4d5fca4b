"""A small neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and fed to one softsign layer. The output is a hierarchical softmax
over a Huffman tree (Morin and Bengio, 2005; Mikolov et al., 2013): exactly normalised, at the cost
of about ten logistic units per token.
"""

import heapq
from typing import NamedTuple, Self

import numpy as np

from feedsift.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    segment_sums,
)

EMBEDDING_SIZE = 12
HIDDEN_SIZE = 24
TRAINING_BATCH = 512
# Tiles of examples with the same target, and the top nodes of the tree, are cheaper to process with
# matrix products than node by node. These settings affect performance only, not results.
_TILE_SIZES = (64, 16, 4, 1)
_SCORING_BATCH = 2048
_TOP_NODES = 128


class Tree(NamedTuple):
    """Root-to-leaf paths, stored as internal ``nodes`` and branch ``signs`` starting at ``offsets[target]``."""

    offsets: np.ndarray
    nodes: np.ndarray
    signs: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def huffman(cls, counts: np.ndarray) -> Self:
        """Build a Huffman tree from target frequencies, which must be positive."""
        num_leaves = len(counts)
        heap = [(count, target) for target, count in enumerate(counts.tolist())]
        heapq.heapify(heap)
        children, log_odds = [], []
        for node in range(num_leaves - 1):
            (left_count, left), (right_count, right) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            children.append((left, right))
            log_odds.append(np.log(right_count / left_count))
            heapq.heappush(heap, (left_count + right_count, num_leaves + node))

        paths = {2 * num_leaves - 2: ()}
        for node in reversed(range(num_leaves - 1)):
            path = paths.pop(num_leaves + node)
            for side, child in enumerate(children[node]):
                paths[child] = (*path, 2 * node + side)
        branches = np.array(
            [branch for target in range(num_leaves) for branch in paths[target]],
            np.int32,
        )
        offsets = lengths_to_offsets(
            np.array([len(paths[target]) for target in range(num_leaves)])
        )
        return cls(
            offsets,
            branches >> 1,
            (2 * (branches & 1) - 1).astype(np.float32),
            np.array(log_odds),
        )


class Network:
    """Masked-token model whose weights are views of one flat ``parameters`` vector, for averaging and serialisation."""

    def __init__(
        self,
        tree: Tree,
        inputs: int,
        neighbours: int,
        parameters: np.ndarray | None = None,
    ):
        self.tree = tree
        shapes = [
            (inputs, EMBEDDING_SIZE),
            (neighbours * EMBEDDING_SIZE, HIDDEN_SIZE),
            (len(tree.log_odds), HIDDEN_SIZE),
        ]
        ends = np.cumsum([rows * columns for rows, columns in shapes])
        self.parameters = (
            np.zeros(ends[-1], np.float32) if parameters is None else parameters.copy()
        )
        layers = [
            part.reshape(shape)
            for part, shape in zip(np.split(self.parameters, ends[:-1]), shapes)
        ]
        self.embeddings, self.mixing, self.outputs = layers
        self._squares = [np.full(len(layer), 0.1, np.float32) for layer in layers]
        if parameters is None:
            # The last hidden unit is a bias fixed at 1, so an untrained network predicts the target frequencies.
            rng = np.random.default_rng(0)
            self.embeddings[:] = rng.normal(0, 0.1, self.embeddings.shape)
            self.mixing[:] = rng.normal(0, len(self.mixing) ** -0.5, self.mixing.shape)
            self.outputs[:, -1] = tree.log_odds

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target given its row of context tokens."""
        all_depths = np.diff(self.tree.offsets)
        result = np.empty(len(targets), np.float32)
        remaining = np.bincount(targets, minlength=len(all_depths))
        order = np.argsort(
            targets.astype(np.min_scalar_type(len(remaining))), kind="stable"
        )
        ends = np.cumsum(remaining)
        for tile_size in _TILE_SIZES:
            tiles = order.take(
                concat_ranges(ends - remaining, remaining - remaining % tile_size)
            ).reshape(-1, tile_size)
            tile_targets = np.repeat(np.arange(len(remaining)), remaining // tile_size)
            depths = all_depths[tile_targets]
            for depth in np.flatnonzero(np.bincount(depths)).tolist():
                for batch in _split_into_batches(
                    np.flatnonzero(depths == depth), _SCORING_BATCH // tile_size
                ):
                    rows = tiles[batch].ravel()
                    result[rows] = self._score_tiles(
                        contexts.take(rows, axis=0), tile_targets[batch], depth
                    )
            remaining %= tile_size
        return result

    def train(
        self, contexts: np.ndarray, targets: np.ndarray, learning_rate: float
    ) -> None:
        """Train for one epoch with row-wise Adagrad, without shuffling the examples."""
        for start in range(0, len(targets), TRAINING_BATCH):
            batch = slice(start, start + TRAINING_BATCH)
            layers = (self.embeddings, self.mixing, self.outputs)
            gradients = self.gradients(contexts[batch], targets[batch])
            for layer, accumulator, (rows, gradient) in zip(
                layers, self._squares, gradients
            ):
                accumulator[rows] += (
                    np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
                )
                layer[rows] = (
                    layer.take(rows, axis=0)
                    + gradient * (learning_rate / np.sqrt(accumulator[rows]))[:, None]
                )

    def gradients(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's sparse gradient of the summed log-probability as ``(row indices, gradients)``."""
        embedded, hidden = self._encode(contexts)
        nodes, signs, depths = self._paths(targets)
        example_idx = np.repeat(np.arange(len(targets)), depths)
        top_weights = self.outputs[-_TOP_NODES:]
        top_start = len(self.outputs) - len(top_weights)
        top_idx = np.flatnonzero(nodes >= top_start)
        low_idx = np.flatnonzero(nodes < top_start)

        flat_idx = example_idx[top_idx] * len(top_weights) + nodes[top_idx] - top_start
        top_errors = np.zeros((len(targets), len(top_weights)), np.float32)
        top_errors.put(
            flat_idx,
            _margin_gradients(signs[top_idx], (hidden @ top_weights.T).take(flat_idx)),
        )
        low_hidden = hidden.take(example_idx[low_idx], axis=0)
        low_weights = self.outputs.take(nodes[low_idx], axis=0)
        low_errors = _margin_gradients(
            signs[low_idx], np.einsum("ij,ij->i", low_hidden, low_weights)
        )[:, None]
        low_hidden_grad = segment_sums(
            low_errors * low_weights,
            np.searchsorted(low_idx, lengths_to_offsets(depths)),
            np.float32,
        )
        hidden_grad = (top_errors @ top_weights + low_hidden_grad) * (
            1 - np.abs(hidden)
        ) ** 2
        low_nodes, low_node_grad = _sum_by_row(nodes[low_idx], low_errors * low_hidden)
        return [
            _sum_by_row(
                contexts.ravel(),
                (hidden_grad @ self.mixing.T).reshape(-1, EMBEDDING_SIZE),
            ),
            (np.arange(len(self.mixing)), embedded.T @ hidden_grad),
            (
                np.append(low_nodes, top_start + np.arange(len(top_weights))),
                np.vstack([low_node_grad, top_errors.T @ hidden]),
            ),
        ]

    def _score_tiles(
        self, contexts: np.ndarray, targets: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return log-probabilities for ``targets`` at one ``depth``, each with an equal-sized block of ``contexts``."""
        path_idx = self.tree.offsets[targets, None] + np.arange(depth)
        hidden = self._encode(contexts)[1].reshape(len(targets), -1, HIDDEN_SIZE)
        margins = self.outputs.take(
            self.tree.nodes.take(path_idx), axis=0
        ) @ hidden.transpose(0, 2, 1)
        margins *= self.tree.signs.take(path_idx)[:, :, None]
        margins = margins.transpose(1, 0, 2).reshape(depth, -1)
        return np.minimum(margins, 0).sum(axis=0) - np.log(
            (1 + np.exp(-np.abs(margins))).prod(axis=0)
        )

    def _encode(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embedded = self.embeddings.take(contexts.ravel(), axis=0).reshape(
            len(contexts), -1
        )
        hidden = embedded @ self.mixing
        hidden /= 1 + np.abs(hidden)
        hidden[:, -1] = 1
        return embedded, hidden

    def _paths(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = self.tree.offsets[targets]
        depths = self.tree.offsets[targets + 1] - starts
        path_idx = concat_ranges(starts, depths)
        return self.tree.nodes.take(path_idx), self.tree.signs.take(path_idx), depths


def _split_into_batches(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def _margin_gradients(signs: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return the derivative of each branch's log-probability with respect to its margin."""
    return (signs - np.tanh(margins / 2)) / 2


def _sum_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``rows`` and their summed ``values``. Most rows occur once and skip the addition."""
    keys = np.sort(rows.astype(np.int64) << 32 | np.arange(len(rows)))
    sorted_rows, order = keys >> 32, keys & 0xFFFFFFFF
    first_idx = run_starts(sorted_rows)
    duplicate_idx = np.flatnonzero(sorted_rows[1:] == sorted_rows[:-1]) + 1
    sums = values.take(order[first_idx], axis=0)
    width = values.shape[1]
    flat_idx = (duplicate_idx - np.arange(1, len(duplicate_idx) + 1))[
        :, None
    ] * width + np.arange(width)
    np.add.at(
        sums.ravel(),
        flat_idx.ravel(),
        values.take(order[duplicate_idx], axis=0).ravel(),
    )
    return sorted_rows[first_idx], sums
