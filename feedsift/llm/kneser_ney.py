"""Character n-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

Each n-gram is a row of code points. Models store only their hashes, in sorted arrays that are queried
by binary search.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from feedsift.llm.arrays import GOLDEN_GAMMA

# Approximate number of Unicode letters. Unigrams back off to a uniform distribution over this alphabet.
ALPHABET_SIZE = 1 << 17


class Table(NamedTuple):
    """A lookup table with hash keys in ascending order."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash, or ``default`` if it is missing."""
        indices = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[indices] == hashes, self.values[indices], default)


class Level(NamedTuple):
    """One n-gram order: discounted probabilities (``shares``) and per-context backoff weights (``leftovers``)."""

    shares: Table
    leftovers: Table


CharacterModel = Sequence[Level]


def estimate(ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
    """Estimate a model from distinct n-grams and their counts, and return its levels with unigrams first."""
    levels = []
    while ngrams.shape[1]:
        singletons = np.count_nonzero(counts == 1)
        doubletons = np.count_nonzero(counts == 2)
        discount = np.clip(singletons / max(singletons + 2 * doubletons, 1), 0.1, 0.9)
        contexts, context_indices, successor_counts = np.unique(
            _hash_ngrams(ngrams[:, :-1]), return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_indices, counts)
        keys = _hash_ngrams(ngrams)
        sort_order = np.argsort(keys)
        discounted_probs = Table(
            keys[sort_order],
            ((counts - discount) / totals[context_indices])[sort_order].astype(
                np.float32
            ),
        )
        levels.append(
            Level(
                discounted_probs,
                Table(
                    contexts, (discount * successor_counts / totals).astype(np.float32)
                ),
            )
        )

        # Lower orders use continuation counts: the number of distinct characters that precede each n-gram.
        _, first_indices, counts = np.unique(
            _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
        )
        ngrams = ngrams[first_indices, 1:]
    return levels[::-1]


def probabilities(models: Sequence[CharacterModel], ngrams: np.ndarray) -> np.ndarray:
    """Return the probability of each n-gram's last character given its context, under each model."""
    result = np.full((len(models), len(ngrams)), 1 / ALPHABET_SIZE)
    for order, levels in enumerate(zip(*models), 1):
        keys, key_indices = np.unique(
            _hash_ngrams(ngrams[:, -order:]), return_inverse=True
        )
        contexts, context_indices = np.unique(
            _hash_ngrams(ngrams[:, -order:-1]), return_inverse=True
        )
        for model_probs, level in zip(result, levels):
            model_probs *= level.leftovers.get(contexts, 1.0)[context_indices]
            model_probs += level.shares.get(keys, 0.0)[key_indices]
    return result


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = hashes * GOLDEN_GAMMA + column
    return hashes
