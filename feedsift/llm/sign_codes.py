"""One-bit vector quantisation with error bounds for inner products.

A vector ``x`` is rotated, and its code ``c`` is the unit vector with the same signs. The code is stored
with its alignment ``<x, c>`` and the norm of the residual ``r = x - <x, c> c``. For any ``q``,

    <q, x> = <x, c> <q, c> + <q, r>,   and   |<q, r>| <= |r| sqrt(|q|^2 - <q, c>^2)

by the Cauchy-Schwarz inequality, since ``r`` is orthogonal to ``c``. ``<q, c>`` is estimated with
popcounts. The codes are those of RaBitQ (Gao and Long, 2024), but these bounds are deterministic
rather than probabilistic, so pruning with them causes no false negatives.
"""

from typing import NamedTuple, Self

import numpy as np

from feedsift.llm.arrays import GOLDEN_GAMMA, mix64

QUERY_BITS = 4
_ROTATION_ROUNDS = 3
# Intervals are widened by this tolerance, relative to the two vectors' norms. It far exceeds any rounding error.
_EPSILON = 1e-6


def code_bits(dimensions: int) -> int:
    """Return the code length in bits, rounded up to a power of two that fills whole 64-bit words."""
    return max(64, 1 << (dimensions - 1).bit_length())


def rotate(vectors: np.ndarray) -> np.ndarray:
    """Zero-pad the rows to :func:`code_bits` and rotate them with fixed sign flips and Hadamard transforms."""
    num_vectors = len(vectors)
    num_bits = code_bits(vectors.shape[1])
    rotated = np.zeros((num_bits, num_vectors))
    rotated[: vectors.shape[1]] = vectors.T
    seeds = (
        np.arange(1, _ROTATION_ROUNDS * num_bits + 1, dtype=np.uint64).reshape(
            -1, num_bits, 1
        )
        * GOLDEN_GAMMA
    )
    for is_flipped in mix64(seeds) >> np.uint64(63):
        rotated *= np.where(is_flipped, -1, 1) / np.sqrt(num_bits)
        for step in range(num_bits.bit_length() - 1):
            halves = rotated.reshape(1 << step, 2, (num_bits >> step + 1) * num_vectors)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return np.ascontiguousarray(rotated.T)


class SignCodes(NamedTuple):
    """Quantised vectors, each with its ``signs`` packed into 64-bit words, ``alignment`` and ``residual`` norm."""

    signs: np.ndarray
    alignment: np.ndarray
    residual: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Self:
        """Encode the rows of a matrix."""
        rotated = rotate(vectors)
        magnitudes = np.abs(rotated)
        sqrt_dim = np.sqrt(rotated.shape[1])
        alignment = magnitudes.sum(axis=1) / sqrt_dim
        return cls(
            _pack_bits(rotated > 0),
            alignment,
            np.linalg.norm(magnitudes - alignment[:, None] / sqrt_dim, axis=1),
        )

    def part(self, rows: slice) -> Self:
        """Return the codes for a slice of rows."""
        return type(self)(*[values[rows] for values in self])


class InnerProductBounds(NamedTuple):
    """Each true inner product lies within ``radius`` of its ``estimate``."""

    estimate: np.ndarray
    radius: np.ndarray


def estimate_inner_product_bounds(
    rotated_query: np.ndarray, codes: SignCodes
) -> InnerProductBounds:
    """Bound the inner products of a rotated query with all encoded vectors, using only their codes.

    The query is quantised to ``QUERY_BITS`` bit planes, each with twice the weight of the one below. Its
    inner product with a code is then computed from the code's Hamming distance to each plane.
    """
    num_bits = len(rotated_query)
    query_norm = np.linalg.norm(rotated_query)
    max_level = 2**QUERY_BITS - 1
    scale = np.abs(rotated_query).max() / max_level or 1.0
    levels = np.rint((rotated_query / scale + max_level) / 2).astype(np.uint8)
    quantisation_error = np.abs(
        rotated_query - scale * (2.0 * levels - max_level)
    ).sum() / np.sqrt(num_bits)

    weighted_hamming = np.zeros(len(codes.signs), np.int32)
    for plane in _pack_bits(
        levels >> np.arange(QUERY_BITS, dtype=np.uint8)[::-1, None] & 1
    ):
        weighted_hamming = 2 * weighted_hamming + np.bitwise_count(
            codes.signs ^ plane
        ).sum(axis=1, dtype=np.int32)
    projection = (max_level * num_bits - 2 * weighted_hamming) * (
        scale / np.sqrt(num_bits)
    )

    orthogonal_bound = np.sqrt(
        np.maximum(
            query_norm**2 - np.maximum(np.abs(projection) - quantisation_error, 0) ** 2,
            0,
        )
    )
    tolerance = _EPSILON * query_norm
    return InnerProductBounds(
        codes.alignment * projection,
        codes.alignment * (quantisation_error + tolerance)
        + codes.residual * (orthogonal_bound + tolerance),
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view("<u8")
