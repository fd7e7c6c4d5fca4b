"""Vectorized word splitting and hashing for batches of texts.

A word is a maximal run of characters other than space and U+0009 to U+000D.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedsift.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE, NEWLINE = ord(" "), ord("\n")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes, which separate words."""
    return (data == SPACE) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty span of ``data``, computed in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64) * GOLDEN_GAMMA

    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_extra_blocks = (lengths[long_spans] - 1) >> 3
        block_indices = concat_ranges(
            np.ones(len(long_spans), np.int64), n_extra_blocks
        )
        block_starts = np.repeat(starts[long_spans], n_extra_blocks) + 8 * block_indices
        block_hashes = mix64(
            uint64_view[block_starts]
            & _LOW_BYTE_MASKS[
                np.minimum(
                    np.repeat(ends[long_spans], n_extra_blocks) - block_starts, 8
                )
            ]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(block_hashes + block_indices.view(np.uint64)),
            lengths_to_offsets(n_extra_blocks)[:-1],
        )
    return hashes


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` spans words ``offsets[t]`` to ``offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split UTF-8 texts into words, treating null as empty. Each text is newline-terminated in ``data``."""
        empty = pa.scalar(b"", pa.large_binary())
        newline = pa.scalar(b"\n", pa.large_binary())
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, newline
        )
        data, text_offsets = flatten_bytes(terminated_texts)
        starts, ends = (
            np.flatnonzero(np.diff(is_whitespace(data), prepend=True))
            .reshape(-1, 2)
            .T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of each sliding window of ``window_size`` words that fits within one text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def spaced(
        self, word_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes and offsets of all words, or those selected by ``word_mask``, each followed by one space."""
        starts, ends = (
            (self.starts, self.ends)
            if word_mask is None
            else (self.starts[word_mask], self.ends[word_mask])
        )
        mask_deltas = np.zeros(len(self.data) + 1, np.int8)
        mask_deltas[starts] = 1
        mask_deltas[ends + 1] -= 1
        word_bytes = self.data[np.cumsum(mask_deltas[:-1], dtype=np.int8).view(bool)]
        offsets = lengths_to_offsets(ends - starts + 1)
        word_bytes[offsets[1:] - 1] = SPACE
        return word_bytes, offsets
