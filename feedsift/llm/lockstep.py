"""Vectorized alignment of two tokenizations of a batch of texts.

Aligning one text is a two-pointer merge of two sorted lists: the end byte offsets of its A tokens
and of its B tokens. A single state vector holds the pointers for every text. Each step emits the
current token pair of each text as a link, marks a cut where both tokens end at the same offset,
advances whichever ends first, and drops finished texts. Long texts are split across several vector
lanes, so the number of steps does not depend on the longest text.
"""

from typing import NamedTuple

import numpy as np

from feedsift.llm.arrays import lengths_to_offsets

# Maximum bytes of text per vector lane. Does not affect the result.
LANE_BYTES = 512


class Links(NamedTuple):
    """Overlapping token pairs in text order: ``a[i]`` of A with ``b[i]`` of B, and whether they share an end offset."""

    a: np.ndarray
    b: np.ndarray
    is_cut: np.ndarray


def merge(
    sizes_a: np.ndarray,
    sizes_b: np.ndarray,
    text_offsets_a: np.ndarray,
    lane_bytes: int = LANE_BYTES,
) -> Links:
    """Align two tokenizations of the same texts, given their token sizes in bytes.

    ``text_offsets_a`` holds the index of each text's first A token. Tokens must be non-empty.
    """
    byte_offsets_a = lengths_to_offsets(sizes_a)
    ends_a = byte_offsets_a[1:]
    ends_b = lengths_to_offsets(sizes_b)[1:]
    lane_offsets = np.union1d(
        byte_offsets_a[text_offsets_a], np.arange(0, byte_offsets_a[-1], lane_bytes)
    )
    pointers = np.stack(
        [np.searchsorted(ends, lane_offsets, "right") for ends in (ends_a, ends_b)]
    )

    # The sum of the two pointers increases with every link, so it serves as the link's output position.
    state = np.vstack([pointers[:, :-1], pointers[:, 1:].sum(axis=0)])
    linked_a = np.full(len(ends_a) + len(ends_b), -1, np.int32)
    is_cut = np.zeros(len(linked_a), bool)
    while state.size:
        is_active = state[0] + state[1] < state[2]
        if not is_active.all():
            state = state.compress(is_active, axis=1)
        a, b, _ = state
        end_diff, position = ends_a[a] - ends_b[b], a + b
        linked_a[position] = a
        is_cut[position] = end_diff == 0
        a += end_diff <= 0
        b += end_diff >= 0

    positions = np.flatnonzero(linked_a >= 0)
    a = linked_a[positions]
    return Links(a, (positions - a).astype(np.int32), is_cut[positions])
