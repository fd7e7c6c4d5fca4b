"""Sketches and edit distances for sequences of word hashes.

Order MinHash is from Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the
edit distance" (2019). The banded alignments are Hyyrö's (2003) and Ukkonen's (1985).
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from feedsift.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    concat_ranges,
    run_starts,
    window_hashes,
)

MAX_TABLES = 1_024
SAMPLED_KMERS = 2
HISTOGRAM_BINS = 1024
BITMAP_BITS_PER_WORD = 3

_MULTIPLIERS = (
    mix64(np.arange(1, MAX_TABLES + 1, dtype=np.uint64) * GOLDEN_GAMMA) | np.uint64(1)
).astype(np.uint32)[:, None]
_RANKS_PER_BATCH = 1 << 18
_MIN_BAND_WIDTH = 64
_BAND_STRIDE = 32
_BIT_PARALLEL_WORDS = 4096


def tables_needed(similarity: float, kmer_size: int, recall: float) -> int:
    """Return the number of LSH tables needed to reach ``recall`` for pairs with the given edit ``similarity``.

    Assumes randomly scattered edits, which break far more k-mers than contiguous edits do.
    """
    intact_prob = similarity**kmer_size
    collision_prob = (intact_prob / (2 - intact_prob)) ** SAMPLED_KMERS
    return (
        math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )


def sketches(
    hashes: np.ndarray, offsets: np.ndarray, kmer_size: int, num_tables: int
) -> np.ndarray:
    """Return Order MinHash bucket ids, with one row per sequence and one column per LSH table.

    A bucket id modulo ``MAX_TABLES`` is its table index. Each table randomly ranks the k-mers of
    ``kmer_size`` words, samples the lowest-ranked ones and hashes them in sequence order. Repeated
    k-mers are distinguished by occurrence number. A sequence shorter than ``kmer_size`` is treated
    as a single k-mer, and the row for an empty sequence is meaningless.
    """
    all_kmers = window_hashes(hashes, kmer_size)
    sampled = np.zeros((len(offsets) - 1, num_tables, SAMPLED_KMERS), np.uint64)
    for row, (start, end) in enumerate(
        zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ):
        if end - start >= kmer_size:
            kmers = _with_occurrence_numbers(all_kmers[start : end - kmer_size + 1])
            sampled[row] = kmers[_smallest_positions(kmers, num_tables)]
        elif end > start:
            sampled[row] = window_hashes(hashes[start:end], kmer_size)[0]

    buckets = np.zeros(sampled.shape[:2], np.uint64)
    for column in range(SAMPLED_KMERS):
        buckets = mix64(buckets * GOLDEN_GAMMA + sampled[:, :, column])
    return (buckets * np.uint64(MAX_TABLES)).view(np.int64) + np.arange(num_tables)


def _with_occurrence_numbers(kmers: np.ndarray) -> np.ndarray:
    sorted_kmers = np.sort(kmers)
    if (sorted_kmers[1:] != sorted_kmers[:-1]).all():
        return kmers
    starts = run_starts(sorted_kmers)
    occurrences = np.empty(len(kmers), np.uint64)
    occurrences[np.argsort(kmers, kind="stable")] = concat_ranges(
        np.zeros_like(starts), np.diff(starts, append=len(kmers))
    )
    return np.where(occurrences == 0, kmers, mix64(kmers + occurrences * GOLDEN_GAMMA))


def _smallest_positions(kmers: np.ndarray, num_tables: int) -> np.ndarray:
    """Return the positions of each table's lowest-ranked k-mers, in ascending order."""
    keys = kmers.astype(np.uint32) | np.uint32(1)
    positions = np.empty((num_tables, SAMPLED_KMERS), np.int64)
    batch_size = max(1, _RANKS_PER_BATCH // len(keys))
    for start in range(0, num_tables, batch_size):
        ranks = _MULTIPLIERS[:num_tables][start : start + batch_size] * keys
        for column in range(SAMPLED_KMERS):
            min_positions = positions[start : start + batch_size, column] = (
                ranks.argmin(axis=1)
            )
            ranks[np.arange(len(ranks)), min_positions] = 0xFFFFFFFF
    positions.sort(axis=1)
    return positions


def histogram(hashes: np.ndarray) -> np.ndarray:
    """Count a sequence's words in a fixed number of hash bins."""
    return np.bincount(hashes % HISTOGRAM_BINS, minlength=HISTOGRAM_BINS).astype(
        np.int32
    )


def edit_distance_lower_bound(query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return edit distance lower bounds from histograms: each unmatched word of the longer sequence costs one edit."""
    return np.maximum(candidates.sum(axis=1), query.sum()) - np.minimum(
        candidates, query
    ).sum(axis=1)


def marks(hashes: np.ndarray, similarity: float) -> list[bytes]:
    """Build bitmaps that hash each word of a sequence to one bit, distinguishing repeats by occurrence number.

    Lengths are grouped into bands ending at powers of two, each with its own bitmap size. One bitmap
    is returned for every band that could contain the longer of this sequence and a similar one.
    """
    word_hashes = mix64(_with_occurrence_numbers(hashes.astype(np.uint64)))
    max_length = math.ceil(len(word_hashes) / similarity)
    min_band, max_band = (
        (max(length, _MIN_BAND_WIDTH) - 1).bit_length()
        for length in (len(word_hashes), max_length)
    )
    sizes = [BITMAP_BITS_PER_WORD << band for band in range(min_band, max_band + 1)]
    return [
        np.packbits(
            np.bincount((word_hashes % size).astype(np.int64), minlength=size) > 0
        ).tobytes()
        for size in sizes
    ]


def overlap_upper_bound(
    left_bitmaps: np.ndarray,
    left_lengths: np.ndarray,
    right_bitmaps: np.ndarray,
    right_lengths: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the word overlap of each pair of sequences, given two bitmap matrices.

    Each bit set in only one bitmap of a pair implies a distinct unmatched word.
    """
    exact_dtype = np.float32 if 8 * left_bitmaps.shape[1] <= 1 << 24 else np.float64
    left, right = (
        np.unpackbits(packed, axis=1).astype(exact_dtype)
        for packed in (left_bitmaps, right_bitmaps)
    )
    collisions = left_lengths.astype(exact_dtype) - left.sum(
        axis=1
    ), right_lengths.astype(exact_dtype) - right.sum(axis=1)
    return left @ right.T + np.minimum.outer(*collisions)


def allowed_edits(length: np.ndarray | int, similarity: float) -> np.ndarray:
    """Return the maximum edit distance that satisfies ``similarity``, given the longer sequence's ``length``."""
    return np.floor((1 - similarity) * length + 1e-9).astype(np.int64)


def banded_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> int | None:
    """Return the edit distance between two uint32 sequences, or None if it exceeds ``max_edits``.

    Only computes the band of diagonals that an alignment within ``max_edits`` can use.
    """
    if abs(len(left) - len(right)) > max_edits:
        return None
    # Stripping a common prefix or suffix preserves the distance, as does reversing both sequences.
    for _ in ("start", "end"):
        min_length = min(len(left), len(right))
        mismatches = (left[:min_length] != right[:min_length]).nonzero()[0]
        if not len(mismatches):
            return abs(len(left) - len(right))
        left = left[mismatches[0] :][::-1]
        right = right[mismatches[0] :][::-1]
    if len(left) <= _BIT_PARALLEL_WORDS:
        return _bit_parallel_distance(left.tolist(), right.tolist(), max_edits)
    return _diagonal_transition_distance(left, right, max_edits)


def _bit_parallel_distance(
    left: list[int], right: list[int], max_edits: int
) -> int | None:
    """Compute the banded edit distance column by column, encoding the vertical deltas in two bit vectors."""
    target_diagonal = len(right) - len(left)
    upper_width = (max_edits + target_diagonal) // 2
    lower_width = (max_edits - target_diagonal) // 2
    band_mask = (2 << upper_width + lower_width) - 1
    target_bit = 1 << upper_width - target_diagonal
    match_masks = dict.fromkeys(right, 0)
    position_bit = 1 << upper_width
    for word in left:
        if word in match_masks:
            match_masks[word] |= position_bit
        position_bit <<= 1

    vert_neg = (1 << upper_width) - 1
    vert_pos = band_mask ^ vert_neg
    distance = abs(target_diagonal)
    for column, word in enumerate(right):
        matches = match_masks[word] >> column & band_mask
        diag_zero = (
            (
                ((matches & vert_pos) + vert_pos ^ vert_pos) & band_mask
                | matches
                | vert_neg
            )
            if matches
            else vert_neg
        )
        if not diag_zero & target_bit:
            distance += 1
            if distance > max_edits:
                return None
        horiz_pos = vert_neg | (diag_zero | vert_pos) ^ band_mask
        next_diag_zero = diag_zero >> 1
        vert_pos = diag_zero & vert_pos | (next_diag_zero | horiz_pos) ^ band_mask
        vert_neg = next_diag_zero & horiz_pos
    return distance


def _diagonal_transition_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> int | None:
    """Compute the edit distance in linear memory by tracking each diagonal's furthest row per edit count."""
    num_rows, num_columns = len(left), len(right)
    target_diagonal = num_columns - num_rows
    left_windows = sliding_window_view(
        np.append(left.astype(np.int64), [-1] * _BAND_STRIDE), _BAND_STRIDE
    )
    right_windows = sliding_window_view(
        np.append(right.astype(np.int64), [-2] * _BAND_STRIDE), _BAND_STRIDE
    )

    centre = max_edits + 1
    all_diagonals = np.arange(-centre, centre + 1)
    last_rows = np.minimum(num_rows, num_columns - all_diagonals)
    furthest = np.full(len(all_diagonals), -2 * centre)
    furthest[centre] = -1
    for edits in range(max_edits + 1):
        low = centre + max(-edits, target_diagonal - (max_edits - edits), -num_rows)
        high = (
            centre + min(edits, target_diagonal + (max_edits - edits), num_columns) + 1
        )
        diagonals = all_diagonals[low:high]
        wavefront = np.maximum(
            np.maximum(furthest[low:high], furthest[low + 1 : high + 1]) + 1,
            furthest[low - 1 : high - 1],
        )
        np.minimum(wavefront, last_rows[low:high], out=wavefront)

        active = (
            left_windows[wavefront, 0] == right_windows[wavefront + diagonals, 0]
        ).nonzero()[0]
        while len(active):
            active_rows = wavefront[active]
            mismatches = (
                left_windows[active_rows]
                != right_windows[active_rows + diagonals[active]]
            )
            has_mismatch = mismatches.any(axis=1)
            wavefront[active] = active_rows + np.where(
                has_mismatch, mismatches.argmax(axis=1), _BAND_STRIDE
            )
            active = active[~has_mismatch]
        furthest[low:high] = wavefront
        if furthest[centre + target_diagonal] == num_rows:
            return edits
    return None
