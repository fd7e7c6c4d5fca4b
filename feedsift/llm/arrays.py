"""Vectorised building blocks for the work that tasks do on their batches."""

import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each position, a hash of the ``width`` values from there on; the last ones cover fewer."""
    combined = hashes.copy()
    for offset in range(1, min(width, len(hashes))):
        combined[:-offset] *= GOLDEN_GAMMA
        combined[:-offset] += hashes[offset:]
    return mix64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of the given lengths start, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for each pair."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """The sum of each ``values[offsets[i]:offsets[i + 1]]``, which is 0 for an empty segment."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        sums[filled] = np.add.reduceat(
            values[: offsets[-1]], offsets[filled], dtype=dtype
        )
    return sums


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """The positions at which any of the ``keys`` differs from its predecessor, and the first."""
    is_new = np.zeros(len(keys[0]), bool)
    is_new[:1] = True
    for key in keys:
        is_new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_new)


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values)
    in_order = values[order]
    twins = np.flatnonzero(in_order[1:] == in_order[:-1])
    repeated = np.zeros(len(values), bool)
    repeated[order[twins]] = repeated[order[twins + 1]] = True
    return repeated


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Whether each of ``size`` positions lies in at least one of the half-open ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def dictionary_encode(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Number the distinct values by first occurrence; returns each value's number and the distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def lookup_indices(
    values: np.ndarray | pa.Array, known: np.ndarray | pa.Array
) -> np.ndarray:
    """Where each value stands in ``known``, or -1."""
    return pc.index_in(values, pa.array(known)).fill_null(-1).to_numpy()


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between consecutive ``offsets``, as an Arrow array that shares its memory."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in one array, and the offsets between them. Null counts as empty."""
    plain = values.cast(pa.large_binary()).fill_null(b"")
    if not len(plain):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        plain.buffers()[1], np.int64, len(plain) + 1, 8 * plain.offset
    )
    return (
        np.frombuffer(plain.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slices_by_size(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of at most ``limit`` bytes. A longer value stands alone; lists count as equally long."""
    if pa.types.is_nested(values.type):
        offsets = np.linspace(0, values.nbytes, len(values) + 1)
    else:
        offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches that hold about ``limit`` bytes of ``column`` at most."""
    for batch in batches:
        for part in slices_by_size(batch[column], limit):
            yield batch[part]
            pa.default_memory_pool().release_unused()
        release_memory()


def release_memory() -> None:
    """Hand freed memory back. A worker outlives its tasks, and would otherwise keep the most that it ever needed."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
