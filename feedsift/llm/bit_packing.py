"""A shard file format that bit-packs token ids at the minimum width for the vocabulary.

All numbers are little-endian. A file contains, in order:

- byte-aligned blocks of packed ids, each ending on a document boundary;
- block byte offsets, then block token offsets, each including the end offset of the last block;
- document ids, then their null flags, then each document's end token offset;
- a trailer: the bit width, the block count, the document count and ``MAGIC``.

All values between the blocks and the trailer are 64-bit integers.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MAGIC = b"PACKIDS1"
_TRAILER = "<QQQ8s"
_TRAILER_SIZE = struct.calcsize(_TRAILER)
_LANES = 8


def required_bit_width(vocabulary_size: int) -> int:
    """Return the number of bits needed to store any id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack ids into ``width`` bits each, least significant bit first. Eight ids take exactly ``width`` bytes."""
    if not 1 <= width <= 32 or int(ids.max(initial=0)) >> width:
        raise ValueError(
            f"The ids do not fit a width of {width} bits, which must be from 1 to 32"
        )
    lanes = np.zeros((-(-len(ids) // _LANES), _LANES), np.uint32)
    lanes.ravel()[: len(ids)] = ids
    packed = np.zeros((len(lanes), width), np.uint8)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * width, 8)
        shifted = (
            (lanes[:, lane].astype("<u8") << np.uint64(shift))
            .view(np.uint8)
            .reshape(-1, 8)
        )
        for byte in range((shift + width + 7) // 8):
            packed[:, byte_offset + byte] |= shifted[:, byte]
    return packed.tobytes()


def unpack(packed: bytes, width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from the output of :func:`pack`."""
    n_groups = -(-count // _LANES)
    padded = bytes(packed) + bytes(width + 8)
    lanes = np.empty((n_groups, _LANES), np.uint32)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * width, 8)
        uint64_view = np.ndarray(n_groups, "<u8", padded, byte_offset, (width,))
        lanes[:, lane] = (uint64_view >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    return lanes.ravel()[:count]


class ShardWriter:
    """Writes a shard file one block at a time."""

    def __init__(self, stream: pa.NativeFile, width: int):
        self._stream, self._width = stream, width
        self._block_bytes = [0]
        self._block_tokens = [0]
        self._documents = [np.zeros((3, 0), np.int64)]
        self.n_documents = 0

    @property
    def n_tokens(self) -> int:
        """The number of token ids written so far."""
        return self._block_tokens[-1]

    def add_block(
        self, doc_ids: pa.Array, token_ids: np.ndarray, end_offsets: np.ndarray
    ) -> None:
        """Append a block of complete documents, delimited by ``end_offsets`` into ``token_ids``."""
        is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
        self._documents.append(
            np.stack(
                [doc_ids.fill_null(0).to_numpy(), is_null, self.n_tokens + end_offsets]
            )
        )
        self._block_bytes.append(
            self._block_bytes[-1] + self._stream.write(pack(token_ids, self._width))
        )
        self._block_tokens.append(self.n_tokens + len(token_ids))
        self.n_documents += len(doc_ids)

    def finish(self) -> None:
        """Write the index tables and the trailer."""
        tables = [
            self._block_bytes,
            self._block_tokens,
            *np.concatenate(self._documents, axis=1),
        ]
        self._stream.write(np.concatenate(tables).astype("<i8").tobytes())
        self._stream.write(
            struct.pack(
                _TRAILER,
                self._width,
                len(self._block_bytes) - 1,
                self.n_documents,
                MAGIC,
            )
        )


class ShardReader:
    """Random-access reader for a shard file. Each read fetches only the bytes it needs."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() - _TRAILER_SIZE
        if trailer_offset < 0 or not (
            trailer := file.read_at(_TRAILER_SIZE, trailer_offset)
        ).endswith(MAGIC):
            raise ValueError("This is not a complete file of packed token ids")
        self.width, n_blocks, n_documents, _ = struct.unpack(_TRAILER, trailer)
        index_size = 8 * (2 * (n_blocks + 1) + 3 * n_documents)
        tables = np.frombuffer(
            file.read_at(index_size, trailer_offset - index_size), "<i8"
        )
        self._block_bytes, self._block_tokens = tables[: 2 * (n_blocks + 1)].reshape(
            2, -1
        )
        doc_ids, is_null, end_offsets = tables[2 * (n_blocks + 1) :].reshape(3, -1)
        self.doc_ids = pa.array(doc_ids, mask=is_null.astype(bool))
        self.offsets = np.concatenate([[0], end_offsets])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions ``[start, end)`` in this file."""
        if not 0 <= start <= end <= self._block_tokens[-1]:
            raise IndexError(
                f"Tokens {start} to {end} are not among the file's {self._block_tokens[-1]}"
            )
        chunks = [np.zeros(0, np.uint32)]
        while start < end:
            block = np.searchsorted(self._block_tokens, start, "right") - 1
            group, skip_count = divmod(int(start - self._block_tokens[block]), _LANES)
            read_count = int(min(end, self._block_tokens[block + 1]) - start)
            size_bytes = -(-(skip_count + read_count) // _LANES) * self.width
            packed = self._file.read_at(
                size_bytes, int(self._block_bytes[block]) + group * self.width
            )
            chunks.append(
                unpack(packed, self.width, skip_count + read_count)[skip_count:]
            )
            start += read_count
        return np.concatenate(chunks)

    def document(self, index: int) -> np.ndarray:
        """Read the token ids of the document at the zero-based ``index``."""
        return self.tokens(self.offsets[index], self.offsets[index + 1])

    def blocks(self) -> Iterator[tuple[int, int]]:
        """Return the half-open range of document indices for each block."""
        boundaries = np.searchsorted(self.offsets, self._block_tokens).tolist()
        return zip(boundaries, boundaries[1:])
