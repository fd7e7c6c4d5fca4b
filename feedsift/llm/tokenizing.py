"""Encode batches of texts with the ``tokenizers`` library."""

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from feedsift.llm.arrays import (
    to_binary_array,
    dictionary_encode,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from feedsift.llm.words import NEWLINE, SPACE, hash_spans

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
REMEMBERED_PIECES = 2_000_000
_PIECES_PER_CALL = 256

_IS_VISIBLE = np.array([0x21 <= byte <= 0x7E for byte in range(256)])
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not folder:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_FOLDER_VARIABLE}"
        )
    return os.path.join(folder, name)


# The flattened token IDs of a batch, and the per-text offsets into them.
EncodedBatch = tuple[np.ndarray, np.ndarray]


class _PieceHashTable:
    """A hash table from text pieces to token IDs. On a collision, the new piece evicts the existing one."""

    def __init__(self):
        self._cells = np.zeros(4 * REMEMBERED_PIECES, np.int32)
        # Entry 0 is an empty piece that serves as the sentinel for unused slots.
        self._bytes = array("B")
        self._byte_offsets = array("q", [0, 0])
        self._ids = array("I")
        self._id_offsets = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self._id_offsets) - 1

    def find(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's entry index, or 0 on a cache miss."""
        entries = self._cells[self._cells_of(pieces)]
        cached_pieces = to_binary_array(
            np.asarray(self._bytes), np.asarray(self._byte_offsets)
        ).take(entries)
        return entries * pc.equal(cached_pieces, pieces).to_numpy(zero_copy_only=False)

    def add(
        self, pieces: pa.Array, ids: np.ndarray, id_offsets: np.ndarray
    ) -> np.ndarray:
        """Insert pieces with their token IDs and return their entry indices."""
        entries = len(self) + np.arange(len(pieces))
        self._cells[self._cells_of(pieces)] = entries
        data, byte_offsets = flatten_bytes(pieces)
        self._byte_offsets.frombytes((len(self._bytes) + byte_offsets[1:]).tobytes())
        self._id_offsets.frombytes((len(self._ids) + id_offsets[1:]).tobytes())
        self._bytes.frombytes(data.tobytes())
        self._ids.frombytes(ids.tobytes())
        return entries

    def ids_of(self, entries: np.ndarray) -> EncodedBatch:
        """Return the flattened token IDs of the given entries and the per-entry offsets."""
        return _gather_sequences(
            np.asarray(self._ids), np.asarray(self._id_offsets), entries
        )

    def _cells_of(self, pieces: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(pieces)
        return hash_spans(data, offsets[:-1], offsets[1:]) % np.uint64(len(self._cells))


class PieceCache:
    """Caches the token IDs of text pieces to avoid re-encoding repeated pieces."""

    def __init__(self):
        self._memory = _PieceHashTable()

    def encode(
        self, texts: pa.Array, find_boundaries: Callable, encode_pieces: Callable
    ) -> EncodedBatch:
        """Encode ``texts`` by splitting them with ``find_boundaries`` and calling ``encode_pieces`` on cache misses."""
        if len(self._memory) > REMEMBERED_PIECES:
            self._memory = _PieceHashTable()
        data, text_offsets = flatten_bytes(texts)
        boundaries = find_boundaries(data, text_offsets)
        codes, distinct_pieces = dictionary_encode(to_binary_array(data, boundaries))

        entries = self._memory.find(distinct_pieces)
        new_pieces = distinct_pieces.filter(entries == 0)
        entries[entries == 0] = self._memory.add(new_pieces, *encode_pieces(new_pieces))
        ids, offsets = _gather_sequences(*self._memory.ids_of(entries), codes)
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]


class Encoder:
    """A batch encoder that produces the same IDs as tokenizing whole texts, without adding special tokens.

    A byte-level tokenizer never merges across the start of a word, so texts are split there and each
    distinct piece is encoded once and cached, which is several times faster. Other tokenizers fall
    back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._cache = PieceCache() if _splits_at_words(json.loads(definition)) else None

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Return the flattened token IDs and per-text offsets. Null texts are treated as empty."""
        if self._cache is None:
            return self._encode_each(texts.fill_null(""))
        return self._cache.encode(texts, _piece_offsets, self._encode_pieces)

    def _encode_pieces(self, pieces: pa.Array) -> EncodedBatch:
        """Encode pieces, concatenating those that start a word for speed. Token byte lengths recover their offsets."""
        data, offsets = flatten_bytes(pieces)
        starts = offsets[:-1]
        second_byte_offsets = np.minimum(offsets[:-1] + 1, offsets[1:] - 1)
        continues_run = (data[starts] == SPACE) & _IS_ALPHANUMERIC[
            data[second_byte_offsets]
        ]
        continues_run[::_PIECES_PER_CALL] = False
        runs = to_binary_array(data, np.append(starts[~continues_run], len(data)))
        ids, _ = self._encode_each(runs.cast(pa.large_string()))
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by ID. Regular tokens have one character per byte."""
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )

    def _encode_each(self, texts: pa.Array) -> EncodedBatch:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        ids, offsets = array("I"), array("q", [0])
        for start in range(0, len(strings), _PIECES_PER_CALL):
            chunk = strings[start : start + _PIECES_PER_CALL]
            for encoding in self.tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return np.asarray(ids), np.asarray(offsets)


def _gather_sequences(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> EncodedBatch:
    lengths = offsets[1:][indices] - offsets[indices]
    return values[concat_ranges(offsets[indices], lengths)], lengths_to_offsets(lengths)


def _splits_at_words(definition: dict) -> bool:
    """Check that tokens preserve the input bytes and never cross or depend on piece boundaries."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_byte_level = is_byte_level and all(
        byte in definition["model"]["vocab"] for byte in ByteLevel.alphabet()
    )
    has_word_markers = any(
        definition["model"].get(key)
        for key in ("continuing_subword_prefix", "end_of_word_suffix")
    )
    boundary_sensitive_tokens = [
        token
        for token in definition.get("added_tokens", [])
        if token["lstrip"] or token["rstrip"] or re.search(r"^\w|\s", token["content"])
    ]
    alters_text = (
        pre_tokenizer.get("add_prefix_space")
        or definition.get("normalizer")
        or has_word_markers
    )
    return is_byte_level and not alters_text and not boundary_sensitive_tokens


def _piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets at text boundaries, whitespace after visible ASCII, and spaces that precede a word."""
    whitespace_offsets = (
        np.flatnonzero((data[1:-1] == SPACE) | (data[1:-1] == NEWLINE)) + 1
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    precedes_word = (
        (data[whitespace_offsets] == SPACE)
        & _IS_ALPHANUMERIC[data[whitespace_offsets + 1]]
        & ~is_boundary[whitespace_offsets + 1]
    )
    is_boundary[
        whitespace_offsets[_IS_VISIBLE[data[whitespace_offsets - 1]] | precedes_word]
    ] = True
    return np.flatnonzero(is_boundary)
