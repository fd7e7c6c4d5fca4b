"""Map tokens to byte ranges of their text, for both byte-level BPE and SentencePiece tokenizers."""

import os
from array import array
from collections.abc import Iterable
from itertools import chain
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from feedsift.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from feedsift.llm.tokenizing import EncodedBatch, Encoder, PieceCache
from feedsift.llm.words import SPACE

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_PIECES_PER_CALL = 4_096


class Tokens(NamedTuple):
    """The tokens of a batch. Text ``t`` spans tokens ``offsets[t]`` to ``offsets[t + 1]``; ``sizes`` are in bytes."""

    ids: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    def only_of(self, text_mask: np.ndarray) -> Self:
        """Keep the tokens of the texts selected by ``text_mask``, leaving the other texts empty."""
        if text_mask.all():
            return self
        counts = np.diff(self.offsets)
        token_mask = np.repeat(text_mask, counts)
        return type(self)(
            self.ids[token_mask],
            self.sizes[token_mask],
            lengths_to_offsets(counts * text_mask),
        )


class TokenBytesAdapter:
    """Base class that pairs a tokenizer with a mapping from token IDs to bytes."""

    def __init__(self, token_bytes: Iterable[bytes]):
        self.spellings = pa.array(token_bytes, pa.large_binary())

    def tokens(self, texts: pa.Array) -> tuple[Tokens, np.ndarray]:
        """Return the tokens and whether each text round-trips exactly. Texts must be empty or space-prefixed."""
        ids, offsets = self._encode(texts)
        data, token_offsets = flatten_bytes(self.spellings.take(ids))
        is_exact = pc.equal(
            to_binary_array(data, token_offsets[offsets]), texts.cast(pa.large_binary())
        )
        tokens = Tokens(
            ids.astype(np.int32), np.diff(token_offsets).astype(np.int32), offsets
        )
        return tokens, is_exact.to_numpy(zero_copy_only=False)

    def _encode(self, texts: pa.Array) -> EncodedBatch:
        raise NotImplementedError


class ByteLevelAdapter(TokenBytesAdapter):
    """Adapter for a byte-level ``tokenizers`` tokenizer. Special token strings are encoded as plain text."""

    def __init__(self, definition: bytes):
        # Spark allocates one core per task, and each extra thread would use additional memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._encoder = Encoder(definition.decode())
        tokenizer = self._encoder.tokenizer
        tokenizer.encode_special_tokens = True
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        }
        char_to_byte = _bytes_by_character()
        super().__init__(
            b"".join(
                char_to_byte.get(char) or char.encode()
                for char in id_to_token.get(token_id, "")
            )
            for token_id in range(max(id_to_token) + 1)
        )

    def _encode(self, texts: pa.Array) -> EncodedBatch:
        return self._encoder.encode(texts)


class SentencePieceAdapter(TokenBytesAdapter):
    """Adapter for a SentencePiece model. Encodings are cached per word if no piece crosses a word boundary."""

    def __init__(self, definition: bytes):
        self._model = model = SentencePieceProcessor(model_proto=definition)
        pieces = model.id_to_piece(list(range(model.get_piece_size())))
        super().__init__(
            (
                bytes.fromhex(piece[3:-1])
                if model.is_byte(token_id)
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        )
        self._adds_space = model.normalize("a").startswith(SPACE_MARK)
        spans_words = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces)
        self._cache = None if spans_words else PieceCache()

    def _encode(self, texts: pa.Array) -> EncodedBatch:
        return (
            self._cache.encode(texts, _word_offsets, self._encode_each)
            if self._cache
            else self._encode_each(texts)
        )

    def _encode_each(self, texts: pa.Array) -> EncodedBatch:
        strings = pc.utf8_slice_codeunits(
            texts.cast(pa.large_string()), int(self._adds_space)
        )
        ids, counts = array("I"), array("q")
        for start in range(0, len(strings), _PIECES_PER_CALL):
            chunk = (
                strings[start : start + _PIECES_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self._model.encode(chunk, num_threads=1)
            ids.extend(chain.from_iterable(encoded))
            counts.extend(map(len, encoded))
        return np.asarray(ids), lengths_to_offsets(counts)


class TokenizerFile(NamedTuple):
    """The contents of a tokenizer file, serialized with each task so that executors do not need the file."""

    is_sentencepiece: bool
    definition: bytes

    @classmethod
    def read(cls, path: str) -> Self:
        """Read a ``tokenizers`` definition if the path ends in ``.json``, and a SentencePiece model otherwise."""
        return cls(Path(path).suffix != ".json", Path(path).read_bytes())

    def open(self) -> TokenBytesAdapter:
        """Load the tokenizer."""
        return (SentencePieceAdapter if self.is_sentencepiece else ByteLevelAdapter)(
            self.definition
        )


def _bytes_by_character() -> dict[str, bytes]:
    """Map the byte-level alphabet to bytes. Visible Latin-1 maps to itself; other bytes use code points from U+0100."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != SPACE
    ]
    remapped_bytes = sorted(set(range(256)) - set(visible_bytes))
    return {
        chr(code_point): bytes([byte])
        for code_point, byte in [
            *zip(visible_bytes, visible_bytes),
            *enumerate(remapped_bytes, 256),
        ]
    }


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets at text boundaries and before each single, non-trailing space."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_space = data == SPACE
    is_boundary[1:-2] |= (
        is_space[1:-1] & ~is_space[:-2] & ~is_space[2:] & ~is_boundary[2:-1]
    )
    return np.flatnonzero(is_boundary)
